"""Validate incoming rows (``period``, ``service``, ``entity``, a double ``value``) against the mart's constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, when

from kpimart.functions.numbers import is_out_of_range, nan_as_null, stored_value
from kpimart.schema import GRAIN, MAX_NAME_LENGTH


def get_bound_rules() -> dict[str, tuple[str, Column]]:
    """Return the length and range rules as ``{rule name: (column name, violation condition)}``."""
    length_rules = {
        f"{name}_length": (name, length(name) > limit)
        for name, limit in MAX_NAME_LENGTH.items()
    }
    return {**length_rules, "value_range": ("value", is_out_of_range(col("value")))}


def get_rejection_reason() -> Column:
    """Return the name of the first validation rule a row violates, or null if it is valid."""
    rules = {
        **{f"no_{name}": col(name).isNull() for name in GRAIN},
        "no_value": nan_as_null(col("value")).isNull(),
        **{rule: is_violated for rule, (_, is_violated) in get_bound_rules().items()},
    }
    return coalesce(
        *(when(is_violated, reason) for reason, is_violated in rules.items())
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows, with ``value`` converted to the mart's storage type."""
    return df.filter(get_rejection_reason().isNull()).withColumn(
        "value", stored_value(col("value"))
    )


def unfit(df: DataFrame) -> DataFrame:
    """Return the rejected rows with their original values and a ``reason`` column."""
    return df.withColumn("reason", get_rejection_reason()).filter(
        col("reason").isNotNull()
    )
