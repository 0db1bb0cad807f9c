"""Validate staged rows against a mart's constraints before they are appended.

Identical staged rows are deduplicated. Rows that conflict with each other are all rejected, so the
result does not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, lit, when

from kpimart.functions.numbers import is_out_of_range
from kpimart.operators.groups import join_summary
from kpimart.operators.star import Star
from kpimart.schema import MAX_NAME_LENGTH

APPENDED = "appended"


def _flag_key_conflicts(
    df: DataFrame,
    staged: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    flag_column: str,
) -> DataFrame:
    """Set ``flag_column`` on rows whose keys are all non-null and match an existing or another staged row."""
    all_keys = staged.select(*keys).union(existing.select(*keys)).dropna()
    conflicts = (
        all_keys.groupBy(*keys)
        .agg((count("*") > 1).alias(flag_column))
        .filter(flag_column)
    )
    return join_summary(df, conflicts, keys, "left")


def validate_staged_entities(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct staged entities with a ``status``: ``appended`` or the rejection reason."""
    df = staged = staged.distinct()
    for key in ("entity_id", "entity"):
        df = _flag_key_conflicts(df, staged, existing, [key], f"{key}_taken")
    status = (
        when(col("entity_id").isNull(), "null_id")
        .when(col("entity").isNull(), "null_name")
        .when(length("entity") > MAX_NAME_LENGTH["entity"], "name_too_long")
        .when(col("entity_id_taken"), "duplicate_id")
        .when(col("entity_taken"), "duplicate_name")
        .otherwise(APPENDED)
    )
    return df.select("entity_id", "entity", status.alias("status"))


def validate_staged_facts(staged: DataFrame, star: Star) -> DataFrame:
    """Return distinct staged facts with a ``status``: ``appended`` or the first rejection reason.

    Null foreign keys and values are allowed. ``star`` must already contain the accepted entities.
    """
    df = staged = staged.distinct()
    df = _flag_key_conflicts(df, staged, star.fact, ["fact_id"], "id_taken")
    df = _flag_key_conflicts(df, staged, star.fact, star.grain_ids, "key_taken")
    is_orphan = lit(False)
    for name, dimension in star.dimensions.items():
        foreign_key = f"{name}_id"
        match_flag = f"{name}_known"
        df = df.join(
            dimension.select(foreign_key, lit(True).alias(match_flag)),
            foreign_key,
            "left",
        )
        is_orphan |= col(foreign_key).isNotNull() & col(match_flag).isNull()
    status = (
        when(col("fact_id").isNull(), "null_id")
        .when(col("id_taken"), "duplicate_id")
        .when(is_orphan, "orphan")
        .when(is_out_of_range(col("value")), "out_of_range")
        .when(col("key_taken"), "duplicate_key")
        .otherwise(APPENDED)
    )
    return df.select("fact_id", *star.grain_ids, "value", status.alias("status"))


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col("status") == APPENDED).drop("status")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col("status") != APPENDED).withColumnRenamed(
        "status", "reason"
    )
