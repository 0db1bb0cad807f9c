"""Transforms for wide-format sheets, with one column per month, named like ``fev_18``.

A table contains many sheets, identified by ``file_name``. Schemas differ between years, so tables
are passed as a mapping from source name to table.
"""

from collections.abc import Callable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    last,
    lit,
    max_by,
    replace,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, NumericType

from kpimart.functions.months import parse_period
from kpimart.functions.numbers import finite_or_null, nan_as_null, parse_number
from kpimart.functions.text import is_metric, quoted, extract_service
from kpimart.preset import TELECOM, Preset

POSITION_COLUMNS = ("source", "file_name", "row_no")
SHEET_KEYS = ("source", "file_name")
ID_COLUMNS = ("entity", "metric")


def _content_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name not in POSITION_COLUMNS]


def _month_columns(table: DataFrame) -> list[str]:
    return [name for name in _content_columns(table) if name not in ID_COLUMNS]


def _normalize_source_table(source: str, table: DataFrame) -> DataFrame:
    double_columns = [
        field.name for field in table.schema if field.dataType == DoubleType()
    ]
    return table.withColumns(
        {
            "source": lit(source),
            **{name: nan_as_null(col(quoted(name))) for name in double_columns},
        }
    )


def _transform_and_union(
    tables: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``source`` to each table, replace NaN with null, apply ``transform`` and union the results by name."""
    transformed = (
        transform(_normalize_source_table(source, table))
        for source, table in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), transformed
    )


def drop_empty_rows(table: DataFrame) -> DataFrame:
    """Drop rows in which all non-position columns are null or NaN."""
    return table.dropna(
        how="all", subset=[quoted(name) for name in _content_columns(table)]
    )


def drop_empty_columns(table: DataFrame) -> DataFrame:
    """Drop columns that are null or NaN in every row. This scans the table once."""
    columns = _content_columns(table)
    non_null_counts = (
        _normalize_source_table("", table)
        .agg(*(F.count(quoted(name)) for name in columns))
        .first()
    )
    return table.drop(
        *(name for name, count in zip(columns, non_null_counts) if count == 0)
    )


def profile_column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count non-null cells per sheet and column, and flag columns that are entirely empty."""

    def count_cells(table: DataFrame) -> DataFrame:
        columns = _content_columns(table)
        counts = table.groupBy(*SHEET_KEYS).agg(
            *(F.count(quoted(name)).alias(name) for name in columns)
        )
        return counts.unpivot(
            list(SHEET_KEYS),
            [quoted(name) for name in columns],
            "column_name",
            "filled",
        )

    return _transform_and_union(tables, count_cells).withColumn(
        "dropped", col("filled") == 0
    )


def stack_sheets(
    tables: Mapping[str, DataFrame], preset: Preset = TELECOM
) -> DataFrame:
    """Union all non-empty rows and add ``service``. Month columns missing from a table are null."""
    df = _transform_and_union(tables, drop_empty_rows)
    service = extract_service(col("file_name"), preset).alias("service")
    return df.select(
        *POSITION_COLUMNS, service, *ID_COLUMNS, *map(quoted, _month_columns(df))
    )


def _split_cell_by_type(table: DataFrame, name: str) -> tuple[Column, Column]:
    """Split a month column into numeric and text columns, one of them null, so mixed types can be unpivoted."""
    cell, null = col(quoted(name)), lit(None)
    number, text = (
        (cell, null)
        if isinstance(table.schema[name].dataType, NumericType)
        else (null, cell)
    )
    return number.cast("double").alias("number_value"), text.cast("string").alias(
        "text_value"
    )


def unpivot_months(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot to one row per month cell, including empty cells, with the column name as ``label``.

    Each table is unpivoted before the union, so no row is padded with the months of other years.
    """

    def unpivot(table: DataFrame) -> DataFrame:
        cells = (
            struct(lit(name).alias("label"), *_split_cell_by_type(table, name))
            for name in _month_columns(table)
        )
        return table.select(*POSITION_COLUMNS, *ID_COLUMNS, inline(array(*cells)))

    return _transform_and_union(tables, unpivot).select(
        *POSITION_COLUMNS, "label", *ID_COLUMNS, "number_value", "text_value"
    )


def select_metric(tables: Mapping[str, DataFrame], metric: str) -> dict[str, DataFrame]:
    """Filter each table to the rows for ``metric``."""
    return {
        source: table.filter(is_metric(col("metric"), metric))
        for source, table in tables.items()
    }


def _parse_column_period(preset: Preset) -> Column:
    return parse_period(replace("label", lit("_"), lit("/")), lit("text"), preset)


def find_invalid_month_columns(table: DataFrame, preset: Preset = TELECOM) -> list[str]:
    """Return the non-empty month columns whose names cannot be parsed as a period."""
    labels = table.sparkSession.createDataFrame(
        pa.table({"label": pa.array(_month_columns(table), pa.string())})
    )
    invalid_columns = [
        quoted(name)
        for (name,) in labels.filter(_parse_column_period(preset).isNull()).collect()
    ]
    return (
        drop_empty_columns(table.select(*invalid_columns)).columns
        if invalid_columns
        else []
    )


def to_observations(
    tables: Mapping[str, DataFrame], preset: Preset = TELECOM
) -> DataFrame:
    """Return ``period``, ``service``, ``entity`` and ``value`` for each numeric cell of the target metric."""
    cells = unpivot_months(select_metric(tables, preset.target_metric))
    return cells.select(
        _parse_column_period(preset).alias("period"),
        extract_service(col("file_name"), preset).alias("service"),
        "entity",
        coalesce(
            finite_or_null(col("number_value")), parse_number(col("text_value"))
        ).alias("value"),
    ).dropna()


def forward_fill_entities(
    tables: Mapping[str, DataFrame], block_size: int = 65_536
) -> DataFrame:
    """Forward-fill merged or blank entity cells from the nearest preceding entity.

    A row without a metric, such as a footnote, resets the fill and is dropped. Sheets are partitioned into
    blocks of ``block_size`` rows that carry over only their last entity, so this scales to any sheet length.
    """
    entity, metric = col("entity"), col("metric")
    # The struct distinguishes a reset (null name) from a row that inherits the previous entity (null struct).
    fill_marker = when(
        metric.isNull() | entity.isNotNull(),
        struct(when(metric.isNotNull(), entity).alias("name")),
    )
    df = _transform_and_union(
        tables, lambda table: table.select(*POSITION_COLUMNS, *ID_COLUMNS)
    )
    df = df.withColumns(
        {"says": fill_marker, "block": floor(col("row_no") / block_size)}
    )

    prior_blocks_window = (
        Window.partitionBy(*SHEET_KEYS)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_carryover = (
        df.groupBy(*SHEET_KEYS, "block")
        .agg(
            max_by("says", when(col("says").isNotNull(), col("row_no"))).alias(
                "last_said"
            )
        )
        .select(
            *SHEET_KEYS,
            "block",
            last("last_said", ignorenulls=True)
            .over(prior_blocks_window)
            .alias("inherited"),
        )
    )
    block_window = Window.partitionBy(*SHEET_KEYS, "block").orderBy("row_no")
    filled_entity = coalesce(
        last("says", ignorenulls=True).over(block_window), "inherited"
    )["name"]
    return (
        df.join(block_carryover, [*SHEET_KEYS, "block"])
        .withColumn("filled", filled_entity)
        .filter(metric.isNotNull())
        .withColumn("recovered", entity.isNull() & col("filled").isNotNull())
        .select(*POSITION_COLUMNS, "metric", col("filled").alias("entity"), "recovered")
    )
