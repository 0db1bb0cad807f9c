"""Parse sheet cells into typed observations.

A cell table has one row per month cell: its position (``file_name``, ``row_no``, ``col_no``), the
``entity`` and ``metric`` of its row, its header (``label``, ``label_type``) and its ``raw_value``.
The sheet archive and decoded workbooks both use this schema.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from kpimart.functions.months import format_period, parse_period
from kpimart.functions.numbers import parse_number
from kpimart.functions.text import is_metric, extract_service, strip_whitespace
from kpimart.operators.groups import repartition_by_key, aggregate_by_key
from kpimart.preset import TELECOM, Preset
from kpimart.schema import GRAIN, SERIES_KEYS

POSITION_COLUMNS = ("file_name", "row_no", "col_no")


def parse_header_period(preset: Preset = TELECOM) -> Column:
    """Parse a cell's header as a month, returning null if it is not one."""
    return parse_period(col("label"), col("label_type"), preset)


def parse_cells(cells: DataFrame, preset: Preset = TELECOM) -> DataFrame:
    """Add ``period``, ``service`` and ``value``. Unparseable periods and values become null."""
    parsed_fields = struct(
        parse_header_period(preset).alias("period"),
        extract_service(col("file_name"), preset).alias("service"),
        parse_number(col("raw_value")).alias("value"),
    )
    # Use a generator so parsing runs once; a projection would be inlined into every downstream filter.
    return cells.select("*", inline(array(parsed_fields)))


def _filter_valid_cells(cells: DataFrame, preset: Preset) -> DataFrame:
    non_null_cells = cells.dropna(subset=["entity", "metric", "raw_value"])
    return parse_cells(non_null_cells, preset).dropna(subset=["period", "value"])


def to_observations(cells: DataFrame, preset: Preset = TELECOM) -> DataFrame:
    """Return the target metric's cells that have an entity, a valid month and a numeric value.

    Entity names are not normalised, values are not rounded, and duplicate keys are kept.
    """
    target_cells = cells.filter(is_metric(col("metric"), preset.target_metric))
    return _filter_valid_cells(target_cells, preset).drop(
        "metric", "label", "label_type", "raw_value"
    )


def find_unlabelled_cells(cells: DataFrame, preset: Preset = TELECOM) -> DataFrame:
    """Return the non-null cells, of any metric, whose header cannot be parsed as a month."""
    return cells.filter(
        col("raw_value").isNotNull() & parse_header_period(preset).isNull()
    )


def with_normalised_headers(cells: DataFrame, preset: Preset = TELECOM) -> DataFrame:
    """Return decoded workbook cells with their service, a ``yyyy-MM`` header where possible, and typed values."""
    is_number = col("cell_type") == "number"
    return cells.select(
        "path",
        "row_no",
        "col_no",
        extract_service(col("file_name"), preset).alias("service"),
        coalesce(format_period(parse_header_period(preset)), "label").alias("header"),
        "cell_type",
        when(is_number, col("raw_value").try_cast("double")).alias("number_value"),
        when(~is_number, col("raw_value")).alias("text_value"),
    )


def repartition_by_entity(
    cells: DataFrame, trim: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split cells into bounded partitions: regular entities by entity, and skewed entities by sheet row.

    The cells of a sheet row stay adjacent, so their repeated names compress well in the shuffle.
    """
    return repartition_by_key(
        cells.dropna(subset="entity"),
        "entity",
        scatter_by=["file_name", "row_no"],
        trim=trim,
    )


def get_latest_values(
    cells: DataFrame, preset: Preset = TELECOM, mark_scattered: bool = False
) -> DataFrame:
    """Return the ``value`` of the last valid cell per period, service, entity and stripped metric.

    ``mark_scattered`` adds a ``scattered`` flag, which is true for skewed entities. Filtering those out
    leaves rows that are partitioned and sorted by entity.
    """

    def parse_and_project(df: DataFrame) -> DataFrame:
        metric = strip_whitespace(col("metric")).alias("metric")
        return _filter_valid_cells(df, preset).select(
            *SERIES_KEYS, metric, *POSITION_COLUMNS, "period", "value"
        )

    latest_value = max_by("value", struct(*POSITION_COLUMNS)).alias("value")
    keys = [*GRAIN, "metric"]
    series_keys = [*SERIES_KEYS, "metric"]
    regular_df, skewed_df = repartition_by_entity(cells, trim=parse_and_project)
    regular_df = aggregate_by_key(
        regular_df, keys, latest_value, together=series_keys, sorted_by=["entity"]
    )
    skewed_df = aggregate_by_key(skewed_df, keys, latest_value, together=series_keys)
    latest_df = regular_df.select(*keys, "value", lit(False).alias("scattered"))
    latest_df = latest_df.unionByName(skewed_df.withColumn("scattered", lit(True)))
    return latest_df if mark_scattered else latest_df.drop("scattered")


def pivot_latest_values(
    cells: DataFrame, metrics: Mapping[str, str], preset: Preset = TELECOM
) -> DataFrame:
    """Pivot the latest values of a few metrics into one column each (``{column: metric}``), without a join."""
    conditions = {
        name: is_metric(col("metric"), metric) for name, metric in metrics.items()
    }
    filtered_dfs = (
        df.filter(is_metric(col("metric"), *metrics.values()))
        for df in repartition_by_entity(cells)
    )
    latest_values = [
        max_by("value", when(condition, struct(*POSITION_COLUMNS))).alias(name)
        for name, condition in conditions.items()
    ]
    regular_df, skewed_df = (
        aggregate_by_key(_filter_valid_cells(df, preset), GRAIN, *latest_values)
        for df in filtered_dfs
    )
    return regular_df.unionByName(skewed_df)
