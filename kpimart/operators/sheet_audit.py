"""Profile the sheet archive and report which cells the transform would drop, and why.

Files are sometimes ingested twice, so duplicate rows count as one cell throughout. Text is parsed
after grouping wherever the result depends only on the distinct strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    regexp_extract,
    shiftright,
    when,
    xxhash64,
)

from kpimart.functions.months import normalise_label
from kpimart.functions.numbers import parse_number, stored_value
from kpimart.functions.text import folded, is_metric, extract_service, strip_whitespace
from kpimart.operators.cells import (
    POSITION_COLUMNS,
    repartition_by_entity,
    parse_header_period,
    to_observations,
)
from kpimart.operators.fitting import filter_valid_rows
from kpimart.preset import TELECOM, Preset
from kpimart.schema import GRAIN


def _count_cells_partial(
    cells: DataFrame, keys: Sequence[str], along: str
) -> DataFrame:
    """Return partial ``cells`` counts that sum to the distinct cell count per ``keys`` and ``file_name``.

    Up to 64 adjacent positions on the ``along`` axis are packed into one bitmap. Duplicate cells set
    the same bit, and cells in a bitmap that share ``keys`` are shuffled as a single row.
    """
    other_position_columns = [name for name in POSITION_COLUMNS if name != along]
    buckets = cells.groupBy(*other_position_columns, shiftright(along, 6), *keys)
    counts = buckets.agg(
        bit_count(bit_or(expr(f"shiftleft(1L, {along} & 63)"))).alias("cells")
    )
    return counts.select("file_name", *keys, "cells")


def _count_distinct_cells(
    cells: DataFrame, keys: Sequence[str], along: str
) -> DataFrame:
    return (
        _count_cells_partial(cells, keys, along)
        .groupBy(*keys)
        .agg(F.sum("cells").alias("cells"))
    )


def build_label_catalog(cells: DataFrame, preset: Preset = TELECOM) -> DataFrame:
    """List distinct headers with their normalised form. A null ``period`` would fail a strict load."""
    return _count_distinct_cells(cells, ["label_type", "label"], along="row_no").select(
        "label_type",
        "label",
        normalise_label(col("label"), col("label_type"), preset).alias("normalised"),
        parse_header_period(preset).alias("period"),
        "cells",
    )


def build_metric_catalog(cells: DataFrame, preset: Preset = TELECOM) -> DataFrame:
    """List distinct trimmed metrics. ``near_target`` flags variants of the target that the exact filter misses."""
    metric = col("metric")
    target = lit(preset.target_metric)
    return (
        _count_cells_partial(
            cells.filter(metric.isNotNull()), ["metric"], along="col_no"
        )
        .groupBy(metric.alias("spelling"), "file_name")
        .agg(F.sum("cells").alias("cells"))
        .groupBy(strip_whitespace(col("spelling")).alias("metric"))
        .agg(
            count_distinct("spelling").alias("spellings"),
            F.sum("cells").alias("cells"),
            count_distinct("file_name").alias("files"),
        )
        .withColumn("is_target", metric == target)
        .withColumn(
            "near_target", (metric != target) & (folded(metric) == folded(target))
        )
    )


def build_value_catalog(cells: DataFrame) -> DataFrame:
    """List distinct raw values with their parsed number, stored value and conversion status."""
    status = (
        when(col("number_value").isNull(), "not_a_number")
        .when(col("stored_value").isNull(), "out_of_range")
        .otherwise("ok")
    )
    return (
        _count_distinct_cells(
            cells.filter(col("raw_value").isNotNull()), ["raw_value"], along="col_no"
        )
        .withColumn("number_value", parse_number(col("raw_value")))
        .withColumn("stored_value", stored_value(col("number_value")))
        .withColumn("status", status)
    )


def audit_dropped_cells(cells: DataFrame, preset: Preset = TELECOM) -> DataFrame:
    """Count kept and dropped cells per file, attributing each dropped cell to the first matching reason."""
    conditions = {
        "other_metric": col("metric").isNull()
        | ~is_metric(col("metric"), preset.target_metric),
        "blank": col("raw_value").isNull(),
        "bad_label": parse_header_period(preset).isNull(),
        "no_entity": col("entity").isNull(),
        "not_a_number": parse_number(col("raw_value")).isNull(),
        "kept": lit(True),
    }
    reason_code = coalesce(
        *(when(condition, code) for code, condition in enumerate(conditions.values()))
    )
    count_exprs = (
        F.sum(when(col("fate") == code, col("cells")).otherwise(0)).alias(reason)
        for code, reason in enumerate(conditions)
    )
    partial_counts = _count_cells_partial(
        cells.withColumn("fate", reason_code), ["fate"], along="col_no"
    )
    return partial_counts.groupBy("file_name").agg(
        F.sum("cells").alias("cells"), *count_exprs
    )


def audit_headers(cells: DataFrame, preset: Preset = TELECOM) -> DataFrame:
    """Check each file's non-empty columns against the twelve months of the year in its file name."""
    file_name = col("file_name")
    period = col("period")
    column_count = col("columns")
    service_code, year_text = (
        nullif(regexp_extract(file_name, "^([A-Za-z]++)([0-9]{4})", group), lit(""))
        for group in (1, 2)
    )
    year = year_text.cast("int")
    is_populated_month = period.isNotNull() & (column_count > 0)
    return (
        cells.groupBy("file_name", "col_no", "label_type", "label")
        .agg(count("raw_value").alias("filled"))
        .groupBy("file_name", parse_header_period(preset).alias("period"))
        .agg(count_if(col("filled") > 0).alias("columns"))
        .groupBy("file_name")
        .agg(
            F.sum(column_count).alias("filled_columns"),
            F.sum(when(period.isNull(), column_count).otherwise(0)).alias("bad_labels"),
            count_if(is_populated_month & (column_count > 1)).alias("repeated_months"),
            count_if(is_populated_month & (F.year(period) != year)).alias("foreign"),
            count_if(is_populated_month & (F.year(period) == year)).alias("own"),
        )
        .select(
            "file_name",
            extract_service(file_name, preset).alias("service"),
            service_code.alias("service_code"),
            year.alias("file_year"),
            "filled_columns",
            "bad_labels",
            "repeated_months",
            when(year.isNotNull(), col("foreign")).alias("foreign_months"),
            when(year.isNotNull(), 12 - col("own")).alias("missing_months"),
        )
    )


def find_observation_conflicts(cells: DataFrame, preset: Preset = TELECOM) -> DataFrame:
    """Find keys reported by multiple cells. More than one distinct value indicates a conflict.

    The distinct aggregates expand each row threefold, so single-row keys are filtered out first. Skewed
    operators bypass that filter, since its window would send all rows of a key to one task.
    """
    regular, skewed = (
        filter_valid_rows(to_observations(part, preset))
        for part in repartition_by_entity(cells)
    )
    rows_per_key = count("*").over(Window.partitionBy(*reversed(GRAIN)))
    duplicates = (
        regular.withColumn("rows", rows_per_key).filter(col("rows") > 1).drop("rows")
    )
    return (
        _count_cells_partial(
            duplicates.unionByName(skewed), [*GRAIN, "value"], along="row_no"
        )
        .groupBy(*GRAIN)
        .agg(
            F.sum("cells").alias("cells"),
            count_distinct("file_name").alias("files"),
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("cells") > 1)
    )


def estimate_entity_counts(
    cells: DataFrame, precision_bits: int = 15, preset: Preset = TELECOM
) -> DataFrame:
    """Estimate the distinct operator count for each metric, per service and overall (null service).

    Only HyperLogLog sketches are shuffled, and the overall estimate comes from their union. The standard
    error is about ``2 ** (-precision_bits / 2)``: 0.6% by default.
    """
    # Hash the names first because the sketch ignores empty strings.
    sketches = (
        cells.dropna(subset=["entity", "metric", "raw_value"])
        .groupBy(
            strip_whitespace(col("metric")).alias("metric"),
            extract_service(col("file_name"), preset).alias("service"),
        )
        .agg(hll_sketch_agg(xxhash64("entity"), precision_bits).alias("sketch"))
    )
    grouped = sketches.groupingSets(
        [["metric", "service"], ["metric"]], "metric", "service"
    )
    return grouped.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("operators"))
