"""Rollups and distribution statistics for the KPI. Every function expects facts with non-null values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    element_at,
    expr,
    grouping_id,
    lit,
    month,
    percentile_approx,
    when,
    year,
)

from kpimart.functions.numbers import mean_from_sum, ticks
from kpimart.operators.groups import broadcast_if_small
from kpimart.operators.market import build_market_aggregates
from kpimart.operators.star import keys_with_entity_id
from kpimart.schema import GRAIN, MARKET_KEYS, SERIES_KEYS

# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000
_MAX_BROADCAST_QUANTILES = 2_000_000


def rollup(facts: DataFrame) -> DataFrame:
    """Compute counts, mean, min and max by service and month, service and year, service, year and overall.

    Only the monthly level aggregates the facts directly. The cube for the other four levels expands
    its input, so it is pre-aggregated to one row per operator, service and year.
    """
    operator_count = count_distinct(keys_with_entity_id(facts, ["entity"])[0]).alias(
        "operators"
    )
    dated_facts = facts.withColumns({"year": year("period"), "month": month("period")})
    measures = (
        *build_market_aggregates(),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    monthly = dated_facts.groupBy("service", "year", "month").agg(
        *measures, operator_count, lit("service_month").alias("level")
    )
    level_names = array(*map(lit, ("service_year", "service", "year", "total")))
    cube_levels = (
        dated_facts.groupBy(*keys_with_entity_id(facts, SERIES_KEYS), "year")
        .agg(*measures)
        .cube("service", "year")
        .agg(
            level_names[grouping_id().cast("int")].alias("level"),
            F.sum("facts").alias("facts"),
            F.sum("total").alias("total"),
            operator_count,
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    mean = mean_from_sum(col("total"), col("facts")).alias("mean_value")
    all_levels = monthly.unionByName(cube_levels, allowMissingColumns=True)
    return all_levels.select(
        "level",
        "service",
        "year",
        "month",
        "facts",
        "operators",
        mean,
        "min_value",
        "max_value",
    )


def approx_quantiles(
    facts: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Compute the fact count and approximate percentiles (``p10`` etc.) per month and service."""
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    columns = (
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return facts.groupBy(*MARKET_KEYS).agg(count("*").alias("facts"), *columns)


def approx_percentile_ranks(facts: DataFrame, precision_bits: int = 8) -> DataFrame:
    """Approximate each fact's percentile rank (``cume_dist``) within its month and service.

    Each market is summarised as ``2**precision_bits - 1`` evenly spaced quantiles, and each fact is ranked
    by binary search. The error is below ``2**-precision_bits`` plus the sketch error: 0.005 by default.
    """
    num_quantiles = 2**precision_bits - 1
    probabilities = expr(
        "array("
        + ", ".join(f"{i / num_quantiles}D" for i in range(1, num_quantiles + 1))
        + ")"
    )
    df = facts.withColumn("ticks", ticks(col("value")))
    quantiles = df.groupBy(*MARKET_KEYS).agg(
        percentile_approx("ticks", probabilities, SKETCH_ACCURACY).alias("ladder")
    )
    quantiles = broadcast_if_small(
        quantiles, max_rows=_MAX_BROADCAST_QUANTILES // num_quantiles
    )
    df = df.join(quantiles, list(MARKET_KEYS)).withColumn("passed", lit(0))
    for bit in reversed(range(precision_bits)):
        probe_index = col("passed") + 2**bit
        is_at_or_above = element_at("ladder", probe_index) <= col("ticks")
        df = df.withColumn(
            "passed", when(is_at_or_above, probe_index).otherwise(col("passed"))
        )
    return df.select(
        *GRAIN, "value", (col("passed") / num_quantiles).alias("percentile")
    )
