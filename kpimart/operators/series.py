"""Time series analysis per operator and service.

Every function expects facts with non-null values. A series has at most one fact per month, so window
size is bounded by the number of months, and all windows within a function share one shuffle.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    median,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from kpimart.functions.months import period_to_month_index
from kpimart.functions.numbers import TICKS_PER_UNIT, relative_change, ticks
from kpimart.operators.market import with_market_mean
from kpimart.operators.star import keys_with_entity_id
from kpimart.schema import GRAIN, MARKET_KEYS, SERIES_KEYS, VALUE_TYPE


def build_series_window(facts: DataFrame) -> WindowSpec:
    return Window.partitionBy(*keys_with_entity_id(facts, SERIES_KEYS))


def prepare_calendar_window(facts: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return the facts with ``month_no`` and ``ticks``, and a window with ranges in calendar months."""
    indexed = facts.withColumns(
        {"month_no": period_to_month_index(col("period")), "ticks": ticks(col("value"))}
    )
    return indexed, build_series_window(facts).orderBy("month_no")


def compute_year_over_year(facts: DataFrame) -> DataFrame:
    """Compute each fact's year-over-year change and trailing mean over twelve calendar months."""
    df, calendar_window = prepare_calendar_window(facts)
    trailing_window = calendar_window.rangeBetween(-11, 0)
    return df.withColumn(
        "year_ago", F.max("value").over(calendar_window.rangeBetween(-12, -12))
    ).select(
        *GRAIN,
        "value",
        "year_ago",
        (100 * relative_change(col("value"), col("year_ago"))).alias("change_pct"),
        count("*").over(trailing_window).alias("trailing_months"),
        (avg("ticks").over(trailing_window) / TICKS_PER_UNIT).alias("trailing_mean"),
    )


def forward_fill_gaps(facts: DataFrame) -> DataFrame:
    """Return one row per month from each series' first fact to its last, forward-filling missing months."""
    df, calendar_window = prepare_calendar_window(facts)
    gap = greatest(lead("month_no").over(calendar_window) - col("month_no") - 1, lit(0))
    return (
        df.withColumn("gap", gap)
        .withColumn("months_stale", explode(sequence(lit(0), "gap")))
        .select(
            add_months("period", "months_stale").alias("period"),
            *SERIES_KEYS,
            "value",
            "months_stale",
        )
    )


def find_below_market_streaks(facts: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive calendar months in which a series stayed below its service's mean."""
    df, calendar_window = prepare_calendar_window(
        with_market_mean(facts, MARKET_KEYS).filter(col("side") < 0)
    )
    return (
        df.withColumn("streak", col("month_no") - row_number().over(calendar_window))
        .groupBy(*keys_with_entity_id(facts, SERIES_KEYS), "streak")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").alias("months"),
            avg(col("market_mean") - col("value")).alias("mean_shortfall"),
        )
        .filter(col("months") >= min_months)
        .drop("entity_id", "streak")
    )


def find_outliers(
    facts: DataFrame,
    min_months: int = 12,
    mad_threshold: int = 5,
    min_deviation: int = 1,
) -> DataFrame:
    """Find facts that deviate from their series' median by more than ``mad_threshold`` MADs and ``min_deviation``.

    The median and median absolute deviation (MAD) of integer ticks are multiples of 0.25, which doubles
    represent exactly, so the comparison has no rounding error.
    """
    series_window = build_series_window(facts)
    deviation = F.abs(col("ticks") - col("median"))
    return (
        facts.withColumn("ticks", ticks(col("value")))
        .withColumns(
            {
                "months": count("*").over(series_window),
                "median": median("ticks").over(series_window),
            }
        )
        .filter(col("months") >= min_months)
        .withColumn("mad", median(deviation).over(series_window))
        .filter(
            deviation
            > greatest(mad_threshold * col("mad"), lit(min_deviation * TICKS_PER_UNIT))
        )
        .select(
            *GRAIN,
            "value",
            *((col(name) / TICKS_PER_UNIT).alias(name) for name in ("median", "mad")),
        )
    )


def repair_fraction_years(facts: DataFrame, max_fraction: float = 1.5) -> DataFrame:
    """Rescale years published as fractions to percentages and flag their facts as ``repaired``.

    A yearly sheet formatted as percentages stores 95% as 0.95. A year is rescaled if no absolute value
    exceeds ``max_fraction`` and multiplying by 100 moves its mean closer to the mean of the series'
    years that do exceed it.
    """
    value = col("value")
    series_window = build_series_window(facts)
    year_window = Window.partitionBy(
        *keys_with_entity_id(facts, SERIES_KEYS), year("period")
    )
    year_mean = col("year_mean")
    baseline = avg(when(~col("is_small"), value)).over(series_window)
    needs_repair = col("is_small") & (
        F.abs(100 * year_mean - baseline) < F.abs(year_mean - baseline)
    )
    return (
        facts.withColumn(
            "is_small", F.max(F.abs(value)).over(year_window) <= max_fraction
        )
        .withColumn("year_mean", avg(value).over(year_window))
        .withColumn("repaired", needs_repair.eqNullSafe(True))
        .withColumn(
            "value",
            when(col("repaired"), (100 * value).cast(VALUE_TYPE)).otherwise(value),
        )
        .select(*GRAIN, "value", "repaired")
    )


def fit_trends(facts: DataFrame) -> DataFrame:
    """Fit a least-squares line to each series of two or more facts; missing months count as elapsed time."""
    df, _ = prepare_calendar_window(facts)
    x = col("month_no").cast("decimal(6,0)")
    y = col("ticks").cast("decimal(10,0)")
    n = count("*").cast("decimal(6,0)")
    # Integer sums are exact, so a constant series has a slope of exactly zero.
    stats = df.groupBy(*keys_with_entity_id(facts, SERIES_KEYS)).agg(
        count("*").alias("months"),
        (n * F.sum(x * x) - F.sum(x) * F.sum(x)).cast("double").alias("xx"),
        (n * F.sum(x * y) - F.sum(x) * F.sum(y)).cast("double").alias("xy"),
        (
            n * F.sum(y * y)
            - F.sum(y).cast("decimal(16,0)") * F.sum(y).cast("decimal(16,0)")
        )
        .cast("double")
        .alias("yy"),
        avg("ticks").alias("mean"),
        (F.max("month_no") - avg("month_no")).alias("reach"),
    )
    slope = try_divide(col("xy"), col("xx"))
    return stats.filter(col("months") >= 2).select(
        *SERIES_KEYS,
        "months",
        (12 * slope / TICKS_PER_UNIT).alias("slope_per_year"),
        ((col("mean") + slope * col("reach")) / TICKS_PER_UNIT).alias("latest_fit"),
        try_divide(slope * col("xy"), col("yy")).alias("r_squared"),
    )


def find_level_shifts(
    facts: DataFrame, window_size: int = 6, min_step: int = 5
) -> DataFrame:
    """Find each series' largest mean shift between adjacent windows of ``window_size`` facts (earliest if tied)."""
    df, calendar_window = prepare_calendar_window(facts)
    step = col("after") - col("before")
    scale = window_size * TICKS_PER_UNIT
    rank_window = build_series_window(facts).orderBy(F.abs(step).desc(), "period")
    return (
        df.withColumns(
            {
                "before": F.sum("ticks").over(
                    calendar_window.rowsBetween(-window_size, -1)
                ),
                "after": F.sum("ticks").over(
                    calendar_window.rowsBetween(0, window_size - 1)
                ),
                "around": count("*").over(
                    calendar_window.rowsBetween(-window_size, window_size - 1)
                ),
            }
        )
        .filter((col("around") == 2 * window_size) & (F.abs(step) >= min_step * scale))
        .withColumn("choice", row_number().over(rank_window))
        .filter(col("choice") == 1)
        .select(
            *SERIES_KEYS,
            "period",
            (col("before") / scale).alias("mean_before"),
            (col("after") / scale).alias("mean_after"),
            (step / scale).alias("step"),
        )
    )
