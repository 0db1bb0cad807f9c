"""Extend the mart's history with a successor indicator that uses a different methodology.

Both inputs have ``period``, ``service``, ``entity`` and ``value``, one row per key. The overlapping
months are used to fit a mapping between the scales, so the successor can be restated on the legacy scale
without a level shift at the change of methodology.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    length,
    lit,
    max_by,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from kpimart.functions.text import extract_service
from kpimart.operators.groups import broadcast_if_small, aggregate_by_key
from kpimart.preset import TELECOM, Preset
from kpimart.schema import GRAIN, MAX_NAME_LENGTH, SERIES_KEYS

# Percentages up to this are spurious zeros or fractions sent by mistake, so they are excluded from the fit.
MAX_FRACTION_VALUE = 1.5
# Levels can be aligned even when the monthly movements are only weakly correlated.
_WEAK_CORRELATION = 0.3


def get_latest_revisions(published: DataFrame, preset: Preset = TELECOM) -> DataFrame:
    """Return the latest revision per key by ``figure_id``, ignoring invalid percentages and overlong entity names."""
    valid_df = published.filter(
        (length("entity") <= MAX_NAME_LENGTH["entity"]) & col("value").between(0, 100)
    )
    normalised_df = valid_df.withColumn(
        "service", extract_service(col("service"), preset)
    )
    return aggregate_by_key(
        normalised_df, GRAIN, max_by("value", "figure_id").alias("value")
    )


def _join_indicators(legacy: DataFrame, successor: DataFrame) -> DataFrame:
    """Full outer join the indicators by key, setting ``is_pair`` where both values are in the valid range."""
    legacy_values = legacy.select(
        *GRAIN, col("value").cast("double").alias("old")
    ).dropna()
    successor_values = successor.select(
        *GRAIN, col("value").cast("double").alias("new")
    ).dropna()
    old_in_range, new_in_range = (
        (col(name) > MAX_FRACTION_VALUE) & (col(name) <= 100) for name in ("old", "new")
    )
    return legacy_values.join(successor_values, list(GRAIN), "full").withColumn(
        "is_pair", old_in_range & new_in_range
    )


def fit_scale_links(
    legacy: DataFrame,
    successor: DataFrame,
    min_pairs: int = 12,
    min_correlation: float = 0.7,
) -> DataFrame:
    """Fit a linear link between the indicators per service, and flag whether it is reliable enough to use.

    ``old = intercept + slope * new`` matches the mean and standard deviation of the overlapping values.
    Regression would shrink the variance, introducing a level shift for the best and worst performers.
    ``raw_step`` is the shift in the mean that splicing the series without a link would cause.
    """
    is_pair = col("is_pair")
    old = when(is_pair, col("old"))
    new = when(is_pair, col("new"))
    correlation = try_divide(covar_pop(old, new), stddev_pop(old) * stddev_pop(new))
    slope = signum(correlation) * try_divide(stddev_pop(old), stddev_pop(new))
    is_linkable = (count_if(is_pair) >= min_pairs) & (
        F.abs(correlation) >= min_correlation
    )
    return (
        _join_indicators(legacy, successor)
        .groupBy("service")
        .agg(
            count("new").alias("successor_figures"),
            count_if(is_pair).alias("pairs"),
            correlation.alias("correlation"),
            (avg(new) - avg(old)).alias("raw_step"),
            slope.alias("slope"),
            (avg(old) - slope * avg(new)).alias("intercept"),
            is_linkable.eqNullSafe(True).alias("linkable"),
        )
    )


def unify_series(
    legacy: DataFrame, successor: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Merge both indicators on the legacy scale, preferring legacy values over restated successor values.

    A successor value is rescaled with its service's link, then adjusted by the operator's mean
    residual, which gets more weight the longer the overlap. The result is clamped to [0, 100].
    ``published_value`` holds the original value. For a service that cannot be linked, such as one missing
    from the mart, successor rows are kept with a null ``value``.
    """
    links = (
        fit_scale_links(legacy, successor, min_correlation=_WEAK_CORRELATION)
        if links is None
        else links
    )
    valid_links = broadcast_if_small(
        links.filter("linkable").select("service", "slope", "intercept")
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    series_offset = coalesce(
        F.sum("miss").over(series_window) / (count("miss").over(series_window) + 1),
        lit(0.0),
    )
    adjusted = col("restated") + series_offset
    return (
        _join_indicators(legacy, successor)
        .join(valid_links, "service", "left")
        .withColumn("restated", col("intercept") + col("slope") * col("new"))
        .withColumn("miss", when(col("is_pair"), col("old") - col("restated")))
        .select(
            *GRAIN,
            coalesce(
                "old",
                when(adjusted < 0, 0.0).when(adjusted > 100, 100.0).otherwise(adjusted),
            ).alias("value"),
            when(col("old").isNotNull(), "legacy")
            .otherwise("successor")
            .alias("source"),
            coalesce("old", "new").alias("published_value"),
        )
    )
