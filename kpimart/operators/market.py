"""Compare operator performance with the market.

Facts have ``period``, ``service``, ``entity`` and a decimal ``value``, one row per key. A window
partitioned by entity therefore holds at most one row per month and service. Months are only ever
aggregated, so a month's facts are never shuffled into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    signum,
    struct,
    when,
)

from kpimart.functions.months import format_period
from kpimart.functions.numbers import mean_from_sum, relative_change
from kpimart.operators.groups import broadcast_if_small
from kpimart.operators.star import keys_with_entity_id
from kpimart.preset import TELECOM
from kpimart.schema import GRAIN, MARKET_KEYS, SERIES_KEYS


def compute_entity_changes(
    facts: DataFrame, series_keys: Sequence[str] = ("entity",)
) -> DataFrame:
    """Return each fact with the previous fact in (period, service) order and the relative ``change``.

    By default an entity's facts form one series, so the previous fact may be from another service in the
    same month; ``series_keys=("entity", "service")`` compares within a service. Missing months are skipped.
    """
    series_window = Window.partitionBy(
        *keys_with_entity_id(facts, series_keys)
    ).orderBy(*MARKET_KEYS)
    lag_columns = (
        lag(name).over(series_window).alias(f"previous_{name}")
        for name in (*MARKET_KEYS, "value")
    )
    change = relative_change(col("value"), col("previous_value"))
    return facts.select(*GRAIN, "value", *lag_columns).withColumn("change", change)


def build_market_aggregates() -> tuple[Column, Column]:
    """Return the aggregates needed for an exact mean: the non-null count (``facts``) and the sum (``total``)."""
    return count("value").alias("facts"), F.sum("value").alias("total")


def with_market_change(monthly_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the mean and its relative change to monthly totals. Each window partition has one row per month."""
    period_window = Window.partitionBy(*by).orderBy("period")
    return monthly_totals.withColumn(
        "market_mean", mean_from_sum(col("total"), col("facts"))
    ).withColumns(
        {
            "previous_period": lag("period").over(period_window),
            "market_change": relative_change(
                col("market_mean"), lag("market_mean").over(period_window)
            ),
        }
    )


def compute_market_series(facts: DataFrame) -> DataFrame:
    """Compute the monthly unweighted mean of all values and its relative change."""
    return with_market_change(
        facts.groupBy("period").agg(*build_market_aggregates())
    ).drop("total")


def with_market_mean(
    facts: DataFrame, market_keys: Sequence[str] = ("period",)
) -> DataFrame:
    """Add ``market_mean`` and ``side``: 1, 0 or -1 for above, at or below the exact mean."""
    totals = broadcast_if_small(
        facts.groupBy(*market_keys).agg(*build_market_aggregates())
    )
    deviation_sign = signum(col("value") * col("facts") - col("total")).cast("int")
    return (
        facts.join(totals, list(market_keys))
        .withColumns(
            {
                "market_mean": mean_from_sum(col("total"), col("facts")),
                "side": deviation_sign,
            }
        )
        .drop("facts", "total")
    )


def compute_market_gaps(
    facts: DataFrame, series_keys: Sequence[str] = ("entity",)
) -> DataFrame:
    """Return the entity and market percentage changes and their difference, for each fact that has both."""
    market_changes = broadcast_if_small(
        compute_market_series(facts).select("period", "market_change").dropna()
    )
    return (
        compute_entity_changes(facts, series_keys)
        .dropna(subset="change")
        .join(market_changes, "period")
        .select(
            *GRAIN,
            *(
                (100 * col(name)).alias(f"{name}_pct")
                for name in ("change", "market_change")
            ),
        )
        .withColumn("gap_points", col("change_pct") - col("market_change_pct"))
    )


def best_changes(entities: Sequence[str]) -> Column:
    """Build the ``best_changes`` aggregate: an array of the maximum change for each of ``entities``."""
    max_changes = (
        F.max(when(col("entity") == name, col("change"))) for name in entities
    )
    return array(*max_changes).alias("best_changes")


def format_market_report(
    monthly_changes: DataFrame, entities: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Format monthly rows with ``market_change`` and ``best_changes`` as the market report."""
    market_change = col("market_change")
    gaps = (
        (100 * (col("best_changes")[index] - market_change)).alias(name.lower())
        for index, name in enumerate(entities)
    )
    return (
        monthly_changes.filter(market_change.isNotNull())
        .select(
            *by,
            format_period(col("period")).alias("month"),
            (100 * market_change).alias("market_change_pct"),
            *gaps,
        )
        .orderBy(*by, "month")
    )


def compute_relative_performance(
    facts: DataFrame,
    entities: Sequence[str] = TELECOM.named_entities,
    series_keys: Sequence[str] = ("entity",),
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the market report: the monthly market change and each named entity's difference from it.

    A month is included if both the market and at least one entity have a change. An entity with several
    facts in a month reports its maximum change. ``by=("service",)`` treats each service as a separate market.

    The market change is constant within a month, so it can be subtracted after aggregating.
    This takes one pass over the facts and avoids joining back to them.
    """
    monthly_totals = (
        compute_entity_changes(facts, series_keys)
        .groupBy(*by, "period")
        .agg(
            *build_market_aggregates(),
            count("change").alias("changes"),
            best_changes(entities),
        )
    )
    return format_market_report(
        with_market_change(monthly_totals, by).filter(col("changes") > 0), entities, by
    )


def decompose_mean_change(facts: DataFrame) -> DataFrame:
    """Decompose each change in a service's mean into a retained-operator effect and a mix effect.

    Expects facts with non-null values. Grouping them into cohorts by previous reporting period
    identifies retained operators without a month-to-month self-join.
    """
    cohorts = (
        compute_entity_changes(facts, SERIES_KEYS)
        .groupBy(*MARKET_KEYS, col("previous_period").alias("since"))
        .agg(
            *build_market_aggregates(),
            F.sum(col("value") - col("previous_value")).alias("moved"),
        )
    )
    monthly_stats = cohorts.groupBy(*MARKET_KEYS).agg(
        F.sum("facts").alias("facts"),
        mean_from_sum(F.sum("total"), F.sum("facts")).alias("mean"),
        max_by(struct("since", "facts", "moved"), "since").alias("newest"),
    )
    period_window = Window.partitionBy("service").orderBy("period")
    retained_cohort = when(col("newest.since") == col("before.period"), col("newest"))
    retained_count = coalesce(retained_cohort["facts"], lit(0))
    is_mix_unchanged = (col("entered") == 0) & (col("exited") == 0)
    return (
        monthly_stats.withColumn(
            "before", lag(struct("period", "facts", "mean")).over(period_window)
        )
        .filter(col("before").isNotNull())
        .select(
            "service",
            "period",
            retained_count.alias("stayed"),
            (col("facts") - retained_count).alias("entered"),
            (col("before.facts") - retained_count).alias("exited"),
            (col("mean") - col("before.mean")).alias("mean_shift"),
            mean_from_sum(retained_cohort["moved"], retained_count).alias(
                "stayer_shift"
            ),
        )
        .withColumn(
            "mix_shift",
            when(is_mix_unchanged, 0.0).otherwise(
                col("mean_shift") - col("stayer_shift")
            ),
        )
    )
