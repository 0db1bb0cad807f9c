"""Statistical models and approximate queries over the stored mart."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from kpimart.models import market_index, outlook, peers, segments, successor
from kpimart.runtime import checkpointed
from kpimart.sources.tables import read_star, read_table


def adjusted_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market index per service and month, adjusted for operator entries, exits and missing months."""
    return market_index.adjusted_market_index(read_star(spark, data_dir).valued_facts())


def nearest_peers(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Find each operator's five nearest neighbours within its service, by their series for ``year``."""
    return peers.find_nearest_peers(read_star(spark, data_dir).valued_facts(), year)


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecasts for the last six months against actuals and a naive last-value baseline."""
    return outlook.backtest_forecast(read_star(spark, data_dir).valued_facts())


def drop_risk_scores(
    spark: SparkSession, data_dir: str, since: datetime.date = datetime.date(2019, 1, 1)
) -> DataFrame:
    """Return each operator's predicted risk of dropping five points or more next month, with the actual outcome."""
    return outlook.backtest_drop_risk(read_star(spark, data_dir).valued_facts(), since)


def operator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operators into five segments by the level and volatility of their response rate."""
    return segments.segment_series(read_star(spark, data_dir).valued_facts())


def _load_both_indicators(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    successor_df = successor.get_latest_revisions(
        read_table(spark, data_dir, "successor_figures")
    )
    return read_star(spark, data_dir).valued_facts(), checkpointed(successor_df)


def successor_series_unification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the full mart with the successor indicator, converted to the old scale to avoid a level shift."""
    return successor.unify_series(*_load_both_indicators(spark, data_dir))


def successor_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the successor indicator's agreement with the mart and the level shift it would cause, per service."""
    return successor.fit_scale_links(*_load_both_indicators(spark, data_dir))
