"""Queries that compare operators with the market, using the stored mart."""

from pyspark.sql import DataFrame, SparkSession

from kpimart.operators import market, summaries
from kpimart.schema import GRAIN, SERIES_KEYS
from kpimart.sources.tables import read_star


def relative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market report: monthly change minus the market's, with one column per configured operator."""
    return market.compute_relative_performance(read_star(spark, data_dir).facts())


def like_for_like_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market report with operator and market changes computed within each service."""
    return market.compute_relative_performance(
        read_star(spark, data_dir).facts(), series_keys=SERIES_KEYS, by=["service"]
    )


def entity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact's relative change from its operator's previous fact, as used in the market report."""
    return market.compute_entity_changes(read_star(spark, data_dir).facts())


def market_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with the monthly market mean and its position relative to that mean."""
    return market.with_market_mean(read_star(spark, data_dir).facts()).select(
        *GRAIN, "value", "market_mean", "side"
    )


def market_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly market mean and its relative change."""
    return market.compute_market_series(read_star(spark, data_dir).facts())


def market_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market report in long format for all operators."""
    return market.compute_market_gaps(read_star(spark, data_dir).facts())


def market_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contribution of operator entries and exits to each change in a service's mean."""
    return market.decompose_mean_change(read_star(spark, data_dir).valued_facts())


def mart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the indicator by service, year and month, with subtotals and a grand total."""
    return summaries.rollup(read_star(spark, data_dir).valued_facts())


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles per month and service."""
    return summaries.approx_quantiles(read_star(spark, data_dir).valued_facts())
