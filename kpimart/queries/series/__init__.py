"""Time series queries per operator and service."""

from pyspark.sql import DataFrame, SparkSession

from kpimart.operators import series
from kpimart.sources.tables import read_star


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each value with the same month a year earlier, and add its trailing twelve-month mean."""
    return series.compute_year_over_year(read_star(spark, data_dir).valued_facts())


def below_market_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more months in which an operator stayed below its service's mean."""
    return series.find_below_market_streaks(read_star(spark, data_dir).valued_facts())


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per month in each series' date range, forward-filling gaps."""
    return series.forward_fill_gaps(read_star(spark, data_dir).valued_facts())


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series, such as spurious zeros and fractions."""
    return series.find_outliers(read_star(spark, data_dir).valued_facts())


def repair_fraction_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts, rescaling whole years reported as fractions to percentages."""
    return series.repair_fraction_years(read_star(spark, data_dir).valued_facts())


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each operator's trend, in points per year."""
    return series.fit_trends(read_star(spark, data_dir).valued_facts())


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persistent level shifts in each series, such as those caused by a methodology change."""
    return series.find_level_shifts(read_star(spark, data_dir).valued_facts())
