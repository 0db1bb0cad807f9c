"""Operator rankings within each service."""

from pyspark.sql import DataFrame, SparkSession

from kpimart.operators import summaries
from kpimart.sources.tables import read_star, read_table


def approx_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's approximate percentile rank (0 to 1) per month and service."""
    return summaries.approx_percentile_ranks(read_star(spark, data_dir).valued_facts())
