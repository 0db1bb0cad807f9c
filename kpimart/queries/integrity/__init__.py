"""Data integrity reports: constraint checks and entity resolution for operator names."""

from pyspark.sql import DataFrame, SparkSession

from kpimart.operators import spellings
from kpimart.operators.star import Star
from kpimart.sources.tables import read_star, read_table


def _read_star_with_unvalidated_rows(spark: SparkSession, data_dir: str) -> Star:
    entities, facts = (
        read_table(spark, data_dir, name)
        for name in ("staged_entities", "staged_facts")
    )
    return read_star(spark, data_dir).plus(entity=entities, fact=facts)


def entity_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operator names in the mart that differ only in case, accents or whitespace."""
    star = read_star(spark, data_dir)
    return spellings.find_name_variants(star.dimensions["entity"], star.fact)


def entity_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each operator's aliases by transitive fuzzy matching."""
    return spellings.cluster_aliases(read_table(spark, data_dir, "mart_entity"))


def merged_alias_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the facts of each operator's aliases into one series."""
    star = read_star(spark, data_dir)
    return spellings.merge_aliases(
        star.facts(), spellings.cluster_aliases(star.dimensions["entity"])
    )
