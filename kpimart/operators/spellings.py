"""Entity resolution for operators stored under multiple spellings.

Names are normalised before comparison: accents removed, upper-cased and whitespace collapsed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    overlay,
    sequence,
    struct,
    when,
)

from kpimart.functions.text import folded
from kpimart.operators.components import connected_components
from kpimart.operators.groups import join_summary, aggregate_by_key
from kpimart.runtime import checkpointed
from kpimart.schema import GRAIN, MARKET_KEYS


def _with_normalised_name(entities: DataFrame) -> DataFrame:
    return checkpointed(
        entities.select("entity_id", "entity", folded(col("entity")).alias("folded"))
    )


def find_name_variants(entities: DataFrame, fact: DataFrame) -> DataFrame:
    """Find entities that share a normalised name. ``preferred`` is the spelling with the most facts."""
    fact_counts = fact.groupBy("entity_id").agg(count("*").alias("facts"))
    names = (
        _with_normalised_name(entities)
        .join(fact_counts, "entity_id", "left")
        .fillna({"facts": 0})
    )
    preferred = min_by("entity", struct(-col("facts"), "entity_id")).alias("preferred")
    duplicates = (
        names.groupBy("folded")
        .agg(count("*").alias("spellings"), preferred)
        .filter(col("spellings") > 1)
    )
    return join_summary(names, duplicates, ["folded"]).select(
        "entity_id", "entity", "folded", "facts", "preferred"
    )


def build_typo_edges(names: DataFrame, min_length: int) -> DataFrame:
    """Build edges ``(a, b)`` that connect all distinct names (``node``, ``folded``) at edit distance 1.

    Each name is expanded into variants: itself and every single-character deletion. Names that yield
    the same variant at the same position differ by a substitution, and a name that equals another's
    variant differs by a deletion. Linking each name to one representative of its group gives the same
    connected components as linking all pairs. Rows per variant are bounded by the number of positions
    times the alphabet size.
    """
    name, delete_pos = col("folded"), col("cut")
    variant = when(delete_pos == 0, name).otherwise(
        overlay(name, lit(""), delete_pos, 1)
    )
    variants = (
        names.filter(length(name) >= min_length)
        .withColumn("cut", explode(sequence(lit(0), length(name))))
        .select("node", "cut", variant.alias("rest"))
    )
    exact_match_node = F.max(when(delete_pos == 0, col("node"))).over(
        Window.partitionBy("rest")
    )
    substitution_node = F.min("node").over(Window.partitionBy("rest", "cut"))
    matches = variants.withColumn("whole_name", exact_match_node).withColumn(
        "first_alike", substitution_node
    )
    return matches.select(
        col("node").alias("a"), coalesce("whole_name", "first_alike").alias("b")
    )


def cluster_aliases(entities: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster each operator's spellings transitively using connected components.

    Normalised names match if they are equal, or if they are at edit distance 1 and both have at least
    ``min_length`` characters. ``cluster_id`` is the lowest entity id in the cluster.
    """
    spellings = _with_normalised_name(entities)
    names = checkpointed(
        spellings.groupBy("folded").agg(
            F.min("entity_id").alias("node"), count("*").alias("size")
        )
    )
    components = connected_components(build_typo_edges(names, min_length))
    clustered = names.join(components, "node", "left").withColumn(
        "cluster_id", coalesce("root", "node")
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.sum("size").alias("cluster_size")
    )
    labelled = spellings.join(
        join_summary(clustered, cluster_sizes, ["cluster_id"]), "folded"
    )
    return labelled.select("entity_id", "entity", "cluster_id", "cluster_size")


def merge_aliases(facts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge each operator's series under its canonical name, the spelling with the lowest id.

    When several spellings report the same month and service, the non-null value with the lowest entity id
    is used. ``spellings`` is their count and ``disagreement`` is the range of their values. The result
    is valid input for any report.
    """
    canonical_names = clusters.filter(col("entity_id") == col("cluster_id")).select(
        "cluster_id", "entity"
    )
    value = min_by("value", struct(col("value").isNull(), "entity_id")).alias("value")
    clustered = facts.join(clusters.select("entity_id", "cluster_id"), "entity_id")
    value_range = (F.max("value") - F.min("value")).alias("disagreement")
    merged = aggregate_by_key(
        clustered,
        ["cluster_id", *MARKET_KEYS],
        value,
        count("*").alias("spellings"),
        value_range,
    )
    return merged.join(canonical_names, "cluster_id").select(
        *GRAIN, "value", "spellings", "disagreement"
    )
