"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from kpimart.operators.groups import join_summary
from kpimart.runtime import checkpointed


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_summary(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_summary(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf attached to a single root."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count_if(col("end") == "high").alias("parents"), count("*").alias("links")
    )
    return degrees.filter((col("parents") > 0) & (col("links") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` with the minimum id of its component as ``root``.

    Root nodes have no row of their own.
    """
    ordered_pairs = pairs.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = checkpointed(ordered_pairs.filter(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))
