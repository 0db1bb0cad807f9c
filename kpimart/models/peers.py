"""Find similar operators by nearest-neighbour search over twelve-month profiles.

The search uses a random-projection forest (Dasgupta and Freund, 2008) built in Spark. Each tree splits a
service's profiles into leaf cells of bounded size, and only profiles in the same cell are compared, so the
work scales linearly with the data. Multiple trees recover neighbours that a single tree separates. A service
that fits in one cell is never split, so its search is exact.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kpimart.functions.numbers import TICKS_PER_UNIT, ticks
from kpimart.operators.groups import broadcast_if_small
from kpimart.operators.star import keys_with_entity_id
from kpimart.runtime import checkpointed, register_module_by_value
from kpimart.schema import SERIES_KEYS

register_module_by_value(__name__)

_MONTHS_PER_YEAR = 12
_NEIGHBOUR_SCHEMA = "service string, owner string, names array<string>, distance double"


def _build_profiles(facts: DataFrame, year: int) -> DataFrame:
    monthly_values = (
        F.max(when(F.month("period") == month + 1, ticks(col("value"))))
        for month in range(_MONTHS_PER_YEAR)
    )
    return (
        facts.filter(F.year("period") == year)
        .groupBy(*keys_with_entity_id(facts, SERIES_KEYS))
        .agg(array(*monthly_values).alias("profile"))
        .filter(forall("profile", isnotnull))
        .select(*SERIES_KEYS, "profile")
    )


def _deduplicate_profiles(series: DataFrame, max_entities: int) -> DataFrame:
    """Deduplicate profiles per service, keeping the first ``max_entities`` names; later ones never rank as peers."""
    entity_rank = row_number().over(
        Window.partitionBy("service", "profile").orderBy("entity")
    )
    top_entities = series.withColumn("order", entity_rank).filter(
        col("order") <= max_entities
    )
    return top_entities.groupBy("service", "profile").agg(
        sort_array(collect_list("entity")).alias("names")
    )


def _project_profile(depth: int, n_trees: int) -> Column:
    """Project a profile onto its tree's direction for this depth. Each block of twelve directions is orthogonal."""
    random_matrices = np.random.default_rng(depth // _MONTHS_PER_YEAR).normal(
        size=(n_trees, _MONTHS_PER_YEAR, _MONTHS_PER_YEAR)
    )
    directions = np.linalg.qr(random_matrices).Q[:, :, depth % _MONTHS_PER_YEAR]
    weights = (
        ", ".join(f"{weight:.17e}" for weight in directions[:, month])
        for month in range(_MONTHS_PER_YEAR)
    )
    return expr(
        " + ".join(
            f"profile[{month}] * array({tree_weights})[tree]"
            for month, tree_weights in enumerate(weights)
        )
    )


def _assign_leaf_cells(profiles: DataFrame, cell_size: int) -> DataFrame:
    """Assign each profile to one leaf ``cell`` per tree. A cell holds at most ``cell_size`` profiles of one service."""
    # Every split separates some neighbours, so deeper forests get more trees.
    n_trees = ceil(3 + 2 * log2(1 + col("count") / cell_size)).cast("int")
    tree_counts = broadcast_if_small(
        profiles.groupBy("service").count().select("service", n_trees.alias("trees"))
    )
    max_trees = tree_counts.agg(F.max("trees")).first()[0] or 1
    points = (
        profiles.join(tree_counts, "service")
        .withColumn("tree", explode(sequence(lit(0), col("trees") - 1)))
        .withColumn("cell", xxhash64("service", "tree"))
        .drop("trees")
    )
    for depth in count():
        projected = points.withColumn("place", _project_profile(depth, max_trees))
        quartiles = percentile_approx("place", [0.25, 0.5, 0.75], 100)
        cell_stats = projected.groupBy("cell").agg(
            F.count("*").alias("size"), quartiles.alias("cuts")
        )
        oversized_cells = broadcast_if_small(cell_stats.filter(col("size") > cell_size))
        if oversized_cells.isEmpty():
            return points
        # Split a cell at the median if that is enough, otherwise at the quartiles.
        above_quartile = [col("place") > col("cuts")[index] for index in range(3)]
        quartile_split = when(
            col("size") > 2 * cell_size, struct(above_quartile[0], above_quartile[2])
        )
        new_cell = when(
            col("size").isNotNull(), xxhash64("cell", above_quartile[1], quartile_split)
        ).otherwise(col("cell"))
        points = checkpointed(
            projected.join(oversized_cells, "cell", "left")
            .withColumn("cell", new_cell)
            .select(*points.columns)
        )


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest neighbours of each profile within a cell, always including the profile itself."""
    profiles = (
        cell["profile"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _MONTHS_PER_YEAR)
        .astype(float)
    )
    centred = profiles - np.median(profiles, axis=0)
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, -np.inf)
    k = min(k, len(profiles))
    query_idx = np.repeat(np.arange(len(profiles)), k)
    neighbour_idx = np.argpartition(distance_scores, k - 1, axis=1)[:, :k].ravel()
    return pa.table(
        {
            "service": cell["service"].take(query_idx),
            "owner": cell["owner"].take(query_idx),
            "names": cell["names"].cast(pa.list_(pa.string())).take(neighbour_idx),
            "distance": np.linalg.norm(
                profiles[query_idx] - profiles[neighbour_idx], axis=1
            )
            / TICKS_PER_UNIT,
        }
    )


def find_nearest_peers(
    facts: DataFrame, year: int, n_peers: int = 5, cell_size: int = 1024
) -> DataFrame:
    """Find the nearest peers in the same service for each series with all twelve months of ``year``.

    Distances are exact. For a service with more than ``cell_size`` distinct profiles, the search is
    approximate: a few peers may be slightly further away than the true nearest neighbours.
    """
    series = checkpointed(_build_profiles(facts, year))
    profiles = checkpointed(
        _deduplicate_profiles(series, n_peers + 1).withColumn("owner", col("names")[0])
    )
    candidates = (
        _assign_leaf_cells(profiles, cell_size)
        .groupBy("cell", "service")
        .applyInArrow(lambda cell: _search_cell(cell, n_peers + 1), _NEIGHBOUR_SCHEMA)
        .withColumn("peer", explode("names"))
        .groupBy("owner", "service")
        .agg(
            F.slice(
                sort_array(collect_set(struct("distance", "peer"))), 1, n_peers + 1
            ).alias("shortlist")
        )
        .join(profiles, ["owner", "service"])
    )
    nearest_peers = F.slice(
        F.filter("shortlist", lambda candidate: candidate["peer"] != col("entity")),
        1,
        n_peers,
    )
    return (
        series.join(candidates, ["service", "profile"])
        .select(*SERIES_KEYS, posexplode(nearest_peers).alias("index", "found"))
        .select(
            *SERIES_KEYS,
            (col("index") + 1).alias("place"),
            "found.peer",
            "found.distance",
        )
    )
