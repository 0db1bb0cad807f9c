"""Check alias clustering against a brute-force pairwise comparison of names."""

import itertools
import random

import duckdb

from kpimart.operators.components import connected_components
from kpimart.operators.spellings import cluster_aliases, merge_aliases
from kpimart.sources.tables import SCHEMAS, read_table
from tests.builders import make_arrow_table, facts, make_df
from tests.compare import assert_rows

ALL_EDGES_SQL = r"""
    WITH names AS (
        SELECT entity_id, trim(regexp_replace(upper(strip_accents(entity)), '[\s\p{Z}]+', ' ', 'g')) AS name
        FROM entities
    )
    SELECT a.entity_id, b.entity_id FROM names a JOIN names b
    ON a.name = b.name OR least(length(a.name), length(b.name)) >= 8 AND levenshtein(a.name, b.name) = 1
"""


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, set[int]]:
    components = {node: {node} for node in itertools.chain(*edges)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_alias_clusters_match_brute_force(spark, medium_dir):
    rng = random.Random(1)
    similar_names = sorted(
        {
            "".join(rng.choices("ABá", k=rng.choice([7, 8, 9, 10, 11])))
            for _ in range(250)
        }
    )
    names = [
        *similar_names,
        "",
        " ",
        "SWAPPED XY",
        "SWAPPED YX",
        "SHORT 1",
        "SHORT 2",
        "SHORT 12",
    ]
    rows = [(-index, name) for index, name in enumerate(names)]
    rows += map(tuple, read_table(spark, medium_dir, "mart_entity").collect())

    connection = duckdb.connect().register(
        "entities", make_arrow_table(SCHEMAS["mart_entity"], rows)
    )
    clusters = reference_connected_components(connection.sql(ALL_EDGES_SQL).fetchall())
    expected = [
        (entity_id, name, min(clusters[entity_id]), len(clusters[entity_id]))
        for entity_id, name in rows
    ]
    assert_rows(cluster_aliases(make_df(spark, SCHEMAS["mart_entity"], rows)), expected)


def test_aliases_are_merged_under_name_with_lowest_entity_id(spark):
    entities_df = make_df(
        spark, SCHEMAS["mart_entity"], [(5, "oi"), (3, "OI"), (9, "OI "), (1, "TIM")]
    )
    rows = [
        (1, "OI", 1),
        (1, "oi", 2),
        (2, "OI", None),
        (2, "OI ", 3),
        (3, "oi", 4),
        (3, "TIM", None),
    ]
    facts_df = facts(
        spark, [(f"2015-0{month}", "SMP", *rest) for month, *rest in rows]
    ).join(entities_df, "entity")
    merged_df = merge_aliases(facts_df, cluster_aliases(entities_df))
    assert_rows(
        merged_df.selectExpr(
            "month(period)", "entity", "value", "spellings", "disagreement"
        ),
        [
            (1, "OI", 1, 2, 1),
            (2, "OI", 3, 2, 0),
            (3, "OI", 4, 1, 0),
            (3, "TIM", None, 1, None),
        ],
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1200), 200)
    star_edges = [(2999, leaf) for leaf in range(2000, 2300)]
    edges = [
        *itertools.pairwise(range(200)),
        *itertools.pairwise(shuffled_nodes),
        *star_edges,
    ]
    expected = [
        (node, min(component))
        for node, component in reference_connected_components(edges).items()
        if node != min(component)
    ]
    assert_rows(
        connected_components(make_df(spark, "a long, b long", [*edges, (5000, 5000)])),
        expected,
    )
