import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kpimart.llm import jaccard, queries, signature_tree
from kpimart.llm.jaccard import TILE_BITS, drop_near_duplicates, jaccard_join
from kpimart.llm.signature_tree import (
    build_tree,
    compute_tree_height,
    find_similar_pairs,
    build_token_bitmaps,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    load_document_texts,
    split_words,
)


def meets_jaccard_threshold(a: set, b: set, percent: int = 80) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingle_sets[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    degrees = dict.fromkeys(shingle_sets, 0)
    for a, b in combinations(shingle_sets, 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if b not in clusters[a]:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in shingle_sets
    ]


def find_tree_edges(token_sets: list[set], percent: int) -> list[tuple]:
    bitmaps = build_token_bitmaps([np.array(list(tokens)) for tokens in token_sets])
    tree = build_tree(
        bitmaps,
        np.array(list(map(len, token_sets))),
        compute_tree_height(len(token_sets)),
    )
    return sorted(
        pair
        for a, b in find_similar_pairs(tree, tree, percent)
        for pair in zip(a.tolist(), b.tolist())
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=40),
    st.integers(1, 100),
)
def test_tree_traversal_matches_brute_force(token_sets, percent):
    pairs = combinations(range(len(token_sets)), 2)
    assert find_tree_edges(token_sets, percent) == [
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(token_sets[a], token_sets[b], percent)
    ]


def test_sets_sharing_only_boilerplate_are_pruned_at_root(monkeypatch):
    calls, may_link = [], signature_tree.may_link
    monkeypatch.setattr(
        signature_tree, "may_link", lambda *args: calls.append(args) or may_link(*args)
    )
    assert (
        find_tree_edges(
            [{*range(50), *range(100 * n, 100 * n + 50)} for n in range(1, 500)], 80
        )
        == []
    )
    assert len(calls) == 1


@pytest.fixture(scope="module")
def hard_corpus() -> list[str | None]:
    """Build a corpus with a large near-duplicate cluster, a long transitive chain, a shared passage,
    exact duplicates and a pair exactly at the similarity threshold.
    """
    rng = random.Random(0)
    base = generate_text(0, 120).split()
    chain = generate_text(1, 400).split()
    texts = [*EDGE_CASE_TEXTS, "ONE", "one two", "One\ttwo", "so so so so so"]
    texts += [
        generate_text(2, 14),
        generate_text(2, 12),
        generate_text(3, 15),
        generate_text(3, 12),
    ]
    for seed in range(150):
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = rng.choice("abc")
        texts += [
            " ".join(words),
            f"{generate_text(4, 60)} {generate_text(('own', seed), rng.randint(3, 40))}",
        ]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 300, 5)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("count_links", "tile_bits"), [(True, TILE_BITS), (True, 20_000), (False, 20_000)]
)
def test_join_matches_brute_force(
    spark, many_partitions, hard_corpus, count_links, tile_bits
):
    result = jaccard_join(
        documents(spark, hard_corpus), count_links=count_links, tile_bits=tile_bits
    )
    assert_rows(
        result,
        [
            row[: 3 + count_links]
            for row in brute_force_clusters(dict(enumerate(hard_corpus)))
        ],
    )


def test_dense_near_duplicate_cluster_is_counted_without_joining_tiles(
    spark, monkeypatch
):
    join_inputs, join_tiles = [], jaccard._join_tiles
    monkeypatch.setattr(
        jaccard,
        "_join_tiles",
        lambda df, *args: join_inputs.append(df) or join_tiles(df, *args),
    )
    result = jaccard_join(
        documents(spark, [f"{generate_text(0, 100)} copy {n}" for n in range(3000)]),
        tile_bits=1 << 20,
    )
    assert_rows(result, [(doc_id, 98, 0, 2999) for doc_id in range(3000)])
    assert [df.count() for df in join_inputs] == [0]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_text(1, 100)
    near_duplicate = generate_text(1, 99)
    docs = documents(
        spark,
        [text, text, near_duplicate, text, None, None],
        [-5, -5, 2, None, 3, 4],
        digest=[0] * 6,
        row=[1] * 6,
    )
    assert_rows(
        jaccard_join(docs),
        [
            (-5, 96, -5, 2),
            (-5, 96, -5, 2),
            (2, 95, -5, 2),
            (None, 96, None, 0),
            (3, 0, 3, 0),
            (4, 0, 4, 0),
        ],
    )
    assert_rows(
        drop_near_duplicates(docs),
        [(-5, text, 0, 1), (None, text, 0, 1), (3, None, 0, 1), (4, None, 0, 1)],
    )


def test_query_matches_brute_force(spark, medium_dir):
    assert_rows(
        queries.near_copy_components(spark, medium_dir),
        brute_force_clusters(load_document_texts(medium_dir)),
    )
