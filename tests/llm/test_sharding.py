import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from kpimart.llm import queries
from kpimart.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_ranges,
    write_shards,
)
from tests.compare import assert_rows
from tests.llm.corpus import load_document_texts, table


def assert_contiguous_curve_ranges(rows: list) -> Counter:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shard_sizes = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for size in shard_sizes.values() for slot in range(size)
    ]
    assert [row.curve for row in rows] == sorted(row.curve for row in rows)
    return shard_sizes


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_grid_shards_match_quadrants_and_round_trip_through_parquet(
    spark, many_partitions, tmp_path
):
    xs, ys = zip(*product([1.5**n for n in range(16)], "abcdefghijklmnop"))
    sharded_df = assign_shards(
        table(spark, doc_id=range(256), x=xs, y=ys), ["x", "y"], 4, bits=4
    )
    quadrants = product([(1.0, 1.5**7), (1.5**8, 1.5**15)], [("a", "h"), ("i", "p")])
    assert {
        (row.x, row.y) for row in compute_shard_ranges(sharded_df, ["x", "y"]).collect()
    } == set(quadrants)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )


def test_handles_skew_nulls_duplicate_rows_and_column_name_collisions(
    spark, many_partitions
):
    rng = random.Random(0)
    docs_df = table(
        spark,
        doc_id=[None, 1, 1, *range(2, 500)],
        source=rng.choices(["hot", "hot", "hot", "é", "", None], k=501),
        chunk=rng.choices([0.0, float("nan"), None], k=501),
        weight=rng.choices([None, -3, 1, 40], k=501),
        shard=["mine"] * 501,
    )
    sharded_df = assign_shards(docs_df, ["source", "chunk"], 7)
    assert (
        sorted(assert_contiguous_curve_ranges(sharded_df.collect()).values())
        == [71] * 3 + [72] * 4
    )
    resharded_df = assign_shards(docs_df.repartition(5), ["source", "chunk"], 7)
    assert_rows(sharded_df.drop("chunk"), resharded_df.drop("chunk"))

    rows = assign_shards(docs_df, ["source", "chunk"], 7, weight="weight").collect()
    shard_sizes = assert_contiguous_curve_ranges(rows)
    shard_weights = [
        sum(max(row.weight or 1, 1) for row in rows if row.shard == shard)
        for shard in shard_sizes
    ]
    assert all(abs(weight - sum(shard_weights) / 7) <= 40 for weight in shard_weights)


def test_fewer_rows_than_shards(spark):
    docs_df = spark.createDataFrame([(1, None), (2, None)], "doc_id long, lang string")
    assert list(
        assert_contiguous_curve_ranges(
            assign_shards(docs_df, ["lang"], 8).collect()
        ).values()
    ) == [1, 1]


def test_query_assigns_every_document_to_a_shard(spark, medium_dir):
    rows = queries.hilbert_shards(spark, medium_dir).collect()
    shard_sizes = assert_contiguous_curve_ranges(rows)
    assert (
        list(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    texts = {
        doc_id: text.encode()
        for doc_id, text in load_document_texts(medium_dir).items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows([row[:3] for row in rows], expected)
