"""Shingling and blocking for near-duplicate detection. Any two similar documents share at least one block.

A single signature tree over the whole corpus would saturate its bitmaps and prune nothing, so the corpus
is first split into blocks by prefix filtering. This introduces no false negatives:

1. Shingles are sorted in one global order: by hash, with common shingles last. A document's *sketch*
   is a prefix of its shingles: as many as a similar document could be missing, plus a margin of 10%
   of the set size. The sketches of two similar documents then overlap by at least the smaller margin.
2. Each shingle in two or more sketches maps to a block key, its *anchor*: the minimum id of those documents.
3. These shared shingles are again sorted in one global order, rarest first. The rarest shingle shared by two
   similar documents is followed by at least the rest of the margin in both. A document is therefore assigned
   only to the blocks of shingles with that many after them, and most documents are assigned to none.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from kpimart.llm.batches import (
    lengths_to_offsets,
    array_from_buffer,
    concat_ranges,
    hash_ngrams,
    split_words,
    slice_text_batches,
)
from kpimart.runtime import checkpointed, register_module_by_value

register_module_by_value(__name__)

# The common shingle list only affects ordering and load balancing; any list yields the same similar pairs.
_MAX_COMMON_SHINGLES = 1 << 18
_MIN_SLICE_DOC_FREQ = 3
_SLICE_BYTES = 2 << 20
_POSTINGS_PER_BUCKET = 1 << 20
_COMMON_FLAG = np.uint64(1 << 63)


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes for each text, stored as a flat array with per-text offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    def digests(self) -> pa.Array:
        sets = (self.hashes[start:end] for start, end in pairwise(self.bounds.tolist()))
        return pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
        )


class CommonShingles(NamedTuple):
    """High-frequency shingles with their document frequencies (``holders``) and anchors, rarest first."""

    hashes: np.ndarray
    holders: np.ndarray
    anchors: np.ndarray


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's shingle set. A text shorter than ``width`` words has one shingle, or none if it has no words."""
    words = split_words(texts)
    word_hashes = words.hashes()
    starts = words.bounds[:-1]
    n_words = np.diff(words.bounds)
    ngrams = hash_ngrams(
        np.concatenate([word_hashes, np.zeros(width - 1, np.uint64)]), width
    )
    for length in np.unique(n_words[(n_words > 0) & (n_words < width)]):
        short_starts = starts[n_words == length]
        ngrams[short_starts] = hash_ngrams(
            word_hashes[(short_starts[:, None] + np.arange(length)).ravel()], length
        )[::length]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = ngrams[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    _sort_segments(hashes, offsets)
    duplicate_idx = np.setdiff1d(
        np.flatnonzero(hashes[1:] == hashes[:-1]) + 1,
        np.unique(offsets),
        assume_unique=True,
    )
    return ShingleSets(
        np.delete(hashes, duplicate_idx),
        offsets - np.searchsorted(duplicate_idx, offsets),
    )


def _lookup_hashes(
    values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in the sorted ``keys`` and return the indices of the matches in both arrays."""
    mask = (1 << 21) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[keys.view(np.int64) & mask] = True
    value_idx = np.flatnonzero(prefilter[values.view(np.int64) & mask])
    key_idx = np.minimum(np.searchsorted(keys, values[value_idx]), len(keys) - 1)
    found = keys[key_idx] == values[value_idx]
    return value_idx[found], key_idx[found]


def _profile_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "count", "digest", "shingle"]
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        sets = build_shingle_sets(batch["text"], width)
        sizes = np.diff(sets.bounds)
        yield pa.record_batch(
            [batch["doc_id"], sizes, sets.digests(), pa.nulls(len(batch), pa.int64())],
            names,
        )

        sorted_hashes = np.sort(sets.hashes)
        lag = _MIN_SLICE_DOC_FREQ - 1
        common = np.unique_counts(
            sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
        )
        hash_idx, common_idx = _lookup_hashes(sets.hashes, common.values)
        doc_ids = (
            batch["doc_id"]
            .fill_null(0)
            .to_numpy()[np.searchsorted(sets.bounds, hash_idx, side="right") - 1]
        )
        anchors = np.full(len(common.values), np.iinfo(np.int64).max)
        np.minimum.at(anchors, common_idx, doc_ids)
        null_digests = pa.nulls(len(anchors), pa.binary())
        yield pa.record_batch(
            [anchors, common.counts + lag, null_digests, common.values.view(np.int64)],
            names,
        )


def profile_corpus(docs: DataFrame, width: int) -> tuple[DataFrame, CommonShingles]:
    """Compute each row's ``(doc_id, n_shingles, digest)`` and find shingles frequent within a batch, in one pass."""
    rows = checkpointed(
        docs.mapInArrow(
            partial(_profile_batches, width=width),
            "doc_id long, count long, digest binary, shingle long",
        )
    )
    shingle_counts = (
        rows.filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("count").alias("holders"), F.min("doc_id").alias("anchor"))
    )
    top_shingles = (
        shingle_counts.orderBy(desc("holders"), "anchor", "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
    )
    hashes, doc_freqs, anchors = (
        column.to_numpy()[::-1].copy() for column in top_shingles.columns
    )
    profiles = rows.filter("shingle IS NULL").select(
        "doc_id", col("count").alias("n_shingles"), "digest"
    )
    return profiles, CommonShingles(hashes.view(np.uint64), doc_freqs, anchors)


def _compute_sketch_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    return np.minimum(sizes * (100 - percent) // 100 + (sizes + 9) // 10, sizes)


def _build_sketch_postings(
    batches: Iterable[pa.RecordBatch],
    width: int,
    percent: int,
    common: CommonShingles,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield sketch postings bucketed by shingle. Keys are 32-bit; a collision can only add candidates to a block.

    Common shingles are already counted, so they are bucketed by document id instead, using negative bucket ids.
    """
    ranks = np.argsort(common.hashes)
    sorted_common = common.hashes[ranks]
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        sets = build_shingle_sets(batch["text"], width)
        hash_idx, common_idx = _lookup_hashes(sets.hashes, sorted_common)
        sort_keys = sets.hashes >> np.uint64(1)
        sort_keys[hash_idx] = _COMMON_FLAG | ranks[common_idx].view(np.uint64)
        _sort_segments(sort_keys, sets.bounds)

        sketch_sizes = _compute_sketch_sizes(np.diff(sets.bounds), percent)
        sketches = sort_keys[concat_ranges(sets.bounds[:-1], sketch_sizes)].view(
            np.int64
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sketch_sizes)
        buckets = np.where(
            sketches < 0, -1 - doc_ids % n_buckets, (sketches >> 32) % n_buckets
        )
        order = np.argsort(
            buckets.astype(np.min_scalar_type(-n_buckets)), kind="stable"
        )
        bucket_ids, bucket_sizes = np.unique_counts(buckets)
        keys = sketches[order].astype(np.uint32)
        doc_ids = doc_ids[order]
        offsets = lengths_to_offsets(bucket_sizes)
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "keys": array_from_buffer(keys, offsets),
                "ids": array_from_buffer(doc_ids, offsets),
            }
        )


def _find_shared_postings(bucket: pa.Table, common: CommonShingles) -> pa.Table:
    keys = np.frombuffer(b"".join(bucket["keys"].to_pylist()), np.uint32)
    doc_ids = np.frombuffer(b"".join(bucket["ids"].to_pylist()), np.int64)
    if bucket["bucket"][0].as_py() < 0:
        return pa.table(
            {
                "doc_id": doc_ids,
                "holders": common.holders[keys],
                "anchor": common.anchors[keys],
            }
        )
    order = np.argsort(keys)
    doc_ids = doc_ids[order]
    counts = np.unique_counts(keys).counts
    anchors = np.minimum.reduceat(doc_ids, lengths_to_offsets(counts)[:-1])
    is_shared = counts > 1
    return pa.table(
        {
            "doc_id": doc_ids[np.repeat(is_shared, counts)],
            "holders": np.repeat(counts[is_shared], counts[is_shared]),
            "anchor": np.repeat(anchors[is_shared], counts[is_shared]),
        }
    )


def assign_blocks(
    docs: DataFrame,
    classes: DataFrame,
    common: CommonShingles,
    width: int,
    percent: int,
) -> DataFrame:
    """Return each row of ``classes (doc_id, n_shingles, copies, ...)`` once per assigned block, keyed by ``anchor``."""
    n_shingles = classes.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = (
        max(
            int(_compute_sketch_sizes(n_shingles, percent)) // _POSTINGS_PER_BUCKET,
            2 * n_partitions,
        )
        | 1
    )

    build_postings = partial(
        _build_sketch_postings,
        width=width,
        percent=percent,
        common=common,
        n_buckets=n_buckets,
    )
    shared_postings = (
        docs.mapInArrow(build_postings, "bucket long, keys binary, ids binary")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_shared_postings(bucket, common),
            "doc_id long, holders long, anchor long",
        )
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("anchor")
    )
    suffix_counts = (
        shared_postings.groupBy("doc_id", "holders", "anchor")
        .count()
        .withColumn("behind", F.sum("count").over(frequency_window))
    )
    anchors = suffix_counts.groupBy("doc_id", "anchor").agg(
        F.max("behind").alias("behind")
    )
    min_match_size = expr(f"(n_shingles * {percent} + 99) div 100")
    return (
        classes.join(anchors, "doc_id")
        .filter(10 * col("behind") >= min_match_size)
        .drop("behind")
    )
