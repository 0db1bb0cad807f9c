"""Size-bounded Bloom filters that prune most texts and shingles before a shuffle.

A filter has a power-of-two number of 64-bit blocks (cells), and each hash sets four bits in one block.
Filters are only an optimization: an exact join removes any false positives.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from kpimart.operators.groups import MAX_BROADCAST_ROWS, join_summary
from kpimart.runtime import checkpointed, register_module_by_value

register_module_by_value(__name__)

_HASH_SHIFTS = (32, 38, 44, 50)
# A cell takes 8 bytes in an array, and about 40 in a broadcast table.
_MOST_ARRAY_CELLS = 1 << 22
_MOST_TABLE_CELLS = 1 << 21
# Above this many hashes per cell, the false positive rate exceeds 50%.
_KEYS_PER_BLOCK = 28


def _build_bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _HASH_SHIFTS
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _build_filter_blocks(df: DataFrame, key_hash: Column, n_cells: int) -> DataFrame:
    return df.groupBy(key_hash.bitwiseAND(n_cells - 1).alias("cell")).agg(
        bit_or(_build_bit_mask(key_hash)).alias("bits")
    )


def build_bloom_filter(tokens_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB from the hashes in the ``token`` column."""
    n_cells = min(1 << (4 * tokens_df.count()).bit_length(), _MOST_ARRAY_CELLS)
    nonzero_cells = _build_filter_blocks(tokens_df, col("token"), n_cells).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def probe_bloom_filter(tokens: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the tokens that may be in a filter created by ``build_bloom_filter``."""
    cell_bits = cells[tokens & (len(cells) - 1)]
    indices = np.flatnonzero(cell_bits != 0)
    for shift in _HASH_SHIFTS:
        indices = indices[
            (cell_bits[indices] >> (tokens[indices] >> shift & 63) & 1) == 1
        ]
    return indices


def split_by_ids(
    df: DataFrame,
    ids_df: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_ROWS,
    max_cells: int = _MOST_TABLE_CELLS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``doc_id`` is in ``ids_df`` and all other rows, minimizing the shuffle.

    Up to ``max_broadcast_ids`` ids are broadcast directly. Above that, a Bloom filter of up to ``max_cells`` cells
    is broadcast, and only rows that pass it are shuffled. If the ids would saturate the filter, all rows go
    through a shuffle join. All three strategies return the same result.

    Null ids never match. ``ids_df`` is deduplicated, while duplicate rows in ``df`` and all its columns are preserved.
    """
    distinct_ids_df = checkpointed(ids_df.select("doc_id").dropna().distinct())
    n_ids = distinct_ids_df.count()
    if not max_broadcast_ids < n_ids <= _KEYS_PER_BLOCK * max_cells:
        lookup_df = (
            broadcast(distinct_ids_df)
            if n_ids <= max_broadcast_ids
            else distinct_ids_df.hint("rebalance")
        )
        return tuple(
            df.join(lookup_df, "doc_id", how).to(df.schema)
            for how in ("left_semi", "left_anti")
        )

    key_hash = xxhash64(col("doc_id").cast("long"))
    n_cells = min(1 << n_ids.bit_length(), max_cells)
    bloom_df = broadcast(_build_filter_blocks(distinct_ids_df, key_hash, n_cells))
    keyed_df = df.select(
        "doc_id",
        key_hash.bitwiseAND(n_cells - 1).alias("cell"),
        struct("*").alias("row"),
    )
    probed_df = keyed_df.join(bloom_df, "cell", "left")
    is_candidate = col("doc_id").isNotNull() & col("bits").bitwiseAND(
        _build_bit_mask(key_hash)
    ).eqNullSafe(_build_bit_mask(key_hash))
    # Use a left join because the optimizer would push a semi or anti join ahead of the Bloom filter.
    candidates_df = join_summary(
        probed_df.filter(is_candidate),
        distinct_ids_df.withColumn("listed", lit(True)),
        ["doc_id"],
        "left",
    )
    unmatched_df = (
        probed_df.filter(~is_candidate)
        .select("row.*")
        .union(candidates_df.filter("listed IS NULL").select("row.*"))
    )
    return candidates_df.filter("listed").select("row.*"), unmatched_df
