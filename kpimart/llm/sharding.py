"""Shard documents into contiguous ranges of a Hilbert curve over several metadata columns.

The curve preserves locality in every dimension, so each shard covers a narrow range of each column and
a reader filtering on any of them can skip most files using min/max statistics. Rows are sorted by
curve index and then id, so even a heavily skewed cell is spread across tasks and shards.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, greatest, lit, struct, xxhash64

from kpimart.llm.columns import quoted, unpack_row
from kpimart.operators.numbering import split_into_sorted_chunks
from kpimart.runtime import run_concurrently, register_module_by_value

register_module_by_value(__name__)


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each point. Coordinates must be below ``2**bits``.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(cells, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level & 1) == 1
            swap_bits = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(should_invert, low_mask, swap_bits)
    index, parity = np.zeros_like(axes[0]), 0
    for level in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            index = index << 1 | parity
    return index


def _with_cumulative_weight(
    rows: DataFrame, sort_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a global row index (``place``) and exclusive running sum (``weight_before``); also return total weight."""
    chunks = split_into_sorted_chunks(rows, sort_cols)
    chunk_stats = (
        chunks.groupBy("chunk")
        .agg(F.min("serial"), F.count("*"), F.sum("weight"))
        .collect()
    )
    rows_before = weight_before = 0
    chunk_offsets = ["array(0L, 0L)"] * (
        max((stats.chunk for stats in chunk_stats), default=0) + 1
    )
    for chunk, first_serial, count, weight in sorted(chunk_stats):
        chunk_offsets[chunk] = f"array({rows_before - first_serial}L, {weight_before}L)"
        rows_before = rows_before + count
        weight_before = weight_before + weight
    offset = expr(f"array({', '.join(chunk_offsets)})")[col("chunk")]
    running_sum = F.sum("weight").over(Window.partitionBy("chunk").orderBy("serial"))
    new_cols = {
        "place": col("serial") + offset[0],
        "weight_before": offset[1] + running_sum - col("weight"),
    }
    return chunks.withColumns(new_cols), weight_before


def _bucket_by_midpoint(n_buckets: int, total_weight: int) -> Column:
    """Assign each row to one of ``n_buckets`` equal-weight buckets by the midpoint of its cumulative weight range."""
    return expr(
        f"int(cast(2 * weight_before + weight AS decimal(20)) * {n_buckets} div {2 * max(total_weight, 1)})"
    )


def _compute_quantile_bins(
    rows: DataFrame, dimension: str, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact quantile bins and return the lower bounds and ids of the non-empty ones, in ascending order."""
    counts = (
        rows.select(quoted(dimension).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    values, n_rows = _with_cumulative_weight(
        counts.withColumnRenamed("count", "weight"), ["value"]
    )
    bins = (
        values.select(_bucket_by_midpoint(n_bins, n_rows).alias("cell"), "value")
        .groupBy("cell")
        .agg(F.min("value"))
    )
    bin_ids, lower_bounds = bins.toArrow().sort_by("cell").columns
    return lower_bounds.to_numpy(), bin_ids.to_numpy()


def _assign_bins(
    values: pa.Array, lower_bounds: np.ndarray, bin_ids: np.ndarray
) -> np.ndarray:
    bins = np.zeros(len(values), np.int64)
    is_valid = values.is_valid().to_numpy(zero_copy_only=False)
    bins[is_valid] = bin_ids[
        np.searchsorted(
            lower_bounds[1:],
            values.drop_null().to_numpy(zero_copy_only=False),
            side="right",
        )
    ]
    return bins


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's Hilbert index (``curve``), ``shard`` and consecutive 0-based position in the shard (``slot``).

    Each of the ``dimensions`` is split into ``2**bits`` exact quantile bins, with nulls in the lowest bin.
    Shard row counts differ by at most one. If a ``weight`` column is given, shards are balanced by weight instead,
    to within the largest row weight; null weights and weights below 1 count as 1. All columns are shuffled,
    so select only those needed in the output.

    Curve index ties are broken by ``doc_id`` (nulls first), then by row hash. Duplicate rows get separate slots.
    With fewer rows than shards, some shards are empty. Existing columns with an output name are overwritten.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"need a shard and 1 to 63 bits of curve, not {n_shards} and {bits} * {len(dimensions)}"
        )
    dim_bins = run_concurrently(
        docs.sparkSession,
        (partial(_compute_quantile_bins, docs, name, 1 << bits) for name in dimensions),
    )

    @arrow_udf("long")
    def curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                [
                    _assign_bins(values, *bins)
                    for values, bins in zip(columns, dim_bins)
                ],
                bits,
            )
        )

    hashable_cols = [quoted(name) for name, dtype in docs.dtypes if "map<" not in dtype]
    rows = docs.select(
        curve_index(*map(quoted, dimensions)).alias("curve"),
        "doc_id",
        xxhash64(*hashable_cols).alias("tie"),
        greatest(quoted(weight) if weight else lit(1), lit(1))
        .cast("long")
        .alias("weight"),
        struct("*").alias("row"),
    )
    indexed, total_weight = _with_cumulative_weight(rows, ["curve", "doc_id", "tie"])
    if weight is None:
        # With unit weights the row index equals the running sum, so skip the window and its shuffle.
        indexed = indexed.withColumn("weight_before", col("place"))
    sharded = indexed.withColumn("shard", _bucket_by_midpoint(n_shards, total_weight))
    starts = dict(sharded.groupBy("shard").min("place").collect())
    shard_start = expr(
        f"array({', '.join(f'{starts.get(shard, 0)}L' for shard in range(n_shards))})"
    )[col("shard")]
    return unpack_row(
        sharded.withColumn("slot", col("place") - shard_start), "curve", "shard", "slot"
    )


def compute_shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: ``n_rows`` and each dimension's ``(low, high)`` range."""
    range_aggs = (
        struct(
            F.min(quoted(name)).alias("low"), F.max(quoted(name)).alias("high")
        ).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *range_aggs)


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write Parquet partitioned by shard to a new ``location``. A shard may be split across tasks by slot range."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)
