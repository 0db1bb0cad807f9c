"""Skew-tolerant helpers for aggregating groups and joining the results back without a single task per group."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from kpimart.runtime import checkpointed

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_TASK = 3_000_000


def repartition_by_key(
    rows: DataFrame,
    key: str,
    scatter_by: Sequence[str],
    trim: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Eagerly count ``rows`` and split them into regular and hot keys, in partitions of up to about ``ROWS_PER_TASK``.

    Spark sizes tasks by compressed bytes, a poor measure for highly repetitive rows. The first DataFrame
    is partitioned by ``key``, so grouping by any columns that include ``key`` needs no further shuffle.
    The second holds the few hot keys that exceed a tenth of ``ROWS_PER_TASK``, partitioned by ``scatter_by``.
    ``trim`` reduces the data before the shuffle; it is not evaluated for the count.
    """
    hot_key = when(col("count") > ROWS_PER_TASK // 10, struct(key))
    row_counts = dict(rows.groupBy(key).count().groupBy(hot_key).sum("count").collect())
    regular_count = row_counts.pop(None, 0)
    is_hot_key = col(key).isNotNull() & col(key).isin(
        [value for (value,) in row_counts if value is not None]
    )
    if (None,) in row_counts:
        is_hot_key |= col(key).isNull()

    def trim_and_repartition(
        df: DataFrame, row_count: int, columns: Sequence[str]
    ) -> DataFrame:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return (trim(df) if trim else df).repartition(
            max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *columns
        )

    regular_df = trim_and_repartition(rows.filter(~is_hot_key), regular_count, [key])
    return regular_df, trim_and_repartition(
        rows.filter(is_hot_key), sum(row_counts.values()), scatter_by
    )


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    together: Sequence[str] = (),
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Run ``groupBy(keys).agg(agg_exprs)``, tuned for aggregates over structs or strings, such as a latest record.

    Spark uses sort-based aggregation for these, which is fast only if the first key has high cardinality.
    A hash of the keys does; period and service do not. Results that share ``together``, a subset of the keys,
    are adjacent in the output, so they compress much better when stored or shuffled. The ``sorted_by`` keys
    precede the hash, so a join on them does not need to sort the results again.
    """
    remaining_keys = (key for key in keys if key not in sorted_by)
    return (
        rows.groupBy(
            *sorted_by, F.hash(*(together or keys)).alias("_hash"), *remaining_keys
        )
        .agg(*agg_exprs)
        .drop("_hash")
    )


def broadcast_if_small(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialise a summary and mark it for broadcast if it has at most ``max_rows`` rows.

    Intended for summaries that are normally tiny, such as one row per month and service, to avoid shuffling
    the large side of the join. Above the limit, it falls back to a shuffle join where Spark splits hot keys.
    """
    checkpointed_df = checkpointed(summary)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate that grows with the data to rows whose join keys may be skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, and
    an aggregate on the join keys does not. Rebalancing the small side adds that shuffle.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)
