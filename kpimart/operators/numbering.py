"""Assign consecutive, deterministic row numbers without a single-partition window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from kpimart.runtime import checkpointed


def split_into_sorted_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order_by`` into roughly equal chunks, adding ``chunk`` and ``serial``.

    Chunks are numbered in sort order, and ``serial`` increments by one per row within a chunk. The
    checkpoint materialises both, so every downstream reader sees the same chunk boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        "chunk": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return checkpointed(sorted_df.withColumns(position_columns))


def is_chunk_start() -> Column:
    """Check whether a ``split_into_sorted_chunks`` row starts its chunk. The upper bits of ``serial`` are the chunk id."""
    return col("serial") == shiftleft(col("chunk").cast("long"), 33)


def number_rows_by_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    after: Mapping[str, int],
) -> DataFrame:
    """Number the rows of a few named groups at once; group ``g`` starts at ``after[g] + 1``.

    ``order_by`` must be unique within a group. Only per-chunk statistics are collected to the driver.
    """
    chunks = split_into_sorted_chunks(df, [group_col, *order_by])
    spans = (
        chunks.groupBy("chunk", group_col)
        .agg(F.min("serial").alias("first"), count("*").alias("size"))
        .collect()
    )

    chunk_offsets, group_starts, position = {}, {}, 0
    for span in sorted(spans, key=lambda span: span.first):
        chunk_offsets.setdefault(span.chunk, position - span.first)
        group_starts.setdefault(span[group_col], position)
        position += span.size

    offsets_sql = ", ".join(
        f"{chunk_offsets.get(chunk, 0)}L"
        for chunk in range(max(chunk_offsets, default=0) + 1)
    )
    global_index = col("serial") + expr(f"array({offsets_sql})")[col("chunk")]
    group_offset = coalesce(
        *(
            when(col(group_col) == key, last_number + 1 - group_starts.get(key, 0))
            for key, last_number in after.items()
        )
    )
    return chunks.withColumn(output_col, global_index + group_offset).drop(
        "chunk", "serial"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Number all rows from ``after + 1``, sorted by ``order_by``, which must be unique."""
    return number_rows_by_group(
        df.withColumn("_all", lit("")), "_all", order_by, output_col, {"": after}
    ).drop("_all")
