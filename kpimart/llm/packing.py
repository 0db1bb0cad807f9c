"""Bin-pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. The resulting plan is a table of runs, each assigning
pieces of one length to a fixed offset in consecutive sequences. Pieces get row numbers in length order,
which avoids skew by spreading even the most common length across tasks. Each piece then looks up its
run by row number.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from kpimart.llm.batches import lengths_to_offsets
from kpimart.llm.columns import unpack_row
from kpimart.llm.packing_plan import plan_packing
from kpimart.operators.numbering import number_rows
from kpimart.runtime import new_scratch_path
from kpimart.storage.folders import escape_glob


def _plan_to_runs(plan: Counter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's first row number, first sequence id and offset, ordered by piece length."""
    runs, first_sequence = [], 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offsets = lengths_to_offsets(configuration).tolist()
        runs += [
            (length, first_sequence, offset, n_sequences)
            for length, offset in zip(configuration, offsets)
        ]
        first_sequence += n_sequences
    _, first_sequences, offsets, run_sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return lengths_to_offsets(run_sizes)[:-1], first_sequences, offsets


def _materialise_pieces(pieces: DataFrame) -> DataFrame:
    """Write the pieces to Parquet with a surrogate ``key``, so planning can read lengths without scanning tokens."""
    key = monotonically_increasing_id().alias("key")
    row = struct("*").alias("row")
    keyed = pieces.select(key, "length", "doc_id", "piece", row)
    scratch_path = new_scratch_path(pieces.sparkSession, "pieces")
    keyed.write.parquet(scratch_path, compression="zstd")
    return pieces.sparkSession.read.schema(keyed.schema).parquet(
        escape_glob(scratch_path)
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces (doc_id, piece, length, ...)``, both zero-based with no gaps.

    Pieces of equal length are assigned in order of ``doc_id`` (nulls first) and ``piece``. Duplicate rows
    each get their own slot, and empty input produces no sequences. Pieces whose length is null or outside
    1 to ``capacity`` get a null ``sequence_id`` and ``offset``. Existing columns with an output column's
    name are overwritten; all others pass through.
    """
    materialised = _materialise_pieces(pieces)
    valid_pieces = materialised.drop("row").filter(col("length").between(1, capacity))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in valid_pieces.groupBy("length").count().collect():
        histogram[length] = count
    run_starts, first_sequences, offsets = _plan_to_runs(plan_packing(histogram))

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(row_numbers: pa.Array) -> pa.Array:
        run_indices = (
            np.searchsorted(run_starts, row_numbers.to_numpy(), side="right") - 1
        )
        fields = [
            first_sequences[run_indices]
            + row_numbers.to_numpy()
            - run_starts[run_indices],
            offsets[run_indices],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    numbered = number_rows(
        valid_pieces, ["length", "doc_id", "piece"], "number", after=-1
    )
    placements = numbered.select(
        "key", lookup_placement("number").alias("place")
    ).select("key", "place.*")
    return unpack_row(
        materialised.join(placements, "key", "left"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` per sequence, and collect their ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
