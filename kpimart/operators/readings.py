"""Process the readings feed, in which a later message supersedes an earlier one for the same key.

Messages can be delivered twice, and an operator may resend the same key any number of times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from kpimart.operators.fitting import filter_valid_rows
from kpimart.operators.groups import aggregate_by_key
from kpimart.operators.numbering import split_into_sorted_chunks, is_chunk_start
from kpimart.schema import GRAIN

ARRIVAL_ORDER = ("received_at", "reading_id")


def is_late() -> Column:
    """Check whether a reading arrived on or after the first day of the second month after its period."""
    return col("received_at").cast("date") >= add_months("period", 2)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per key. With partial aggregation, each task shuffles only one row per key."""
    latest_df = aggregate_by_key(
        readings, GRAIN, F.max(struct(*ARRIVAL_ORDER, "value")).alias("latest")
    )
    return latest_df.select(
        *GRAIN, "latest.value", "latest.reading_id", "latest.received_at"
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid reading per key, with ``value`` converted to the mart's storage type."""
    return get_latest_readings(filter_valid_rows(readings))


def diff_by_key(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the keys that would be added, removed or changed if ``incoming`` replaced ``stored``."""
    old_df = stored.select(
        *GRAIN, col("value").alias("old_value"), lit(True).alias("is_stored")
    )
    new_df = incoming.select(
        *GRAIN, col("value").alias("new_value"), lit(True).alias("is_incoming")
    )
    action = (
        when(col("is_stored").isNull(), "added")
        .when(col("is_incoming").isNull(), "removed")
        .when(~col("old_value").eqNullSafe(col("new_value")), "changed")
    )
    delta = col("new_value") - col("old_value")
    return (
        old_df.join(new_df, list(GRAIN), "full")
        .select(
            *GRAIN,
            action.alias("action"),
            "old_value",
            "new_value",
            delta.alias("delta"),
        )
        .dropna(subset="action")
    )


def _find_version_starts(chunks: DataFrame) -> DataFrame:
    """Return the readings that start a version within their own chunk, with their ``position`` per key and chunk."""
    chunk_window = Window.partitionBy(*reversed(GRAIN), "chunk").orderBy("serial")
    return (
        chunks.withColumn(
            "repeats", lag("value").over(chunk_window).eqNullSafe(col("value"))
        )
        .filter(~col("repeats"))
        .withColumns(
            {
                "position": row_number().over(chunk_window),
                "next_at": lead("received_at").over(chunk_window),
            }
        )
    )


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute version corrections for keys that span chunk boundaries, with at most two rows per chunk.

    ``continues`` is true if the key's first reading in the chunk repeats the previous value. ``shift`` is the
    offset from positions to version numbers, and ``later_at`` is when a later chunk starts the next version.
    """
    boundary_keys = broadcast(chunks.filter(is_chunk_start()).select(*GRAIN))
    is_first = col("position") == 1
    chunk_summaries = (
        _find_version_starts(chunks.join(boundary_keys, list(GRAIN), "left_semi"))
        .groupBy(*GRAIN, "chunk")
        .agg(
            count("*").alias("opened"),
            F.max(when(is_first, col("value"))).alias("first_value"),
            max_by("value", "position").alias("last_value"),
            F.min("received_at").alias("first_at"),
            F.max(when(is_first, col("next_at"))).alias("second_at"),
        )
    )
    key_window = Window.partitionBy(*GRAIN).orderBy("chunk")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(*GRAIN)
        .orderBy(desc("chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("continues")
    first_change_at = when(is_continuation, col("second_at")).otherwise(col("first_at"))
    return chunk_summaries.withColumn(
        "continues", lag("last_value").over(key_window).eqNullSafe(col("first_value"))
    ).select(
        *GRAIN,
        "chunk",
        "continues",
        (
            F.sum(col("opened") - is_continuation.cast("int")).over(preceding_window)
            - is_continuation.cast("int")
        ).alias("shift"),
        last(first_change_at, ignorenulls=True)
        .over(following_window)
        .alias("later_at"),
    )


def build_version_history(readings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each key, with a validity interval for every version.

    A reading starts a new version if its value differs from the previous one. Readings are range-partitioned
    into even chunks by key and arrival order, so a hot key is spread across many tasks.
    Versions are detected within each chunk, then corrected where a key spans a chunk boundary.
    """
    chunks = split_into_sorted_chunks(
        filter_valid_rows(readings).select(*GRAIN, *ARRIVAL_ORDER, "value").distinct(),
        [*reversed(GRAIN), *ARRIVAL_ORDER],
    )
    return (
        _find_version_starts(chunks)
        .join(broadcast(_resolve_chunk_boundaries(chunks)), [*GRAIN, "chunk"], "left")
        .filter((col("position") > 1) | ~col("continues").eqNullSafe(True))
        .select(
            *GRAIN,
            (col("position") + coalesce("shift", lit(0))).cast("int").alias("version"),
            "value",
            "reading_id",
            col("received_at").alias("valid_from"),
            coalesce("next_at", "later_at").alias("valid_to"),
        )
    )
