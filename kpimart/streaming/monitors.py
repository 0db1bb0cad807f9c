"""Streaming jobs that monitor the readings feed.

Messages can be redelivered at any time, so every ID is kept for deduplication in a table, not Spark's state store.
Duplicates are identical rows with the same receipt date, so each batch only checks IDs from the dates it contains.
"""

import datetime
from abc import abstractmethod
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    lag,
    lit,
    make_dt_interval,
    trunc,
    unix_date,
)
from pyspark.sql.types import DateType, IntegerType, LongType, TimestampNTZType

from kpimart.operators.fitting import get_rejection_reason
from kpimart.operators.groups import broadcast_if_small
from kpimart.operators.readings import is_late
from kpimart.runtime import checkpointed, run_concurrently
from kpimart.schema import ENTITY, READING_ID, SERVICE, TableSpec, column
from kpimart.storage.table import partition_keys
from kpimart.streaming.job import BATCH, StreamJob, is_batch_applied, read_before_batch

_DAY = column("day", DateType(), "Day of receipt")
_COUNT_COLUMNS = ("deliveries", "readings", "unfit", "late")

# Partition by month so that a multi-year backlog does not create thousands of folders. Within a
# partition, Parquet statistics let Spark skip the files for other days.
_SEEN_SPEC = TableSpec(
    "seen",
    "The messages received so far",
    (
        READING_ID,
        _DAY,
        BATCH,
        column("month", DateType(), "First day of the month of receipt"),
    ),
    partition_by=("month",),
)
_ARRIVALS_SPEC = TableSpec(
    "arrivals",
    "The feed, day by day",
    (
        _DAY,
        SERVICE,
        column("deliveries", LongType(), "Messages, repeats included"),
        column("readings", LongType(), "Distinct messages"),
        column("unfit", LongType(), "Readings that the mart cannot hold"),
        column("late", LongType(), "Readings that came after the following month"),
        BATCH,
    ),
)
_ACTIVITY_SPEC = TableSpec(
    "activity",
    "When each operator reported, per slot of time and batch",
    (
        ENTITY,
        column("slot", LongType(), "Number of the slot since 1970"),
        column("started_at", TimestampNTZType(), "First reading in the slot"),
        column("ended_at", TimestampNTZType(), "Last reading in the slot"),
        column("readings", LongType(), "Distinct readings in the slot"),
        BATCH,
        column("year", IntegerType(), "Year in which the slot starts"),
    ),
    partition_by=("year",),
)


def _time_range_aggs(
    start_column: str = "started_at", end_column: str = "ended_at"
) -> tuple[Column, Column]:
    return F.min(start_column).alias("started_at"), F.max(end_column).alias("ended_at")


def _date_in_predicate(column_name: str, days: Iterable[datetime.date]) -> Column:
    literals = (f"DATE '{day}'" for day in sorted(days))
    return expr(f"{column_name} IN ({', '.join(literals)})")


def _aggregate_by_slot(activity_df: DataFrame) -> DataFrame:
    """Aggregate activity per entity and slot across batches, dropping duplicate rows from retried batches."""
    return (
        activity_df.distinct()
        .groupBy("entity", "slot", "year")
        .agg(*_time_range_aggs(), F.sum("readings").alias("readings"))
    )


class FeedMonitor(StreamJob):
    """Base monitor that deduplicates each batch and flags its messages as new or previously seen."""

    def __init__(self, spark: SparkSession, location: str, **kwargs: int):
        super().__init__(spark, location, **kwargs)
        self.seen = self.table(_SEEN_SPEC)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        day = col("received_at").cast("date")
        dated_df = batch_df.withColumns(
            {"day": day, "month": trunc(day, "month"), "batch": lit(batch_id)}
        )
        messages_df = checkpointed(
            dated_df.groupBy(*dated_df.columns).agg(count("*").alias("deliveries"))
        )
        if not (days := partition_keys(messages_df, col("day"))):
            return
        date_filter = _date_in_predicate(
            "month", {day.replace(day=1) for day in days}
        ) & _date_in_predicate("day", days)
        seen_df = read_before_batch(self.seen, batch_id).filter(date_filter)
        duplicates_df = seen_df.join(
            broadcast_if_small(messages_df.select("reading_id")),
            "reading_id",
            "left_semi",
        )
        flagged_df = checkpointed(
            messages_df.join(
                duplicates_df.select(
                    "reading_id", lit(False).alias("is_new")
                ).distinct(),
                "reading_id",
                "left",
            ).fillna({"is_new": True})
        )
        new_messages_df = flagged_df.filter("is_new")
        run_concurrently(
            self.spark,
            [
                lambda: self.seen.add(new_messages_df),
                lambda: self._count(flagged_df, batch_id),
            ],
        )

    @abstractmethod
    def _count(self, messages_df: DataFrame, batch_id: int) -> None:
        """Update metrics from a batch's distinct messages, which include ``day``, ``deliveries`` and ``is_new``."""


class ArrivalMonitor(FeedMonitor):
    """Counts total deliveries and distinct, late and invalid readings per day and service."""

    def __init__(self, spark: SparkSession, location: str, **kwargs: int):
        super().__init__(spark, location, **kwargs)
        self.arrivals = self.table(_ARRIVALS_SPEC)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flags = get_rejection_reason().isNotNull().alias("is_unfit"), is_late().alias(
            "is_late"
        )
        return stream_df.select("reading_id", "received_at", "service", *flags)

    def _count(self, messages_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.arrivals, batch_id):
            return
        count_conditions = {
            "readings": "is_new",
            "unfit": "is_new AND is_unfit",
            "late": "is_new AND is_late",
        }
        increments_df = messages_df.withColumns(
            {
                name: expr(condition).cast("long")
                for name, condition in count_conditions.items()
            }
        )
        combined_df = self.arrivals.read().unionByName(
            increments_df.select(*_ARRIVALS_SPEC.columns)
        )
        totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        self.arrivals.rewrite(
            combined_df.groupBy("day", "service").agg(
                *totals, F.max("batch").alias("batch")
            )
        )

    def result(self) -> DataFrame:
        return self.arrivals.read().drop("batch")


class ReportingSpells(FeedMonitor):
    """Groups each operator's readings into sessions (spells) with no gap longer than ``gap_days``.

    Time is bucketed into slots of ``gap_days``, so no gap within a slot can exceed the limit. Each batch
    appends one row per operator and slot, regardless of message volume, and slots are merged into sessions.
    A late reading that bridges a gap therefore merges two sessions.
    """

    def __init__(
        self, spark: SparkSession, location: str, gap_days: int = 60, **kwargs: int
    ):
        super().__init__(spark, location, **kwargs)
        self.gap_days = gap_days
        self.activity = self.table(_ACTIVITY_SPEC)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("reading_id", "received_at", "entity")

    def _count(self, messages_df: DataFrame, batch_id: int) -> None:
        slot = floor(unix_date("day") / self.gap_days)
        year = F.year(date_from_unix_date((slot * self.gap_days).cast("int")))
        if self.compacts(batch_id):
            affected_df = read_before_batch(self.activity, batch_id).filter(
                col("year").isin(partition_keys(messages_df, year))
            )
            self.activity.rewrite(
                _aggregate_by_slot(affected_df).withColumn("batch", lit(batch_id - 1))
            )
        self.activity.add(
            messages_df.filter("is_new")
            .groupBy("entity", slot.alias("slot"), year.alias("year"), "batch")
            .agg(
                *_time_range_aggs("received_at", "received_at"),
                count("*").alias("readings"),
            )
        )

    def result(self) -> DataFrame:
        """Return one row per session, flagged ``silent`` if it ended over ``gap_days`` before the feed's latest reading."""
        max_gap = make_dt_interval(lit(self.gap_days))
        latest_received_at = self.activity.read().agg(F.max("ended_at")).scalar()
        entity_window = Window.partitionBy("entity").orderBy("slot")
        return (
            _aggregate_by_slot(self.activity.read())
            .dropna(subset="entity")
            .withColumn(
                "resumes",
                col("started_at") - lag("ended_at").over(entity_window) > max_gap,
            )
            .withColumn("spell", count_if("resumes").over(entity_window))
            .groupBy("entity", "spell")
            .agg(*_time_range_aggs(), F.sum("readings").alias("readings"))
            .select(
                "entity",
                "started_at",
                "ended_at",
                "readings",
                (latest_received_at - col("ended_at") > max_gap).alias("silent"),
            )
        )
