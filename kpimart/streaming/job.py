"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from kpimart.schema import TableSpec, column
from kpimart.storage.table import Table

BATCH = column("batch", LongType(), "The batch that wrote the row")


def read_before_batch(table: Table, batch_id: int) -> DataFrame:
    """Read the rows from batches before ``batch_id``, ignoring any added by an interrupted attempt at this batch."""
    return table.read().filter(col("batch") < batch_id)


def is_batch_applied(summary_table: Table, batch_id: int) -> bool:
    """Return whether a running totals table, which is always rewritten in full, already includes this batch."""
    return not summary_table.read().filter(col("batch") == batch_id).isEmpty()


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``location``.

    Spark replays an unfinished batch on restart, so ``apply`` must be idempotent, even after a partial
    run. Batches normally only append to the large tables; one in every ``compact_every`` also
    compacts the partitions it touches.
    """

    def __init__(self, spark: SparkSession, location: str, compact_every: int = 100):
        self.spark = spark
        self.location = location.rstrip("/")
        self.compact_every = compact_every
        self._tables: list[Table] = []

    def table(self, spec: TableSpec) -> Table:
        """Register and return a table for this job. Interrupted updates are recovered before the next batch."""
        self._tables.append(Table(self.spark, self.location, spec))
        return self._tables[-1]

    def compacts(self, batch_id: int) -> bool:
        return batch_id > 0 and batch_id % self.compact_every == 0

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 minutes"``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(stream_df).writeStream.foreachBatch(
            self._recover_and_apply
        )
        return (
            writer.option("checkpointLocation", f"{self.location}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _recover_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in self._tables:
            table.recover()
        self.apply(batch_df, batch_id)
