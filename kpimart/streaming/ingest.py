"""Streaming ingestion of workbooks into observations, and of readings into a star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kpimart.operators.cells import to_observations
from kpimart.operators.readings import ARRIVAL_ORDER
from kpimart.plans.incremental import arrived_later, upsert_readings
from kpimart.plans.workbooks import rejected_cells
from kpimart.preset import TELECOM, Preset
from kpimart.runtime import (
    checkpointed,
    new_scratch_path,
    repartition_for_parallelism,
    written,
)
from kpimart.schema import FEED_STAR, GRAIN
from kpimart.sources.files import list_folder, read_file_contents
from kpimart.sources.workbooks import data_cells, decode_workbooks, is_workbook
from kpimart.storage.folders import escape_glob, make_folder
from kpimart.storage.mart import Mart
from kpimart.streaming.job import StreamJob

_OBSERVATIONS = "path string, row_no int, col_no int, period date, service string, entity string, value double"


class WorkbookIngest(StreamJob):
    """Appends the observations from each incoming workbook to a table, exactly once.

    Each batch overwrites its own partition of ``observations`` and ``quarantine``, so retries
    are idempotent. Unreadable files and cells without a month are quarantined.

    Each batch is decoded once into a staging table that the next batch overwrites. Spark's cache would store
    the nested cells uncompressed, at many times the file size, and would be fully scanned for each output.
    """

    def __init__(self, spark: SparkSession, location: str, preset: Preset = TELECOM):
        super().__init__(spark, location)
        self.preset = preset
        self.observations = f"{self.location}/observations"
        self._working = new_scratch_path(spark, "workbooks")
        make_folder(spark, self.observations)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_workbook(col("path")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._take_in(repartition_for_parallelism(batch_df, "path"), batch_id)

    def _take_in(self, files_df: DataFrame, batch_id: int) -> None:
        decoded_df = written(
            decode_workbooks(files_df, self.preset), self._working, "decoded"
        )
        observations_df = to_observations(data_cells(decoded_df), self.preset).drop(
            "file_name"
        )
        written(observations_df, self.observations, f"batch={batch_id}")
        written(
            rejected_cells(decoded_df, self.preset),
            self.location,
            f"quarantine/batch={batch_id}",
        )

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(_OBSERVATIONS)
            .parquet(escape_glob(self.observations))
            .drop("batch")
        )


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


class FolderIngest(WorkbookIngest):
    """A ``WorkbookIngest`` that polls ``folder`` for new files. Run it on a ``create_trigger_stream`` stream.

    Each trigger lists the whole folder, as a batch load does, and skips files that earlier batches recorded
    in ``files``. Each file name is ingested only once, so move files in only when they are complete.
    """

    def __init__(
        self, spark: SparkSession, location: str, folder: str, preset: Preset = TELECOM
    ):
        super().__init__(spark, location, preset)
        self.folder, self.files = folder, f"{self.location}/files"
        make_folder(spark, self.files)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_df = self.spark.read.schema("path string, batch long").parquet(
            escape_glob(self.files)
        )
        listing_df = list_folder(self.spark, self.folder).filter(
            is_workbook(col("path"))
        )
        new_files_df = checkpointed(
            listing_df.join(
                processed_df.filter(col("batch") < batch_id), "path", "left_anti"
            )
        )
        if not new_files_df.isEmpty():
            written(new_files_df, self.files, f"batch={batch_id}")
            self._take_in(read_file_contents(new_files_df, self.folder), batch_id)


class MartUpsert(StreamJob):
    """Upserts the readings feed into a star schema.

    Each fact tracks its source reading and is superseded only by a later one, so no separate state store
    is needed and readings may arrive out of order. Each batch appends its changes as new versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        **kwargs: int,
    ):
        super().__init__(spark, location, **kwargs)
        self.mart = Mart(spark, self.location, database, FEED_STAR)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_readings(
            self.mart,
            batch_df,
            str(batch_id),
            arrived_later,
            compact=self.compacts(batch_id),
        )

    def result(self) -> DataFrame:
        return (
            self.mart.read().facts().select(*GRAIN, "value", *reversed(ARRIVAL_ORDER))
        )
