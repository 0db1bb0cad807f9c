"""A Parquet table that supports read-modify-write updates and recovery from interrupted writes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from kpimart.functions.text import quoted, to_sql_literal
from kpimart.schema import TableSpec
from kpimart.storage.folders import (
    escape_glob,
    make_folder,
    qualify_path,
    read_marker,
    write_marker,
)

_REWRITE = "rewrite"
_APPEND = "append"
_DONE = "done"


def partition_keys(df: DataFrame, key: Column) -> list:
    """Collect the distinct values of partition key ``key`` in ``df``, for use in a partition pruning filter."""
    return [value for (value,) in df.select(key).distinct().collect()]


def catalog_location(spark: SparkSession, name: str) -> str | None:
    """Return a catalog table's location, None if the table does not exist, or an empty string for a view."""
    if not spark.catalog.tableExists(name):
        return None
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    return qualify_path(spark, details["Location"]) if "Location" in details else ""


class Table:
    """A single-writer table defined by ``spec`` and stored in its own folder under ``location``.

    Parquet folders are not transactional, so ``rewrite`` and ``append`` first record their rows and the
    pending operation in a write-ahead journal. After an interruption, ``recover`` replays the journal.
    If ``database`` is given, the table is also registered in the catalog and kept in sync.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        database: str | None = None,
    ):
        self.spark, self.spec = spark, spec
        self.path = qualify_path(spark, f"{location}/{spec.name}")
        self.catalog_name = database and f"{quoted(database)}.{spec.name}"
        self._journal = f"{location}/journal/{spec.name}"
        self._note = f"{self._journal}.state"
        self._memo = f"{self._journal}.memo"
        make_folder(spark, self.path)
        if self.catalog_name:
            self._enter_in_catalog()

    def read(self) -> DataFrame:
        """Read the current rows. Call again after every write, as earlier DataFrames become stale."""
        return self._read(self.path)

    def overwrite(self, df: DataFrame, presorted: bool = False) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from this table.

        Set ``presorted`` to skip rebalancing if ``df`` is already in even ranges that each span few partitions.
        """
        if read_marker(self.spark, self._note) in (_REWRITE, _APPEND):
            write_marker(self.spark, self._note, _DONE)
        self._write(df if presorted else self._balanced(df), "overwrite")

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._through_journal(df, _REWRITE)

    def append(self, df: DataFrame) -> None:
        """Append rows that are not yet in the table. An interrupted append is all-or-nothing once recovered."""
        self._through_journal(df, _APPEND)

    def add(self, df: DataFrame) -> None:
        """Append rows without journaling, for tables whose readers tolerate duplicates."""
        self._write(self._balanced(df), "append")

    def recover(self) -> None:
        """Complete any interrupted update by replaying the journal."""
        pending_action = read_marker(self.spark, self._note)
        if pending_action == _REWRITE:
            self._apply(self._read(self._journal), pending_action)
        elif pending_action == _APPEND:
            # Any commit also publishes the output of a killed job's finished tasks, so run an empty commit first.
            self._write(self._read(self._journal).limit(0), "append")
            self._apply(
                self._read(self._journal).exceptAll(self.read()), pending_action
            )

    @property
    def memo(self) -> str:
        """Metadata cached by a writer so that the next one can skip a table scan. Any write invalidates it."""
        return read_marker(self.spark, self._memo)

    @memo.setter
    def memo(self, text: str) -> None:
        write_marker(self.spark, self._memo, text)

    def _through_journal(self, df: DataFrame, action: str) -> None:
        if read_marker(self.spark, self._note) in (_REWRITE, _APPEND):
            raise RuntimeError(
                f"an earlier update of {self.path} is unfinished; recover it before reading"
            )
        self._conformed(df).write.mode("overwrite").parquet(self._journal)
        write_marker(self.spark, self._note, action)
        self._apply(self._read(self._journal), action)

    def _apply(self, df: DataFrame, action: str) -> None:
        self._write(
            self._balanced(df),
            "append" if action == _APPEND else "overwrite",
            partitions="DYNAMIC",
        )
        write_marker(self.spark, self._note, _DONE)

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.spec.schema)
            .parquet(escape_glob(path))
            .select(*self.spec.columns)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.spec.fields)
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions produce one file each and large ones are split across tasks."""
        return df.hint("rebalance", *self.spec.partition_by)

    def _write(self, df: DataFrame, mode: str, partitions: str = "STATIC") -> None:
        if self.memo:
            self.memo = ""
        writer = (
            self._conformed(df)
            .write.mode(mode)
            .option("partitionOverwriteMode", partitions)
        )
        writer.partitionBy(*self.spec.partition_by).parquet(self.path)
        if self.catalog_name:
            self._refresh_catalog()

    def _enter_in_catalog(self) -> None:
        registered_location = catalog_location(self.spark, self.catalog_name)
        if registered_location not in (None, self.path):
            raise ValueError(
                f"{self.catalog_name} already exists and is not stored at {self.path}"
            )
        if registered_location is None:
            columns_ddl = ", ".join(
                f"{field.name} {field.dataType.simpleString()} COMMENT {to_sql_literal(field.metadata['comment'])}"
                for field in self.spec.fields
            )
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.spec.partition_by)})"
                if self.spec.partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({columns_ddl}) USING parquet {partition_clause}"
                f" COMMENT {to_sql_literal(self.spec.comment)} LOCATION {to_sql_literal(self.path)}"
            )
        self._refresh_catalog()

    def _refresh_catalog(self) -> None:
        if self.spec.partition_by:
            self.spark.sql(f"REPAIR TABLE {self.catalog_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.catalog_name)
