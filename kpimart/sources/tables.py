"""Readers for the Parquet tables in a data folder, each a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from kpimart.operators.star import Star
from kpimart.schema import GRAIN
from kpimart.sources.files import FILE_SCHEMA
from kpimart.storage.folders import exists, escape_glob

SCHEMAS = {
    "workbooks": FILE_SCHEMA,
    "sheet_cells": (
        "file_name string, row_no int, col_no int, entity string, metric string,"
        " label string, label_type string, raw_value string"
    ),
    "readings": (
        "reading_id long, period date, service string, entity string, value double, received_at timestamp_ntz"
    ),
    "mart_period": "period_id long, period date, year int, month int",
    "mart_service": "service_id long, service string",
    "mart_entity": "entity_id long, entity string",
    "mart_fact": "fact_id long, period_id long, service_id long, entity_id long, value decimal(10,4)",
    "staged_entities": "entity_id long, entity string",
    "staged_facts": "fact_id long, period_id long, service_id long, entity_id long, value double",
    "successor_figures": "figure_id long, period date, service string, entity string, value double",
}
WIDE_TABLES = ("wide_2018", "wide_2019")

# By default, a file stream ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_rows(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at a path or glob pattern using the declared schema for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_rows(
    spark: SparkSession, path: str, table_name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Like ``read_rows``, but stream files as they arrive. A large backlog is split into multiple micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_rows(spark, f"{escape_glob(data_dir)}/{name}.parquet", name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if not exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    # The braces make the path a glob pattern. Without one, Spark can stream a folder but not a single file.
    return stream_rows(spark, f"{escape_glob(data_dir)}/{{{name}.parquet}}", name)


def read_wide_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the wide (month-per-column) tables by name. Schemas are inferred because columns differ by year."""
    return {
        name: spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")
        for name in WIDE_TABLES
    }


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema that a previous load wrote to the data folder."""
    dimensions = {name: read_table(spark, data_dir, f"mart_{name}") for name in GRAIN}
    return Star(dimensions, read_table(spark, data_dir, "mart_fact"))
