"""Queries that build, update, publish and export the star schema. Updates apply to a copy of the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least

from kpimart.functions.numbers import stored_value
from kpimart.operators.fitting import filter_valid_rows
from kpimart.operators.readings import (
    current_readings,
    diff_by_key,
    build_version_history,
)
from kpimart.operators.star import (
    build_star,
    extract_distinct_members,
    lookup_dimension_ids,
    assign_surrogate_keys,
)
from kpimart.plans.append import append_staged
from kpimart.plans.incremental import slice_predicate, replace_year, upsert_readings
from kpimart.runtime import checkpointed, new_scratch_path, written
from kpimart.schema import ALL_METRICS_STAR, GRAIN, GRAIN_IDS
from kpimart.sources.tables import read_star, read_table
from kpimart.storage import exports
from kpimart.storage.database import Database


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def star_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three dimensions from valid readings, with dense, deterministic surrogate keys."""
    return assign_surrogate_keys(
        extract_distinct_members(filter_valid_rows(_load_readings(spark, data_dir))),
        dict.fromkeys(GRAIN, 0),
    )


def fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the current readings, with dense, deterministic surrogate keys."""
    latest_readings = checkpointed(
        current_readings(_load_readings(spark, data_dir)).select(*GRAIN, "value")
    )
    return build_star(latest_readings).fact.select("fact_id", *GRAIN_IDS, "value")


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reading's dimension ids in the mart, and flag whether all three resolved."""
    keyed_readings = lookup_dimension_ids(
        _load_readings(spark, data_dir), read_star(spark, data_dir).dimensions
    )
    is_resolved = least(*(col(key).isNotNull() for key in GRAIN_IDS))
    return keyed_readings.select(
        "reading_id", *GRAIN_IDS, is_resolved.alias("resolved")
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that a full refresh would insert, delete or update."""
    return diff_by_key(
        read_star(spark, data_dir).facts(),
        current_readings(_load_readings(spark, data_dir)),
    )


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each key's version history, with validity intervals."""
    return written(
        build_version_history(_load_readings(spark, data_dir)),
        new_scratch_path(spark, "history"),
        "versions",
    )


def publish_mart_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the star schema to a relational database, and read the facts back from it.

    ``database`` defaults to the one in the session config, falling back to an embedded database.
    """
    database = database or Database.configured_or_embedded(spark, f"{data_dir}/mart")
    database.publish(read_star(spark, data_dir))
    return database.read(spark).facts().select("fact_id", *GRAIN_IDS, *GRAIN, "value")


def star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalised table partitioned by year and service, and read it back."""
    location = new_scratch_path(spark, "export")
    exports.export_flat(read_star(spark, data_dir).facts(), location)
    return exports.read_flat(spark, location)


def export_yearly_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart as month-per-column CSV partitioned by service and year, and read it back."""
    location = new_scratch_path(spark, "export")
    exports.export_sheets(read_star(spark, data_dir).facts(), location)
    return exports.read_sheets(spark, location)
