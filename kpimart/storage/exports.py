"""Export the mart as files for other tools.

Each export writes to its own folder under the given location, overwriting the previous export.
A marker file next to the folder identifies it as an export. A non-empty folder without one is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from kpimart.operators.star import keys_with_entity_id
from kpimart.schema import SERIES_KEYS, VALUE_TYPE
from kpimart.storage.folders import exists, escape_glob, list_entry_names, write_marker

MONTH_COLUMNS = tuple(f"m{month:02d}" for month in range(1, 13))

_FLAT_FOLDER = "flat_facts"
_SHEETS_FOLDER = "yearly_sheets"
_VALUE_DDL = VALUE_TYPE.simpleString()
_FLAT_COLUMNS = {
    "fact_id": "long",
    "period": "date",
    "year": "int",
    "month": "int",
    "service": "string",
    "entity": "string",
    "value": _VALUE_DDL,
}
_SHEET_COLUMNS = {
    "entity": "string",
    **dict.fromkeys(MONTH_COLUMNS, _VALUE_DDL),
    "service": "string",
    "year": "int",
}
# Use standard CSV quoting without trimming whitespace so that names round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _export(
    rows: DataFrame, location: str, name: str, folders: list[str], **options: object
) -> None:
    spark = rows.sparkSession
    path = f"{location}/{name}"
    marker_path = f"{location}/_{name}.export"
    if not exists(spark, marker_path):
        if list_entry_names(spark, path):
            raise FileExistsError(
                f"{path} is not marked as an export; choose another location"
            )
        write_marker(spark, marker_path, "")
    writer = rows.hint("rebalance", *folders).write.partitionBy(*folders)
    writer.save(path, mode="overwrite", partitionOverwriteMode="STATIC", **options)


def export_flat(facts: DataFrame, location: str) -> None:
    """Write the denormalized facts as Parquet, partitioned by year and service."""
    _export(
        facts.select(*_FLAT_COLUMNS),
        location,
        _FLAT_FOLDER,
        ["year", "service"],
        format="parquet",
    )


def read_flat(spark: SparkSession, location: str) -> DataFrame:
    df = spark.read.schema(_to_ddl(_FLAT_COLUMNS)).parquet(
        escape_glob(f"{location}/{_FLAT_FOLDER}")
    )
    # Empty partition values are read back as null. The mart has no null services, so restore the empty string.
    return df.fillna({"service": ""}).select(*_FLAT_COLUMNS)


def yearly_sheets(facts: DataFrame) -> DataFrame:
    """Pivot facts to the source layout: one row per service, year and entity, and one column per month."""
    month_aggs = (
        F.max(when(F.month("period") == month, col("value"))).alias(name)
        for month, name in enumerate(MONTH_COLUMNS, start=1)
    )
    return (
        facts.groupBy(
            *keys_with_entity_id(facts, SERIES_KEYS), year("period").alias("year")
        )
        .agg(*month_aggs)
        .drop("entity_id")
    )


def export_sheets(facts: DataFrame, location: str) -> None:
    """Write ``yearly_sheets`` as CSV with a header, partitioned by service and year."""
    _export(
        yearly_sheets(facts),
        location,
        _SHEETS_FOLDER,
        ["service", "year"],
        format="csv",
        **_CSV_OPTIONS,
    )


def read_sheets(spark: SparkSession, location: str) -> DataFrame:
    reader = spark.read.schema(_to_ddl(_SHEET_COLUMNS)).options(
        **_CSV_OPTIONS, mode="FAILFAST"
    )
    df = reader.csv(escape_glob(f"{location}/{_SHEETS_FOLDER}"))
    return df.fillna("", list(SERIES_KEYS)).select(
        "service", "year", "entity", *MONTH_COLUMNS
    )
