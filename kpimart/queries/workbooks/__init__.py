"""Jobs that process landed workbooks.

Workbooks are archived in the data directory's ``workbooks`` table. Jobs that read from folders are
replayed by restoring the archived files byte for byte and running on the restored copies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpimart.functions.months import format_period
from kpimart.operators.cells import with_normalised_headers
from kpimart.operators.groups import broadcast_if_small
from kpimart.preset import TELECOM
from kpimart.runtime import new_scratch_path
from kpimart.schema import SERIES_KEYS
from kpimart.sources.files import LANDING, RESENT, restore_folders, scan_folders
from kpimart.sources.tables import read_table
from kpimart.storage.database import Database


def _read_workbook_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbooks")


def _restore_workbook_folders(
    spark: SparkSession, data_dir: str, *folders: str
) -> list[str]:
    return restore_folders(
        _read_workbook_archive(spark, data_dir),
        folders,
        new_scratch_path(spark, "files"),
    )
