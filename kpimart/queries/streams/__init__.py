"""Streaming jobs, each run until it has processed all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession

from kpimart.runtime import new_scratch_path
from kpimart.sources.files import LANDING, filter_by_folders
from kpimart.sources.tables import stream_table
from kpimart.streaming.ingest import MartUpsert, WorkbookIngest
from kpimart.streaming.job import StreamJob
from kpimart.streaming.monitors import ArrivalMonitor, ReportingSpells
from kpimart.streaming.reports import DropAlerts, Leaderboard, MarketReport


def _run_readings_stream(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_class(spark, new_scratch_path(spark, "stream")).catch_up(
        stream_table(spark, data_dir, "readings")
    )


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each workbook exactly once as it lands, and return the observations."""
    landing_stream = filter_by_folders(
        stream_table(spark, data_dir, "workbooks"), [LANDING]
    )
    return WorkbookIngest(spark, new_scratch_path(spark, "stream")).catch_up(
        landing_stream
    )


def stream_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a star schema, tracking the source reading of each fact."""
    return _run_readings_stream(MartUpsert, spark, data_dir)


def stream_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the market report as late and corrected readings arrive."""
    return _run_readings_stream(MarketReport, spark, data_dir)


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten operators per month and service as corrections arrive."""
    return _run_readings_stream(Leaderboard, spark, data_dir)


def stream_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open alerts for month-over-month rate drops of ten points or more."""
    return _run_readings_stream(DropAlerts, spark, data_dir)


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, duplicate, late and invalid readings per day."""
    return _run_readings_stream(ArrivalMonitor, spark, data_dir)


def stream_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each operator's sessions of continuous reporting, and identify inactive operators."""
    return _run_readings_stream(ReportingSpells, spark, data_dir)
