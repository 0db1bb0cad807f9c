"""Check that streaming results match batch results regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kpimart.queries import expected_sql, streams
from kpimart.runtime import written
from kpimart.sources.tables import SCHEMAS, stream_rows, stream_table
from kpimart.streaming.ingest import (
    FolderIngest,
    MartUpsert,
    WorkbookIngest,
    create_trigger_stream,
)
from kpimart.streaming.monitors import ArrivalMonitor, ReportingSpells
from kpimart.streaming.reports import DropAlerts, Leaderboard, MarketReport
from tests.builders import (
    TARGET_METRIC,
    make_arrow_table,
    make_reading,
    row,
    make_workbook,
)
from tests.compare import assert_matches_sql, assert_rows
from tests.shuffles import recorded_shuffles


class Feed:
    """File-based test source. Each run appends any given readings as one file and starts a new job instance."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.location = str(folder / "job")
        (folder / "readings.parquet").mkdir()

    def run(self, job_cls, *rows: tuple, **options):
        if rows:
            table_dir = self.folder / "readings.parquet"
            pq.write_table(
                make_arrow_table(SCHEMAS["readings"], rows),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )
        stream = stream_table(self.spark, str(self.folder), "readings")
        return job_cls(self.spark, self.location, **options).catch_up(stream)


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path)


@pytest.mark.parametrize("job", [ArrivalMonitor, ReportingSpells])
def test_late_duplicate_is_dropped_using_only_same_day_ids(feed, job):
    reading = make_reading(1, "2019-12", "SMP", "OI", 1.0, day=0)
    feed.run(job, reading, make_reading(2, "2020-12", "SMP", "OI", 1.0, day=370))
    assert not list(Path(feed.location).glob("progress/state"))
    # Corrupt the other day's ID file so the test fails if it is read.
    (other_day_file,) = Path(feed.location).glob("seen/month=2021-01-01/*.parquet")
    other_day_file.write_bytes(b"not Parquet")
    assert_rows(feed.run(job, reading).select("readings"), [(1,), (1,)])


def test_upsert_preserves_surrogate_keys_and_ignores_stale_readings(spark, feed):
    feed.run(MartUpsert, make_reading(2, "2019-02", "SMP", "TIM", 2.0, day=2))
    feed.run(
        MartUpsert,
        make_reading(1, "2019-02", "SMP", "TIM", 1.0, day=1),
        make_reading(3, "2019-01", "SCM", "ALGAR", 3.0, day=3),
        make_reading(4, "2019-02", "SMP", "TIM", None, day=4),
    )
    facts_df = MartUpsert(spark, feed.location).mart.read().facts()
    keys_df = facts_df.select(
        "entity", "reading_id", "fact_id", "period_id", "service_id", "entity_id"
    )
    assert_rows(keys_df, [("TIM", 2, 1, 1, 1, 1), ("ALGAR", 3, 2, 2, 2, 2)])
    quarantine_df = spark.read.parquet(f"{feed.location}/quarantine/readings")
    assert_rows(quarantine_df.select("reading_id", "reason"), [(4, "no_value")])


def test_correction_to_previous_month_withdraws_only_alert(spark, feed):
    readings = make_reading(1, "2018-12", "SMP", "OI", 90.0, day=1), make_reading(
        2, "2019-01", "SMP", "OI", 80.0, day=1
    )
    assert_rows(feed.run(DropAlerts, *readings).select("drop_points"), [(10,)])
    assert feed.run(
        DropAlerts, make_reading(3, "2018-12", "SMP", "OI", 89.9999, day=2)
    ).isEmpty()
    assert_rows(
        DropAlerts(spark, feed.location).states().select("entity", "withdrawn"),
        [("OI", True)],
    )


def test_shuffle_volume_is_bounded_for_new_months(spark, feed):
    feed.run(DropAlerts, make_reading(-1, "2018-12", "SMP", "0", 99.0, day=0))
    keys = [
        (f"2019-{month:02}", "SMP", str(entity))
        for month in range(1, 13)
        for entity in range(50)
    ]
    readings = [
        make_reading(reading_id, *key, 80.0, day=1)
        for reading_id, key in enumerate(keys)
    ]
    with recorded_shuffles(spark) as shuffles:
        alerts_df = feed.run(
            DropAlerts, *readings, make_reading(-2, "2018-12", "SMP", "0", 95.0, day=1)
        )
    assert_rows(alerts_df.select("entity", "drop_points"), [("0", 15)])
    assert sum(shuffle.rows for shuffle in shuffles) < 4 * len(readings)


def test_only_changed_alerts_are_rewritten(spark, feed):
    levels = {"2019-01": 90.0, "2019-02": 70.0, "2019-03": 50.0}
    records = [
        (period, "SMP", entity, level)
        for period, level in levels.items()
        for entity in ("OI", "TIM", "SKY")
    ]
    feed.run(
        DropAlerts,
        *(
            make_reading(reading_id, *record, day=1)
            for reading_id, record in enumerate(records)
        ),
    )
    updates = make_reading(10, "2019-02", "SMP", "OI", 70.0, day=2), make_reading(
        11, "2019-02", "SMP", "TIM", 85.0, day=2
    )
    assert_matches_sql(
        feed.run(DropAlerts, *updates),
        expected_sql(streams.stream_drop_alerts),
        feed.folder,
    )
    appended_df = DropAlerts(spark, feed.location).alerts.read().filter("batch = 1")
    assert_rows(
        appended_df.select("entity", "drop_points", "withdrawn"),
        [("TIM", 20, True), ("TIM", 35, False)],
    )


def test_leaderboard_promotes_unranked_entity_after_correction(feed):
    readings = make_reading(1, "2019-01", "SMP", "OI", 90.0, day=1), make_reading(
        2, "2019-01", "SMP", "TIM", 80.0, day=1
    )
    feed.run(Leaderboard, *readings, places=1)
    leaderboard_df = feed.run(
        Leaderboard, make_reading(3, "2019-01", "SMP", "OI", 70.0, day=2), places=1
    )
    assert_rows(leaderboard_df.select("entity"), [("TIM",)])


def test_micro_batch_does_not_read_unaffected_months(feed):
    feed.run(Leaderboard, make_reading(1, "2015-01", "SMP", "OI", 90.0, day=1))
    # Corrupt the old month's file so the test fails if it is read.
    (old_month_file,) = Path(feed.location).glob("current_readings/*/*.parquet")
    old_month_file.write_bytes(b"not Parquet")
    leaderboard_df = feed.run(
        Leaderboard, make_reading(2, "2019-01", "SMP", "TIM", 80.0, day=2)
    )
    assert_rows(leaderboard_df.select("entity"), [("OI",), ("TIM",)])


def test_late_historical_reading_can_add_month_to_report(feed):
    readings = make_reading(1, "2019-05", "SMP", "A", 40.0, day=1), make_reading(
        2, "2019-06", "SMP", "B", 60.0, day=1
    )
    assert feed.run(MarketReport, *readings).isEmpty()
    report_df = feed.run(
        MarketReport, make_reading(3, "2017-01", "SMP", "B", 10.0, day=2)
    )
    assert_rows(report_df.select("month", "market_change_pct"), [("2019-06", 50.0)])


def test_late_reading_merges_two_reporting_sessions(feed):
    readings = make_reading(1, "2019-01", "SMP", "OI", 1.0, day=0), make_reading(
        2, "2019-01", "SMP", "OI", 1.0, day=120
    )
    assert_rows(
        feed.run(ReportingSpells, *readings).select("readings", "silent"),
        [(1, True), (1, False)],
    )
    merged_df = feed.run(
        ReportingSpells,
        make_reading(3, "2019-01", "SMP", "OI", 1.0, day=60),
        readings[0],
    )
    assert_rows(merged_df.select("readings", "silent"), [(3, False)])


def test_workbooks_are_ingested_exactly_once_after_restart(spark, tmp_path):
    class FailAfterWriteIngest(FolderIngest):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("stopped on purpose")

    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    landing_dir.mkdir()
    (landing_dir / "SMP2015.ods").write_bytes(
        make_workbook(["jan/15", "Total"], row("OI", TARGET_METRIC, 1, 1))
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        FailAfterWriteIngest(spark, job_dir, str(landing_dir)).catch_up(
            create_trigger_stream(spark)
        )

    (landing_dir / "SMP2016.ods").write_bytes(
        make_workbook(["jan/16"], row("OI", TARGET_METRIC, 2))
    )
    (landing_dir / "SMP2017.ods").write_bytes(b"made up for the test: not a zip")
    observations_df = FolderIngest(spark, job_dir, str(landing_dir)).catch_up(
        create_trigger_stream(spark)
    )
    assert_rows(
        observations_df.select("path", "value"),
        [("landing/SMP2015.ods", 1.0), ("landing/SMP2016.ods", 2.0)],
    )
    quarantine_df = spark.read.parquet(f"{job_dir}/quarantine").select("path", "reason")
    assert_rows(
        quarantine_df,
        [("landing/SMP2015.ods", "bad_label"), ("landing/SMP2017.ods", "unreadable")],
    )


def test_workbook_batches_are_decoded_once_without_caching(
    spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return written(df, *args)

    monkeypatch.setattr("kpimart.streaming.ingest.written", capture_plan_and_write)
    values_by_path = {"landing/SMP2015.ods": 1.0, "landing/SCM2015.ods": 2.0}
    for i, (path, value) in enumerate(values_by_path.items()):
        content = make_workbook(
            ["jan/15", "Total"],
            row("a", TARGET_METRIC, value, None),
            row("a", "Lines", 7, 7),
        )
        pq.write_table(
            make_arrow_table(SCHEMAS["workbooks"], [(path, None, content)]),
            tmp_path / f"{i}.parquet",
        )

    file_per_batch_stream = stream_rows(
        spark, f"{tmp_path}/*.parquet", "workbooks", bytes_per_batch=1
    )
    observations_df = WorkbookIngest(spark, f"{tmp_path}/job").catch_up(
        file_per_batch_stream
    )
    assert_rows(observations_df.select("path", "value"), values_by_path.items())
    quarantine_df = spark.read.parquet(f"{tmp_path}/job/quarantine").select(
        "path", "metric", "reason"
    )
    assert_rows(
        quarantine_df, [(path, "Lines", "bad_label") for path in values_by_path]
    )
    assert not any("InMemoryRelation" in plan for plan in plans)
    assert sum("MapInArrow" in plan for plan in plans) == 2
