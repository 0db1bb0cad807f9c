"""Tests for file fetching and non-standard sheet layouts."""

import io
from dataclasses import replace
from urllib import error, request

import pytest

from kpimart.operators import wide
from kpimart.operators.cells import to_observations
from kpimart.plans.transform import transform_archive, transform_wide
from kpimart.sources.fetch import fetch_file
from kpimart.sources.files import scan_folders
from kpimart.sources.tables import SCHEMAS
from tests.builders import TARGET_METRIC, make_df, month
from tests.compare import assert_rows

SHEET_SCHEMA = "file_name string, row_no int, entity string, metric string, jan_15 double, fev_15 string, mar_15 double"


@pytest.mark.parametrize(
    ("answer", "status", "content"),
    [
        (io.BytesIO(b"new"), "fetched", b"new"),
        (error.HTTPError("", 404, "Not Found", None, None), "not_found", b"old"),
        (error.HTTPError("", 503, "Service Unavailable", None, None), "failed", b"old"),
        (TimeoutError(), "failed", b"old"),
    ],
)
def test_fetch_overwrites_existing_file_only_on_success(
    tmp_path, monkeypatch, answer, status, content
):
    def fake_urlopen(url, timeout):
        assert url == "https://publisher.example/files/SMP2015.ods"
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    (tmp_path / "SMP2015.ods").write_bytes(b"old")
    assert (
        fetch_file("https://publisher.example/files/", "SMP2015.ods", str(tmp_path))[
            "status"
        ]
        == status
    )
    assert (tmp_path / "SMP2015.ods").read_bytes() == content


def test_fetch_returns_failed_status_on_write_error(tmp_path):
    (tmp_path / "SMP2015.ods").write_bytes(b"new")
    assert (
        fetch_file(str(tmp_path), "SMP2015.ods", str(tmp_path / "no folder"))["status"]
        == "failed"
    )


def test_scan_ignores_subfolders_even_if_named_like_partitions(spark, tmp_path):
    for name in ("in/a.ods", "in/year=2015/b.ods", "in/old/in/c.ods"):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(b"x")
    assert_rows(
        scan_folders(spark, f"{tmp_path}/in/").select("path", "content"),
        [("in/a.ods", b"x")],
    )
    with pytest.raises(ValueError, match="same name"):
        scan_folders(spark, f"{tmp_path}/in", f"{tmp_path}/in/old/in")


def test_empty_rows_and_columns_are_dropped(spark):
    nan = float("nan")
    sheet_df = make_df(
        spark,
        SHEET_SCHEMA,
        [("a", 10, "OI", None, nan, "", None), ("a", 11, None, None, nan, None, None)],
    )
    cleaned_df = wide.drop_empty_rows(wide.drop_empty_columns(sheet_df))
    assert cleaned_df.columns == ["file_name", "row_no", "entity", "fev_15"]
    assert_rows(cleaned_df, [("a", 10, "OI", "")])


def test_missing_target_metric_is_logged(spark, caplog):
    sheet_df = make_df(
        spark,
        SHEET_SCHEMA,
        [("SMP2015.ods", 10, "OI", TARGET_METRIC.lower(), 1.0, "2", 3.0)],
    )
    assert transform_wide({"2015": sheet_df}).isEmpty()
    assert TARGET_METRIC in caplog.text


def test_raw_sheet_headers_are_accepted_as_column_names(spark):
    sheet_df = make_df(
        spark, SHEET_SCHEMA, [("SMP2015.ods", 10, "OI", TARGET_METRIC, None, "2", None)]
    )
    observations_df = transform_wide(
        {"2015": sheet_df.withColumnRenamed("fev_15", "Fev./15")}
    )
    assert_rows(observations_df, [(month("2015-02"), "SMP", "OI", 2.0)])


def test_non_empty_column_with_invalid_month_label_raises_unless_skipped(spark):
    sheet_df = make_df(
        spark, SHEET_SCHEMA, [("SMP2015.ods", 10, "OI", TARGET_METRIC, 1.0, "2", None)]
    )
    tables = {
        "2015": sheet_df.withColumnsRenamed({"fev_15": "Total", "mar_15": "Unused"})
    }
    with pytest.raises(ValueError, match=r"\['Total'\]"):
        transform_wide(tables)
    assert_rows(
        transform_wide(tables, skip_bad_labels=True),
        [(month("2015-01"), "SMP", "OI", 1.0)],
    )


def test_non_empty_cells_with_invalid_month_label_are_quarantined(spark, tmp_path):
    archive_df = make_df(
        spark,
        SCHEMAS["sheet_cells"],
        [
            ("SMP2015.ods", 10, 3, "OI", TARGET_METRIC, "jan/15", "text", "1"),
            ("SMP2015.ods", 10, 4, "OI", TARGET_METRIC, "Total", "text", None),
            *[("SMP2015.ods", 11, 4, "OI", "Other metric", "Total", "text", "2")] * 2,
        ],
    )
    assert_rows(
        transform_archive(archive_df, str(tmp_path)).select("row_no", "col_no"),
        [(10, 3)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/bad_labels").select(
            "row_no", "col_no"
        ),
        [(11, 4)],
    )
