"""Boundary-value tests for each rule, using synthetic rows and hand-computed expected results."""

import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from kpimart.preset import TELECOM
from kpimart.queries import integrity, loads, market, series, sheets
from kpimart.sources.tables import SCHEMAS
from tests.builders import TARGET_METRIC, make_arrow_table, month, make_reading
from tests.compare import assert_rows

WIDE_SCHEMA = (
    "file_name string, row_no int, entity string, metric string, jan_18 double"
)
RECEIVED = TELECOM.received_metric
ANSWERED = TELECOM.answered_metric
# Reading timestamps are day offsets from 2020-01-01, so the cutoff is 2020-03-01 00:00:00.
CUT_OFF, AN_INSTANT = 60, 1 / 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query against a data directory containing only the given rows."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS.get(name, WIDE_SCHEMA), rows),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


def nth_month(number: int) -> datetime.date:
    return datetime.date(2015 + number // 12, number % 12 + 1, 1)


def mart(series_by_entity: dict[str, list]) -> dict[str, list]:
    """Build single-service mart tables from each entity's monthly values starting January 2015; None skips a month."""
    months = list(map(nth_month, range(max(map(len, series_by_entity.values())))))
    facts = [
        (period_id, 0, entity_id, Decimal(str(value)))
        for entity_id, values in enumerate(series_by_entity.values())
        for period_id, value in enumerate(values)
        if value is not None
    ]
    return {
        "mart_period": [
            (period_id, day, day.year, day.month)
            for period_id, day in enumerate(months)
        ],
        "mart_service": [(0, "SMP")],
        "mart_entity": list(enumerate(series_by_entity)),
        "mart_fact": [(fact_id, *fact) for fact_id, fact in enumerate(facts)],
    }


def cells(*rows: tuple, file: str = "SMP2015.ods") -> list[tuple]:
    """Build cells on consecutive rows from ``(entity, metric, raw_value[, label])``; the label defaults to January 2015."""
    return [
        (
            file,
            row_no,
            3,
            entity,
            metric,
            label[0] if label else "jan/15",
            "text",
            value,
        )
        for row_no, (entity, metric, value, *label) in enumerate(rows, 10)
    ]


def test_trailing_year_window_excludes_same_month_of_previous_year(run):
    result = run(
        series.year_over_year,
        **mart({"a": [40, 70, *[None] * 10, 50], "zero": [0, *[None] * 11, 5]}),
    )
    assert_rows(
        result.filter("period = '2016-01-01'").drop("period", "service"),
        [("a", 50, 40, 25.0, 2, 60.0), ("zero", 5, 0, None, 1, 5.0)],
    )


def test_streak_requires_three_consecutive_months_strictly_below_mean(run):
    # The monthly market means are 20, 20, 20, 20, 10 and 20.
    series_by_entity = {
        "three": [10, 10, 10, 20, 5, 10],
        "gap": [10, 10, None, 10, 10, 10],
        "top": [40, 40, 30, 30, 15, 40],
    }
    result = run(series.below_market_streaks, **mart(series_by_entity))
    assert_rows(result, [("SMP", "three", nth_month(0), nth_month(2), 3, 10.0)])


def test_outlier_deviation_must_exceed_five_mads_and_one_point(run):
    varying = [48] * 5 + [50] * 2 + [52] * 4
    constant = [50] * 11
    series_by_entity = {
        "at five mads": [*varying, 60],
        "beyond": [*varying, 60.0001],
        "at one point": [*constant, 51],
        "over a point": [*constant, 51.0001],
        "eleven facts": [*constant[1:], 99],
    }
    result = run(series.value_outliers, **mart(series_by_entity)).select(
        "entity", "median", "mad"
    )
    assert_rows(result, [("beyond", 50.0, 2.0), ("over a point", 50.0, 0.0)])


def test_level_shift_threshold_is_inclusive_and_ties_resolve_to_earliest(run):
    series_by_entity = {
        "five": [50] * 6 + [55] * 6 + [50] * 6,
        "less": [50] * 6 + [54.9999] * 6,
        "short": [50] * 6 + [90] * 5,
    }
    assert_rows(
        run(series.level_shifts, **mart(series_by_entity)),
        [("SMP", "five", nth_month(6), 50.0, 55.0, 5.0)],
    )


def test_history_includes_reverted_values_and_zero_duration_versions(run):
    arrivals = [(1.0, 0), (1.00004, 1), (2.0, 2), (1.0, 2)]
    readings = [
        make_reading(reading_id, "2019-01", "SMP", "a", *arrival)
        for reading_id, arrival in enumerate(arrivals)
    ]
    history_df = run(loads.reading_history, readings=readings)
    assert_rows(
        history_df.selectExpr(
            "version", "value", "reading_id", "day(valid_from)", "day(valid_to)"
        ),
        [(1, 1, 0, 1, 3), (2, 2, 2, 3, 3), (3, 1, 3, 3, None)],
    )


def test_refresh_diff_compares_rounded_values(run):
    values = {"same": 1.00004, "changed": 1.00005, "new": 2.0}
    readings = [
        make_reading(reading_id, "2015-01", "SMP", *entity_value, day=0)
        for reading_id, entity_value in enumerate(values.items())
    ]
    result = run(
        loads.refresh_diff,
        readings=readings,
        **mart({"same": [1], "changed": [1], "gone": [1]}),
    )
    assert_rows(
        result.select("entity", "action", "delta"),
        [
            ("changed", "changed", Decimal("0.0001")),
            ("new", "added", None),
            ("gone", "removed", None),
        ],
    )


def test_side_is_zero_when_value_equals_exact_mean(run):
    result = run(market.market_mean, **mart({"a": [0.1], "b": [0.2], "c": [0.3]}))
    assert_rows(
        result.select("entity", "market_mean", "side"),
        [("a", 0.2, -1), ("b", 0.2, 0), ("c", 0.2, 1)],
    )


def test_entity_with_undefined_change_contributes_to_market_change(run):
    result = run(market.market_gap, **mart({"a": [40, 50], "from zero": [0, 10]}))
    assert_rows(result, [(nth_month(1), "SMP", "a", 25.0, 50.0, -25.0)])


def test_weighted_mean_includes_rates_of_0_and_100_and_excludes_zero_weights(run):
    values_by_entity = {
        "a": ("0", "1"),
        "b": ("100", "3"),
        "over": ("100.1", "5"),
        "idle": ("50", "0"),
    }
    rows = [
        (entity, *metric_value)
        for entity, values in values_by_entity.items()
        for metric_value in zip((TARGET_METRIC, RECEIVED), values)
    ]
    result = run(sheets.weighted_market_mean, sheet_cells=cells(*rows))
    assert_rows(result, [(month("2015-01"), "SMP", 2, 4.0, 50.0, 75.0)])


def test_reconciliation_tolerates_difference_of_exactly_half_a_point(run):
    values_by_entity = {
        "half": ("70.6", "1000", "701"),
        "more": ("70.600001", "1000", "701"),
        "idle": ("5", "0", "0"),
    }
    rows = [
        (entity, *metric_value)
        for entity, values in values_by_entity.items()
        for metric_value in zip((TARGET_METRIC, RECEIVED, ANSWERED), values)
    ]
    result = run(sheets.rate_reconciliation, sheet_cells=cells(*rows))
    assert_rows(result.select("entity", "implied_rate"), [("more", 70.1)])


def test_dropped_cell_is_counted_under_first_matching_reason(run):
    rows = cells(
        (None, None, None, "Total"),
        (None, TARGET_METRIC, None, "Total"),
        (None, TARGET_METRIC, "x", "Total"),
        (None, TARGET_METRIC, "x"),
        ("", TARGET_METRIC, "x"),
        ("", TARGET_METRIC, "1"),
    )
    assert_rows(
        run(sheets.cell_loss_report, sheet_cells=rows * 2),
        [("SMP2015.ods", 6, 1, 1, 1, 1, 1, 1)],
    )


def test_header_audit_ignores_empty_columns(run):
    columns = [
        ("jan/15", "1"),
        ("2015-1", "1"),
        ("dez/14", "1"),
        ("Total", "1"),
        ("fev/15", None),
    ]
    rows = [
        ("STFC2015.ods", 10, col_no, "a", TARGET_METRIC, label, "text", value)
        for col_no, (label, value) in enumerate(columns)
    ]
    assert_rows(
        run(
            sheets.sheet_header_audit,
            sheet_cells=rows + cells(("a", TARGET_METRIC, "1"), file="notes.ods"),
        ),
        [
            ("STFC2015.ods", "STF", "STFC", 2015, 4, 1, 1, 1, 11),
            ("notes.ods", "not", None, None, 1, 0, 0, None, None),
        ],
    )


def test_conflict_counts_ignore_duplicate_rows(run):
    rows = (
        cells(
            ("a", TARGET_METRIC, "1"),
            ("a", TARGET_METRIC, "1.00004"),
            ("copied", TARGET_METRIC, "1"),
        )
        * 2
    )
    result = run(
        sheets.observation_conflicts,
        sheet_cells=rows + cells(("a", TARGET_METRIC, "2"), file="SMP2016.ods"),
    )
    assert_rows(result, [(month("2015-01"), "SMP", "a", 3, 2, 2, 1, 2)])


def test_padded_metric_matches_target_and_uppercase_is_near_match(run):
    rows = cells(
        *(
            ("a", metric, "1")
            for metric in (
                TARGET_METRIC,
                f" {TARGET_METRIC}",
                TARGET_METRIC.upper(),
                "Lines",
                None,
            )
        )
    )
    assert_rows(
        run(sheets.metric_catalog, sheet_cells=rows),
        [
            (TARGET_METRIC, 2, 2, 1, True, False),
            (TARGET_METRIC.upper(), 1, 1, 1, False, True),
            ("Lines", 1, 1, 1, False, False),
        ],
    )


def test_entity_forward_fill_stops_at_row_without_metric(run):
    sheet = [
        ("a", "m"),
        (None, "m"),
        ("footnote", None),
        (None, "m"),
        ("", "m"),
        (None, "m"),
    ]
    rows = [("f", row_no, *id_values, 1.0) for row_no, id_values in enumerate(sheet)]
    result = run(
        sheets.fill_down_entities, wide_2018=rows, wide_2019=[("f", 9, None, "m", 1.0)]
    )
    assert_rows(
        result.select("row_no", "entity", "recovered"),
        [
            (0, "a", False),
            (1, "a", True),
            (3, None, False),
            (4, "", False),
            (5, "", True),
            (9, None, False),
        ],
    )


def test_name_variant_frequency_ties_resolve_to_lowest_id(run):
    result = run(
        integrity.entity_name_variants,
        **mart({"ói": [1], "OI ": [1, 1], "OI": [1, 1], "O I": [1, 1, 1]}),
    )
    assert_rows(
        result,
        [
            (0, "ói", "OI", 1, "OI "),
            (1, "OI ", "OI", 2, "OI "),
            (2, "OI", "OI", 2, "OI "),
        ],
    )
