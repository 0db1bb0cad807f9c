"""Check reports against hand-calculated results."""

import pytest

from kpimart.operators.market import decompose_mean_change, compute_relative_performance
from kpimart.operators.series import (
    forward_fill_gaps,
    repair_fraction_years,
    fit_trends,
)
from kpimart.operators.summaries import rollup
from kpimart.schema import SERIES_KEYS
from tests.builders import facts
from tests.compare import assert_rows

FIGURES = {
    "2015-01": {"ALGAR": 80, "CLARO": 100, "OI": 0, "OTHER": 60},
    "2015-02": {"ALGAR": 100, "CLARO": 100, "OI": 40, "OTHER": 60},
    "2015-03": {"ALGAR": 50, "OI": 70, "OTHER": 60},
    "2015-05": {"CLARO": 90},
    "2015-06": {"OTHER": 45},
    "2015-07": {"TIM": 90},
}


@pytest.fixture
def one_service(spark):
    rows = [
        (period, "SMP", entity, value)
        for period, values in FIGURES.items()
        for entity, value in values.items()
    ]
    return facts(spark, rows)


def test_market_report(one_service):
    report = compute_relative_performance(
        one_service, ["ALGAR", "CLARO", "OI"]
    ).collect()
    assert [row.month for row in report] == ["2015-02", "2015-03", "2015-05", "2015-06"]
    assert_rows(
        report,
        [
            ("2015-02", 25.0, 0.0, -25.0, None),  # OI's previous value is zero
            ("2015-03", -20.0, -30.0, None, 95.0),
            (
                "2015-05",
                50.0,
                None,
                -60.0,
                None,
            ),  # The previous period is March for the market, February for CLARO
            (
                "2015-06",
                -50.0,
                None,
                None,
                None,
            ),  # Retained because an entity outside the pivot columns has data
        ],
    )


def test_previous_value_crosses_services_by_default(spark):
    rows = [
        ("2015-01", "SCM", 50),
        ("2015-01", "SMP", 100),
        ("2015-02", "SCM", 60),
        ("2015-02", "SMP", 120),
    ]
    facts_df = facts(
        spark, [(period, service, "CLARO", value) for period, service, value in rows]
    )
    assert_rows(
        compute_relative_performance(facts_df, ["CLARO"]), [("2015-02", 20.0, 80.0)]
    )
    assert_rows(
        compute_relative_performance(facts_df, ["CLARO"], series_keys=SERIES_KEYS),
        [("2015-02", 20.0, 0.0)],
    )


def test_constant_series_has_exactly_zero_slope_and_mix_shift(spark):
    constant_df = facts(
        spark,
        [(period, "SMP", entity, 33.3333) for period in FIGURES for entity in "abc"],
    )
    assert {
        (row.slope_per_year, row.r_squared) for row in fit_trends(constant_df).collect()
    } == {(0.0, None)}
    assert {row.mix_shift for row in decompose_mean_change(constant_df).collect()} == {
        0.0
    }


def test_duplicate_facts_do_not_add_entities_or_months(spark):
    duplicates_df = facts(spark, [("2015-02", "SMP", "OI", 1)] * 2)
    assert {row.operators for row in rollup(duplicates_df).collect()} == {1}
    assert {row.period.month for row in forward_fill_gaps(duplicates_df).collect()} == {
        2
    }


def test_only_whole_years_of_fractions_are_repaired(spark):
    periods = "2015-01", "2016-01", "2016-02"
    series = {
        "scaled": (90, 0.9, 0),
        "stray": (90, 0.9, 90),
        "zeros": (90, 0, 0),
        "poor": (3, 1, 1),
        "low": (1, 1, 1),
    }
    rows = [
        (period, "SMP", name, value)
        for name, values in series.items()
        for period, value in zip(periods, values)
    ]
    repaired_df = repair_fraction_years(facts(spark, rows)).filter("repaired")
    assert_rows(repaired_df.select("entity", "value"), [("scaled", 90), ("scaled", 0)])
