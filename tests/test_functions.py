"""Tests for parsing and normalising raw labels, numbers and names."""

import datetime
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from kpimart.functions.months import (
    period_to_month_index,
    normalise_label,
    month_index_to_period,
    parse_period,
)
from kpimart.functions.numbers import parse_number, stored_value
from kpimart.functions.text import folded, is_metric, extract_service, strip_whitespace
from kpimart.preset import TELECOM
from tests import plain_workbooks
from tests.builders import TARGET_METRIC, make_df, month

LABEL_PIECES = ["jan", "DEZ", "/15", "/", ".", " ", "\n", "1", "2015-"]
few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="string") -> dict:
    return dict(
        make_df(spark, f"raw {data_type}", [(value,) for value in values])
        .select("raw", expression)
        .collect()
    )


def test_normalises_and_parses_text_labels(spark):
    expected = {
        "jan/15": ("2015-01", month("2015-01")),
        "Fev./15": ("2015-02", month("2015-02")),
        " DEZ /\xa019 ": ("2019-12", month("2019-12")),
        "2015-4": ("2015-4", month("2015-04")),
        "jan/99": ("2099-01", month("2099-01")),
        "jan/2015": ("202015-01", None),
        "jan/XY": ("20xy-01", None),
        **{
            label: (label, None)
            for label in (
                "feb/15",
                "janeiro/15",
                "01/02/15",
                "Total",
                "2015-13",
                "2015",
                "",
            )
        },
    }
    label_and_period = struct(
        normalise_label(col("raw"), lit("text")), parse_period(col("raw"), lit("text"))
    )
    assert evaluate(spark, label_and_period, expected) == expected


def test_period_parsing_depends_on_label_type(spark):
    labels = ["2015-03-17T00:00:00"]
    assert evaluate(spark, parse_period(col("raw"), lit("date")), labels) == {
        labels[0]: month("2015-03")
    }
    assert evaluate(spark, parse_period(col("raw"), lit("text")), labels) == {
        labels[0]: None
    }
    assert evaluate(spark, parse_period(col("raw"), lit("number")), ["201503"]) == {
        "201503": None
    }


def test_parses_localised_month_names(spark):
    french_preset = replace(
        TELECOM,
        month_names=tuple(
            "janv févr mars avr mai juin juil août sept oct nov déc".split()
        ),
    )
    expected = {
        "FÉVR./15": month("2015-02"),
        "août/16": month("2016-08"),
        "fev/15": None,
    }
    assert (
        evaluate(spark, parse_period(col("raw"), lit("text"), french_preset), expected)
        == expected
    )


@few_examples
@given(st.lists(st.lists(st.sampled_from(LABEL_PIECES), max_size=5), min_size=100))
def test_period_parsing_matches_python_reference(spark, label_fragments):
    expected = {
        label: plain_workbooks.period_of("text", label)
        for label in map("".join, label_fragments)
    }
    assert evaluate(spark, parse_period(col("raw"), lit("text")), expected) == expected


def test_month_index_round_trip(spark):
    periods = [
        month("0001-01"),
        month("2015-12"),
        month("2016-01"),
        datetime.date(9999, 12, 1),
    ]
    round_trip = month_index_to_period(period_to_month_index(col("raw")))
    assert evaluate(spark, round_trip, periods, "date") == dict(zip(periods, periods))


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    valid_inputs = {
        "97.5": 97.5,
        "1e2": 100.0,
        "5.": 5.0,
        ".5": 0.5,
        "\t+8 \n": 8.0,
        "-0": 0.0,
    }
    invalid_inputs = [
        "",
        ".",
        "-",
        "ND",
        "97,5",
        "97%",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1e999",
        "1e",
        "1_0",
        "９７",
        "1\xa0",
    ]
    expected = {**valid_inputs, **dict.fromkeys([*invalid_inputs, "9" * 50_000 + "x"])}
    assert evaluate(spark, parse_number(col("raw")), expected) == expected


def test_stored_value_is_null_on_decimal_overflow(spark):
    expected = {
        999999.99994: Decimal("999999.9999"),
        999999.99995: None,
        -1e6: None,
        float("inf"): None,
    }
    assert evaluate(spark, stored_value(col("raw")), expected, "double") == expected


@few_examples
@given(st.lists(st.integers(-(10**10) + 1, 10**10 - 2), min_size=100))
def test_stored_value_rounds_half_away_from_zero(spark, unscaled_values):
    ties = [
        (Decimal(unscaled) + Decimal("0.5")) / 10_000 for unscaled in unscaled_values
    ]
    expected = {
        float(tie): tie.quantize(Decimal("0.0001"), ROUND_HALF_UP) for tie in ties
    }
    assert evaluate(spark, stored_value(col("raw")), expected, "double") == expected


def test_strip_whitespace_matches_python_strip(spark):
    padded = [f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(0x3100)]
    assert evaluate(spark, strip_whitespace(col("raw")), padded) == {
        text: text.strip() for text in padded
    }


def test_metric_match_is_exact_after_stripping(spark):
    expected = {
        TARGET_METRIC: True,
        f"\xa0{TARGET_METRIC}\t": True,
        TARGET_METRIC.lower(): False,
        f"{TARGET_METRIC} 2": False,
        None: None,
    }
    assert evaluate(spark, is_metric(col("raw"), TARGET_METRIC), expected) == expected


def test_service_is_truncated_to_three_characters_by_default(spark):
    full_code_preset = replace(TELECOM, service_pattern="^([A-Za-z]+)")
    service_codes = struct(
        extract_service(col("raw")), extract_service(col("raw"), full_code_preset)
    )
    expected = {
        "STFC2013.ods": ("STF", "STFC"),
        "SMP2015.ods": ("SMP", "SMP"),
        "a": ("a", "a"),
    }
    assert evaluate(spark, service_codes, expected) == expected


def test_normalises_case_accents_and_whitespace(spark):
    expected = {" São\xa0 João\t": "SAO JOAO", "ÇA": "CA", "": "", None: None}
    assert evaluate(spark, folded(col("raw")), expected) == expected
