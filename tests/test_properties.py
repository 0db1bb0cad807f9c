"""Property tests for invariants that must hold for any input."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, first

from kpimart.operators import wide
from kpimart.operators.market import compute_relative_performance
from kpimart.operators.star import build_star
from kpimart.schema import GRAIN
from kpimart.sources.tables import read_wide_tables
from tests.builders import facts
from tests.compare import assert_rows

MAX_DECIMAL_VALUE = Decimal("999999.9999")

keys = st.tuples(
    st.sampled_from(["2015-11", "2015-12", "2016-02"]),
    st.sampled_from(["SCM", "SMP"]),
    st.sampled_from(["OI", "TIM"]) | st.text(max_size=3),
)
values = (
    st.none()
    | st.sampled_from([0, 100])
    | st.decimals(-MAX_DECIMAL_VALUE, MAX_DECIMAL_VALUE, places=4)
)
figures = st.dictionaries(keys, values, min_size=25).map(
    lambda mapping: [(*key, mapping[key]) for key in mapping]
)
few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


@few_examples
@given(figures)
def test_star_schema_round_trips_observations(spark, rows):
    observations_df = facts(spark, rows)
    assert_rows(
        build_star(observations_df).facts().select(*GRAIN, "value"), observations_df
    )


@few_examples
@given(figures)
def test_market_report_is_identical_regardless_of_row_order(spark, rows):
    reordered_df = facts(spark, rows[::-1]).repartition(3)
    assert (
        compute_relative_performance(facts(spark, rows)).collect()
        == compute_relative_performance(reordered_df).collect()
    )


def test_unpivot_then_pivot_round_trips(spark, odd_dir):
    tables = read_wide_tables(spark, odd_dir)
    stacked_df = wide.stack_sheets(tables).drop("service")
    id_cols = stacked_df.columns[:5]
    month_cols = stacked_df.columns[5:]
    cell_value = coalesce("text_value", col("number_value").cast("string"))
    pivoted_df = (
        wide.unpivot_months(tables)
        .groupBy(*id_cols)
        .pivot("label", month_cols)
        .agg(first(cell_value, ignorenulls=True))
    )
    assert_rows(
        wide.drop_empty_rows(pivoted_df),
        stacked_df.select(*id_cols, *(col(name).cast("string") for name in month_cols)),
    )
