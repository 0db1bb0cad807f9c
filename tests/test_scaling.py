"""Check that query plans scale and results are independent of partitioning."""

import random
import re

import pytest
from pyspark.sql import DataFrame

from kpimart.operators import wide
from kpimart.operators.groups import broadcast_if_small, join_summary
from kpimart.operators.numbering import number_rows
from kpimart.queries import expected_sql, loads, market, series, sheets
from kpimart.sources.tables import read_wide_tables
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs: use Spark's default skew handling, no auto-broadcast and a 16 KB skew threshold."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    keys = random.Random(1).sample(range(10**6), 500)
    numbered_df = number_rows(
        make_df(spark, "key long", zip(keys)).repartition(5), ["key"], "id", after=2**40
    )
    assert_rows(numbered_df, zip(sorted(keys), range(2**40 + 1, 2**41)))


@pytest.mark.parametrize(
    ("query", "partitions"),
    [
        (loads.reading_history, 8),
        (loads.reading_history, 90),
        (loads.star_dimensions, 8),
        (loads.fact_keys, 8),
    ],
)
def test_results_are_independent_of_shuffle_partition_count(
    spark, odd_dir, many_partitions, configure, query, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    assert_matches_sql(query(spark, odd_dir), expected_sql(query), odd_dir)


@pytest.mark.parametrize("block_rows", [1, 3])
def test_forward_fill_crosses_block_boundaries(spark, odd_dir, block_rows):
    filled_df = wide.forward_fill_entities(read_wide_tables(spark, odd_dir), block_rows)
    assert_matches_sql(filled_df, expected_sql(sheets.fill_down_entities), odd_dir)


@pytest.fixture
def one_market(spark) -> DataFrame:
    """Return facts for a single month and service, with a third of the values tied."""
    return spark.range(60_000).selectExpr(
        "date_from_unix_date(int(id div 60000)) AS period",
        "'SCM' AS service",
        "md5(string(id)) AS entity",
        "CAST(if(id < 20000, 40, id / 1000) AS decimal(10, 4)) AS value",
    )


def test_join_summary_splits_skewed_partition(spark, as_if_large):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id < 20000, 0, id) AS key", "md5(string(id)) AS payload"
    )
    assert "skew=true" in get_final_plan(
        join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_broadcast_if_small_respects_row_limit(spark, as_if_large):
    df = spark.range(100)
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(broadcast_if_small(df, max_rows=100), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(broadcast_if_small(df, max_rows=99), "id")
    )


@pytest.mark.parametrize(
    "query",
    [
        series.year_over_year,
        series.fill_series_gaps,
        series.value_outliers,
        series.series_trend,
        series.level_shifts,
        series.below_market_streaks,
        market.entity_change,
        market.market_gap,
        market.relative_performance,
    ],
)
def test_time_series_queries_reuse_entity_join_shuffle(
    spark, small_dir, as_if_large, query
):
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*entity#",
        get_executed_plan(query(spark, small_dir)),
    )


def test_metric_filter_is_pushed_down(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(sheets.weighted_market_mean(spark, small_dir))
    assert re.search(r"PushedFilters: [^\n]*StringContains\(metric", plan)
