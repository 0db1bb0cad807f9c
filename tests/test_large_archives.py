"""Tests for partition sizing and skew: sheet cells compress so well that one input split can overload a task."""

from collections.abc import Iterator
from itertools import groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from kpimart.operators import groups, star
from kpimart.operators.cells import get_latest_values
from kpimart.operators.requests import find_rate_discrepancies
from kpimart.operators.sheet_audit import find_observation_conflicts
from kpimart.preset import TELECOM
from kpimart.queries import expected_sql, loads, sheets
from tests.builders import month
from tests.compare import assert_matches_sql, assert_rows

METRICS = (TELECOM.target_metric, TELECOM.received_metric, TELECOM.answered_metric)
OPERATORS = 500


@pytest.fixture
def rows_per_task(monkeypatch):
    return lambda n_rows: monkeypatch.setattr(groups, "ROWS_PER_TASK", n_rows)


@pytest.fixture
def with_large_operators(spark, odd_dir, rows_per_task) -> str:
    """Return the edge-case data directory, lowering ``ROWS_PER_TASK`` so that only some entities count as skewed."""
    entity_counts_df = (
        spark.read.parquet(f"{odd_dir}/sheet_cells.parquet")
        .dropna(subset="entity")
        .groupBy("entity")
        .count()
    )
    min_count, max_count = entity_counts_df.agg(F.min("count"), F.max("count")).first()
    assert min_count < max_count
    rows_per_task(5 * (min_count + max_count))
    return odd_dir


@pytest.fixture
def one_split(spark) -> DataFrame:
    """Return synthetic cells in a single partition; each entity reports 50 for three metrics over twelve months."""
    return spark.range(OPERATORS * 36, numPartitions=1).selectExpr(
        "concat('SMP2015_', id div 360, '.ods') AS file_name",
        "int(id div 12) AS row_no",
        "int(id % 12) AS col_no",
        "concat('operator ', id div 36) AS entity",
        f"array{METRICS}[int(id div 12 % 3)] AS metric",
        "concat('2015-', id % 12 + 1) AS label",
        "'text' AS label_type",
        "'50' AS raw_value",
    )


def max_partition_rows(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_repartition_bounds_partition_size_and_splits_only_skewed_keys(
    spark, rows_per_task
):
    rows_per_task(500)
    df = spark.range(12_000).selectExpr(
        "id", "if(id < 3000, 0, if(id < 6000, null, id div 5)) AS key"
    )
    non_skewed_df, skewed_df = groups.repartition_by_key(df, "key", scatter_by=["id"])
    assert_rows(non_skewed_df.unionByName(skewed_df), df)
    assert_rows(skewed_df.select("key").distinct(), [(0,), (None,)])
    assert non_skewed_df.select("key", spark_partition_id()).distinct().count() == 1200
    assert max(max_partition_rows(non_skewed_df), max_partition_rows(skewed_df)) < 750


def test_latest_values_are_contiguous_per_series(one_split):
    rows = get_latest_values(one_split).collect()
    runs = groupby(rows, key=lambda row: (row.service, row.entity, row.metric))
    assert [len(list(run)) for _, run in runs] == [12] * (3 * OPERATORS)


def aggregate_row_counts(node) -> Iterator[int]:
    """Yield the output row count of each aggregate node in an executed plan."""
    if node.nodeName().endswith("Aggregate"):
        yield node.metrics().apply("numOutputRows").value()
    for i in range(node.children().size()):
        yield from aggregate_row_counts(node.children().apply(i))


def test_single_cell_keys_are_excluded_from_distinct_counts(one_split, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicate_df = one_split.filter("row_no = 0 AND col_no = 0").withColumn(
        "file_name", lit("SMP2016.ods")
    )
    conflicts_df = find_observation_conflicts(
        one_split.unionByName(duplicate_df.withColumn("raw_value", lit("60")))
    )
    assert_rows(
        conflicts_df, [(month("2015-01"), "SMP", "operator 0", 2, 2, 2, 50, 60)]
    )
    assert (
        max(aggregate_row_counts(conflicts_df._jdf.queryExecution().executedPlan()))
        <= 6
    )


def test_conflicts_match_reference_sql_with_skewed_entities(
    spark, with_large_operators
):
    query = sheets.observation_conflicts
    assert_matches_sql(
        query(spark, with_large_operators), expected_sql(query), with_large_operators
    )


def test_rates_are_sorted_only_in_bounded_partitions(one_split, rows_per_task):
    rows_per_task(1200)
    discrepancies_df = find_rate_discrepancies(one_split)
    plan_above_scan, _ = (
        discrepancies_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Range (")
    )
    assert "Sort" not in plan_above_scan.rpartition("Exchange")[2]
    assert max_partition_rows(discrepancies_df) < 800
    assert_rows(
        discrepancies_df.groupBy("rate", "implied_rate").count(),
        [(50.0, 100.0, 12 * OPERATORS)],
    )


@pytest.mark.parametrize(
    "query", [sheets.rate_reconciliation, sheets.weighted_market_mean]
)
def test_request_queries_match_reference_sql_with_skewed_entities(
    spark, with_large_operators, query
):
    assert_matches_sql(
        query(spark, with_large_operators), expected_sql(query), with_large_operators
    )
