"""Validate models and approximations against brute-force results and held-out data."""

import bisect
import datetime
import itertools
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kpimart.models.market_index import adjusted_market_index
from kpimart.models.outlook import backtest_drop_risk, backtest_forecast
from kpimart.models.peers import find_nearest_peers
from kpimart.models.segments import segment_series
from kpimart.models.successor import get_latest_revisions, fit_scale_links, unify_series
from kpimart.operators.sheet_audit import estimate_entity_counts
from kpimart.operators.star import build_star
from kpimart.operators.summaries import approx_percentile_ranks, approx_quantiles
from kpimart.queries import modelling
from kpimart.schema import GRAIN, VALUE_TYPE
from kpimart.sources.tables import SCHEMAS, read_star, read_table
from tests.builders import facts, make_df, month
from tests.compare import assert_rows

MONTHS_2019 = [f"2019-{number:02d}" for number in range(1, 13)]


def profiles_as_facts(spark, profiles: dict[tuple[str, str], list[float]]):
    rows = [
        (period, *key, value)
        for key, values in profiles.items()
        for period, value in zip(MONTHS_2019, values)
    ]
    return facts(spark, rows)


def corrupt_values_from(df, period: str):
    corrupted_value = when(col("period") >= month(period), col("value") / 2).otherwise(
        col("value")
    )
    return df.withColumn("value", corrupted_value.cast(VALUE_TYPE))


def test_market_index_matches_full_least_squares_fit(spark, small_dir):
    facts_pdf = (
        read_star(spark, small_dir)
        .valued_facts()
        .select(*GRAIN, col("value").cast("double"))
        .toPandas()
    )
    expected = []
    for service, service_pdf in facts_pdf.groupby("service"):
        period_dummies = pd.get_dummies(service_pdf.period)
        design_matrix = np.hstack(
            [period_dummies, pd.get_dummies(service_pdf.entity)]
        ).astype(float)
        effects = np.linalg.lstsq(design_matrix, service_pdf.value)[0]
        stats = service_pdf.groupby("period").value.agg(["size", "mean"])
        for effect, (period, size, mean) in zip(effects, stats.itertuples()):
            expected.append(
                (
                    service,
                    period,
                    stats.index[0],
                    size,
                    mean,
                    stats["mean"].iloc[0] + effect - effects[0],
                )
            )
    assert_rows(modelling.adjusted_market_index(spark, small_dir), expected)


def test_market_index_rebases_when_no_entity_links_periods(spark, many_partitions):
    rows = [
        (0, "a", 10),
        (2, "a", 14),
        (2, "b", 50),
        (4, "b", 51),
        (1, "c", 70),
        (3, "c", 60),
        (5, "d", 5),
    ]
    index_df = adjusted_market_index(
        facts(spark, [(MONTHS_2019[i], "SMP", *rest) for i, *rest in rows])
    )
    actual_df = index_df.select(
        F.month("period"), F.month("base_period"), "adjusted_mean"
    )
    assert_rows(
        actual_df,
        [
            (1, 1, 10.0),
            (3, 1, 14.0),
            (5, 1, 15.0),
            (2, 2, 70.0),
            (4, 2, 60.0),
            (6, 6, 5.0),
        ],
    )


def test_nearest_peers_are_exact_for_small_service(spark):
    rng = random.Random(1)
    profiles = {
        ("SCM", f"varied {i}"): [rng.randrange(9000, 9999) / 100 for _ in MONTHS_2019]
        for i in range(20)
    }
    profiles |= {("SCM", f"perfect {i}"): [100] * 12 for i in range(12)}
    profiles |= {
        ("SMP", "a"): [1] * 12,
        ("SMP", ""): [999999] * 12,
        ("STF", "alone"): [1] * 12,
    }
    expected = []
    for (service, entity), profile in profiles.items():
        neighbors = sorted(
            (float(np.linalg.norm(np.subtract(profile, peer_profile))), peer)
            for (peer_service, peer), peer_profile in profiles.items()
            if peer_service == service and peer != entity
        )
        expected += [
            (service, entity, rank, peer, distance)
            for rank, (distance, peer) in enumerate(neighbors[:5], 1)
        ]
    profiles["SCM", "a month short"] = [100] * 11
    assert_rows(find_nearest_peers(profiles_as_facts(spark, profiles), 2019), expected)


def test_nearest_peers_have_high_recall_for_large_service(spark):
    rng = np.random.default_rng(1)
    values = np.around(rng.normal(80, 10, (5000, 1)) + rng.normal(0, 3, (5000, 12)), 2)
    facts_df = profiles_as_facts(
        spark, {("SCM", str(i)): row for i, row in enumerate(values)}
    )
    peers = (
        find_nearest_peers(facts_df, 2019, cell_size=512)
        .toPandas()
        .astype({"entity": int, "peer": int})
    )

    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(values - profile, axis=1), 5)[5]
            for profile in values
        ]
    )
    assert len(peers.drop_duplicates(["entity", "peer"])) == 5 * len(values)
    assert np.allclose(
        peers.distance,
        np.linalg.norm(values[peers.entity] - values[peers.peer], axis=1),
    )
    assert np.mean(peers.distance <= kth_distances[peers.entity] + 1e-9) >= 0.95


def test_nearest_peers_query_meets_recall_bound_for_large_service(spark, tmp_path):
    values = np.around(np.random.default_rng(2).normal(80, 5, (6000, 12)), 2)
    star = build_star(
        profiles_as_facts(spark, {("SCM", str(i)): row for i, row in enumerate(values)})
    )
    for name, table in star.tables.items():
        table.write.parquet(f"{tmp_path}/mart_{name}.parquet")
    peers = (
        modelling.nearest_peers(spark, str(tmp_path)).toPandas().astype({"entity": int})
    )

    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(values - profile, axis=1), 5)[5]
            for profile in values
        ]
    )
    assert (
        len(peers) == 5 * len(values)
        and np.mean(peers.distance <= kth_distances[peers.entity] + 1e-9) >= 0.9
    )


def test_forecast_beats_naive_baseline_without_data_leakage(spark, medium_dir):
    forecast_df = modelling.next_month_forecast(spark, medium_dir)
    result = forecast_df.toPandas().astype({"actual": float, "baseline": float})
    assert (
        sorted(set(result.period)) == list(map(month, MONTHS_2019[6:]))
        and result.forecast.between(0, 100).all()
    )
    assert (result.forecast - result.actual).abs().mean() <= 0.9 * (
        result.baseline - result.actual
    ).abs().mean()

    corrupted_df = backtest_forecast(
        corrupt_values_from(read_star(spark, medium_dir).valued_facts(), "2019-09")
    )
    assert_rows(
        *(
            df.filter("period <= '2019-09-01'").drop("actual")
            for df in (corrupted_df, forecast_df)
        )
    )


def test_drop_risk_meets_auc_bound_without_data_leakage(spark, medium_dir):
    scores_df = modelling.drop_risk_scores(spark, medium_dir)
    result = scores_df.toPandas()
    positives = result.dropped.sum()
    negatives = (~result.dropped).sum()
    auc = (
        result.risk.rank()[result.dropped].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert (
        auc >= 0.8
        and result.risk.between(0, 1).all()
        and result.period.min() == month("2019-01")
    )

    corrupted_df = backtest_drop_risk(
        corrupt_values_from(read_star(spark, medium_dir).valued_facts(), "2019-02"),
        month("2019-01"),
    )
    assert_rows(
        *(
            df.filter("period = '2019-01-01'").drop("dropped")
            for df in (corrupted_df, scores_df)
        )
    )


@pytest.mark.parametrize("months", [0, 2, 12])
def test_models_handle_empty_or_constant_input(spark, months):
    constant_df = profiles_as_facts(
        spark, {("SMP", "a"): [120] * months, ("SMP", "b"): [120] * months}
    )
    assert [row.forecast for row in backtest_forecast(constant_df).collect()] == [
        100.0
    ] * 2 * min(max(months - 1, 0), 6)
    risks = backtest_drop_risk(
        constant_df, datetime.date(2019, max(months - 1, 1), 1)
    ).collect()
    assert len(risks) == min(months, 2) and all(0 <= row.risk <= 0.5 for row in risks)
    assert [row.segment for row in segment_series(constant_df).collect()] == [1, 1] * (
        months // 12
    )


def test_segments_are_compact_converged_and_ordered_by_level(spark, medium_dir):
    result = modelling.operator_segments(spark, medium_dir).toPandas()
    features = result[["level", "volatility"]]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.level.is_monotonic_increasing
    )
    assert np.mean(squared_distances.argmin(axis=1) + 1 == result.segment) >= 0.99
    assert (
        squared_distances[np.arange(len(result)), result.segment - 1].sum()
        <= 0.35 * (points**2).to_numpy().sum()
    )


@pytest.fixture(scope="module")
def markets(spark):
    """Return facts for markets of varying size and their sorted values by period. About a third are tied at 100."""
    rng = random.Random(1)
    facts_df = facts(
        spark,
        [
            (
                period,
                "SCM",
                str(i),
                rng.choice([100, rng.randrange(10**6) / 10**4, -rng.randrange(50)]),
            )
            for period, size in zip(MONTHS_2019, (1, 2, 7, 300, 30_000))
            for i in range(size)
        ],
    ).repartition(8)
    values_by_period = defaultdict(list)
    for row in facts_df.collect():
        values_by_period[row.period].append(row.value)
    return facts_df, {
        period: sorted(values) for period, values in values_by_period.items()
    }


def test_approx_quantiles_are_within_rank_tolerance(markets):
    facts_df, values_by_period = markets
    result = approx_quantiles(facts_df).collect()
    assert {row.period: row.facts for row in result} == {
        period: len(values) for period, values in values_by_period.items()
    }
    for row, percentile in itertools.product(result, (10, 50, 90)):
        sorted_values = values_by_period[row.period]
        value = row[f"p{percentile}"]
        tolerance = 0.01 * row.facts + 1
        min_rank = sorted_values.index(value) + 1
        max_rank = bisect.bisect_right(sorted_values, value)
        assert (
            min_rank - tolerance <= percentile / 100 * row.facts <= max_rank + tolerance
        )


def test_approx_percentile_ranks_are_within_tolerance_and_monotonic(markets):
    facts_df, values_by_period = markets
    result = approx_percentile_ranks(facts_df).toPandas()
    assert len(result) == sum(map(len, values_by_period.values()))
    for period, market in result.sort_values("value").groupby("period"):
        exact_ranks = [
            bisect.bisect_right(values_by_period[period], value) / len(market)
            for value in market.value
        ]
        assert (market.percentile - exact_ranks).abs().max() <= 0.006
        assert (
            market.percentile.is_monotonic_increasing
            and market.groupby("value").percentile.nunique().max() == 1
        )


def test_estimated_entity_counts_are_within_tolerance(spark, odd_dir):
    high_cardinality_df = spark.range(150_000).selectExpr(
        "if(id < 100000, 'SMP', 'SCM') AS file_name",
        "string(id % 90000) AS entity",
        "'Big' AS metric",
        "'1' AS raw_value",
    )
    cells_df = (
        read_table(spark, odd_dir, "sheet_cells")
        .select(*high_cardinality_df.columns)
        .union(high_cardinality_df)
    )
    distinct_entities = defaultdict(set)
    for row in cells_df.dropna().collect():
        for service in (row.file_name[:3], None):
            distinct_entities[row.metric.strip(), service].add(row.entity)
    estimates = {
        (row.metric, row.service): row.operators
        for row in estimate_entity_counts(cells_df).collect()
    }
    assert estimates == pytest.approx(
        {key: len(names) for key, names in distinct_entities.items()}, rel=0.03
    )


def test_successor_values_are_converted_to_legacy_scale(spark):
    levels = {"a": 50, "b": 70, "c": 80}
    ground_truth = {
        ("SMP", name): list(range(level, level + 12)) for name, level in levels.items()
    }
    legacy_df = profiles_as_facts(
        spark, {key: values[:6] for key, values in ground_truth.items()}
    )
    # The successor metric counts complaints, so it is negatively correlated with the legacy metric.
    complaints = {
        key: [(200 - value) / 10 for value in values]
        for key, values in ground_truth.items()
    }
    successor_df = profiles_as_facts(
        spark, {**complaints, ("SMP", "newcomer"): [14], ("TV", "a"): [3]}
    )

    links_df = fit_scale_links(legacy_df, successor_df).select(
        "service", "pairs", "slope", "intercept", "linkable"
    )
    assert_rows(
        links_df, [("SMP", 18, -10.0, 200.0, True), ("TV", 0, None, None, False)]
    )
    expected = [
        (
            month(period),
            *key,
            float(value),
            "legacy" if period < "2019-07" else "successor",
        )
        for key, values in ground_truth.items()
        for period, value in zip(MONTHS_2019, values)
    ]
    expected += [
        (month(MONTHS_2019[0]), "SMP", "newcomer", 60.0, "successor"),
        (month(MONTHS_2019[0]), "TV", "a", None, "successor"),
    ]
    assert_rows(unify_series(legacy_df, successor_df).drop("published_value"), expected)


def test_get_latest_revisions_keeps_latest_valid_revision(spark):
    revisions = [
        ("STFC", "OI", 70.0),
        ("STF", "OI", 100.0),
        ("STFC", "OI", 100.1),
        ("STFC", "OI", float("nan")),
    ]
    revisions += [("SMP", "", 0.0), ("SMP", None, 5.0), ("SMP", "x" * 101, 5.0)]
    rows = [(i, month("2019-01"), *revision) for i, revision in enumerate(revisions)]
    latest_df = get_latest_revisions(
        make_df(spark, SCHEMAS["successor_figures"], rows * 2)
    )
    assert_rows(latest_df.drop("period"), [("STF", "OI", 100.0), ("SMP", "", 0.0)])


def test_unified_series_preserves_legacy_facts_and_recovers_held_out_months(
    spark, medium_dir
):
    legacy_df = (
        read_star(spark, medium_dir)
        .valued_facts()
        .select(*GRAIN, col("value").cast("double"))
    )
    unified_df = modelling.successor_series_unification(spark, medium_dir)
    assert_rows(
        unified_df.filter("source = 'legacy'").select(*GRAIN, "value"), legacy_df
    )

    successor_df = get_latest_revisions(
        read_table(spark, medium_dir, "successor_figures")
    )
    predicted_df = unify_series(
        legacy_df.filter("period <= '2019-06-01'"), successor_df
    ).filter("source = 'successor'")
    joined_df = predicted_df.join(
        legacy_df.withColumnRenamed("value", "truth"), list(GRAIN)
    )
    pdf = joined_df.filter(
        "truth BETWEEN 2 AND 100 AND published_value >= 2"
    ).toPandas()
    linked_bias, raw_bias = (
        (pdf[name] - pdf.truth).groupby(pdf.service).mean()
        for name in ("value", "published_value")
    )
    assert (
        len(linked_bias) == 3
        and (linked_bias.abs() < 1).all()
        and (raw_bias.abs() > 3).all()
    )
