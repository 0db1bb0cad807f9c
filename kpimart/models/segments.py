"""Segment operators by the level and volatility of their response rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from kpimart.functions.numbers import mean_from_sum
from kpimart.operators.star import keys_with_entity_id
from kpimart.runtime import checkpointed
from kpimart.schema import SERIES_KEYS

_FEATURE_COLUMNS = ("level", "volatility")
# A standard deviation below this is floating-point noise in a constant feature.
_STDDEV_EPSILON = 1e-9


def segment_series(
    facts: DataFrame, n_segments: int = 5, min_months: int = 12, seed: int = 1
) -> DataFrame:
    """Cluster the series by mean and standard deviation, both standardised, with k-means.

    Segments are numbered from 1 in ascending order of mean level.
    """
    series = checkpointed(
        facts.groupBy(*keys_with_entity_id(facts, SERIES_KEYS))
        .agg(
            count("*").alias("months"),
            mean_from_sum(F.sum("value"), count("*")).alias("level"),
            stddev_pop("value").alias("volatility"),
        )
        .filter(col("months") >= min_months)
        .select(*SERIES_KEYS, *_FEATURE_COLUMNS)
    )
    series_count, *feature_stats = series.agg(
        count("*"), *(struct(avg(name), stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    if series_count == 0:
        return series.withColumn("segment", lit(1))

    standardised = (
        (col(name) - mean) / stddev if stddev > _STDDEV_EPSILON else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    )
    features_df = series.withColumn("features", array_to_vector(array(*standardised)))
    clustered = (
        KMeans(k=n_segments, seed=seed, maxIter=100, tol=2e-3)
        .fit(features_df)
        .transform(features_df)
    )

    cluster_levels = (
        clustered.groupBy("prediction").agg(avg("level").alias("level")).collect()
    )
    sorted_cluster_ids = [
        row.prediction
        for row in sorted(cluster_levels, key=lambda row: (row.level, row.prediction))
    ]
    segment = array_position(lit(sorted_cluster_ids), col("prediction")).cast("int")
    return clustered.select(*SERIES_KEYS, *_FEATURE_COLUMNS, segment.alias("segment"))
