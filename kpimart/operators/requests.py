"""Weight and reconcile published rates using the request counts published with them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from kpimart.operators.cells import pivot_latest_values
from kpimart.preset import TELECOM, Preset
from kpimart.schema import MARKET_KEYS


def compute_weighted_market_mean(
    cells: DataFrame, preset: Preset = TELECOM
) -> DataFrame:
    """Compute each market's request-weighted mean rate and the unweighted mean across operators.

    Only operators with a rate between 0 and 100 and a positive request count are included.
    """
    rate, weight = col("rate"), col("received")
    metrics_df = pivot_latest_values(
        cells,
        {"rate": preset.target_metric, "received": preset.received_metric},
        preset,
    )
    return (
        metrics_df.filter(rate.between(0, 100) & (weight > 0))
        .groupBy(*MARKET_KEYS)
        .agg(
            count("*").alias("operators"),
            F.sum(weight).alias("requests"),
            avg(rate).alias("plain_mean"),
            (F.sum(rate * weight) / F.sum(weight)).alias("weighted_mean"),
        )
    )


def find_rate_discrepancies(
    cells: DataFrame, tolerance: float = 0.5, preset: Preset = TELECOM
) -> DataFrame:
    """Return the rates that differ from ``100 * answered / received`` by more than ``tolerance`` percentage points."""
    metrics = {
        "rate": preset.target_metric,
        "received": preset.received_metric,
        "answered": preset.answered_metric,
    }
    # Round to six decimal places so floating-point noise cannot push a difference over the tolerance.
    abs_diff = F.round(F.abs(col("rate") - col("implied_rate")), 6)
    return (
        pivot_latest_values(cells, metrics, preset)
        .withColumn("implied_rate", try_divide(100 * col("answered"), col("received")))
        .filter((col("received") > 0) & (abs_diff > tolerance))
    )
