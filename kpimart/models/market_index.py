"""A market index adjusted for operator entries, exits and missing months.

For each service, the two-way fixed effects model ``value = entity effect + period effect`` is fitted by least
squares. Eliminating the entity effects leaves one normal equation per period, whose coefficients are sums over
series. Spark aggregates those sums, so the system to solve grows with the number of periods, not operators.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from kpimart.functions.months import period_to_month_index, month_index_to_period
from kpimart.operators.star import keys_with_entity_id
from kpimart.runtime import register_module_by_value
from kpimart.schema import SERIES_KEYS

register_module_by_value(__name__)

_SUM_COLUMNS = ("overlap", "facts", "total", "excess")
_TERMS_SCHEMA = "service string, month int, other int, " + ", ".join(
    f"{name} double" for name in _SUM_COLUMNS
)
_SOLUTION_SCHEMA = "service string, month int, base int, facts long, raw_mean double, adjusted_mean double"


def _compute_equation_terms(service: str, series: pd.DataFrame) -> pd.DataFrame:
    """Compute the normal equation terms for a batch of series, per pair of months that share a series.

    ``overlap`` is the sum of ``1 / series length``. Diagonal entries also hold the month's fact count (``facts``),
    sum of values (``total``) and sum of deviations from the series means (``excess``).
    """
    months, month_idx = np.unique(
        np.concatenate(series["months"].to_list()), return_inverse=True
    )
    lengths = series["months"].map(len).to_numpy()
    series_idx = np.repeat(np.arange(len(series)), lengths)
    values = np.concatenate(series["values"].to_list())
    demeaned = values - (np.bincount(series_idx, values) / lengths)[series_idx]

    incidence = np.zeros((len(series), len(months)))
    incidence[series_idx, month_idx] = 1
    overlap = incidence.T @ (incidence / lengths[:, None])
    row_idx, col_idx = np.nonzero(overlap)
    sum_weights = {"facts": None, "total": values, "excess": demeaned}
    sums = {
        name: np.bincount(month_idx, weights)[row_idx]
        for name, weights in sum_weights.items()
    }
    return pd.DataFrame(
        {
            "service": service,
            "month": months[row_idx],
            "other": months[col_idx],
            "overlap": overlap[row_idx, col_idx],
            **{name: np.where(row_idx == col_idx, sums[name], 0.0) for name in sums},
        }
    )


def _compute_partial_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for service, series in batch.groupby("service"):
            yield _compute_equation_terms(service, series)


def _find_base_months(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return labels


def _solve_service_index(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve one service's normal equations, fixing the first month of each connected component at its raw mean."""
    periods = terms[terms["month"] == terms["other"]].sort_values("month")
    months = periods["month"].to_numpy()
    counts = periods["facts"].to_numpy()
    overlap = np.zeros((len(months), len(months)))
    overlap[
        np.searchsorted(months, terms["month"]), np.searchsorted(months, terms["other"])
    ] = terms["overlap"]

    base_idx = _find_base_months(overlap > 0)
    is_free = base_idx != np.arange(len(months))
    effect = np.zeros(len(months))
    effect[is_free] = np.linalg.solve(
        (np.diag(counts) - overlap)[np.ix_(is_free, is_free)],
        periods["excess"].to_numpy()[is_free],
    )
    raw_mean = periods["total"].to_numpy() / counts
    return periods[["service", "month"]].assign(
        base=months[base_idx],
        facts=counts.astype("int64"),
        raw_mean=raw_mean,
        adjusted_mean=raw_mean[base_idx] + effect,
    )


def adjusted_market_index(facts: DataFrame) -> DataFrame:
    """Return the raw mean and the mean adjusted for the mix of reporting operators, per service and period.

    The adjusted mean is the raw mean of ``base_period`` plus the fitted change since then. The base is the earliest
    period connected to the current one through shared operators.
    """
    fact = struct(
        period_to_month_index(col("period")).alias("months"),
        col("value").cast("double").alias("values"),
    )
    series = facts.groupBy(*keys_with_entity_id(facts, SERIES_KEYS)).agg(
        collect_list(fact).alias("facts")
    )
    return (
        series.select("service", "facts.months", "facts.values")
        .mapInPandas(_compute_partial_terms, _TERMS_SCHEMA)
        .groupBy("service", "month", "other")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .groupBy("service")
        .applyInPandas(_solve_service_index, _SOLUTION_SCHEMA)
        .select(
            "service",
            month_index_to_period(col("month")).alias("period"),
            month_index_to_period(col("base")).alias("base_period"),
            "facts",
            "raw_mean",
            "adjusted_mean",
        )
    )
