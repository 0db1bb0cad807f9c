"""Forecast each series' next value and its risk of a sharp drop.

Values are noisy, with spurious zeros and fractions, so both models use robust features: medians and
clipped deviations from them. All features are backward-looking to avoid leakage.
"""

import datetime
from collections.abc import Sequence

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    exp,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    reverse,
    shiftright,
    sort_array,
    when,
)

from kpimart.operators.series import build_series_window
from kpimart.runtime import checkpointed
from kpimart.schema import GRAIN, SERIES_KEYS

# Clipping limits, in points and in multiples of a series' volatility. Larger deviations are likely data errors.
_MAX_POINTS, _MAX_MOVES = 8.0, 6.0
# Prior that smooths the volatility of short series: the number and size of pseudo-observed changes.
_PRIOR_MOVES, _PRIOR_MOVE_SIZE = 2, 3.0


def _clip(deviation: Column, limit: float) -> Column:
    return greatest(least(deviation, lit(limit)), lit(-limit))


def _trailing_median(window_size: int) -> Column:
    values = sort_array(F.slice("recent", 1, window_size))
    size = least(F.size("recent"), lit(window_size))
    return (values[shiftright(size - 1, 1)] + values[shiftright(size, 1)]) / 2


def _lag_or_oldest(lag: int) -> Column:
    """Return the value ``lag`` observations back, or the oldest value if the series is too short."""
    return coalesce(get("recent", lag), element_at("recent", -1))


def _with_history(facts: DataFrame) -> DataFrame:
    """Add the series' last twelve values (``recent``, newest first), volatility (``usual_move``) and next fact."""
    window = build_series_window(facts).orderBy("period")
    value = col("value").cast("double")
    trailing_window = window.rowsBetween(-23, 0)
    abs_change = F.abs(value - F.lag(value).over(window))
    total_change = (
        coalesce(F.sum("move").over(trailing_window), lit(0.0))
        + _PRIOR_MOVES * _PRIOR_MOVE_SIZE
    )
    return facts.withColumn(
        "move",
        when(abs_change > 2 * _MAX_POINTS, 2 * _MAX_POINTS).otherwise(abs_change),
    ).select(
        *GRAIN,
        "value",
        reverse(collect_list(value).over(window.rowsBetween(-11, 0))).alias("recent"),
        (total_change / (count("move").over(trailing_window) + _PRIOR_MOVES)).alias(
            "usual_move"
        ),
        lead("period").over(window).alias("next_period"),
        lead("value").over(window).alias("next_value"),
    )


def _fit_score_expression(estimator: Predictor, train_df: DataFrame) -> Column:
    """Fit a linear model to ``features`` and ``label`` and return its score expression, or 0 if there is no data."""
    if train_df.isEmpty():
        return lit(0.0)
    model = estimator.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    )
    # Round for reproducibility: the last digits depend on task completion order.
    intercept, *weights = (
        float(f"{weight:.6f}")
        for weight in (model.intercept, *model.coefficients.toArray())
    )
    return sum(
        (weight * col("features")[index] for index, weight in enumerate(weights)),
        lit(intercept),
    )


def _assemble_features(columns: Sequence[Column]) -> Column:
    return array(*columns).alias("features")


def backtest_forecast(facts: DataFrame, test_periods: int = 6) -> DataFrame:
    """Backtest one-step-ahead forecasts on the latest ``test_periods`` periods, training on earlier ones.

    The forecast is the median of the last five values plus a learned linear correction.
    ``baseline`` is the naive forecast, which repeats the previous value.
    """
    rolling_median = col("anchor")
    predictors = [
        *map(_lag_or_oldest, range(4)),
        _trailing_median(3),
        _trailing_median(12),
    ]
    examples = checkpointed(
        _with_history(facts)
        .dropna(subset="next_period")
        .withColumn("anchor", _trailing_median(5))
        .select(
            col("next_period").alias("period"),
            *SERIES_KEYS,
            col("next_value").alias("actual"),
            col("value").alias("baseline"),
            rolling_median,
            _assemble_features(
                [
                    _clip(predictor - rolling_median, _MAX_POINTS)
                    for predictor in predictors
                ]
            ),
            _clip(col("next_value") - rolling_median, _MAX_POINTS).alias("label"),
        )
    )
    latest_periods = (
        facts.select("period").distinct().orderBy(desc("period")).limit(test_periods)
    )
    is_test = col("period") >= lit(latest_periods.agg(F.min("period")).first()[0])
    correction = _fit_score_expression(
        LinearRegression(solver="normal", regParam=0.01), examples.filter(~is_test)
    )
    forecast = greatest(least(rolling_median + correction, lit(100.0)), lit(0.0))
    return examples.filter(is_test).select(
        *GRAIN, "actual", "baseline", forecast.alias("forecast")
    )


def backtest_drop_risk(
    facts: DataFrame, since: datetime.date, points: int = 5
) -> DataFrame:
    """Score each fact from ``since`` onward with the ``risk`` of dropping by at least ``points`` in the next month.

    A logistic regression, trained on facts before ``since``, uses how far a value is above its series'
    recent level, scaled by the series' volatility. ``dropped`` is the observed outcome.
    """
    value = col("value").cast("double")
    volatility = col("usual_move")
    deviations = [
        value - points - _trailing_median(12),
        value - points - _trailing_median(5),
        value - _lag_or_oldest(1),
    ]
    dropped = col("value") - col("next_value") >= points
    examples = checkpointed(
        _with_history(facts)
        .filter(col("next_period") == add_months("period", 1))
        .select(
            *GRAIN,
            _assemble_features(
                [
                    *(
                        _clip(deviation / volatility, _MAX_MOVES)
                        for deviation in deviations
                    ),
                    log(volatility),
                ]
            ),
            dropped.cast("double").alias("label"),
        )
    )
    is_test = col("period") >= lit(since)
    logit = _fit_score_expression(
        LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4),
        examples.filter(~is_test),
    )
    risk = 1 / (1 + exp(-logit))
    return examples.filter(is_test).select(
        *GRAIN, (col("label") == 1).alias("dropped"), risk.alias("risk")
    )
