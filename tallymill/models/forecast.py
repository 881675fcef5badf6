"""Daily order count forecasts by region.

Spark aggregates orders into daily counts, so the size of each region's time series is bounded by
its date range. Each series is fitted in a single task using Poisson regression with trend,
day-of-week and annual seasonality features. Every day has a nonzero sample weight, and the same
model is used for regions of all sizes.
"""

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAYS_PER_YEAR = 365.25
# Age in days at which a sample weight decays to one half. The trend is damped on the same scale.
_MEMORY_DAYS = 2 * _DAYS_PER_YEAR
# Days are downweighted while the cumulative fraction of orders is small, with this value as the
# soft threshold. This keeps the empty years after a mistyped date from distorting the fit.
_START_THRESHOLD_FRACTION = 0.02
# Zero-count days added before the first order. They are weighted by the same rule, so they only
# matter when there are few orders.
_LEAD_IN_DAYS = 182
# Shrinks coefficients towards zero when there are too few orders or days to identify them.
_RIDGE_PENALTY = 10.0
_NEWTON_STEPS = 25


def forecast_daily_orders(
    orders: DataFrame, start_date: datetime.date, days: int = 28
) -> DataFrame:
    """Forecast ``days`` days from ``start_date`` for each region that has earlier orders.

    The result has ``region``, ``forecast_date``, ``actual_orders`` and ``predicted_orders``. Orders
    on or after ``start_date`` are used only for the actual counts.
    """
    day_offset = F.datediff("order_date", F.lit(start_date))
    return (
        orders.filter(F.col("order_date") < start_date + datetime.timedelta(days))
        .groupBy("region", day_offset.alias("day"))
        .agg(F.count("*").alias("orders"))
        .groupBy("region")
        .applyInArrow(
            lambda series: _forecast_region(series, days),
            "region string, day int, actual_orders bigint, predicted_orders double",
        )
        .select(
            "region",
            F.date_add(F.lit(start_date), "day").alias("forecast_date"),
            "actual_orders",
            "predicted_orders",
        )
    )


def _forecast_region(series: pa.Table, days: int) -> pa.Table:
    offsets = series["day"].to_numpy()
    counts = series["orders"].to_numpy()
    is_past = offsets < 0
    predicted = (
        _predict(_build_daily_counts(offsets[is_past], counts[is_past]), days)
        if is_past.any()
        else np.zeros(0)
    )
    actual = np.bincount(offsets[~is_past], counts[~is_past], minlength=days)[
        : len(predicted)
    ]
    return pa.table(
        {
            "region": pa.repeat(series["region"][0], len(predicted)),
            "day": np.arange(len(predicted), dtype=np.int32),
            "actual_orders": actual.astype(np.int64),
            "predicted_orders": predicted,
        }
    )


def _build_daily_counts(offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return daily order counts up to the forecast start, filling missing days with zero."""
    return np.bincount(-1 - offsets, counts, minlength=_LEAD_IN_DAYS - offsets.min())[
        ::-1
    ]


def _predict(counts: np.ndarray, days: int) -> np.ndarray:
    offsets = np.arange(-len(counts), days)
    age = -offsets / _MEMORY_DAYS
    angle = 2 * np.pi * offsets / _DAYS_PER_YEAR
    features = [np.ones(len(offsets)), np.arcsinh(-age) * _MEMORY_DAYS / _DAYS_PER_YEAR]
    features += [offsets % 7 == weekday for weekday in range(7)]
    features += [
        trig_fn(harmonic * angle) for harmonic in (1, 2) for trig_fn in (np.sin, np.cos)
    ]
    train_features, forecast_features = np.split(
        np.column_stack(features), [len(counts)]
    )

    cum_fraction = (counts.cumsum() + 1) / (counts.sum() + 1)
    weights = (cum_fraction / (cum_fraction + _START_THRESHOLD_FRACTION)) ** 2 / (
        1 + age[: len(counts)] ** 2
    )
    return np.exp(forecast_features @ _fit_poisson(train_features, counts, weights))


def _fit_poisson(
    features: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return weighted Poisson ridge regression coefficients. The first feature is the intercept."""
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (features.shape[1] - 1))
    coefficients = np.zeros(features.shape[1])
    coefficients[0] = np.log(np.average(counts, weights=weights))
    for _ in range(_NEWTON_STEPS):
        rate = np.exp(features @ coefficients)
        gradient = features.T @ (weights * (counts - rate)) - penalty @ coefficients
        step = np.linalg.solve(
            (features.T * (weights * rate)) @ features + penalty, gradient
        )
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
