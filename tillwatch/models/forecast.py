"""Forecast the daily workload of the fraud team."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    dayofmonth,
    exp,
    least,
    lit,
    month,
)

from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.times import calendar_date, is_payday, iso_weekday
from tillwatch.jobs import job
from tillwatch.models.features import TRAINING_CUTOFF, is_before
from tillwatch.plans.transactions import fraud_flags, transactions
from tillwatch.sources.tables import Data, Sources

# Strength of the prior that a calendar feature has no effect, as an equivalent number of sales.
_RIDGE_PENALTY = 1.0
# A day with a log-count residual of this size gets a quarter of the full weight.
_RESIDUAL_SCALE = 0.7
_ITERATIONS = 50


def _calendar_features() -> list[Column]:
    day = col("sale_date")
    conditions = [
        *(iso_weekday(day) == weekday for weekday in range(1, 8)),
        is_payday(day),
        is_payday(date_sub(day, 1)),
        month(day) == 12,
        (month(day) == 12) & dayofmonth(day).between(15, 24),
    ]
    return [lit(1.0), *(condition.cast("double") for condition in conditions)]


def _build_ridge_penalty(features: np.ndarray) -> np.ndarray:
    """Build the ridge penalty matrix, leaving the intercept (first coefficient) unpenalized."""
    return np.diag([1e-9] + [_RIDGE_PENALTY] * (features.shape[1] - 1))


def _poisson_newton_step(
    features: np.ndarray,
    counts: np.ndarray,
    exposure: float,
    weights: np.ndarray,
    coefs: np.ndarray,
) -> np.ndarray:
    """Take one damped Newton step of the weighted Poisson ridge regression from ``coefs``."""
    expected = exposure * np.exp(features @ coefs)
    penalty = _build_ridge_penalty(features)
    grad = features.T @ (weights * (counts - expected)) - penalty @ coefs
    step = np.linalg.solve(features.T * (weights * expected) @ features + penalty, grad)
    return coefs + step / max(np.abs(step).max(), 1)


def _fit_sales(
    features: np.ndarray, sales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a robust Poisson regression and return the calendar coefficients and per-day weights.

    All days are used, but those with large residuals are down-weighted. Outliers such as bulk
    bookings or outages do not skew the fit, while regularly busy or quiet days keep full weight.
    """
    coefs = np.linalg.lstsq(features, np.log(sales), rcond=None)[0]
    for _ in range(_ITERATIONS):
        weights = (
            1 + ((np.log(sales) - features @ coefs) / _RESIDUAL_SCALE) ** 2
        ) ** -2
        coefs = _poisson_newton_step(features, sales, 1.0, weights, coefs)
    return coefs, weights


def _predict_frauds(
    log_sales: Column,
    fitted_log_sales: np.ndarray,
    frauds: np.ndarray,
    weights: np.ndarray,
) -> Column:
    """Regress fraud counts on log expected sales and return the prediction for ``log_sales``."""
    mean_log_sales, mean_frauds = (
        float(weights @ x / (weights.sum() or 1)) for x in (fitted_log_sales, frauds)
    )
    features = np.c_[np.ones(len(fitted_log_sales)), fitted_log_sales - mean_log_sales]
    coefs = np.zeros(2)
    for _ in range(_ITERATIONS):
        coefs = _poisson_newton_step(features, frauds, mean_frauds, weights, coefs)
    intercept, slope = coefs.tolist()
    return exp((log_sales - mean_log_sales) * slope + intercept) * mean_frauds


@job
def forecast_daily_fraud(
    spark: SparkSession,
    data: Data,
    cutoff: date = TRAINING_CUTOFF,
    days_ahead: int = 31,
) -> DataFrame:
    """Forecast daily sales from weekdays, paydays and Christmas, and daily frauds from those sales.

    Calendar features do not explain bursts of fraud, so the fraud model fits a single slope. Spark
    aggregates the sales to one row per calendar day, and the regressions run on the driver.
    """
    sources = Sources.open(spark, data)
    features = _calendar_features()
    daily_counts = (
        transactions(sources.metadata.filter(is_before(cutoff)), fraud_flags(sources))
        .groupBy(calendar_date("transaction_ts").alias("sale_date"))
        .agg(count("*").alias("transactions"), count_if(is_fraud()).alias("frauds"))
        .select("transactions", "frauds", *features)
    )
    history = np.array(sorted(daily_counts.collect()), float).reshape(
        -1, len(daily_counts.columns)
    )
    feature_matrix = history[:, 2:]
    coefs, weights = _fit_sales(feature_matrix, history[:, 0])
    log_sales = sum(feature * coef for feature, coef in zip(features, coefs.tolist()))
    sales = exp(log_sales) if len(history) else lit(0.0)
    frauds = _predict_frauds(log_sales, feature_matrix @ coefs, history[:, 1], weights)
    forecast_date = date_add(
        lit(cutoff.isoformat()).cast("date"), col("id").cast("int")
    )
    return (
        spark.range(days_ahead, numPartitions=1)
        .select(forecast_date.alias("sale_date"))
        .withColumns(
            {"expected_transactions": sales, "expected_frauds": least(frauds, sales)}
        )
    )
