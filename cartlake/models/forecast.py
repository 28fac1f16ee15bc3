"""Top-down forecasting of daily orders per state.

State-level series are too noisy to model individually. Instead, marketplace-wide weekly volume is projected with
a linear trend, adjusted for last year's seasonality, and allocated by each weekday's and each state's share of
orders. The full history is used, with weights that decay with age.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, posexplode, when

from cartlake.functions.numbers import or_zero
from cartlake.jobs import job
from cartlake.operators.joins import join_null_safe
from cartlake.plans.views import daily_orders
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize

HORIZON_DAYS = 28

_DECAY_DAYS = 365
_WEEKS_PER_YEAR = 52
# Smoothing prior: a prior-year week with far fewer orders than this is mostly noise and barely affects the forecast.
_SEASON_PRIOR = 100


def _recency_weight(age_in_days: Column | np.ndarray) -> Column | np.ndarray:
    return (1 + age_in_days / _DECAY_DAYS) ** -4


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _forecast_trend(totals: np.ndarray, weeks: int) -> np.ndarray:
    """Extrapolate the weekly totals with a Theil-Sen trend, which is robust to sales spikes.

    Slopes use lags of 1, 2, 4, ... weeks. Longer lags are less noisy and get more weight, capped at one year.
    """
    ages = np.arange(len(totals), 0, -1)
    weights, slope = _recency_weight(7 * ages), 0.0
    if lags := [1 << power for power in range((len(totals) - 1).bit_length())]:
        slopes = [(totals[lag:] - totals[:-lag]) / lag for lag in lags]
        slope_weights = [weights[:-lag] * min(lag, _WEEKS_PER_YEAR) for lag in lags]
        slope = _weighted_median(np.concatenate(slopes), np.concatenate(slope_weights))
    return np.maximum(
        _weighted_median(totals + slope * ages, weights) + slope * np.arange(weeks), 0
    )


def _seasonal_factors(totals: np.ndarray, weeks: int) -> np.ndarray:
    """Return a multiplier per forecast week that applies up to half of its prior-year deviation from trend."""
    factors = np.ones(weeks)
    if len(totals) > _WEEKS_PER_YEAR:
        actual = totals[-_WEEKS_PER_YEAR:][:weeks]
        expected = _forecast_trend(totals[:-_WEEKS_PER_YEAR], len(actual))
        factors[: len(actual)] += (actual - expected) / (
            2 * np.maximum(actual, expected) + _SEASON_PRIOR
        )
    return factors


def forecast_volume(history: list[int], days: int) -> list[float]:
    """Forecast daily volume for the next ``days`` days from a daily history with no gaps."""
    by_weekday = np.reshape(history[len(history) % 7 :], (-1, 7))
    totals = by_weekday.sum(axis=1)
    weeks = -(-days // 7)
    if not totals.any():
        return [sum(history) / max(len(history), 1)] * days
    weekday_weights = _recency_weight(7 * np.arange(len(totals), 0, -1)) @ by_weekday
    return (
        np.outer(
            _forecast_trend(totals, weeks) * _seasonal_factors(totals, weeks),
            weekday_weights / weekday_weights.sum(),
        )
        .ravel()[:days]
        .tolist()
    )


def forecast(daily: DataFrame, start_date: date, days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast ``predicted_orders`` per state and date from ``start_date``, using earlier :func:`daily_orders`."""
    age = datediff(lit(start_date), "sales_date")
    orders_by_age = dict(
        daily.filter(age > 0).groupBy(age).agg(F.sum("order_count")).collect()
    )
    ages = np.arange(max(orders_by_age, default=0), 0, -1)
    history = [orders_by_age.get(days_ago, 0) for days_ago in ages.tolist()]

    share = or_zero(
        F.sum(when(age > 0, col("order_count") * _recency_weight(age)))
    ) / float(_recency_weight(ages) @ history or 1)
    state_shares = daily.groupBy("customer_state").agg(share.alias("share"))
    return state_shares.select(
        "*", posexplode(lit(forecast_volume(history, days))).alias("day", "volume")
    ).select(
        "customer_state",
        date_add(lit(start_date), col("day")).alias("forecast_date"),
        (col("share") * col("volume")).alias("predicted_orders"),
    )


def backtest(lake: Lake, days: int = HORIZON_DAYS) -> DataFrame:
    """Return predicted and actual orders for the last ``days`` days in the lake."""
    daily = materialize(daily_orders(lake), "daily-orders")
    last_date = daily.agg(F.max("sales_date")).first()[0] or date.max
    predicted = forecast(daily, last_date - timedelta(days=days - 1), days)
    actual = daily.withColumnRenamed("sales_date", "forecast_date")
    return join_null_safe(
        predicted, actual, ["customer_state", "forecast_date"], "left"
    ).select(
        "customer_state",
        "forecast_date",
        or_zero("order_count").alias("actual_orders"),
        "predicted_orders",
    )


@job
def daily_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's daily orders four weeks ahead, backtested on the lake's last four weeks."""
    return backtest(Lake.open(spark, data_dir))
