"""Calibration of promised delivery times to a target on-time rate."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, try_divide, when

from cartlake.functions.numbers import or_zero
from cartlake.functions.times import days_between, utc_date
from cartlake.jobs import job
from cartlake.plans.views import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    TRAINING_CUTOFF_DATE,
    merged_orders,
    with_customer,
)
from cartlake.sources.lake import Lake


def _delivery_histogram(lake: Lake, cutoff: date) -> DataFrame:
    """Count training (``past``) and holdout (``later``) orders per state and delivery ``days``, with holdout promise totals."""
    orders = with_customer(
        merged_orders(lake).dropna(subset=[PURCHASED_AT, DELIVERED_AT, PROMISED_AT]),
        lake,
    )
    is_training = utc_date(greatest(PURCHASED_AT, DELIVERED_AT)) < cutoff
    is_holdout = utc_date(PURCHASED_AT) >= cutoff
    return orders.groupBy(
        "customer_state", days_between(PURCHASED_AT, DELIVERED_AT).alias("days")
    ).agg(
        count_if(is_training).alias("past"),
        count_if(is_holdout).alias("later"),
        F.sum(when(is_holdout, days_between(PURCHASED_AT, PROMISED_AT))).alias(
            "promised_days"
        ),
        count_if(is_holdout & (days_between(PROMISED_AT, DELIVERED_AT) <= 0)).alias(
            "on_time"
        ),
    )


def suggested_promises(
    lake: Lake, cutoff: date = TRAINING_CUTOFF_DATE, on_time_percent: int = 95
) -> DataFrame:
    """Suggest a promise per state: the ``on_time_percent`` percentile of delivery days before ``cutoff``.

    Orders purchased on or after the cutoff are used to backtest the suggestion against the actual promises.
    """
    state_window = Window.partitionBy("customer_state")
    meets_target = 100 * F.sum("past").over(
        state_window.orderBy("days")
    ) >= on_time_percent * F.sum("past").over(state_window)
    histogram = _delivery_histogram(lake, cutoff).withColumn(
        "enough_days", when(meets_target, col("days"))
    )

    def mean_per_holdout_order(amount: Column | str) -> Column:
        return try_divide(or_zero(F.sum(amount)), F.sum("later"))

    suggested_on_time_count = when(col("days") <= col("suggested_days"), col("later"))
    return (
        histogram.withColumn("suggested_days", F.min("enough_days").over(state_window))
        .groupBy("customer_state", "suggested_days")
        .agg(
            F.sum("past").alias("past_orders"),
            F.sum("later").alias("later_orders"),
            mean_per_holdout_order("promised_days").alias("avg_promised_days"),
            mean_per_holdout_order("on_time").alias("promised_on_time_share"),
            mean_per_holdout_order(suggested_on_time_count).alias(
                "suggested_on_time_share"
            ),
        )
        .filter(col("past_orders") > 0)
    )


@job
def delivery_promise_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest promised delivery days per state for a 95% on-time rate, and backtest against the actual promises."""
    return suggested_promises(Lake.open(spark, data_dir))
