"""Active buyer counts and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    date_add,
    explode,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from cartlake.functions.sketches import distinct_estimate, distinct_sketch
from cartlake.functions.times import month_number, utc_date, utc_month
from cartlake.jobs import job
from cartlake.operators.joins import deduplicate_with_counts
from cartlake.plans.views import PURCHASED_AT, buyer_orders
from cartlake.sources.lake import Lake
from cartlake.sources.storage import resolve_output_folder, overwrite

PERIODS = (1, 7, 30)


def cohort_retention(lake: Lake) -> DataFrame:
    """Compute active buyers and retention by first-purchase month and months since first purchase."""
    # The set is bounded: at most one entry per calendar month, regardless of the buyer's order count.
    active_months = collect_set(utc_month(PURCHASED_AT))
    buyer_months = (
        buyer_orders(lake)
        .groupBy("customer_unique_id")
        .agg(active_months.alias("months"))
    )
    monthly_activity = buyer_months.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohort_counts = deduplicate_with_counts(
        monthly_activity.select("cohort_month", months_since), "active_buyers"
    )
    # Every buyer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return cohort_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_buyers") / cohort_size}
    )


def daily_buyer_summaries(lake: Lake) -> DataFrame:
    """Return the order count and a fixed-size HyperLogLog sketch of ``buyers`` for each purchase date."""
    orders_by_date = buyer_orders(lake).groupBy(
        utc_date(PURCHASED_AT).alias("sales_date")
    )
    return orders_by_date.agg(
        count("*").alias("order_count"),
        distinct_sketch(col("customer_unique_id")).alias("buyers"),
    )


def active_buyers(
    summaries: DataFrame, periods: tuple[int, ...] = PERIODS
) -> DataFrame:
    """Estimate distinct buyers over rolling calendar-day windows ending on each date, using only the summaries."""
    age_days = col("age")
    exploded = summaries.withColumn(
        "age", explode(sequence(lit(0), lit(max(periods) - 1)))
    )

    def estimate_buyers(days: int) -> Column:
        return distinct_estimate(
            hll_union_agg(when(age_days < days, col("buyers")))
        ).alias(f"buyers_{days}d")

    by_window_end = exploded.groupBy(
        date_add("sales_date", age_days).alias("sales_date")
    )
    daily_order_count = F.max(when(age_days == 0, col("order_count"))).alias(
        "order_count"
    )
    return by_window_end.agg(daily_order_count, *map(estimate_buyers, periods)).dropna(
        subset="order_count"
    )


@job
def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly buyer retention for each first-purchase cohort."""
    return cohort_retention(Lake.open(spark, data_dir))


@job
def approx_rolling_active_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily buyer summaries and use them to estimate daily, weekly and 30-day active buyers."""
    summaries = daily_buyer_summaries(Lake.open(spark, data_dir))
    return active_buyers(
        overwrite(summaries, f"{resolve_output_folder(spark, output)}/daily_buyers")
    )
