"""Order fulfilment funnel and open-order backlog reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from cartlake.functions.numbers import or_zero
from cartlake.functions.times import seconds_between, utc_day_number, utc_month
from cartlake.jobs import job
from cartlake.operators.reshape import sum_by_key
from cartlake.plans.views import (
    APPROVED_AT,
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    drop_null_purchase_times,
    merged_orders,
    get_non_canceled_orders,
    with_customer,
)
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize


def monthly_funnel(lake: Lake) -> DataFrame:
    """Return the number of orders reaching each stage and the mean hours between stages, per purchase month."""

    def mean_hours(start: str, end: str) -> Column:
        seconds = seconds_between(start, end)
        return avg(when(seconds >= 0, seconds)) / 3600

    return (
        merged_orders(lake)
        .groupBy(utc_month(PURCHASED_AT).alias("sales_month"))
        .agg(
            F.count("*").alias("placed_orders"),
            F.count(APPROVED_AT).alias("approved_orders"),
            F.count(SHIPPED_AT).alias("shipped_orders"),
            F.count(DELIVERED_AT).alias("delivered_orders"),
            count_if("is_canceled").alias("canceled_orders"),
            mean_hours(PURCHASED_AT, APPROVED_AT).alias("avg_approval_hours"),
            mean_hours(APPROVED_AT, SHIPPED_AT).alias("avg_handling_hours"),
            mean_hours(SHIPPED_AT, DELIVERED_AT).alias("avg_transit_hours"),
        )
    )


def _backlog_changes(lake: Lake) -> DataFrame:
    """Return the orders ``placed`` and the net change in ``open_orders`` and ``overdue_orders``, per state and day."""
    purchased, delivered, promised = map(col, ("purchased", "delivered", "promised"))
    timestamp_columns = {
        "purchased": PURCHASED_AT,
        "delivered": DELIVERED_AT,
        "promised": PROMISED_AT,
    }
    orders = with_customer(
        drop_null_purchase_times(get_non_canceled_orders(lake)), lake
    )
    orders = orders.withColumns(
        {
            name: utc_day_number(timestamp)
            for name, timestamp in timestamp_columns.items()
        }
    )

    def build_delta(
        day: Column, placed: int = 0, opened: int = 0, overdue: int = 0
    ) -> Column:
        counts = {"placed": placed, "open_orders": opened, "overdue_orders": overdue}
        return struct(
            day.alias("day"),
            *(lit(count).alias(name) for name, count in counts.items()),
        )

    def get_end_day(start: Column) -> Column:
        """Return the later of ``start`` and the delivery day, or null if the period has no start or no delivery."""
        return when(
            start.isNotNull() & delivered.isNotNull(), greatest(start, delivered)
        )

    overdue_start = when(promised.isNotNull(), greatest(purchased, promised + 1))
    deltas = array(
        build_delta(purchased, placed=1, opened=1),
        build_delta(get_end_day(purchased), opened=-1),
        build_delta(overdue_start, overdue=1),
        build_delta(get_end_day(overdue_start), overdue=-1),
    )
    return sum_by_key(
        orders.select("customer_state", inline(deltas)).dropna(subset="day"),
        ["customer_state", "day"],
    )


def daily_backlog(lake: Lake) -> DataFrame:
    """Count open (purchased but undelivered) orders and those past their promised date, per state and date.

    Each order contributes at most four deltas rather than a row per open day, and the running totals process only
    one row per state and day.
    """
    deltas = materialize(_backlog_changes(lake), "backlog")
    first_day, last_day = (
        deltas.filter(col("placed") > 0)
        .agg(or_zero(F.min("day")), or_zero(F.max("day")))
        .first()
    )
    all_days = explode(sequence(lit(first_day), lit(last_day)))
    date_spine = deltas.select("customer_state").distinct().withColumn("day", all_days)
    daily_deltas = sum_by_key(
        deltas.filter(col("day") <= last_day).unionByName(
            date_spine, allowMissingColumns=True
        ),
        date_spine.columns,
    )
    cumulative_window = Window.partitionBy("customer_state").orderBy("day")
    return daily_deltas.select(
        "customer_state",
        date_from_unix_date("day").alias("backlog_date"),
        *(
            or_zero(F.sum(name).over(cumulative_window)).alias(name)
            for name in ("open_orders", "overdue_orders")
        ),
    )


@job
def fulfilment_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many orders reach each fulfilment stage and how long the stages take, per purchase month."""
    return monthly_funnel(Lake.open(spark, data_dir))


@job
def open_order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered and overdue orders per day and customer state."""
    return daily_backlog(Lake.open(spark, data_dir))
