"""Seller revenue and order fulfillment metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, unix_date

from cartlake.entities import SELLERS
from cartlake.functions.numbers import Money
from cartlake.functions.times import days_between, utc_date
from cartlake.jobs import job
from cartlake.operators.joins import join_skewed
from cartlake.operators.sequences import Sequences, position, sum_before
from cartlake.plans.views import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    drop_null_purchase_times,
    item_price,
    merge_by_id,
    merged_orders,
    get_sold_items,
)
from cartlake.sources.lake import Lake


def compute_revenue_concentration(lake: Lake) -> DataFrame:
    """Rank sellers with positive revenue in descending order, with their individual and cumulative revenue shares."""
    cents = col("cents")
    sellers = (
        get_sold_items(lake)
        .groupBy("seller_id")
        .agg(item_price().sum().cents().alias("cents"))
        .filter(cents > 0)
    )
    ranking = Sequences.of(
        sellers.withColumn("descending", -cents), [], ["descending", "seller_id"]
    )
    total = ranking.rows.agg(F.sum(cents)).scalar()
    return ranking.scan(
        seller_rank=position(), cents_before=sum_before(cents)
    ).rows.select(
        "seller_id",
        "seller_rank",
        (cents / 100).alias("revenue"),
        (cents / total).alias("revenue_share"),
        ((col("cents_before") + cents) / total).alias("cumulative_share"),
    )


def compute_rolling_revenue(lake: Lake, days: int = 30) -> DataFrame:
    """Return daily revenue per seller, with rolling revenue and order counts over the trailing ``days`` calendar days.

    The window runs over one row per seller and date. Each order has one date, so daily order counts are additive.
    """
    daily_sales = (
        drop_null_purchase_times(get_sold_items(lake))
        .groupBy("seller_id", utc_date(PURCHASED_AT).alias("sales_date"))
        .agg(
            item_price().sum().alias("amount"),
            count_distinct("order_id").alias("orders"),
        )
    )
    trailing_window = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("sales_date"))
        .rangeBetween(1 - days, 0)
    )
    amount = Money.stored("amount")
    return daily_sales.select(
        "seller_id",
        "sales_date",
        amount.rounded().alias("revenue"),
        amount.sum(trailing_window).rounded().alias(f"revenue_{days}d"),
        F.sum("orders").over(trailing_window).alias(f"orders_{days}d"),
    )


def build_seller_scorecards(lake: Lake) -> DataFrame:
    """Return order counts, cancellations, revenue, late carrier handovers and late deliveries per seller.

    Revenue and lateness metrics exclude canceled orders.
    """
    shipments = (
        lake.order_items.distinct()
        .groupBy("order_id", "seller_id")
        .agg(
            item_price().sum().alias("amount"),
            F.min("shipping_limit_date").alias("deadline"),
        )
    )
    not_canceled = ~col("is_canceled")
    scorecards = (
        join_skewed(shipments, merged_orders(lake), "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("order_count"),
            count_if("is_canceled").alias("canceled_orders"),
            (Money.stored("amount") * not_canceled.cast("int"))
            .sum()
            .rounded()
            .alias("revenue"),
            count_if(not_canceled & (col(SHIPPED_AT) > col("deadline"))).alias(
                "late_handovers"
            ),
            count_if(
                not_canceled & (days_between(PROMISED_AT, DELIVERED_AT) > 0)
            ).alias("late_deliveries"),
        )
    )
    enriched_scorecards = scorecards.join(
        merge_by_id(lake, SELLERS), "seller_id", "left"
    )
    return enriched_scorecards.select(
        "seller_id", "seller_state", *scorecards.columns[1:]
    )


@job
def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue with their cumulative share, to show how much the marketplace relies on top sellers."""
    return compute_revenue_concentration(Lake.open(spark, data_dir))


@job
def seller_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's daily revenue with its trailing 30-day revenue and order count."""
    return compute_rolling_revenue(Lake.open(spark, data_dir))


@job
def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each seller on volume, cancellations, late handovers and late deliveries."""
    return build_seller_scorecards(Lake.open(spark, data_dir))
