"""A wide table with one row per order, for ad-hoc analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from cartlake.functions.numbers import Money, finite_or_null, or_zero
from cartlake.jobs import job
from cartlake.plans.views import (
    DELIVERED_AT,
    PURCHASED_AT,
    merged_orders,
    with_customer,
)
from cartlake.sources.lake import Lake
from cartlake.sources.storage import resolve_output_folder, overwrite


def _rounded_sum(column_name: str) -> Column:
    return Money.of(finite_or_null(column_name)).sum().rounded()


def order_facts(lake: Lake) -> DataFrame:
    """Return one row per order with its customer and the totals of its deduplicated items and payments.

    Items and payments are aggregated before the join to avoid fan-out. All three tables then share
    the same partitioning by ``order_id``.
    """
    items = (
        lake.order_items.distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            count_distinct("seller_id").alias("seller_count"),
            _rounded_sum("price").alias("item_value"),
            _rounded_sum("freight_value").alias("freight_value"),
        )
    )
    payments = (
        lake.order_payments.distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            _rounded_sum("payment_value").alias("paid_value"),
            F.max(struct("payment_value", "payment_type"))["payment_type"].alias(
                "main_payment_type"
            ),
        )
    )
    orders = (
        merged_orders(lake)
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
    )
    return with_customer(orders, lake).select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        PURCHASED_AT,
        DELIVERED_AT,
        "is_canceled",
        *(
            or_zero(name).alias(name)
            for name in ("item_count", "seller_count", "payment_count")
        ),
        "item_value",
        "freight_value",
        "paid_value",
        "main_payment_type",
    )


@job
def order_fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per order with its customer, item totals and payment totals."""
    return overwrite(
        order_facts(Lake.open(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/order_facts",
    )
