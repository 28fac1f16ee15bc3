"""Shared views over the lake tables.

The lake is append-only, so ids are not unique. The KPIs count every duplicate and use the *weighted*
views. Most other reports count each entity once and use the deduplicated *merged* views.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct

from cartlake.entities import (
    CANCELED,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TIME,
    UNSPECIFIED,
    Entity,
)
from cartlake.functions.numbers import Money, finite_or_null
from cartlake.functions.times import utc_date
from cartlake.operators.joins import deduplicate_with_counts, join_skewed
from cartlake.sources.lake import Lake

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"

# By default, backtests train on orders before this date and evaluate on orders on or after it.
TRAINING_CUTOFF_DATE = date(2023, 7, 1)


def category() -> Column:
    """Return the product category, or ``unspecified`` if it is null. Empty strings are preserved."""
    return coalesce("product_category_name", lit(UNSPECIFIED)).alias("category")


def item_price() -> Money:
    """Return the item price for revenue totals, treating null and non-finite values as 0."""
    return Money.of(finite_or_null("price")).or_zero()


def any_canceled() -> Column:
    """Return an aggregate expression that is true if any row has the status ``canceled``."""
    return bool_or(col("order_status").eqNullSafe(CANCELED))


def progress_sort_key(entity: Entity) -> Column:
    """Return a key that sorts an id's rows by stages reached, then by value, since the lake has no version order."""
    stages = sum(
        (col(name).isNotNull().cast("int") for name in entity.columns_of(TIME)), lit(0)
    )
    return struct(stages.alias("stages"), *entity.attributes)


def weighted_customers(lake: Lake, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` per customer account, with their row counts in ``copies``."""
    return deduplicate_with_counts(
        lake.customers.select("customer_id", *columns), "copies"
    )


def weighted_orders(orders: DataFrame, lake: Lake, *columns: str) -> DataFrame:
    """Return the distinct values of customer ``columns`` per order, with the joined row counts in ``copies``."""
    joined = join_skewed(orders, weighted_customers(lake, *columns), "customer_id")
    return joined.groupBy("order_id", *columns).agg(F.sum("copies").alias("copies"))


def merge_by_id(lake: Lake, entity: Entity, *extra_aggs: Column) -> DataFrame:
    """Deduplicate to one row per id, taking each column's maximum non-null value and adding any ``extra_aggs``."""
    df = lake.table(entity)
    max_aggs = [
        F.max(name).alias(name) for name in df.columns if name != entity.id_column
    ]
    return df.groupBy(entity.id_column).agg(*max_aggs, *extra_aggs)


def merged_orders(lake: Lake) -> DataFrame:
    """Return one row per order, with ``is_canceled`` set if any of its source rows is canceled."""
    return merge_by_id(lake, ORDERS, any_canceled().alias("is_canceled")).drop(
        "order_status"
    )


def get_non_canceled_orders(lake: Lake) -> DataFrame:
    """Return one row per order that was never canceled."""
    return merged_orders(lake).filter(~col("is_canceled"))


def drop_null_purchase_times(df: DataFrame) -> DataFrame:
    """Drop rows with a null purchase timestamp."""
    return df.filter(col(PURCHASED_AT).isNotNull())


def with_customer(df: DataFrame, lake: Lake, how: str = "left") -> DataFrame:
    return join_skewed(df, merge_by_id(lake, CUSTOMERS), "customer_id", how)


def with_product(df: DataFrame, lake: Lake, how: str = "left") -> DataFrame:
    return join_skewed(df, merge_by_id(lake, PRODUCTS), "product_id", how)


def with_seller(df: DataFrame, lake: Lake, how: str = "left") -> DataFrame:
    return join_skewed(df, merge_by_id(lake, SELLERS), "seller_id", how)


def get_sold_items(lake: Lake) -> DataFrame:
    """Return the distinct items of non-canceled orders, joined with their order's columns."""
    return join_skewed(
        lake.order_items.distinct(), get_non_canceled_orders(lake), "order_id"
    )


def buyer_orders(lake: Lake) -> DataFrame:
    """Return non-canceled orders with a purchase timestamp and a known buyer.

    A buyer is a person (``customer_unique_id``), who may have multiple customer accounts.
    """
    orders = with_customer(
        drop_null_purchase_times(get_non_canceled_orders(lake)), lake, "inner"
    )
    return orders.filter(col("customer_unique_id") != "").select(
        "order_id", "customer_unique_id", PURCHASED_AT
    )


def daily_orders(lake: Lake) -> DataFrame:
    """Return the ``order_count`` per customer state and ``sales_date``, across all order statuses."""
    orders = with_customer(drop_null_purchase_times(merged_orders(lake)), lake)
    return deduplicate_with_counts(
        orders.select("customer_state", utc_date(PURCHASED_AT).alias("sales_date")),
        "order_count",
    )
