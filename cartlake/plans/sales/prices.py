"""Detection of item price outliers that are likely data entry errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartlake.functions.numbers import is_finite
from cartlake.jobs import job
from cartlake.operators.joins import deduplicate_with_counts, join_skewed
from cartlake.operators.sequences import Sequences, sum_before
from cartlake.sources.lake import Lake


def compute_median_prices(items: DataFrame) -> DataFrame:
    """Return the exact ``median_price`` and the item count (``product_items``) for each product.

    The median is derived from cumulative counts over distinct prices, so no task holds all of a product's items.
    """
    prices = Sequences.of(
        deduplicate_with_counts(items.select("product_id", "price"), "items"),
        ["product_id"],
        ["price"],
    )
    totals = prices.rows.groupBy("product_id").agg(
        F.sum("items").alias("product_items")
    )
    running_counts = join_skewed(
        prices.scan(cheaper=sum_before(col("items"))).rows, totals, "product_id"
    )
    twice_running_count = 2 * (col("cheaper") + col("items"))
    total = col("product_items")

    def min_price_where(condition: Column) -> Column:
        return F.min(when(condition, col("price")))

    median = (
        min_price_where(twice_running_count >= total) / 2
        + min_price_where(twice_running_count > total) / 2
    )
    return running_counts.groupBy("product_id", "product_items").agg(
        median.alias("median_price")
    )


def find_price_outliers(
    items: DataFrame, factor: float = 4, min_items: int = 5
) -> DataFrame:
    """Return distinct items priced more than ``factor`` times above or below their product's median.

    Only products with a positive median and at least ``min_items`` items are checked.
    """
    price = col("price")
    median = col("median_price")
    priced_items = items.filter(is_finite(price))
    eligible_medians = compute_median_prices(priced_items.distinct()).filter(
        (col("product_items") >= min_items) & (median > 0)
    )
    # Deduplicate after filtering, when few rows remain.
    return (
        join_skewed(priced_items, eligible_medians, "product_id")
        .filter((price > median * factor) | (price < median / factor))
        .distinct()
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "median_price",
            "product_items",
        )
    )


@job
def item_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag item prices far from their product's median, since mistyped prices directly distort revenue."""
    return find_price_outliers(Lake.open(spark, data_dir).order_items)
