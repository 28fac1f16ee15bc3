"""Revenue trends and top products per category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number, when

from cartlake.functions.numbers import Money
from cartlake.functions.times import month_number, utc_month
from cartlake.jobs import job
from cartlake.operators.reshape import sum_by_key
from cartlake.plans.views import (
    PURCHASED_AT,
    category,
    drop_null_purchase_times,
    item_price,
    get_sold_items,
    with_product,
)
from cartlake.sources.lake import Lake


def compute_category_growth(lake: Lake) -> DataFrame:
    """Compute each category's monthly revenue, month-over-month and year-over-year ratios, and running total."""
    per_product = (
        drop_null_purchase_times(get_sold_items(lake))
        .groupBy("product_id", utc_month(PURCHASED_AT).alias("sales_month"))
        .agg(count("*").alias("item_count"), item_price().sum().alias("revenue"))
    )
    with_category = with_product(per_product, lake).select(
        category(), "sales_month", "item_count", "revenue"
    )
    monthly_totals = sum_by_key(with_category, ["category", "sales_month"]).withColumn(
        "revenue", Money.stored("revenue").rounded()
    )
    month_window = Window.partitionBy("category").orderBy(month_number("sales_month"))

    def compute_revenue_ratio(months_back: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return when(prior_revenue > 0, col("revenue") / prior_revenue)

    return monthly_totals.withColumns(
        {
            "month_ratio": compute_revenue_ratio(1),
            "year_ratio": compute_revenue_ratio(12),
            "cumulative_revenue": Money.of("revenue").sum(month_window).rounded(),
        }
    )


def get_top_products(lake: Lake, top_n: int = 10) -> DataFrame:
    """Return each category's ``top_n`` products by revenue. Spark applies the limit per task before the shuffle."""
    products = (
        get_sold_items(lake)
        .groupBy("product_id")
        .agg(
            count("*").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            item_price().sum().rounded().alias("revenue"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("revenue"), "product_id")
    )
    with_category = with_product(products, lake).select(category(), *products.columns)
    ranked = with_category.select(
        "category", rank.alias("product_rank"), *products.columns
    )
    return ranked.filter(col("product_rank") <= top_n)


@job
def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's monthly revenue and its month-over-month and year-over-year growth."""
    return compute_category_growth(Lake.open(spark, data_dir))


@job
def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten products with the highest revenue in each category."""
    return get_top_products(Lake.open(spark, data_dir))
