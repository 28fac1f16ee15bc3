"""Deterministic sampling of orders and their related rows, stratified by customer state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, xxhash64

from cartlake.functions.times import integer_divide
from cartlake.jobs import job
from cartlake.operators.joins import (
    deduplicate_with_counts,
    join_null_safe,
    join_skewed,
)
from cartlake.plans.views import merged_orders, with_customer
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize, resolve_output_folder, overwrite


def sample_orders_by_state(
    lake: Lake, one_in: int = 10, seed: int = 0, bucket_bits: int | None = None
) -> DataFrame:
    """Sample exactly one in ``one_in`` orders per state, rounded up, with the inverse sampling rate as ``sample_weight``.

    The orders with the smallest seeded hashes are selected. To avoid sorting a whole state, a histogram of
    the hashes' leading bits identifies the fully included buckets, and only the boundary bucket in which a
    state's quota is reached is ranked. By default, the histogram size and the bucket size are both roughly
    the square root of the order count.
    """
    order_hash = xxhash64(lit(seed), "order_id")
    orders = with_customer(merged_orders(lake), lake).select(
        "order_id", "customer_state"
    )
    orders = materialize(orders, "strata")
    bucket_bits = bucket_bits or orders.count().bit_length() // 2 + 1
    bucketed_orders = orders.withColumn(
        "bucket", shiftright(order_hash, 64 - bucket_bits)
    )

    state_window = Window.partitionBy("customer_state")
    population = F.sum("size").over(state_window)
    size = col("size")
    quota = integer_divide(population + one_in - 1, one_in)
    buckets = deduplicate_with_counts(
        bucketed_orders.drop("order_id"), "size"
    ).withColumns(
        {
            "places_left": quota
            - F.sum("size").over(state_window.orderBy("bucket"))
            + size,
            "sample_weight": population / quota,
        }
    )
    selected_buckets = materialize(buckets.filter(col("places_left") > 0), "buckets")
    candidates = join_null_safe(
        bucketed_orders, selected_buckets, ["customer_state", "bucket"]
    )

    rank = row_number().over(
        Window.partitionBy("customer_state", "bucket").orderBy(order_hash, "order_id")
    )
    boundary_orders = candidates.filter(size > col("places_left")).withColumn(
        "place", rank
    )
    boundary_sample = boundary_orders.filter(col("place") <= col("places_left")).drop(
        "place"
    )
    sample = candidates.filter(size <= col("places_left")).unionByName(boundary_sample)
    return sample.select("order_id", "customer_state", "sample_weight")


@job
def order_sample_by_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of each state's orders (10% by default) with their items and payments, and list them."""
    lake = Lake.open(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output)}/order_sample"
    sample = overwrite(sample_orders_by_state(lake, one_in, seed), f"{folder}/weights")

    def write_sampled_rows(df: DataFrame, table_name: str) -> DataFrame:
        return overwrite(
            join_skewed(df, sample.select("order_id"), "order_id", "left_semi"),
            f"{folder}/{table_name}",
        )

    write_sampled_rows(lake.orders, "orders")
    item_counts = deduplicate_with_counts(
        write_sampled_rows(lake.order_items, "order_items").select("order_id"),
        "item_rows",
    )
    payment_counts = deduplicate_with_counts(
        write_sampled_rows(lake.order_payments, "order_payments").select("order_id"),
        "payment_rows",
    )
    summary = (
        sample.join(item_counts, "order_id", "left")
        .join(payment_counts, "order_id", "left")
        .fillna(0)
    )
    return summary.select(
        "order_id", "customer_state", "item_rows", "payment_rows", "sample_weight"
    )
