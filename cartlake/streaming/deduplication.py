"""Streaming deduplication of orders and order items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull, pmod, struct, when
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import ORDER_ITEMS, ORDERS, WATERMARK_SECONDS
from cartlake.jobs import job
from cartlake.operators.reshape import newest_rows
from cartlake.plans.views import PURCHASED_AT, drop_null_purchase_times
from cartlake.sources.merge_table import MergeTable
from cartlake.streaming.runner import LiveTable, build_upsert_writer

_NUM_SALT_BUCKETS = 32


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column, which is constant within a micro-batch and stable across retries."""
    return stream.withColumn("batch_time", current_timestamp())


def is_first_seen_in_batch(condition: Column | None = None) -> Column:
    """Return an update-mode aggregate that is true if the group's first row arrived in the current batch.

    If ``condition`` is given, check the first row that satisfies it instead.
    """
    seen_at = (
        col("batch_time") if condition is None else when(condition, col("batch_time"))
    )
    return F.min(seen_at).eqNullSafe(F.max("batch_time"))


class DistinctItems(LiveTable):
    """Order items deduplicated on all columns, regardless of how late duplicates arrive.

    Uses an aggregation so that duplicates are combined before the shuffle; ``dropDuplicates`` would send
    every duplicate of a row to the same task. State holds one entry per distinct row.
    """

    name = "distinct_order_items"

    def _table(self) -> MergeTable:
        return MergeTable(self.spark, f"{self.folder}/items", ORDER_ITEMS.schema)

    def writer(self) -> DataStreamWriter:
        items = with_batch_time(self.rows_of(ORDER_ITEMS))
        new_items = (
            items.groupBy(*ORDER_ITEMS.columns)
            .agg(is_first_seen_in_batch().alias("is_new"))
            .filter("is_new")
        )
        return build_upsert_writer(self._table(), new_items)

    def read(self) -> DataFrame:
        return self._table().read()


class WatermarkDeduplicatedOrders(LiveTable):
    """Orders deduplicated by ID within the watermark, which keeps state bounded.

    An ID is evicted from state once the watermark is an hour past its purchase time, and records older than the
    watermark are dropped. A record with a null purchase time bypasses stateful deduplication, so it never advances
    the watermark or stays in state. It is dropped only if its batch retains another record for the same order.
    """

    name = "recently_distinct_orders"

    def _table(self) -> MergeTable:
        return MergeTable(self.spark, f"{self.folder}/orders", ORDERS.schema)

    def writer(self) -> DataStreamWriter:
        orders = self.rows_of(ORDERS, ["msg_offset"]).withColumn(
            "salt", pmod(F.hash("msg_offset"), _NUM_SALT_BUCKETS)
        )
        watermarked = drop_null_purchase_times(orders).withWatermark(
            PURCHASED_AT, f"{WATERMARK_SECONDS} seconds"
        )
        # Deduplicate on the salted key first, so a hot key sends at most one row per salt bucket to the final task.
        partially_deduped = watermarked.dropDuplicatesWithinWatermark(
            ["order_id", "salt"]
        )
        deduped = partially_deduped.dropDuplicatesWithinWatermark(["order_id"]).union(
            orders.filter(isnull(PURCHASED_AT))
        )

        def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
            return newest_rows(
                batch_df, ["order_id"], struct(PURCHASED_AT, "msg_offset")
            )

        return build_upsert_writer(self._table(), deduped, deduplicate_batch)

    def read(self) -> DataFrame:
        return self._table().read()


@job
def stream_dedup_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest order items, deduplicating retried and replayed records."""
    return DistinctItems.over(spark, data_dir, output).catch_up()


@job
def stream_dedup_orders_within_watermark(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest orders deduplicated by ID, with state bounded by a one-hour watermark on purchase time."""
    return WatermarkDeduplicatedOrders.over(spark, data_dir, output).catch_up()
