"""Streaming window aggregations. No watermark is set, so late records always update their windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, window
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import CANCELED, ORDER_PAYMENTS, ORDERS
from cartlake.functions.numbers import Money, finite_or_null
from cartlake.jobs import job
from cartlake.operators.reshape import newest_rows
from cartlake.sources.merge_table import MergeTable
from cartlake.streaming.deduplication import is_first_seen_in_batch, with_batch_time
from cartlake.streaming.runner import LiveTable, build_upsert_writer

WINDOW_COLUMNS = ("window_start", "window_end")


def _with_window_bounds(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"window_start": col("window.start"), "window_end": col("window.end")}
    )


class HourlyOrders(LiveTable):
    """Counts of records, distinct orders and distinct canceled orders per UTC purchase hour.

    Structured Streaming does not support distinct counts. Instead, one state entry per hour and order
    detects when an order is first seen or first canceled, and the table sums those increments.
    """

    name = "hourly_orders"

    @staticmethod
    def _per_hour(counts: DataFrame) -> DataFrame:
        """Aggregate by hour, taking the max of the cumulative record count and summing the order count increments."""
        increments = [
            F.sum(name).alias(name) for name in ("order_count", "canceled_orders")
        ]
        return counts.groupBy(*WINDOW_COLUMNS).agg(
            F.max("record_count").alias("record_count"), *increments
        )

    def _table(self) -> MergeTable:
        schema = "window_start timestamp, window_end timestamp, record_count long, order_count long, canceled_orders long"
        return MergeTable(self.spark, f"{self.folder}/hours", schema, self._per_hour)

    def writer(self) -> DataStreamWriter:
        # Duplicate each record with a null order id; that group holds the total for the hour.
        orders = with_batch_time(self.rows_of(ORDERS))
        orders = orders.withColumn("order_id", explode(array("order_id", lit(None))))
        has_order_id = col("order_id").isNotNull()
        counts = orders.groupBy(window(ORDERS.event_time, "1 hour"), "order_id").agg(
            count("*").alias("record_count"),
            (has_order_id & is_first_seen_in_batch()).cast("int").alias("order_count"),
            (has_order_id & is_first_seen_in_batch(col("order_status") == CANCELED))
            .cast("int")
            .alias("canceled_orders"),
        )
        return build_upsert_writer(
            self._table(), _with_window_bounds(counts), lambda df, _: self._per_hour(df)
        )

    def read(self) -> DataFrame:
        return self._table().read()


class SlidingPayments(LiveTable):
    """Payment aggregates per type over 24-hour windows that slide every 6 hours, based on message time."""

    name = "sliding_payment_totals"

    def _table(self) -> MergeTable:
        schema = (
            "window_start timestamp, window_end timestamp, payment_type string, payment_count long, "
            "total_payment_value double, max_payment_value double, batch_id long"
        )
        keys = [*WINDOW_COLUMNS, "payment_type"]
        return MergeTable(
            self.spark,
            f"{self.folder}/windows",
            schema,
            lambda df: newest_rows(df, keys, "batch_id"),
        )

    def writer(self) -> DataStreamWriter:
        value = finite_or_null("payment_value")
        payments = self.rows_of(ORDER_PAYMENTS, keep=["msg_time"])
        totals = payments.groupBy(
            window("msg_time", "24 hours", "6 hours"), "payment_type"
        ).agg(
            count("*").alias("payment_count"),
            Money.of(value).sum().rounded().alias("total_payment_value"),
            F.max(value).alias("max_payment_value"),
        )
        return build_upsert_writer(self._table(), _with_window_bounds(totals))

    def read(self) -> DataFrame:
        return self._table().read().drop("batch_id")


@job
def stream_hourly_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain order counts per purchase hour, updated as cancellations and late records arrive."""
    return HourlyOrders.over(spark, data_dir, output).catch_up()


@job
def stream_sliding_payment_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain payment totals per type over 24-hour windows that slide every 6 hours."""
    return SlidingPayments.over(spark, data_dir, output).catch_up()
