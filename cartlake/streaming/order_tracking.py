"""Streaming order tracking: status history, payment matching and overdue deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    greatest,
    lit,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import CANCELED, DELIVERED, ORDER_PAYMENTS, ORDERS
from cartlake.functions.times import (
    MICROS_PER_DAY,
    seconds_between,
    utc_date,
    utc_day_number,
)
from cartlake.jobs import job
from cartlake.operators.joins import join_skewed
from cartlake.operators.reshape import newest_rows
from cartlake.operators.sequences import Sequences, position, lag_value
from cartlake.plans.views import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    drop_null_purchase_times,
)
from cartlake.sources.merge_table import MergeTable
from cartlake.sources.storage import Scratch, read_text, write_text
from cartlake.sources.topics import SEND_ORDER_COLUMNS
from cartlake.streaming.runner import LiveTable, held, with_batch_id


class StatusHistory(LiveTable):
    """Status transitions for each order, sequenced by when the records were sent.

    A late record may fall between any two existing ones, so all statuses are retained and the history of
    each order in a batch is recomputed. A new record never shortens a history, so its rows only need to
    be upserted, never deleted.
    """

    name = "order_status_history"

    def _history(self) -> MergeTable:
        schema = (
            "order_id string, change_number int, from_status string, to_status string, changed_at timestamp, "
            "seconds_in_previous double, batch_id long"
        )
        keep_latest = partial(
            newest_rows, keys=["order_id", "change_number"], age="batch_id"
        )
        return MergeTable(
            self.spark, f"{self.folder}/history", schema, keep_latest, "order_id"
        )

    @staticmethod
    def _changes(statuses: Sequences) -> DataFrame:
        status = col("order_status")
        sent_at = col("msg_time")
        changes = statuses.changes_of("order_status").scan(
            number=position(), from_status=lag_value(status), since=lag_value(sent_at)
        )
        return changes.rows.select(
            "order_id",
            col("number").cast("int").alias("change_number"),
            "from_status",
            status.alias("to_status"),
            sent_at.alias("changed_at"),
            seconds_between("since", sent_at).alias("seconds_in_previous"),
        )

    def writer(self) -> DataStreamWriter:
        records = self.rows_of(ORDERS, SEND_ORDER_COLUMNS).select(
            "order_id", "order_status", *SEND_ORDER_COLUMNS
        )
        records = records.dropna(subset="order_status")
        statuses = MergeTable(
            self.spark, f"{self.folder}/statuses", records.schema, key="order_id"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.spark, "statuses") as scratch:
                batch = scratch.hold(batch_df)
                statuses.apply(batch_id, batch)
                affected_orders = Sequences.of(
                    statuses.lookup(batch), ["order_id"], SEND_ORDER_COLUMNS, scratch
                )
                self._history().apply(
                    batch_id,
                    scratch.hold(
                        with_batch_id(self._changes(affected_orders), batch_id)
                    ),
                )

        return records.writeStream.foreachBatch(process_batch)

    def read(self) -> DataFrame:
        return self._history().read().drop("batch_id")


class PaymentMatches(LiveTable):
    """Checkouts matched to payments sent within the following 24 hours, or marked unpaid.

    A stream-stream outer join requires a watermark, which would drop late records and delay the most recent
    unpaid checkouts. Instead, both sides are stored and each batch joins only the affected orders. A
    checkout is reported as unpaid immediately, and that row is retracted when a matching payment arrives.
    """

    name = "payment_matches"

    _CHECKOUT = ("order_id", PURCHASED_AT)
    _PAYMENT = ("payment_time", "payment_sequential", "payment_type", "payment_value")
    _POSITION = ("msg_partition", "msg_offset")

    def _results(self) -> MergeTable:
        """Return the results table: one row per match, plus one ``is_paid`` status row per checkout.

        Status rows have a null partition and offset.
        """
        schema = (
            "order_id string, order_purchase_timestamp timestamp, is_paid boolean, payment_time timestamp, "
            "payment_sequential int, payment_type string, payment_value double, msg_partition long, msg_offset long"
        )
        prefer_paid = partial(
            newest_rows, keys=[*self._CHECKOUT, *self._POSITION], age="is_paid"
        )
        return MergeTable(
            self.spark, f"{self.folder}/matches", schema, prefer_paid, "order_id"
        )

    def _earliest(self, checkouts: DataFrame) -> DataFrame:
        return checkouts.groupBy(*self._CHECKOUT).agg(
            F.min("batch_id").alias("batch_id")
        )

    def _news(
        self, checkouts: DataFrame, payments: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the result rows to upsert for this batch's checkouts and payments."""
        # A payment can only match a checkout from the same or previous day, so add the day to narrow the join key.
        payment_day = utc_day_number("payment_time")
        candidate_days = explode(array(payment_day - 1, payment_day))
        payments = payments.withColumnRenamed("batch_id", "paid_in").withColumn(
            "day", candidate_days
        )
        delay_micros = unix_micros("payment_time") - unix_micros(PURCHASED_AT)
        matches = (
            join_skewed(
                payments,
                checkouts.withColumn("day", utc_day_number(PURCHASED_AT)),
                ["order_id", "day"],
            )
            .filter(
                delay_micros.between(0, MICROS_PER_DAY)
                & (greatest("batch_id", "paid_in") == batch_id)
            )
            .select(
                *self._CHECKOUT,
                lit(True).alias("is_paid"),
                *self._PAYMENT,
                *self._POSITION,
            )
        )
        new_checkouts = checkouts.filter(col("batch_id") == batch_id).select(
            *self._CHECKOUT, lit(False).alias("is_paid")
        )
        affected_checkouts = new_checkouts.unionByName(
            matches.select(*new_checkouts.columns)
        )
        paid_flags = affected_checkouts.groupBy(*self._CHECKOUT).agg(
            F.max("is_paid").alias("is_paid")
        )
        return matches.unionByName(paid_flags, allowMissingColumns=True)

    def writer(self) -> DataStreamWriter:
        checkout_stream = drop_null_purchase_times(self.rows_of(ORDERS)).select(
            *self._CHECKOUT
        )
        payment_stream = self.rows_of(
            ORDER_PAYMENTS, SEND_ORDER_COLUMNS
        ).withColumnRenamed("msg_time", "payment_time")
        payment_stream = payment_stream.select(
            "order_id", *self._PAYMENT, *self._POSITION
        )
        checkout_schema, payment_schema = (
            with_batch_id(df, 0).schema for df in (checkout_stream, payment_stream)
        )
        checkouts = MergeTable(
            self.spark,
            f"{self.folder}/checkouts",
            checkout_schema,
            self._earliest,
            "order_id",
        )
        payments = MergeTable(
            self.spark, f"{self.folder}/payments", payment_schema, key="order_id"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with held(with_batch_id(batch_df, batch_id)) as batch:
                checkouts.apply(
                    batch_id, self._earliest(drop_null_purchase_times(batch))
                )
                payments.apply(batch_id, batch.dropna(subset="payment_time"))
                with held(
                    self._news(
                        checkouts.lookup(batch), payments.lookup(batch), batch_id
                    )
                ) as updates:
                    self._results().apply(batch_id, updates)

        return checkout_stream.unionByName(
            payment_stream, allowMissingColumns=True
        ).writeStream.foreachBatch(process_batch)

    def read(self) -> DataFrame:
        results = (
            self._results()
            .read()
            .filter(col("is_paid") == col("msg_offset").isNotNull())
        )
        return results.select(*self._CHECKOUT, "is_paid", *self._PAYMENT)


class OverdueOrders(LiveTable):
    """Orders past their promised delivery date that are neither delivered nor canceled.

    The current date comes from the latest record, not the wall clock. Every order is retained in state, so a
    late record cannot reopen a closed order. The stored table holds the open orders. Each batch upserts the
    orders it changes, and ``days_overdue`` is recomputed for the whole table only when the date changes.
    """

    name = "overdue_orders"

    def _open(self) -> MergeTable:
        """Return the open orders table. Closed orders remain in it until the next date change."""
        schema = (
            "order_id string, is_closed boolean, promised_date date, days_overdue int, last_seen timestamp, "
            "batch_id long"
        )
        keep_latest = partial(newest_rows, keys=["order_id"], age="batch_id")
        return MergeTable(
            self.spark, f"{self.folder}/open", schema, keep_latest, "order_id"
        )

    def writer(self) -> DataStreamWriter:
        is_closed = col(DELIVERED_AT).isNotNull() | col("order_status").isin(
            DELIVERED, CANCELED
        )
        # Also aggregate every record under a null order ID, whose last_seen is then the stream's latest timestamp.
        records = self.rows_of(ORDERS, ["msg_time"]).withColumn(
            "order_id", explode(array("order_id", lit(None)))
        )
        orders = records.groupBy("order_id").agg(
            bool_or(is_closed.eqNullSafe(True)).alias("is_closed"),
            utc_date(F.max(PROMISED_AT)).alias("promised_date"),
            F.max("msg_time").alias("last_seen"),
        )
        open_orders = self._open()
        refresh_marker_path = f"{self.folder}/aged_on"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with held(with_batch_id(batch_df, batch_id)) as batch:
                current_day_row = (
                    batch.filter(col("order_id").isNull())
                    .select(utc_day_number("last_seen"))
                    .first()
                )
                if current_day_row is None:
                    return
                days_overdue = current_day_row[0] - unix_date("promised_date")
                updates = batch.dropna(subset=["order_id", "promised_date"]).withColumn(
                    "days_overdue", days_overdue
                )
                if read_text(self.spark, refresh_marker_path) == str(
                    current_day_row[0]
                ):
                    open_orders.apply(batch_id, updates)
                else:
                    still_open = open_orders.merge(
                        open_orders.read().unionByName(updates)
                    ).filter(~col("is_closed"))
                    open_orders.replace(
                        batch_id, still_open.withColumn("days_overdue", days_overdue)
                    )
                    write_text(self.spark, refresh_marker_path, str(current_day_row[0]))

        return orders.writeStream.outputMode("update").foreachBatch(process_batch)

    def read(self) -> DataFrame:
        overdue = (
            self._open().read().filter(~col("is_closed") & (col("days_overdue") > 0))
        )
        return overdue.drop("is_closed", "batch_id")


@job
def stream_order_status_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a history of each order's status changes, with the time spent in the previous status."""
    return StatusHistory.over(spark, data_dir, output).catch_up()


@job
def stream_order_payment_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match the order and payment streams, and flag checkouts with no payment within 24 hours."""
    return PaymentMatches.over(spark, data_dir, output).catch_up()


@job
def stream_overdue_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track orders past their promised delivery date that are neither delivered nor canceled."""
    return OverdueOrders.over(spark, data_dir, output).catch_up()
