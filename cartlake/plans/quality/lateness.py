"""Event-time lag of order records within each partition, and the data a purchase-time watermark would drop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from cartlake.entities import ORDERS, WATERMARK_SECONDS
from cartlake.functions.numbers import or_zero
from cartlake.functions.times import seconds_between
from cartlake.jobs import job
from cartlake.operators.cleaning import clean
from cartlake.operators.joins import join_skewed
from cartlake.operators.sequences import Sequences, max_before
from cartlake.plans.views import PURCHASED_AT, drop_null_purchase_times
from cartlake.sources.storage import Scratch
from cartlake.sources.topics import FolderTopics, Topics

CANDIDATE_DELAY_HOURS = (1, 6, 24, 7 * 24, 30 * 24, 90 * 24)

_POSITION = ("msg_partition", "msg_offset")


def _read_arrival_sequences(topics: Topics) -> Sequences:
    """Read the order records that have a purchase time, ordered by offset within each partition."""
    orders = clean(topics.read(ORDERS), ORDERS, _POSITION).select(
        *_POSITION, "order_id", PURCHASED_AT
    )
    # Range partitioning scans the rows twice, so materialize them to avoid parsing the payloads again.
    with Scratch(topics.spark, "orders") as scratch:
        return Sequences.of(
            drop_null_purchase_times(scratch.hold(orders)),
            ["msg_partition"],
            ["msg_offset"],
        )


def _with_lag(arrivals: Sequences) -> DataFrame:
    """Add ``seconds_behind``, the lag behind the maximum preceding purchase time; null for a partition's first record."""
    with_running_max = arrivals.scan(mark=max_before(col(PURCHASED_AT))).rows
    return with_running_max.withColumn(
        "seconds_behind", seconds_between(PURCHASED_AT, "mark")
    ).drop("mark")


def find_late_orders(
    topics: Topics, max_lag_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Find records that exceed ``max_lag_seconds``, flagging those whose order appeared earlier in the partition."""
    arrivals = _read_arrival_sequences(topics)
    late_records = _with_lag(arrivals).filter(col("seconds_behind") > max_lag_seconds)
    first_offsets = arrivals.rows.groupBy("order_id", "msg_partition").agg(
        F.min("msg_offset").alias("first_offset")
    )
    return join_skewed(
        late_records, first_offsets, ["order_id", "msg_partition"]
    ).select(
        *late_records.columns,
        (col("first_offset") < col("msg_offset")).alias("seen_before"),
    )


def simulate_watermark_losses(
    topics: Topics, delay_hours: Sequence[int] = CANDIDATE_DELAY_HOURS
) -> DataFrame:
    """For each watermark delay, count the late records and the orders lost because all their records would be late."""
    lag = col("seconds_behind")
    late_counts = [
        count_if(lag > 3600 * hours).alias(f"late_{hours}") for hours in delay_hours
    ]
    orders = (
        _with_lag(_read_arrival_sequences(topics))
        .groupBy("order_id")
        .agg(count("*").alias("records"), *late_counts)
    )

    def count_losses(hours: int) -> Column:
        late_count = col(f"late_{hours}")
        return struct(
            lit(hours).alias("delay_hours"),
            or_zero(F.sum("records")).alias("record_count"),
            or_zero(F.sum(late_count)).alias("late_records"),
            count("*").alias("order_count"),
            count_if(late_count == col("records")).alias("lost_orders"),
        )

    return orders.agg(array(*map(count_losses, delay_hours)).alias("rows")).select(
        inline("rows")
    )


@job
def order_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order records that arrive behind the one-hour watermark, which a stateful job could drop."""
    return find_late_orders(FolderTopics(spark, data_dir))


@job
def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and entire orders that watermark delays from one hour to 90 days could drop, to help choose one."""
    return simulate_watermark_losses(FolderTopics(spark, data_dir))
