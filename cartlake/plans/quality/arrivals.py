"""Reports on rows pending ingestion and on when items and payments arrive relative to their order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, when

from cartlake.entities import ENTITIES, ORDER_ITEMS, ORDER_PAYMENTS, ORDERS, Entity
from cartlake.functions.numbers import or_zero
from cartlake.functions.times import seconds_between
from cartlake.jobs import job
from cartlake.operators.cleaning import clean, pending_rows
from cartlake.operators.joins import (
    semi_join_skewed,
    deduplicate_with_counts,
    join_skewed,
)
from cartlake.operators.reshape import union_by_name
from cartlake.sources.lake import Lake
from cartlake.sources.storage import Scratch
from cartlake.sources.topics import FolderTopics, Topics

# Inclusive upper bound of each delay bucket, in seconds.
DELAY_BUCKET_SECONDS = {
    "within_a_minute": 60,
    "within_an_hour": 3600,
    "within_a_day": 86_400,
    "within_a_week": 7 * 86_400,
}


def classify_incoming_rows(lake: Lake, incoming: Lake) -> DataFrame:
    """Count each table's incoming rows by category. The four categories sum to ``arriving_rows``.

    In order of precedence, a row is a duplicate of a lake row, a duplicate of another incoming row, a new
    version of a natural key found in the lake or another incoming row, or a new key. All but the last
    category cause row fan-out in the KPIs.
    """
    incoming = incoming.held_in(
        Scratch(lake.orders.sparkSession, "arrivals"), *ENTITIES
    )
    arriving = col("arriving")
    in_lake = col("in_lake")

    def sum_or_zero(column: Column | str) -> Column:
        return or_zero(F.sum(column))

    def build_report(entity: Entity) -> DataFrame:
        incoming_rows = incoming.table(entity).withColumn("arriving", lit(1))
        existing_rows = semi_join_skewed(
            lake.table(entity), incoming_rows, entity.id_column
        ).withColumn("arriving", lit(0))
        versions = (
            incoming_rows.unionByName(existing_rows)
            .groupBy(*entity.columns)
            .agg(
                F.sum(arriving).alias("arriving"),
                (F.min(arriving) == 0).alias("in_lake"),
            )
        )
        key_stats = versions.groupBy(*entity.natural_key).agg(
            F.sum(arriving).alias("rows"),
            F.sum(when(in_lake, arriving)).alias("lake_copies"),
            count_if(~in_lake).alias("new_versions"),
            bool_and(~in_lake).alias("is_new"),
        )
        return key_stats.agg(
            lit(entity.name).alias("table_name"),
            sum_or_zero("rows").alias("arriving_rows"),
            sum_or_zero("lake_copies").alias("lake_copies"),
            (
                sum_or_zero("rows")
                - sum_or_zero("lake_copies")
                - sum_or_zero("new_versions")
            ).alias("resent_rows"),
            (sum_or_zero("new_versions") - count_if("is_new")).alias("restated_rows"),
            count_if("is_new").alias("new_keys"),
        )

    return union_by_name(map(build_report, ENTITIES))


def summarize_arrival_delays(lake: Lake, topics: Topics) -> DataFrame:
    """Count item and payment records by delay bucket, measured from the first record of their order."""

    def read_message_times(entity: Entity) -> DataFrame:
        records = clean(topics.read(entity), entity, ["msg_time"])
        return records.select("order_id", "msg_time", lit(entity.name).alias("topic"))

    orders = (
        union_by_name(
            [read_message_times(ORDERS), lake.orders.select("order_id")],
            allow_missing=True,
        )
        .groupBy("order_id")
        .agg(
            F.min("msg_time").alias("first_sent"),
            bool_or(col("msg_time").isNull()).alias("in_lake"),
        )
    )
    child_records = join_skewed(
        union_by_name(
            [read_message_times(ORDER_ITEMS), read_message_times(ORDER_PAYMENTS)]
        ),
        orders,
        "order_id",
        "left",
    )

    delay = seconds_between("first_sent", "msg_time")
    timing = (
        when(col("in_lake"), "order_in_lake")
        .when(delay.isNull(), "no_order")
        .when(delay < 0, "before_order")
    )
    for bucket, max_delay in DELAY_BUCKET_SECONDS.items():
        timing = timing.when(delay <= max_delay, bucket)
    counts = deduplicate_with_counts(
        child_records.select("topic", timing.otherwise("later").alias("timing")),
        "record_count",
    )
    return counts.withColumn(
        "share",
        col("record_count") / F.sum("record_count").over(Window.partitionBy("topic")),
    )


@job
def ingestion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many rows pending ingestion are new, restated or duplicates that would inflate the KPIs."""
    return classify_incoming_rows(
        Lake.open(spark, data_dir), pending_rows(FolderTopics(spark, data_dir))
    )


@job
def order_part_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between an order and its items and payments, to help decide when daily KPIs are final."""
    return summarize_arrival_delays(
        Lake.open(spark, data_dir), FolderTopics(spark, data_dir)
    )
