"""Exactly-once streaming ingestion of each topic into its append-only lake table.

The streams are independent and stateless, so duplicates, late records and items whose order has not
arrived yet are written like any other record.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from cartlake.entities import (
    CUSTOMERS,
    EVENT_ENTITIES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    PRODUCTS,
    REFERENCE_ENTITIES,
    SELLERS,
    WATERMARK_SECONDS,
    Entity,
)
from cartlake.jobs import job
from cartlake.operators.cleaning import clean
from cartlake.operators.reshape import union_by_name
from cartlake.sources import storage
from cartlake.sources.lake import Lake, table_path
from cartlake.sources.topics import FolderTopics, Topics, stream_parquet
from cartlake.streaming.runner import start_query, supervise_queries

log = logging.getLogger(__name__)


def with_watermark(df: DataFrame, entity: Entity) -> DataFrame:
    """Set a watermark on the entity's event-time column, if it has one.

    The watermark alone drops no rows, but it appears in the query's progress reports.
    """
    return (
        df.withWatermark(entity.event_time, f"{WATERMARK_SECONDS} seconds")
        if entity.event_time
        else df
    )


class Ingestion:
    """Streams topics into ``<lake_folder>/<name>``, with one named query and one checkpoint per topic.

    Spark's file sink commits each batch's files to a metadata log. Readers only see files in that log,
    which hides uncommitted batches but also any pre-existing files. To continue a lake written by another
    process, pass it as ``history_folder``: the same queries then backfill its rows into the new tables
    exactly once.
    """

    def __init__(
        self,
        topics: Topics,
        lake_folder: str,
        checkpoint_folder: str | None = None,
        history_folder: str | None = None,
    ):
        self.spark = topics.spark
        self.topics = topics
        self.lake_folder = lake_folder
        self.checkpoint_folder = checkpoint_folder or f"{lake_folder}/checkpoints"
        self.history_folder = history_folder

    def start(
        self, entities: Sequence[Entity], interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one concurrent query per entity. If any fails to start, stop those already running."""
        queries: list[StreamingQuery] = []
        try:
            for entity in entities:
                queries.append(self._start_one(entity, interval))
                log.info("Started the stream %s", entity.name)
        except BaseException:
            for query in queries:
                query.stop()
            raise
        return queries

    def follow(self, entities: Sequence[Entity], interval: str = "0 seconds") -> None:
        """Ingest continuously until any query terminates or fails."""
        supervise_queries(self.start(entities, interval), until_all_end=False)

    def catch_up(self, entities: Sequence[Entity]) -> Lake:
        """Ingest all available records, then stop and return the lake."""
        supervise_queries(self.start(entities), until_all_end=True)
        return Lake.open(self.spark, self.lake_folder)

    def _start_one(self, entity: Entity, interval: str | None) -> StreamingQuery:
        path = table_path(self.spark, self.lake_folder, entity)
        checkpoint = f"{self.checkpoint_folder}/{entity.name}"
        self._check_continuable(path, checkpoint)
        df = clean(self.topics.stream(entity), entity)
        if self.history_folder:
            history_path = table_path(self.spark, self.history_folder, entity)
            df = df.unionByName(stream_parquet(self.spark, history_path, entity.schema))
        writer = (
            with_watermark(df, entity)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
        )
        return start_query(self.spark, writer, entity.name, checkpoint, interval)

    def _check_continuable(self, path: str, checkpoint: str) -> None:
        """Raise ``FileExistsError`` if a non-empty table is missing its metadata log or checkpoint.

        Resuming without both would make Spark hide existing rows or skip new ones.
        """
        if not storage.exists(self.spark, path) or not storage.list_entries(
            self.spark, path
        ):
            return
        required_paths = (f"{checkpoint}/offsets", f"{path}/_spark_metadata")
        if not all(
            storage.exists(self.spark, required_path)
            for required_path in required_paths
        ):
            raise FileExistsError(
                f"{path} holds rows that were not ingested with the checkpoint {checkpoint}. "
                "Use the checkpoint they were written with, or ingest into a new lake with this one as its history."
            )


def count_non_null_values(lake: Lake, entities: Sequence[Entity]) -> DataFrame:
    """Return one row per table and column, with the table's row count and the column's non-null count."""

    def profile_table(entity: Entity) -> DataFrame:
        counts = lake.table(entity).agg(
            lit(entity.name).alias("table_name"),
            count("*").alias("row_count"),
            *(count(name).alias(name) for name in entity.columns),
        )
        return counts.unpivot(
            ["table_name", "row_count"],
            list(entity.columns),
            "column_name",
            "non_null_count",
        )

    return union_by_name(map(profile_table, entities)).select(
        "table_name", "column_name", "row_count", "non_null_count"
    )


def _ingest(
    spark: SparkSession, data_dir: str, output: str | None, *entities: Entity
) -> Lake:
    return Ingestion(
        FolderTopics(spark, data_dir), storage.resolve_output_folder(spark, output)
    ).catch_up(entities)


@job
def ingest_event_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest orders, items and payments concurrently, and count the non-null values in each output column."""
    return count_non_null_values(
        _ingest(spark, data_dir, output, *EVENT_ENTITIES), EVENT_ENTITIES
    )


@job
def ingest_reference_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest customers, products and sellers concurrently, and count the non-null values in each output column."""
    return count_non_null_values(
        _ingest(spark, data_dir, output, *REFERENCE_ENTITIES), REFERENCE_ENTITIES
    )


@job
def stream_clean_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the orders topic and return the typed table."""
    return _ingest(spark, data_dir, output, ORDERS).orders


@job
def stream_clean_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the order items topic and return the typed table."""
    return _ingest(spark, data_dir, output, ORDER_ITEMS).order_items


@job
def stream_clean_order_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the payments topic and return the typed table."""
    return _ingest(spark, data_dir, output, ORDER_PAYMENTS).order_payments


@job
def stream_clean_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the customers topic and return the table."""
    return _ingest(spark, data_dir, output, CUSTOMERS).customers


@job
def stream_clean_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the products topic and return the typed table."""
    return _ingest(spark, data_dir, output, PRODUCTS).products


@job
def stream_clean_sellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the sellers topic and return the table."""
    return _ingest(spark, data_dir, output, SELLERS).sellers
