"""Utilities for starting, monitoring and stopping streaming queries."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.entities import Entity
from cartlake.operators.cleaning import clean
from cartlake.sources.lake import Lake
from cartlake.sources.merge_table import MergeTable
from cartlake.sources.storage import (
    Scratch,
    list_entries,
    exists,
    resolve_output_folder,
)
from cartlake.sources.topics import FolderTopics, Topics

# State can exceed the JVM heap, so default to RocksDB unless the session configures its own state store.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Stopping during the first offset write leaves a hidden temp file, which fails Spark's empty-checkpoint check.
_UNUSED_CHECKPOINT_CONF = {
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false"
}

_POLL_SECONDS = 0.1


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for config keys that the session has not set, and unset them on exit."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _has_unused_checkpoint(spark: SparkSession, checkpoint_dir: str) -> bool:
    """Return whether the checkpoint was initialized but contains no offsets, commits or state."""
    subdirs = [f"{checkpoint_dir}/{name}" for name in ("offsets", "commits", "state")]
    return exists(spark, subdirs[0]) and not any(
        list_entries(spark, path) for path in subdirs if exists(spark, path)
    )


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a named query that resumes from its checkpoint.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        writer.queryName(name)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    if not _has_unused_checkpoint(spark, checkpoint_dir):
        return writer.start()
    with _temporary_conf_defaults(spark, _UNUSED_CHECKPOINT_CONF):
        query = writer.start()
        # Wait for initialization: the query thread reads this setting from the original session, not its clone.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(_POLL_SECONDS)
    return query


def supervise_queries(queries: Sequence[StreamingQuery], until_all_end: bool) -> None:
    """Wait for any query to terminate, or for all of them if ``until_all_end`` is set.

    Failures are raised immediately and all given queries are stopped on exit. Others in the session are ignored.
    """
    running = list(queries)
    try:
        while running and (until_all_end or len(running) == len(queries)):
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


class LiveTable(ABC):
    """Base class for a table maintained by a single streaming query.

    All data, including the checkpoint, is stored under ``folder``, so a new instance with the same folder
    resumes where the previous one stopped. ``lake`` holds the historical data that predates the topics.
    """

    name: ClassVar[str]

    def __init__(self, topics: Topics, lake: Lake, folder: str):
        self.spark = topics.spark
        self.topics = topics
        self.lake = lake
        self.folder = folder

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, output: str | None, **kwargs
    ) -> LiveTable:
        """Create the table from a data directory that contains both the topics and the lake."""
        folder = f"{resolve_output_folder(spark, output)}/{cls.name}"
        return cls(
            FolderTopics(spark, data_dir), Lake.open(spark, data_dir), folder, **kwargs
        )

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Run any setup the query needs and return its stream writer."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    def rows_of(self, entity: Entity, keep: Sequence[str] = ()) -> DataFrame:
        """Read the entity's topic as a stream of typed rows."""
        return clean(self.topics.stream(entity), entity, keep)

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self.writer()
        with _temporary_conf_defaults(self.spark, STATE_STORE_CONF):
            return start_query(
                self.spark, writer, self.name, f"{self.folder}/checkpoint", interval
            )

    def catch_up(self) -> DataFrame:
        """Process all available records and return the table."""
        supervise_queries([self.start()], until_all_end=True)
        return self.read()


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", lit(batch_id).cast("bigint"))


def build_upsert_writer(
    table: MergeTable,
    aggregates: DataFrame,
    transform_batch: Callable[[DataFrame, int], DataFrame] = with_batch_id,
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch of a stateful query, such as updated aggregates, into a table."""

    def upsert_batch(rows: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # This batch was already applied, but it must still be evaluated for the state store to advance.
            rows.write.save(format="noop", mode="append")
        else:
            table.apply(batch_id, transform_batch(rows, batch_id))

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch so that multiple actions can reuse it.

    Writing it to storage also gives Spark size statistics, so a join can broadcast a small batch
    instead of shuffling the stored table.
    """
    with Scratch(rows.sparkSession, "batch") as scratch:
        yield scratch.hold(rows)
