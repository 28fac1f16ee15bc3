"""Readers and writers for topics of JSON records, backed by Kafka or by a folder that emulates it.

Reads return rows with ``RECORD_SCHEMA``. Writes expect the columns ``record_key``, ``record_value`` and
``publish_position``, a non-negative number that increases in publish order. Replayed records also have a
``msg_time``, which is preserved; all other records get the current timestamp.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    current_timestamp,
    get,
    lit,
    pmod,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from cartlake.entities import REFERENCE_ENTITIES, Entity
from cartlake.sources import storage

RECORD_SCHEMA = "msg_offset bigint, msg_partition bigint, msg_time timestamp, msg_key binary, msg_value binary"

# Sort key for the order in which records were sent, which may differ from arrival order.
SEND_ORDER_COLUMNS = ("msg_time", "msg_partition", "msg_offset")

KAFKA_SCHEME = "kafka://"
ARCHIVE_SCHEME = "archive:"

# Spark cannot set a Kafka record's timestamp, so replayed records carry the original in this header, in microseconds.
_SENT_HEADER = "first_sent"

# Split a backlog into tasks of this size, so that a topic's partition count does not limit read parallelism.
_RECORDS_PER_TASK = 1_000_000


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet folder or single file as a stream. Spark only accepts a single file as a glob pattern."""
    if storage.is_file(spark, path):
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


class Topics(ABC):
    """Base class for topic backends, with one topic per entity.

    Args:
        location: The folder path or Kafka bootstrap servers.
        options: Spark source options, such as ``maxBytesPerTrigger`` or ``maxOffsetsPerTrigger``.
        partitions: Partition counts by topic name, overriding the entity defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        options: Mapping[str, str] | None = None,
        partitions: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.options = dict(options or {})
        self.partitions = dict(partitions or {})

    @abstractmethod
    def read(self, entity: Entity) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""

    @abstractmethod
    def stream(self, entity: Entity) -> DataFrame:
        """Read the topic as a stream, starting from the earliest record."""

    @abstractmethod
    def write(self, entity: Entity, records: DataFrame) -> None:
        """Append records. Records with the same key go to the same partition, in publish order."""

    def create(self, entity: Entity) -> None:
        """Ensure the topic is readable before anything is published. Kafka topics must be provisioned externally."""

    def partition_of(self, entity: Entity) -> Column:
        """Return the target partition: the key's CRC-32 modulo the partition count, matching other producers.

        Records without a key are distributed round-robin by publish position.
        """
        partition_key = coalesce(
            crc32(col("record_key").cast("binary")), col("publish_position")
        )
        return pmod(
            partition_key, self.partitions.get(entity.name, entity.topic_partitions)
        )


class FolderTopics(Topics):
    """Topics stored as Parquet tables named ``topic_<name>.parquet``.

    Customers, products and sellers may instead share ``topic_reference.parquet``, where the
    ``topic`` column identifies each record's topic.
    """

    def _own_path(self, entity: Entity) -> str:
        return f"{self.location}/topic_{entity.name}.parquet"

    def _shared_path(self, entity: Entity) -> str | None:
        path = f"{self.location}/topic_reference.parquet"
        return (
            path
            if entity in REFERENCE_ENTITIES and storage.exists(self.spark, path)
            else None
        )

    def _open(self, entity: Entity, load) -> DataFrame:
        shared_path = self._shared_path(entity)
        if shared_path:
            return (
                load(shared_path, f"{RECORD_SCHEMA}, topic string")
                .filter(col("topic") == entity.name)
                .drop("topic")
            )
        return load(self._own_path(entity), RECORD_SCHEMA)

    def read(self, entity: Entity) -> DataFrame:
        return self._open(
            entity, lambda path, schema: self.spark.read.schema(schema).parquet(path)
        )

    def stream(self, entity: Entity) -> DataFrame:
        return self._open(
            entity,
            lambda path, schema: stream_parquet(
                self.spark, path, schema, **self.options
            ),
        )

    def create(self, entity: Entity) -> None:
        if not storage.exists(
            self.spark, self._shared_path(entity) or self._own_path(entity)
        ):
            storage.make_folder(self.spark, self._own_path(entity))

    def _next_offset(self, entity: Entity) -> int:
        if not storage.exists(
            self.spark, self._shared_path(entity) or self._own_path(entity)
        ):
            return 0
        return self.read(entity).agg(F.max("msg_offset") + 1).first()[0] or 0

    def write(self, entity: Entity, records: DataFrame) -> None:
        # Offsets increase with the publish position and may have gaps, so tasks can write in parallel.
        messages = records.select(
            (col("publish_position") + self._next_offset(entity)).alias("msg_offset"),
            self.partition_of(entity).alias("msg_partition"),
            (
                col("msg_time")
                if "msg_time" in records.columns
                else current_timestamp()
            ).alias("msg_time"),
            col("record_key").cast("binary").alias("msg_key"),
            col("record_value").cast("binary").alias("msg_value"),
        )
        shared_path = self._shared_path(entity)
        messages = (
            messages.withColumn("topic", lit(entity.name)) if shared_path else messages
        )
        messages.write.parquet(shared_path or self._own_path(entity), mode="append")


class ArchivedTopics(Topics):
    """Read-only archive of all topics, used as the source once records are past the broker's retention period."""

    SCHEMA = f"{RECORD_SCHEMA}, topic string, record_month date"

    @staticmethod
    def _of(records: DataFrame, entity: Entity) -> DataFrame:
        return records.filter(col("topic") == entity.name).drop("topic", "record_month")

    def read(self, entity: Entity) -> DataFrame:
        return self._of(
            self.spark.read.schema(self.SCHEMA).parquet(self.location), entity
        )

    def stream(self, entity: Entity) -> DataFrame:
        return self._of(
            stream_parquet(self.spark, self.location, self.SCHEMA, **self.options),
            entity,
        )

    def write(self, entity: Entity, records: DataFrame) -> None:
        raise PermissionError("Nothing can be published to an archive.")


class KafkaTopics(Topics):
    """Topics on a Kafka broker. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    connector = "kafka"

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.location, **self.options}

    def _open(self, entity: Entity, reader) -> DataFrame:
        options = {
            "subscribe": entity.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
            **self._connection(),
        }
        sent_header = get(
            F.filter("headers", lambda header: header["key"] == _SENT_HEADER), 0
        )
        original_timestamp = timestamp_micros(
            sent_header["value"].cast("string").try_cast("bigint")
        )
        return reader.load(format=self.connector, **options).select(
            col("offset").alias("msg_offset"),
            col("partition").cast("bigint").alias("msg_partition"),
            coalesce(original_timestamp, "timestamp").alias("msg_time"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )

    def read(self, entity: Entity) -> DataFrame:
        return self._open(entity, self.spark.read)

    def stream(self, entity: Entity) -> DataFrame:
        return self._open(entity, self.spark.readStream)

    def write(self, entity: Entity, records: DataFrame) -> None:
        """Publish records to Kafka.

        Kafka only guarantees ordering per producer, so records that must stay in order use one producer at a time.
        """
        messages = records.withColumn(
            "partition", self.partition_of(entity).cast("int")
        )
        if entity.record_key and not entity.event_time:
            self._send(entity, messages.repartition("record_key"))
            return
        # Range-partition the records into bounded chunks in parallel, then publish the chunks sequentially.
        chunked = messages.repartitionByRange("publish_position").withColumn(
            "range", spark_partition_id()
        )
        num_producers = self.partitions.get(entity.name, entity.topic_partitions)
        with storage.Scratch(self.spark, "outgoing") as scratch:
            chunked.write.parquet(scratch.path, mode="append", partitionBy="range")
            for part in sorted(
                storage.list_entries(self.spark, scratch.path),
                key=lambda part: (len(part.name), part.name),
            ):
                chunk = self.spark.read.schema(messages.schema).parquet(part.path)
                self._send(entity, chunk.repartitionById(num_producers, "partition"))

    def _send(self, entity: Entity, records: DataFrame) -> None:
        columns = [
            col("record_key").alias("key"),
            col("record_value").alias("value"),
            "partition",
        ]
        if "msg_time" in records.columns:
            micros = unix_micros("msg_time").cast("string").cast("binary")
            columns.append(
                array(
                    struct(lit(_SENT_HEADER).alias("key"), micros.alias("value"))
                ).alias("headers")
            )
        outgoing = records.sortWithinPartitions("publish_position").select(columns)
        outgoing.write.save(
            format=self.connector,
            mode="append",
            topic=entity.name,
            **self._connection(),
        )


def open_topics(
    spark: SparkSession,
    location: str,
    options: Mapping[str, str] | None = None,
    partitions: Mapping[str, int] | None = None,
) -> Topics:
    """Return the topic backend for ``kafka://host:port[,host:port]``, ``archive:<records folder>`` or a folder path."""
    for scheme, topics_cls in (
        (KAFKA_SCHEME, KafkaTopics),
        (ARCHIVE_SCHEME, ArchivedTopics),
    ):
        if location.startswith(scheme):
            return topics_cls(spark, location.removeprefix(scheme), options, partitions)
    return FolderTopics(spark, location, options, partitions)
