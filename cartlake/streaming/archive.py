"""Archive raw records unchanged, so the lake can be rebuilt after the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, lower, sha2
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import ENTITIES
from cartlake.functions.times import utc_date, utc_month
from cartlake.jobs import job
from cartlake.operators.reshape import union_by_name
from cartlake.sources.topics import ArchivedTopics
from cartlake.streaming.runner import LiveTable


class TopicArchive(LiveTable):
    """Raw records from all six topics, written exactly once and partitioned by topic and send month.

    Records are not parsed or shuffled. :class:`ArchivedTopics` reads the ``records`` folder in place of the topics.
    """

    name = "topic_archive"

    def writer(self) -> DataStreamWriter:
        records = union_by_name(
            self.topics.stream(entity).withColumn("topic", lit(entity.name))
            for entity in ENTITIES
        )
        writer = records.withColumn(
            "record_month", utc_month("msg_time")
        ).writeStream.format("parquet")
        return writer.partitionBy("topic", "record_month").option(
            "path", f"{self.folder}/records"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(ArchivedTopics.SCHEMA).parquet(
            f"{self.folder}/records"
        )


@job
def topic_raw_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw records of all six topics and return each record's metadata and payload hash."""
    records = TopicArchive.over(spark, data_dir, output).catch_up()
    return records.select(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_time",
        utc_date("msg_time").alias("record_date"),
        lower(F.hex("msg_key")).alias("key_hex"),
        length("msg_value").cast("long").alias("value_bytes"),
        sha2("msg_value", 256).alias("value_sha256"),
    )
