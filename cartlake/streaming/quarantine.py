"""Quarantine records rejected by ingestion, preserving their raw bytes so they can be fixed and replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length, lit, make_valid_utf8, when
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import ENTITIES, Entity
from cartlake.jobs import job
from cartlake.operators.cleaning import (
    parse_payload_map,
    has_required_fields,
    payload_text,
    with_payload_fields,
)
from cartlake.operators.reshape import union_by_name
from cartlake.sources.topics import RECORD_SCHEMA
from cartlake.streaming.runner import LiveTable


def get_rejected_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the records rejected during cleaning, with their ``topic``, ``reason`` and any ``missing_fields``."""
    rejected = with_payload_fields(records, entity.required).filter(
        ~has_required_fields(entity)
    )
    reason = (
        when(col("msg_value").isNull() | (length("msg_value") == 0), "empty")
        .when(parse_payload_map().isNull(), "malformed")
        .otherwise("missing_required")
    )
    missing_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in entity.required)
    )
    return rejected.withColumn("reason", reason).select(
        *records.columns,
        lit(entity.name).alias("topic"),
        "reason",
        when(col("reason") == "missing_required", missing_fields).alias(
            "missing_fields"
        ),
    )


class Quarantine(LiveTable):
    """Dead-letter table of rejected records from all six topics."""

    name = "quarantine"

    def writer(self) -> DataStreamWriter:
        rejected = union_by_name(
            get_rejected_records(self.topics.stream(entity), entity)
            for entity in ENTITIES
        )
        return rejected.writeStream.format("parquet").option(
            "path", f"{self.folder}/records"
        )

    def read(self) -> DataFrame:
        schema = f"{RECORD_SCHEMA}, topic string, reason string, missing_fields string"
        records = self.spark.read.schema(schema).parquet(f"{self.folder}/records")
        payload = make_valid_utf8(payload_text()).alias("payload")
        return records.select(
            "topic",
            "msg_partition",
            "msg_offset",
            "msg_time",
            "reason",
            "missing_fields",
            payload,
        )


@job
def rejected_records_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each record rejected by ingestion, with its partition, offset, payload and rejection reason."""
    return Quarantine.over(spark, data_dir, output).catch_up()
