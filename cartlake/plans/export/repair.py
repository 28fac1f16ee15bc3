"""Repair and republish rejected records that have recoverable formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    lower,
    map_entries,
    monotonically_increasing_id,
    posexplode,
    try_element_at,
)
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import ENTITIES, Entity
from cartlake.jobs import job
from cartlake.operators.cleaning import (
    STRICT_JSON_OPTIONS,
    parse_payload_map,
    has_required_fields,
    payload_text,
)
from cartlake.operators.reshape import newest_rows, union_by_name
from cartlake.plans.export.publishing import record_columns
from cartlake.sources.lake import Lake
from cartlake.sources.merge_table import MergeTable
from cartlake.sources.storage import resolve_output_folder
from cartlake.sources.topics import SEND_ORDER_COLUMNS, FolderTopics, Topics
from cartlake.streaming.quarantine import get_rejected_records
from cartlake.streaming.runner import LiveTable, held

_SCHEMA = (
    "topic string, msg_time timestamp, msg_partition long, msg_offset long, element int, id_from_key boolean, "
    "record_key string, record_value string"
)


def _get_field_ignore_case(name: str) -> Column:
    matches = F.filter(
        map_entries("members"), lambda entry: lower(entry["key"]) == name
    )
    return try_element_at(matches, lit(-1))["value"]


def repaired_records(rejected: DataFrame, entity: Entity) -> DataFrame:
    """Return the records that pass ingestion validation after repair, with their source positions.

    Only three repairs are applied: arrays of objects are exploded into one record per ``element``, field names
    are matched case-insensitively, and a missing order ID is filled from the message key (``id_from_key``).
    """
    objects = coalesce(
        from_json(payload_text(), "array<map<string,string>>", STRICT_JSON_OPTIONS),
        array(parse_payload_map()),
    )
    df = rejected.select(
        *SEND_ORDER_COLUMNS, "msg_key", posexplode(objects).alias("element", "members")
    )
    df = df.withColumns({name: _get_field_ignore_case(name) for name in entity.columns})
    df = df.dropna(how="all", subset=list(entity.columns)).withColumn(
        "id_from_key", lit(False)
    )
    if key := entity.record_key:
        df = df.withColumns(
            {
                "id_from_key": col(key).isNull(),
                key: coalesce(key, col("msg_key").cast("string")),
            }
        )
    return df.filter(has_required_fields(entity)).select(
        lit(entity.name).alias("topic"),
        *SEND_ORDER_COLUMNS,
        "element",
        "id_from_key",
        *record_columns(entity),
    )


class RepairedRecords(LiveTable):
    """Republishes repairable rejected records and tracks them in a table.

    Repaired records keep their original message timestamp, so they are not mistaken for an order's latest state.
    Identical elements within an array are deduplicated. A rerun publishes only newly rejected records. Delivery is
    at-least-once: a batch interrupted during publishing is sent again.

    Args:
        destination: The topics to publish to. Defaults to the source topics.
    """

    name = "repaired_records"

    def __init__(
        self, topics: Topics, lake: Lake, folder: str, destination: Topics | None = None
    ):
        super().__init__(topics, lake, folder)
        self.destination = destination or topics
        self._published = MergeTable(self.spark, f"{folder}/records", _SCHEMA)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._published.has_batch(batch_id):
            return
        with held(
            newest_rows(
                batch_df,
                ["topic", *SEND_ORDER_COLUMNS, "record_value"],
                -col("element"),
            )
        ) as repaired:
            for entity in ENTITIES:
                ordered = repaired.filter(col("topic") == entity.name).orderBy(
                    *SEND_ORDER_COLUMNS, "element"
                )
                self.destination.write(
                    entity,
                    ordered.withColumn(
                        "publish_position", monotonically_increasing_id()
                    ),
                )
            self._published.apply(batch_id, repaired)

    def writer(self) -> DataStreamWriter:
        rejected = (
            get_rejected_records(self.topics.stream(entity), entity)
            for entity in ENTITIES
        )
        return union_by_name(
            map(repaired_records, rejected, ENTITIES)
        ).writeStream.foreachBatch(self._publish)

    def read(self) -> DataFrame:
        return self._published.read()


@job
def rejected_records_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Republish rejected records after exploding arrays, normalizing field names and filling missing order IDs."""
    folder = resolve_output_folder(spark, output)
    return RepairedRecords.over(
        spark, data_dir, folder, destination=FolderTopics(spark, folder)
    ).catch_up()
