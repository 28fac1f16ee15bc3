"""Publish rows as keyed JSON records, one topic per entity."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    map_values,
    monotonically_increasing_id,
    struct,
    to_json,
    unix_micros,
    when,
)

from cartlake.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, Entity
from cartlake.functions.casts import to_export_time, to_text
from cartlake.functions.times import MICROS_PER_SECOND
from cartlake.jobs import job
from cartlake.operators.cleaning import parse_payload_map, clean, payload_text
from cartlake.operators.reshape import union_by_name
from cartlake.operators.sequences import Sequences, position
from cartlake.session import run_concurrently
from cartlake.sources.csv_blocks import ExportError
from cartlake.sources.csv_export import (
    CsvFile,
    list_export_files,
    named,
    read_lines_table,
    split_lines,
    unpack_lines,
)
from cartlake.sources.lake import Lake
from cartlake.sources.storage import Scratch, materialize, resolve_output_folder
from cartlake.sources.topics import FolderTopics, Topics

log = logging.getLogger(__name__)

# A replay covers ten days of orders per second.
REPLAY_SPEED = 864_000


def warn_on_file_mismatch(
    file_names: Iterable[str], total_files: int | None = None
) -> None:
    """Log a warning if the file names do not exactly match the six expected entity files.

    If there are too many files to list, pass the expected ones, a sample of the rest, and ``total_files``.
    """
    expected = {entity.file_name for entity in ENTITIES}
    found = set(file_names)
    if missing := expected - found:
        log.warning(
            "The export lacks %d of its %d files: %s",
            len(missing),
            len(expected),
            ", ".join(sorted(missing)),
        )
    if unexpected := sorted(found - expected):
        omitted_count = (total_files or len(found)) - len(found)
        names = ", ".join(unexpected) + (
            f" and {omitted_count} more" if omitted_count else ""
        )
        log.warning(
            "The export has %d unexpected files, which are skipped: %s",
            len(unexpected) + omitted_count,
            names,
        )


def record_columns(
    entity: Entity, fields: Sequence[str] | None = None
) -> tuple[Column, Column]:
    """Build ``record_key`` and ``record_value``, a JSON object of the string columns ``fields``, including nulls."""
    key = col(entity.record_key) if entity.record_key else lit(None).cast("string")
    value = to_json(
        struct(*map(named, fields or entity.columns)), {"ignoreNullFields": "false"}
    )
    return key.alias("record_key"), value.alias("record_value")


def to_records(
    df: DataFrame, entity: Entity, order: Column, fields: Sequence[str] | None = None
) -> DataFrame:
    """Serialize rows for :meth:`Topics.write`. ``fields`` defaults to the entity's columns."""
    return df.select(order.alias("publish_position"), *record_columns(entity, fields))


def _event_time(entity: Entity) -> Column:
    return to_export_time(col(entity.event_time))


def check_event_times(df: DataFrame, entity: Entity) -> int | None:
    """Return the earliest event time in epoch microseconds, or raise ``ExportError`` if any is invalid."""
    event_times = df.select(
        col(entity.event_time).alias("text"),
        unix_micros(_event_time(entity)).alias("micros"),
    )
    is_invalid = col("micros").isNull()
    summary = event_times.agg(
        count_if(is_invalid), F.max(when(is_invalid, col("text"))), F.min("micros")
    )
    invalid_count, example, earliest = summary.first()
    if invalid_count:
        raise ExportError(
            f"{entity.file_name}: {invalid_count} of the {entity.event_time} values are not real times "
            f"of the form yyyy-MM-dd HH:mm:ss, for example {example!r}. Nothing was published."
        )
    return earliest


def _build_file_records(file: CsvFile, entity: Entity) -> DataFrame:
    """Build a file's records, ordered by event time (if the entity has one) and then by line."""
    for required_column in filter(None, (entity.record_key, entity.event_time)):
        if required_column not in file.header:
            raise ExportError(
                f"{entity.file_name} has no column {required_column}. Nothing was published."
            )
    df = file.rows()
    if not entity.event_time:
        return to_records(df, entity, col("line_id"), file.header)
    check_event_times(df, entity)
    # Valid export timestamps are fixed-width, so lexicographic order matches chronological order.
    return to_records(
        df.orderBy(entity.event_time, "line_id"),
        entity,
        monotonically_increasing_id(),
        file.header,
    )


def publish_export(export_folder: str, topics: Topics) -> list[Entity]:
    """Publish an export's files in file name order and return the published entities.

    All files are validated first, so a rejected export leaves every topic unchanged.
    """
    paths = list_export_files(topics.spark, export_folder)
    warn_on_file_mismatch(paths)
    entities = [
        entity for name in paths for entity in ENTITIES if entity.file_name == name
    ]

    def prepare_records(entity: Entity) -> DataFrame | None:
        file = CsvFile(topics.spark, paths[entity.file_name])
        return _build_file_records(file, entity) if file.header else None

    prepared = zip(entities, run_concurrently(topics.spark, prepare_records, entities))
    records_by_entity = {
        entity: records for entity, records in prepared if records is not None
    }
    for entity, records in records_by_entity.items():
        topics.write(entity, records)
        log.info("Published %s to the topic %s", entity.file_name, entity.name)
    for entity in set(ENTITIES) - set(records_by_entity):
        topics.create(entity)
    return list(records_by_entity)


def with_replay_schedule(
    df: DataFrame, entity: Entity = ORDERS, speed: float = REPLAY_SPEED
) -> DataFrame:
    """Add a 1-based ``publish_position`` in event-time order and ``replay_offset_seconds`` at the given speed."""
    earliest = check_event_times(df, entity) or 0
    numbered = (
        Sequences.of(df, [], [entity.event_time, "line_id"])
        .scan(publish_position=position())
        .rows
    )
    elapsed_seconds = (unix_micros(_event_time(entity)) - earliest) / MICROS_PER_SECOND
    return numbered.withColumn("replay_offset_seconds", elapsed_seconds / speed)


def republish(df: DataFrame, entity: Entity, topics: Topics) -> None:
    """Publish typed lake rows in the producer format: all values as strings, with nulls as empty strings."""
    ordered = (
        df.orderBy(entity.event_time, *entity.columns) if entity.event_time else df
    )
    stringified = ordered.select(
        *(
            to_text(col(name), data_type).alias(name)
            for name, data_type in entity.columns.items()
        )
    )
    topics.write(entity, to_records(stringified, entity, monotonically_increasing_id()))


def _with_record_text(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"record_key": col("msg_key").cast("string"), "record_value": payload_text()}
    )


@job
def publish_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the six files of a CSV export as JSON records and return the topic contents."""
    topics = FolderTopics(spark, resolve_output_folder(spark, output))
    with Scratch(spark, "export") as scratch:
        unpack_lines(read_lines_table(spark, data_dir), scratch.path)
        publish_export(scratch.path, topics)
    records = union_by_name(
        topics.read(entity).withColumn("topic", lit(entity.name)) for entity in ENTITIES
    )
    field_values = map_values(parse_payload_map())
    return _with_record_text(records).select(
        "topic", "record_key", "record_value", field_values.alias("field_values")
    )


@job
def publish_orders_in_time_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an export's orders by purchase time and return their replay schedule at ten days per second."""
    lines = read_lines_table(spark, data_dir).filter(
        col("file_name") == ORDERS.file_name
    )
    schedule = materialize(
        with_replay_schedule(split_lines(lines, list(ORDERS.columns))), "schedule"
    )
    records = to_records(schedule, ORDERS, col("publish_position"))
    FolderTopics(spark, resolve_output_folder(spark, output)).write(ORDERS, records)
    return schedule.select(
        "publish_position",
        col(ORDERS.record_key).alias("record_key"),
        _event_time(ORDERS).alias(ORDERS.event_time),
        "replay_offset_seconds",
    )


@job
def republish_lake_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the order items topic from the lake and return each record with the row ingestion parses from it."""
    topics = FolderTopics(spark, resolve_output_folder(spark, output))
    republish(Lake.open(spark, data_dir).order_items, ORDER_ITEMS, topics)
    return clean(
        _with_record_text(topics.read(ORDER_ITEMS)),
        ORDER_ITEMS,
        keep=["record_key", "record_value"],
    )


@job
def csv_read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers CSV as strings, preserving quoted newlines and distinguishing empty from missing fields."""
    lines = read_lines_table(spark, data_dir)
    scratch = Scratch(spark, "export")
    unpack_lines(lines, scratch.path, [CUSTOMERS])
    path = list_export_files(spark, scratch.path).get(CUSTOMERS.file_name)
    return (
        CsvFile(spark, path).rows().drop("line_id")
        if path
        else spark.createDataFrame([], CUSTOMERS.schema)
    )
