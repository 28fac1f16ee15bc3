"""Parse topic records into typed rows. Every step supports both batch and streaming, and none shuffles."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, inline

from cartlake.entities import Entity
from cartlake.functions.casts import from_text
from cartlake.sources.lake import Lake
from cartlake.sources.topics import Topics

# Spark accepts single quotes by default, but they are not valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def payload_text() -> Column:
    return col("msg_value").cast("string")


def parse_payload_map() -> Column:
    """Parse the payload's top-level fields into a string map, or null if it is not a JSON object."""
    return from_json(payload_text(), "map<string,string>", STRICT_JSON_OPTIONS)


def with_payload_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the given payload fields as string columns; all are null if the payload is not a JSON object."""
    parsed = from_json(
        payload_text(),
        ", ".join(f"{name} string" for name in field_names),
        STRICT_JSON_OPTIONS,
    )
    # A generator blocks predicate pushdown. With a plain projection, each pushed filter would re-parse the payload.
    return records.select("*", inline(array(parsed)))


def has_required_fields(entity: Entity) -> Column:
    """Check that all required fields are non-null. An empty string counts as present."""
    return reduce(and_, (col(name).isNotNull() for name in entity.required))


def parse_valid_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the records that pass ingestion validation, with the entity's columns still as strings."""
    return with_payload_fields(records, list(entity.columns)).filter(
        has_required_fields(entity)
    )


def clean(records: DataFrame, entity: Entity, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per valid record, with the passthrough columns in ``keep`` first.

    Values that cannot be cast become null; their rows are retained.
    """
    typed_columns = [
        from_text(col(name), data_type).alias(name)
        for name, data_type in entity.columns.items()
    ]
    return parse_valid_records(records, entity).select(*keep, *typed_columns)


def pending_rows(topics: Topics) -> Lake:
    """Return the rows that ingesting the topics would add to the lake."""
    return Lake(lambda entity: clean(topics.read(entity), entity))
