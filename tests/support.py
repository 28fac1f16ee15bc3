"""Test helpers for building small data folders and comparing tables."""

import csv
import io
import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.entities import ENTITIES, Entity

_RECORD_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int64(),
        "msg_time": pa.timestamp("us", "UTC"),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    }
)

TOPIC_SCHEMAS = {
    "topic_orders": _RECORD_SCHEMA,
    "topic_order_items": _RECORD_SCHEMA,
    "topic_order_payments": _RECORD_SCHEMA,
    "topic_reference": _RECORD_SCHEMA.append(pa.field("topic", pa.string())),
}

SCHEMAS = {
    **{f"lake_{entity.name}": to_arrow_schema(entity.schema) for entity in ENTITIES},
    **TOPIC_SCHEMAS,
    "csv_lines": pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
    ),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def record(
    offset: int,
    payload: dict | str | None,
    sent: str = "2024-01-01",
    partition: int = 0,
    **extra_fields,
) -> dict:
    """Build a topic record, serializing a dict payload as JSON and using a string payload as is."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    value = None if text is None else text.encode()
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_time": at(sent),
        "msg_value": value,
        **extra_fields,
    }


def make_order_record(
    offset: int,
    order_id: str,
    purchased: str = "",
    sent: str = "2024-01-01",
    **payload_fields: str,
) -> dict:
    payload = {
        "order_id": order_id,
        "customer_id": "c",
        "order_purchase_timestamp": purchased,
        **payload_fields,
    }
    return record(offset, payload, sent)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def delete_last_commit(log_dir: Path) -> None:
    """Delete the latest streaming log entry to simulate a crash just before it was written."""
    batch_id = max(
        log_dir.glob("[0-9]*"), key=lambda entry: int(entry.name.partition(".")[0])
    ).name.partition(".")[0]
    for name in (
        batch_id,
        f"{batch_id}.crc",
        f".{batch_id}.crc",
        f".{batch_id}.crc.crc",
    ):
        (log_dir / name).unlink(missing_ok=True)


def read_export_rows(folder: str, entity: Entity) -> list[dict]:
    """Parse an entity's export file with Python's CSV reader and return its records in file order."""
    lines = sql(
        folder,
        f"SELECT line_text FROM csv_lines WHERE file_name = '{entity.file_name}' ORDER BY line_id",
    )
    records = csv.DictReader(
        io.StringIO("\n".join(lines[0].to_pylist()), newline=""), list(entity.columns)
    )
    return [{name: row[name] for name in entity.columns} for row in records]


def append_rows(folder: Path | str, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table in a data folder, creating any other missing tables as empty."""
    for name, schema in SCHEMAS.items():
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        if name in tables:
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(
                pa.Table.from_pylist(tables[name], schema), path / "_unfinished"
            )
            (path / "_unfinished").rename(
                path / f"part-{len(list(path.iterdir())):03d}.parquet"
            )
    return str(folder)


def sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data folder and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, schema in SCHEMAS.items():
            connection.register(
                name, pq.read_table(Path(folder) / f"{name}.parquet", schema=schema)
            )
        return connection.sql(statement).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples with timestamps in UTC. NaN becomes the string ``NaN`` so that NaNs compare equal."""
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        if isinstance(value, list):
            return tuple(value)
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    return [
        tuple(map(normalize, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert both inputs have the same rows, including duplicates, in any order. Doubles may differ by ``tolerance``."""
    actual_counts, expected_counts = (
        Counter(rows if isinstance(rows, list) else rows_of(rows))
        for rows in (actual, expected)
    )

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    unexpected, missing = (
        sorted(rows.elements(), key=sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Disable automatic broadcast joins and shuffle partition coalescing so small tables behave like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
