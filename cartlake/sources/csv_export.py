"""CSV exports: a folder with one UTF-8 file per entity, each starting with a header.

A file such as ``orders.csv`` may also be a folder of part files, ordered by name, each with the same header.
An export can also be stored as a single table of lines, with ``file_name``, ``line_id`` and ``line_text``.
"""

import csv
import re
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from cartlake.entities import ENTITIES, Entity
from cartlake.functions.csv_text import (
    has_exact_fields,
    ends_inside_quotes,
    get_field_value,
    split_raw_fields,
)
from cartlake.operators.reshape import empty_dataframe
from cartlake.session import run_concurrently
from cartlake.sources import storage
from cartlake.sources.csv_blocks import ExportError, assemble_records

LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

# An unclosed quote would turn the rest of a file into one record, so multiline records over this size raise an error.
MAX_RECORD_BYTES = 64 * 2**20

_MAX_HEADER_BYTES = 2**14
_ROWS_PER_TASK = 2**33


def _row_in_task() -> Column:
    return monotonically_increasing_id() % _ROWS_PER_TASK


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def split_lines(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse each non-empty line into one string column per header field, keeping ``line_id``."""
    parsed = lines.filter(col("line_text") != "").select(
        "line_id", split_raw_fields(col("line_text")).alias("fields")
    )
    return parsed.select(
        "line_id",
        *(
            get_field_value(col("fields"), i).alias(name)
            for i, name in enumerate(header)
        ),
    )


def _natural_sort_key(part: storage.FileEntry) -> list[str | int]:
    """Return a natural sort key for the file name, so that ``part-99999`` sorts before ``part-100000``."""
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split("([0-9]+)", part.name))
    ]


class CsvFile:
    """One file of an export, read in parallel blocks with all fields as strings. Supports LF and CRLF line endings."""

    def __init__(
        self, spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
    ):
        self.spark = spark
        self.path = path
        self.max_record_bytes = max_record_bytes
        self.parts = sorted(
            (part for part in storage.list_entries(spark, path) if part.size > 0),
            key=_natural_sort_key,
        )
        header_bytes = (
            storage.read_first_line(spark, self.parts[0].path, _MAX_HEADER_BYTES)
            if self.parts
            else b""
        )
        self.header = next(csv.reader([header_bytes.decode("utf-8-sig")]))

    def rows(self) -> DataFrame:
        """Return one row per record, with a ``line_id`` that increases in file order and the header's fields.

        Empty fields become empty strings and missing trailing fields become null. Extra
        fields and empty lines are dropped.
        """
        return split_lines(self.lines(), self.header)

    def lines(self) -> DataFrame:
        """Return ``line_id`` and ``line_text`` for every record and empty line. Raise if part file headers differ."""
        if not self.parts:
            return empty_dataframe(self.spark, StructType.fromDDL(LINES_SCHEMA)).drop(
                "file_name"
            )
        physical_lines = self.spark.read.text(self.path, lineSep="\n").withColumns(
            {
                "block": col("_metadata.file_block_start"),
                "row": _row_in_task(),
                "like_header": has_exact_fields(col("value"), self.header)
                | (len(self.parts) == 1),
            }
        )
        try:
            return assemble_records(
                self._with_part_start(physical_lines), self.max_record_bytes
            )
        except ExportError as error:
            raise ExportError(f"{self.path}: {error}") from None

    def _with_part_start(self, lines: DataFrame) -> DataFrame:
        """Add ``part_start``, the total size in bytes of all preceding part files."""
        if len(self.parts) <= 1:
            return lines.withColumn("part_start", lit(0))
        offsets = [0, *accumulate(part.size for part in self.parts[:-1])]
        offset_lookup = pa.table(
            {"part": [part.name for part in self.parts], "part_start": offsets}
        )
        part_name = url_decode(
            replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
        return (
            lines.withColumn("part", part_name)
            .join(self.spark.createDataFrame(offset_lookup), "part")
            .drop("part")
        )


def list_export_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the name of each CSV file in ``folder`` to its path, sorted by name."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"There is no export folder at {folder}.")
    return {
        entry.name: entry.path
        for entry in storage.list_entries(spark, folder)
        if entry.name.endswith(".csv")
    }


def read_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/csv_lines.parquet")


def unpack_lines(
    lines: DataFrame, folder: str, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Write a table of lines as an export folder, preserving line order across part files."""
    spark = lines.sparkSession
    entity_lines = lines.filter(
        col("file_name").isin([entity.file_name for entity in entities])
    )
    file_names = {
        row.file_name for row in entity_lines.select("file_name").distinct().collect()
    }
    # Close any unclosed quote so that subsequent lines are not parsed as part of the same field.
    text = col("line_text")
    record = when(ends_inside_quotes(text), concat(text, lit('"'))).otherwise(text)

    def write_entity(entity: Entity) -> None:
        header = when(_row_in_task() == 0, ",".join(entity.columns) + "\n").otherwise(
            ""
        )
        sorted_lines = lines.filter(col("file_name") == entity.file_name).orderBy(
            "line_id"
        )
        sorted_lines.select(concat(header, record)).write.mode("overwrite").text(
            f"{folder}/{entity.file_name}"
        )

    storage.make_folder(spark, folder)
    run_concurrently(
        spark,
        write_entity,
        [entity for entity in entities if entity.file_name in file_names],
    )
