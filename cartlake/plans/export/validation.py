"""Validate an export before publishing. Invalid records are counted and never raise an error."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from cartlake.entities import ENTITIES, TIME, Entity
from cartlake.functions.casts import to_export_time
from cartlake.functions.csv_text import get_field_value, split_raw_fields
from cartlake.functions.numbers import or_zero
from cartlake.jobs import job
from cartlake.operators.reshape import union_by_name
from cartlake.plans.export.publishing import warn_on_file_mismatch
from cartlake.sources.csv_export import (
    LINES_SCHEMA,
    CsvFile,
    list_export_files,
    read_lines_table,
)
from cartlake.sources.storage import materialize

COUNT_COLUMNS = (
    "record_count",
    "empty_lines",
    "short_records",
    "long_records",
    "empty_id_records",
    "bad_time_values",
    "blocking_records",
)

_MAX_NAMES_PER_WARNING = 100


def _line_validation_counts(entity: Entity, header: Sequence[str]) -> Column:
    """Return a struct with one CSV line's contribution to each of ``COUNT_COLUMNS``."""
    fields = col("fields")
    is_record = col("line_text") != ""

    def get_field(name: str) -> Column:
        return (
            get_field_value(fields, header.index(name))
            if name in header
            else lit(None).cast("string")
        )

    def is_invalid_timestamp(name: str) -> Column:
        return when(
            (get_field(name) != "") & to_export_time(get_field(name)).isNull(), 1
        ).otherwise(0)

    counts = (
        is_record,
        ~is_record,
        is_record & (size(fields) < len(header)),
        size(fields) > len(header),
        is_record & (get_field(entity.id_column) == ""),
        sum(map(is_invalid_timestamp, entity.columns_of(TIME)), lit(0)),
        (
            is_record & to_export_time(get_field(entity.event_time)).isNull()
            if entity.event_time
            else lit(0)
        ),
    )
    return struct(
        *(count.cast("int").alias(name) for name, count in zip(COUNT_COLUMNS, counts))
    )


def validate_lines(
    lines: DataFrame, headers: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return one row of ``COUNT_COLUMNS`` per expected file, with zeros for missing files.

    ``headers`` maps file names to column names. Files without an entry use their entity's columns.
    """
    parsed_lines = lines.withColumn("fields", split_raw_fields(col("line_text")))
    totals = [or_zero(F.sum(f"found.{name}")).alias(name) for name in COUNT_COLUMNS]

    def build_report(entity: Entity) -> DataFrame:
        header = list((headers or {}).get(entity.file_name, entity.columns))
        line_counts = parsed_lines.filter(col("file_name") == entity.file_name).select(
            _line_validation_counts(entity, header).alias("found")
        )
        return line_counts.agg(lit(entity.file_name).alias("file_name"), *totals)

    return union_by_name(map(build_report, ENTITIES))


def validate_export(spark: SparkSession, export_folder: str) -> DataFrame:
    """Run :func:`validate_lines` on a folder of CSV files, validating each against its own header."""
    paths = list_export_files(spark, export_folder)
    warn_on_file_mismatch(paths)
    present_names = [
        entity.file_name for entity in ENTITIES if entity.file_name in paths
    ]
    files = {name: CsvFile(spark, paths[name]) for name in present_names}
    lines = [
        file.lines().withColumn("file_name", lit(name)) for name, file in files.items()
    ]
    headers = {name: file.header for name, file in files.items()}
    return validate_lines(
        union_by_name(lines) if lines else spark.createDataFrame([], LINES_SCHEMA),
        headers,
    )


@job
def csv_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an export's ragged rows, empty IDs and malformed timestamps, and warn about missing or unexpected files."""
    lines = read_lines_table(spark, data_dir)
    is_expected = col("file_name").isin([entity.file_name for entity in ENTITIES])
    file_names = materialize(lines.select("file_name").distinct(), "file-names")
    sample_rows = file_names.orderBy(is_expected.desc(), "file_name").take(
        _MAX_NAMES_PER_WARNING
    )
    warn_on_file_mismatch((row.file_name for row in sample_rows), file_names.count())
    return validate_lines(lines)
