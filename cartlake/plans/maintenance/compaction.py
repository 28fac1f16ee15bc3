"""Compaction of small streaming output files into large files partitioned by month."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, lit, map_from_arrays, pmod

from cartlake.entities import ORDERS
from cartlake.functions.times import utc_date
from cartlake.jobs import job
from cartlake.plans.views import PURCHASED_AT
from cartlake.sources import storage
from cartlake.sources.lake import table_path

TARGET_FILE_BYTES = 512 * 2**20

_MONTH_COLUMN = "purchase_month"


def _read_compacted_unchecked(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ORDERS.schema.add(_MONTH_COLUMN, "string")).parquet(path)


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read the compacted orders, raising if the verification marker is missing."""
    if not storage.exists(spark, f"{path}/{storage.VERIFIED_MARKER}"):
        raise storage.UnverifiedTableError(
            f"{path} is not a verified copy. Run the compaction again."
        )
    return _read_compacted_unchecked(spark, path)


def _file_number(files_per_month: dict[str, int]) -> Column:
    """Assign each row to one of its month's files by hashing its source position, so even duplicates are spread out."""
    months = lit(list(files_per_month))
    file_counts = list(files_per_month.values())
    offsets = [0, *accumulate(file_counts[:-1])]
    offset, file_count = (
        map_from_arrays(months, lit(values))[col(_MONTH_COLUMN)]
        for values in (offsets, file_counts)
    )
    return offset + pmod(
        F.hash("_metadata.file_path", "_metadata.row_index"), file_count
    )


def compact_orders(
    spark: SparkSession,
    source: str,
    destination: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Copy the orders into one partition per ``purchase_month``, in files of about ``file_bytes``.

    Each file is written by its own task, and months with more rows get more files. Files are sorted
    by purchase time to enable data skipping. The source is not modified.
    """
    storage.require_disjoint_paths(spark, source, destination)
    purchase_month = coalesce(
        date_format(utc_date(PURCHASED_AT), "yyyy-MM"), lit("unknown")
    )
    orders = (
        spark.read.schema(ORDERS.schema)
        .parquet(source)
        .withColumn(_MONTH_COLUMN, purchase_month)
    )
    rows_per_month = dict(orders.groupBy(_MONTH_COLUMN).count().collect())
    expected_rows = sum(rows_per_month.values())
    if expected_rows:
        files_per_row = storage.total_size(spark, source) / file_bytes / expected_rows
        files_per_month = {
            month: math.ceil(row_count * files_per_row)
            for month, row_count in rows_per_month.items()
        }
        orders = orders.repartitionById(
            sum(files_per_month.values()), _file_number(files_per_month)
        )
    orders.sortWithinPartitions(_MONTH_COLUMN, PURCHASED_AT).write.parquet(
        destination, "overwrite", _MONTH_COLUMN
    )
    storage.verify_row_count(
        spark,
        destination,
        _read_compacted_unchecked(spark, destination).count(),
        expected_rows,
    )


@job
def lake_orders_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the orders table into large files partitioned by month, and return the verified copy."""
    destination = f"{storage.resolve_output_folder(spark, output)}/orders_by_month"
    compact_orders(spark, table_path(spark, data_dir, ORDERS), destination, file_bytes)
    return read_compacted(spark, destination)
