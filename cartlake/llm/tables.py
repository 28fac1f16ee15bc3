"""Shared Spark helpers for the operators: row keys, intermediate tables, and joining results back to the input."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.sources.storage import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Workspace(Scratch):
    """Shared scratch space for an operator's intermediate tables.

    ``hold`` materializes a DataFrame and truncates its lineage, so upstream shuffle files are released as soon as
    the write completes.
    """

    def hold(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        path = f"{self.path}/rows-{uuid.uuid4().hex}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(path)


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize a result for later reads, in a table that is retained until the application ends."""
    return Workspace(df.sparkSession, label).hold(df)


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and ``text`` that identifies documents even with null or duplicate ids.

    Keys sort by id, nulls last. Rows with equal keys are duplicates. All fields are nullable to match the schema of
    a key read from a table; otherwise a join would cast the key and trigger an extra shuffle.
    """
    is_id_null = when(isnull("doc_id"), True)
    text_hash = when(isnotnull("text"), xxhash64("text"))
    return struct(is_id_null.alias("unnamed"), col("doc_id"), text_hash.alias("digest"))


def temp_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with enough underscores to avoid colliding with any column in ``df``."""
    return (
        "_" * (1 + max(len(column) - len(column.lstrip("_")) for column in df.columns))
        + name
    )


def join_attributes(
    df: DataFrame,
    key: Column,
    attributes: DataFrame,
    how: str = "left",
    once: bool = False,
) -> tuple[DataFrame, str]:
    """Join ``df`` to ``attributes``, matching the ``key`` expression against the ``key`` column of ``attributes``.

    If ``once`` is set, ``df`` is first deduplicated on the join key. Returns the DataFrame with the attributes in
    an added struct column, and the name of that column. The attributes grow with the corpus and are never broadcast:
    Spark would estimate their size from the compressed data, which is a twentieth of the actual size.
    """
    key_col = temp_column_name(df, "key")
    struct_col = temp_column_name(df, "facts")
    keyed = df.withColumn(key_col, key)
    packed = attributes.select(struct("*").alias(struct_col)).hint("merge")
    keyed = keyed.dropDuplicates([key_col]) if once else keyed
    return (
        keyed.join(packed, col(key_col) == col(struct_col)["key"], how).drop(key_col),
        struct_col,
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where Spark would recompute it for each array element."""
    return transform(array(value), lambda x: func(x))[0]
