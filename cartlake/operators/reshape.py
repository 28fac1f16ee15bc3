"""Helpers to union DataFrames and to deduplicate or aggregate them by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from cartlake.functions.numbers import Money


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer recognizes as empty, so joins and unions with it can be pruned."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. Columns must match unless ``allow_missing`` is set to fill them with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def newest_rows(rows: DataFrame, keys: Sequence[str], age: Column | str) -> DataFrame:
    """Return the row with the greatest ``age`` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), age).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*rows.columns)


def sum_by_key(
    df: DataFrame, keys: Sequence[str], times: str | None = None
) -> DataFrame:
    """Sum the non-key columns per key. They must be counts or stored :class:`Money`.

    ``times`` names an optional column holding each row's multiplicity; a negative value retracts the row.
    """
    weight = col(times) if times else 1
    sums = [
        (
            (Money.stored(field.name) * weight).sum().alias(field.name)
            if isinstance(field.dataType, StructType)
            else F.sum(col(field.name) * weight).alias(field.name)
        )
        for field in df.schema
        if field.name not in (*keys, times)
    ]
    return df.groupBy(*keys).agg(*sums)
