"""Equi-joins that stay parallel when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, count
from pyspark.sql.types import DataType, IntegralType


def _alternate_join_key(key: str, data_type: DataType) -> Column:
    """Return an equality-preserving form of a string or integer key that Spark treats as a separate partitioning."""
    return (
        bitwise_not(key)
        if isinstance(data_type, IntegralType)
        else col(key).cast("binary")
    )


def join_skewed(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, so that adaptive query execution (AQE) can always split hot keys.

    AQE splits a skewed join partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Grouping by the join key just before or after
    the join, which is the usual case, silently disables this. Joining on a transformed first key gives
    the join its own partitioning, at the cost of not sharing a shuffle with adjacent operators.
    Whether to broadcast a side is left to Spark's size checks.

    Use a plain join when both sides have few rows per key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_other_{key}" for key in keys}
    first_key, *remaining_keys = keys
    key_type = left.schema[first_key].dataType
    condition = [
        _alternate_join_key(first_key, key_type)
        == _alternate_join_key(right_aliases[first_key], key_type)
    ]
    condition += [col(key) == col(right_aliases[key]) for key in remaining_keys]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join_skewed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``. The key may be skewed on both sides."""
    return join_skewed(left, right.select(key).distinct(), key, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys with null-safe equality. AQE can split hot keys here too."""
    right_aliases = {key: f"_other_{key}" for key in on}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows, storing each row's occurrence count in ``count_col``.

    Multiplying by the count is equivalent to joining every duplicate, without the row fan-out.
    """
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))
