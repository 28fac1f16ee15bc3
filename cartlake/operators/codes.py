"""Collision-checked 64-bit surrogate keys that replace string ids in shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when, xxhash64

from cartlake.operators.joins import deduplicate_with_counts

_MAX_ATTEMPTS = 16


def _hashed(column: str, salt: int) -> Column:
    return xxhash64(lit(salt), column)


def collision_free_hash(rows: DataFrame, column: str) -> Column:
    """Return a hash of the id in ``column`` with no collisions in ``rows``, which must have one row per id.

    For these ids, hash equality is equivalent to id equality. A null id hashes to null.
    """
    for attempt in range(_MAX_ATTEMPTS):
        id_hash = when(isnotnull(column), _hashed(column, attempt))
        if (
            deduplicate_with_counts(rows.select(id_hash.alias("code")), "ids")
            .filter(col("ids") > 1)
            .isEmpty()
        ):
            return id_hash
    raise RuntimeError(f"Some {column} has more than one row.")
