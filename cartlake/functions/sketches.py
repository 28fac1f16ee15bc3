"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8%; counts are nearly exact at low cardinality.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of any type into a sketch.

    Values are hashed first because the sketch does not support doubles or timestamps, and skips empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independently of insertion order.

    The estimate of an unmerged sketch depends on its insertion history. Merging it with itself
    makes the estimate depend only on the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
