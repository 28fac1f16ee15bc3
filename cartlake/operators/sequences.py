"""Skew-resistant running totals, ranks and lag/lead for groups of any size.

A standard window sorts each group in a single task. This module first range-partitions rows by
(group, order), so a large group spans many partitions of similar size. Windows run within each
partition, and cross-partition results are merged in from at most two summary rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cartlake.functions.numbers import or_zero
from cartlake.operators.joins import join_null_safe
from cartlake.sources.storage import Scratch

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class Scan:
    """A window computation over a group that may span multiple range partitions.

    Attributes:
        value: The input expression for each row.
        along: Evaluates the scan over an ordered window of row values or partition summaries.
        summary: Aggregates a partition's values, given the rows' sort key.
        combine: Merges the partition-local result with the result from the other partitions.
    """

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_scan(
    aggregate: Callable[[Column], Column], value: Column, combine
) -> Scan:
    def aggregate_preceding(values: Column, window: WindowSpec) -> Column:
        return aggregate(values).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return Scan(
        value, aggregate_preceding, lambda values, _: aggregate(values), combine
    )


def _offset_scan(
    offset_fn: Callable[[Column], Column], boundary_agg, value: Column
) -> Scan:
    # Wrap the value in a struct to distinguish a null in the adjacent row from having no adjacent row.
    return Scan(
        struct(value.alias("value")),
        lambda values, window: offset_fn(values).over(window),
        boundary_agg,
        lambda local, carry: coalesce(local, carry)["value"],
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of all preceding rows, or 0 if there are none."""
    return _cumulative_scan(
        F.sum, value, lambda local, carry: or_zero(local) + or_zero(carry)
    )


def position() -> Scan:
    """Build a scan for the 1-based row number within each group."""
    return _cumulative_scan(
        F.sum, lit(1), lambda local, carry: or_zero(local) + or_zero(carry) + 1
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum of all preceding rows, or null if there are none."""
    return _cumulative_scan(F.max, value, greatest)


def lag_value(value: Column) -> Scan:
    """Build a scan for the previous row's value, or null for the first row."""
    return _offset_scan(lag, max_by, value)


def lead_value(value: Column) -> Scan:
    """Build a scan for the next row's value, or null for the last row."""
    return _offset_scan(lead, min_by, value)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within each group.

    Attributes:
        ranged: The rows with their range partition ID.
        last_groups: The keys of each partition's last group; at most one row per shuffle partition.
    """

    ranged: DataFrame
    last_groups: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        scratch: Scratch | None = None,
    ) -> Sequences:
        """Range-partition the rows. The result is materialized because sampled boundaries are nondeterministic."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
        partitioned = (scratch or Scratch(df.sparkSession, "ranges")).hold(partitioned)
        if not keys:
            return cls(partitioned, None, keys, order)
        last_groups = (
            partitioned.groupBy(_RANGE_COLUMN)
            .agg(F.max(struct(*keys)).alias("last"))
            .select("last.*")
        )
        return cls(partitioned, last_groups, keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE_COLUMN)

    def scan(self, **scans: Scan) -> Sequences:
        """Add one column per scan."""
        local_window = Window.partitionBy(_RANGE_COLUMN, *self.keys).orderBy(
            *self.order
        )
        local_results = self.ranged.withColumns(
            {name: scan.along(scan.value, local_window) for name, scan in scans.items()}
        )
        joined = join_null_safe(
            local_results,
            broadcast(self._carried(scans)),
            [_RANGE_COLUMN, *self.keys],
            "left",
        )
        combined = {
            name: scan.combine(col(name), col(f"_far_{name}"))
            for name, scan in scans.items()
        }
        return replace(
            self, ranged=joined.withColumns(combined).select(*local_results.columns)
        )

    def changes_of(self, *columns: str) -> Sequences:
        """Drop consecutive duplicates of ``columns`` within each group, keeping the first. Comparison is null-safe."""
        current = struct(*columns)
        with_previous = self.scan(_before=lag_value(current)).ranged
        return replace(
            self,
            ranged=with_previous.filter(~current.eqNullSafe(col("_before"))).drop(
                "_before"
            ),
        )

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute cross-partition carry values. Only a partition's first and last groups can span a boundary.

        The result has at most two rows per shuffle partition, so it is safe to broadcast.
        """
        boundary_rows = self.ranged
        if self.keys:
            boundary_rows = join_null_safe(
                boundary_rows, broadcast(self.last_groups), self.keys, "left_semi"
            )
        summaries = boundary_rows.groupBy(_RANGE_COLUMN, *self.keys).agg(
            *(
                scan.summary(scan.value, struct(*self.order)).alias(name)
                for name, scan in scans.items()
            )
        )
        cross_partition_window = Window.partitionBy(*self.keys).orderBy(_RANGE_COLUMN)
        carry_columns = [
            scan.along(col(name), cross_partition_window).alias(f"_far_{name}")
            for name, scan in scans.items()
        ]
        return summaries.select(_RANGE_COLUMN, *self.keys, *carry_columns)


def with_row_numbers(
    df: DataFrame, order: Sequence[str], name: str, scratch: Scratch
) -> DataFrame:
    """Add global 1-based row numbers by ``order``. With no groups this needs one shuffle, while a scan needs two."""
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = scratch.hold(
        partitioned.withColumns(
            {_RANGE_COLUMN: spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(_RANGE_COLUMN).agg(
        count("*").alias("size"), F.max(name).alias("last")
    )
    offsets = partition_stats.select(
        _RANGE_COLUMN,
        (F.sum("size").over(Window.orderBy(_RANGE_COLUMN)) - col("last")).alias(
            "_shift"
        ),
    )
    numbered = partitioned.join(broadcast(offsets), _RANGE_COLUMN).withColumn(
        name, col(name) + col("_shift")
    )
    return numbered.drop(_RANGE_COLUMN, "_shift")
