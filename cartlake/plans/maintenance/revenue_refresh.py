"""Incremental refresh of the stored revenue KPI.

Every metric is a sum over orders, so a refresh finds the orders that new rows can affect, subtracts
their previous contributions, and adds their current ones. It never scans the lake to do so: the few
columns it needs are stored in a separate state table, keyed by hashes of the lookup ids.

Metrics are computed from the original ids, so hash collisions are harmless: a refresh only reprocesses an
unaffected order, subtracting and adding the same contribution.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from cartlake.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Entity
from cartlake.functions.numbers import Money
from cartlake.operators.reshape import (
    sum_by_key,
    newest_rows,
    empty_dataframe,
    union_by_name,
)
from cartlake.plans.gold.revenue import (
    AMOUNTS,
    FIGURES,
    GROUP,
    order_contributions,
    rounded_figures,
)
from cartlake.sources.lake import Lake
from cartlake.sources.merge_table import SEED, MergeTable
from cartlake.sources.storage import COMPACT_CODEC, Scratch

# Source columns required to compute the KPI.
INPUT_COLUMNS = {
    ORDERS: ("order_id", "customer_id", "order_status"),
    ORDER_ITEMS: ("order_id", "product_id", "price", "freight_value"),
    CUSTOMERS: ("customer_id", "customer_state"),
    PRODUCTS: ("product_id", "product_category_name"),
}
# Maps each fact table to its dimension. A new dimension row changes the metrics of the orders that reference it.
_REFERENCED_ENTITIES = {ORDERS: CUSTOMERS, ORDER_ITEMS: PRODUCTS}
_AMOUNT_KIND_COLUMNS = tuple(f"{name}_kind" for name in AMOUNTS)

_LABELS = "customer_state string, category string"
_COUNTS = "total_items_sold long, total_orders long"
_UNROUNDED_FIELDS = ", ".join(
    f"{name} struct<units double, grains double>, {name}_kind double"
    for name in AMOUNTS
)
_ROUNDED_FIELDS = ", ".join(f"{name} double" for name in AMOUNTS)
_TOTALS_SCHEMA = f"{_LABELS}, {_COUNTS}, {_UNROUNDED_FIELDS}"
_GOLD_SCHEMA = (
    f"{_LABELS}, figures struct<{_COUNTS}, {_ROUNDED_FIELDS}>, first_figures struct<{_COUNTS}, {_ROUNDED_FIELDS}>, "
    "last_change string, refresh_id int"
)


def _compute_signed_totals(lake: Lake, sign: int) -> DataFrame:
    """Compute unrounded totals per group and amount kind, multiplied by ``sign``.

    A NaN cannot be subtracted from a sum, and a sum cannot revert to null. Orders are therefore
    aggregated separately by kind: 0 for a regular amount, otherwise the null, NaN or very large amount itself.
    Such a total drops out once its last order is retracted.
    """
    amount_columns = {}
    for name, kind_column in zip(AMOUNTS, _AMOUNT_KIND_COLUMNS):
        amount = Money.stored(name)
        amount_columns[kind_column] = when(amount.is_exact(), 0.0).otherwise(
            amount.units
        )
        amount_columns[name] = when(amount.is_exact(), col(name))
    orders = order_contributions(lake).withColumns(
        {**amount_columns, "sign": lit(sign)}
    )
    return sum_by_key(
        orders.drop("order_id"), [*GROUP, *_AMOUNT_KIND_COLUMNS], times="sign"
    )


def _compute_rounded_metrics(totals: DataFrame) -> DataFrame:
    """Compute each group's rounded ``figures`` from the output of :func:`_compute_signed_totals`."""
    full_amounts = {
        name: (
            Money.stored(name).or_zero() + Money.of(kind_column) * col("total_orders")
        ).alias(name)
        for name, kind_column in zip(AMOUNTS, _AMOUNT_KIND_COLUMNS)
    }
    group_totals = sum_by_key(
        totals.filter(col("total_orders") > 0)
        .withColumns(full_amounts)
        .drop(*_AMOUNT_KIND_COLUMNS),
        GROUP,
    )
    return rounded_figures(group_totals).select(
        *GROUP, struct(*FIGURES).alias("figures")
    )


def union_input_tables(lake: Lake) -> DataFrame:
    """Union the ``INPUT_COLUMNS`` of all four tables, tagging each row with its source ``table``."""
    tagged_dfs = (
        lake.table(entity).select(
            lit(entity.name).alias("table"), *INPUT_COLUMNS[entity]
        )
        for entity in INPUT_COLUMNS
    )
    return union_by_name(tagged_dfs, allow_missing=True)


def split_by_table(df: DataFrame) -> Lake:
    """Split the output of :func:`union_input_tables` back into its source tables."""
    return Lake(lambda entity: df.filter(col("table") == entity.name)).narrowed(
        INPUT_COLUMNS
    )


def _key(entity: Entity) -> Column:
    """Hash the entity's id into a lookup key. Order items share the key of their order."""
    return xxhash64(entity.id_column)


def _reverse_index_name(entity: Entity) -> str:
    """Return the ``table`` name of the index mapping a customer or product key to each related ``order_key``."""
    return f"orders with {entity.id_column}"


def _build_keyed_rows(lake: Lake) -> DataFrame:
    key = coalesce(
        *(when(col("table") == entity.name, _key(entity)) for entity in INPUT_COLUMNS)
    )
    reverse_indexes = (
        lake.table(entity)
        .select(lit(_reverse_index_name(dim)), _key(dim), _key(ORDERS))
        .toDF("table", "key", "order_key")
        for entity, dim in _REFERENCED_ENTITIES.items()
    )
    return union_by_name(
        [union_input_tables(lake).withColumn("key", key), *reverse_indexes],
        allow_missing=True,
    )


def _find_affected_rows(
    state_table: MergeTable, incoming: Lake, scratch: Scratch
) -> Lake:
    """Return the stored input rows of every order that the incoming rows can affect."""

    def lookup_rows(tables: list[str], key_dfs: Iterable[DataFrame]) -> DataFrame:
        return state_table.lookup(
            union_by_name(df.toDF("key") for df in key_dfs), col("table").isin(tables)
        ).drop("key")

    dimensions = _REFERENCED_ENTITIES.values()
    new_keys = (incoming.table(dim).select(_key(dim)) for dim in dimensions)
    dependent_keys = scratch.hold(
        lookup_rows([_reverse_index_name(dim) for dim in dimensions], new_keys).select(
            "order_key"
        )
    )
    order_keys = (
        df.select(_key(ORDERS)) for df in (incoming.orders, incoming.order_items)
    )
    order_rows = scratch.hold(
        lookup_rows([ORDERS.name, ORDER_ITEMS.name], [dependent_keys, *order_keys])
    )
    combined = split_by_table(order_rows).plus(incoming)
    dimension_keys = (
        combined.table(entity).select(_key(dim))
        for entity, dim in _REFERENCED_ENTITIES.items()
    )
    dimension_rows = scratch.hold(
        lookup_rows([dim.name for dim in dimensions], dimension_keys)
    )
    return split_by_table(order_rows.union(dimension_rows))


def _classify_change(baseline_column: str) -> Column:
    """Classify the change from ``baseline_column`` to ``figures``. Null in either means the group is absent there."""
    before = col(baseline_column)
    after = col("figures")
    change_kind = when(after.eqNullSafe(before), "unchanged").when(
        before.isNull(), "inserted"
    )
    return change_kind.when(after.isNull(), "deleted").otherwise("updated")


class StoredRevenue:
    """The revenue KPI stored in ``folder``, with the unrounded totals and input rows needed for incremental refresh."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._totals = MergeTable(
            spark,
            f"{folder}/totals",
            _TOTALS_SCHEMA,
            lambda df: sum_by_key(df, [*GROUP, *_AMOUNT_KIND_COLUMNS]),
        )
        self._gold = MergeTable(
            spark,
            f"{folder}/gold",
            _GOLD_SCHEMA,
            lambda df: newest_rows(df, GROUP, "refresh_id"),
        )
        empty_lake = Lake(lambda entity: empty_dataframe(spark, entity.schema))
        self._known = MergeTable(
            spark, f"{folder}/rows", _build_keyed_rows(empty_lake).schema, key="key"
        )

    def start(self, lake: Lake) -> None:
        """Seed the KPI table from the lake, unless it already exists."""
        self._known.seed(lambda: _build_keyed_rows(lake))
        self._totals.seed(
            lambda: _compute_signed_totals(split_by_table(self._known.read()), 1)
        )
        tracking_columns = {
            "first_figures": col("figures"),
            "last_change": lit("inserted"),
            "refresh_id": lit(SEED),
        }
        self._gold.seed(
            lambda: _compute_rounded_metrics(self._totals.read()).withColumns(
                tracking_columns
            )
        )

    def refresh(self, refresh_id: int, incoming: Lake) -> None:
        """Incrementally update the KPI with the incoming rows.

        Only inserted, updated or deleted groups are written. Refresh ids must increase from 0, and
        replaying an already applied id is a no-op.
        """
        incoming = incoming.narrowed(INPUT_COLUMNS)
        if not self._totals.has_batch(refresh_id):
            with Scratch(self.spark, "affected", COMPACT_CODEC) as scratch:
                before = _find_affected_rows(self._known, incoming, scratch)
                delta = _compute_signed_totals(before.plus(incoming), 1).unionByName(
                    _compute_signed_totals(before, -1)
                )
                self._totals.apply(refresh_id, delta)
        self._known.apply(refresh_id, _build_keyed_rows(incoming))
        self._gold.apply(
            refresh_id, self._changed_groups().withColumn("refresh_id", lit(refresh_id))
        )

    def read(self, since: int | None = None) -> DataFrame:
        """Return the KPI with a ``change_kind`` for each group.

        ``change_kind`` is relative to the seeded table or, if ``since`` is given, is the group's latest
        change in or after that refresh.
        """
        if since is None:
            change_kind = _classify_change("first_figures")
        else:
            change_kind = when(
                col("refresh_id") >= since, col("last_change")
            ).otherwise("unchanged")
        return (
            self._gold.read()
            .dropna(subset="figures")
            .select(*GROUP, "figures.*", change_kind.alias("change_kind"))
        )

    def _changed_groups(self) -> DataFrame:
        """Return the groups whose current totals differ from the stored KPI, with their new metrics."""
        stored = self._gold.read().select(
            *GROUP, col("figures").alias("stored_figures"), "first_figures"
        )
        grouped = union_by_name(
            [_compute_rounded_metrics(self._totals.read()), stored], allow_missing=True
        ).groupBy(*GROUP)
        comparison = grouped.agg(
            *(
                F.max(name).alias(name)
                for name in ("figures", "stored_figures", "first_figures")
            )
        )
        return comparison.withColumn(
            "last_change", _classify_change("stored_figures")
        ).filter(col("last_change") != "unchanged")
