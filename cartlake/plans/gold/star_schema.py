"""A star schema of item facts and customer, product and seller dimensions, with surrogate keys stable across loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cartlake.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SELLERS, Entity
from cartlake.functions.numbers import or_zero
from cartlake.jobs import job
from cartlake.operators.cleaning import clean, pending_rows
from cartlake.operators.codes import collision_free_hash
from cartlake.operators.joins import deduplicate_with_counts, join_skewed
from cartlake.operators.reshape import union_by_name
from cartlake.operators.sequences import with_row_numbers
from cartlake.plans.views import PURCHASED_AT, item_price
from cartlake.session import run_concurrently
from cartlake.sources.lake import Lake
from cartlake.sources.merge_table import MergeTable
from cartlake.sources.storage import COMPACT_CODEC, Scratch, resolve_output_folder
from cartlake.sources.topics import SEND_ORDER_COLUMNS, FolderTopics, Topics

# Maps each dimension to its entity and the attribute that dashboards use as the member label.
DIMENSIONS = {
    "customer": (CUSTOMERS, "customer_state"),
    "product": (PRODUCTS, "product_category_name"),
    "seller": (SELLERS, "seller_state"),
}

_FACTS = (
    f"order_id string, order_item_id int, order_status string, {PURCHASED_AT} timestamp, customer_key long, "
    "product_key long, seller_key long, shipping_limit_date timestamp, price double, freight_value double"
)

_ORDER_COLUMNS = ("customer_id", "order_status", PURCHASED_AT)

# Skew threshold: an order with more item rows than this is too large for one task.
GIANT_ORDER = 1 << 19


def _union_versions(
    lake: Lake, topics: Topics | None, entity: Entity, columns: Sequence[str]
) -> DataFrame:
    """Union an entity's lake rows with its topic records, whose columns are nested in the ``record`` struct."""
    lake_rows = lake.table(entity).select(
        entity.id_column, *columns, lit(True).alias("in_lake")
    )
    if topics is None:
        return lake_rows
    record = struct(
        struct(*SEND_ORDER_COLUMNS).alias("sent"), struct(*columns).alias("values")
    ).alias("record")
    return union_by_name(
        [
            lake_rows,
            clean(topics.read(entity), entity, SEND_ORDER_COLUMNS).select(
                entity.id_column, record
            ),
        ],
        True,
    )


def _latest_version(versions: DataFrame, columns: Sequence[str]) -> Column:
    """Return an aggregate that selects an id's latest topic record, falling back to its merged lake rows, then null."""
    latest_record = [F.max("record")["values"]] if "record" in versions.columns else []
    max_values = struct(*(F.max(name).alias(name) for name in columns))
    return coalesce(*latest_record, when(F.max("in_lake"), max_values)).alias("current")


def _lookup_item_orders(
    items: DataFrame, lake: Lake, topics: Topics | None
) -> DataFrame:
    """Return one row per referenced order id, with its ``items`` count, an ``is_known`` flag and the order columns."""
    versions = _union_versions(lake, topics, ORDERS, _ORDER_COLUMNS)
    orders = versions.groupBy("order_id").agg(_latest_version(versions, _ORDER_COLUMNS))
    joined = deduplicate_with_counts(items.select("order_id"), "items").join(
        orders, "order_id", "left"
    )
    return joined.select(
        "order_id", "items", isnotnull("current").alias("is_known"), "current.*"
    )


class StarSchema:
    """The ``item_facts`` and ``<dimension>_dimension`` tables stored in a folder.

    Surrogate keys never change, and later loads assign higher keys. A late-arriving dimension member gets a
    placeholder row when facts first reference its id. The placeholder is filled in once the source row arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.facts = MergeTable(spark, f"{folder}/item_facts", _FACTS, rebalance=False)

    def dimension(self, name: str) -> MergeTable:
        schema = (
            DIMENSIONS[name][0]
            .schema.add("member_key", "long")
            .add("first_load", "integer")
        )
        schema = schema.add("is_placeholder", "boolean")
        return MergeTable(
            self.spark, f"{self.folder}/{name}_dimension", schema, rebalance=False
        )

    def load(self, number: int, lake: Lake, topics: Topics | None = None) -> None:
        """Load from the lake and the topics. Load numbers increase from 1, and rerunning a completed load is a no-op."""
        if self.facts.has_batch(number):
            return
        with Scratch(self.spark, "star", COMPACT_CODEC) as scratch:
            combined_lake = (
                lake.plus(pending_rows(topics).held_in(scratch, ORDER_ITEMS))
                if topics
                else lake
            )
            items = combined_lake.order_items.dropna(subset="order_id")
            referenced_orders = scratch.hold(_lookup_item_orders(items, lake, topics))
            orders = referenced_orders.filter("is_known")
            unmatched_ids = referenced_orders.filter(~col("is_known")).select(
                "order_id"
            )
            matched_items = join_skewed(
                items, scratch.hold(unmatched_ids), "order_id", "left_anti"
            )

            def load_dimension(name: str) -> None:
                entity = DIMENSIONS[name][0]
                versions = _union_versions(lake, topics, entity, entity.attributes)
                referencing_rows = orders if entity is CUSTOMERS else matched_items
                if not self.dimension(name).has_batch(number):
                    self.dimension(name).replace(
                        number,
                        self._members(
                            name, number, versions, referencing_rows, scratch
                        ),
                    )

            run_concurrently(self.spark, load_dimension, list(DIMENSIONS))
            self.facts.replace(
                number,
                self._keyed_facts(items, orders, referenced_orders),
                self._check_keys,
            )

    def _members(
        self,
        name: str,
        number: int,
        versions: DataFrame,
        referencing_rows: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        """Return existing members with their current attributes, plus new members with the next surrogate keys."""
        entity = DIMENSIONS[name][0]
        existing = self.dimension(name).read()
        previous_attributes = when(
            ~col("is_placeholder"), struct(*entity.attributes)
        ).alias("earlier")
        sources = [
            versions,
            existing.select(
                entity.id_column, previous_attributes, "member_key", "first_load"
            ),
            referencing_rows.select(entity.id_column),
        ]
        members = union_by_name(sources, True).groupBy(entity.id_column)
        members = members.agg(
            coalesce(
                _latest_version(versions, entity.attributes), F.max("earlier")
            ).alias("best"),
            F.max("member_key").alias("member_key"),
            coalesce(F.max("first_load"), lit(number)).alias("first_load"),
        )
        members = scratch.hold(
            members.select("*", "best.*", isnull("best").alias("is_placeholder")).drop(
                "best"
            )
        )
        new_members = with_row_numbers(
            members.filter(isnull("member_key")), [entity.id_column], "nth", scratch
        )
        next_key = or_zero(members.agg(F.max("member_key")).scalar()) + col("nth")
        return members.dropna(subset="member_key").unionByName(
            new_members.withColumn("member_key", next_key).drop("nth")
        )

    def _keyed_facts(
        self, items: DataFrame, orders: DataFrame, order_ids: DataFrame
    ) -> DataFrame:
        """Return the orders' deduplicated items with surrogate keys. ``order_ids`` holds the order ids of all items.

        Ids make up most of an item's size, so they are replaced by hashes before the shuffle. Orders are joined last.
        """
        members = {name: self.dimension(name).read() for name in DIMENSIONS}
        tables = {"order": order_ids, **members}
        id_hashes = run_concurrently(
            self.spark,
            lambda name: collision_free_hash(tables[name], f"{name}_id"),
            list(tables),
        )
        id_hashes = {
            name: id_hash.alias(f"{name}_code")
            for name, id_hash in zip(tables, id_hashes)
        }

        def with_surrogate_keys(df: DataFrame, *names: str) -> DataFrame:
            df = df.select(
                "*", id_hashes["order"], *(id_hashes[name] for name in names)
            )
            for name in names:
                key_lookup = members[name].select(
                    id_hashes[name], col("member_key").alias(f"{name}_key")
                )
                df = join_skewed(df, key_lookup, f"{name}_code", "left").drop(
                    f"{name}_id", f"{name}_code"
                )
            return df

        has_skewed_order = not orders.filter(col("items") > GIANT_ORDER).isEmpty()
        items = with_surrogate_keys(items, "product", "seller").drop("order_id")
        orders = with_surrogate_keys(orders, "customer")
        if has_skewed_order:
            return join_skewed(items.distinct(), orders, "order_code")
        return items.repartition("order_code").distinct().join(orders, "order_code")

    def _check_keys(self, facts: DataFrame) -> None:
        """Raise unless every foreign key in the facts matches exactly one dimension member."""

        def check_foreign_key(name: str) -> None:
            unique_keys = (
                self.dimension(name)
                .read()
                .groupBy("member_key")
                .count()
                .filter(col("count") == 1)
            )
            fact_keys = facts.select(col(f"{name}_key").alias("member_key")).distinct()
            if not fact_keys.join(unique_keys, "member_key", "left_anti").isEmpty():
                raise RuntimeError(
                    f"Some facts do not have exactly one {name}. The stored facts are unchanged."
                )

        run_concurrently(self.spark, check_foreign_key, list(DIMENSIONS))

    def member_totals(self) -> DataFrame:
        """Return the item count and revenue for every member of every dimension."""

        def aggregate_by_member(name: str) -> DataFrame:
            entity, label_column = DIMENSIONS[name]
            sales = self.facts.read().groupBy(col(f"{name}_key").alias("member_key"))
            sales = sales.agg(
                count("*").alias("item_count"),
                item_price().sum().rounded().alias("revenue"),
            )
            members = (
                self.dimension(name)
                .read()
                .join(sales, "member_key", "left")
                .fillna(0, ["item_count", "revenue"])
            )
            return members.select(
                lit(name).alias("dimension"),
                col(entity.id_column).alias("member_id"),
                "member_key",
                "first_load",
                "is_placeholder",
                col(label_column).alias("label"),
                "item_count",
                "revenue",
            )

        return union_by_name(map(aggregate_by_member, DIMENSIONS))


@job
def mart_star_schema_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load item facts and their dimensions from the lake, reload with the topics, and return totals per member."""
    lake = Lake.open(spark, data_dir)
    star = StarSchema(spark, f"{resolve_output_folder(spark, output)}/star")
    star.load(1, lake)
    star.load(2, lake, FolderTopics(spark, data_dir))
    return star.member_totals()
