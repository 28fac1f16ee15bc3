"""Current-state tables with one row per id, seeded from the lake and upserted from a topic.

Each value is stored with its send order, and merges are last-write-wins. This makes upserts
idempotent and independent of arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from cartlake.entities import ORDERS, PRODUCTS, TIME
from cartlake.jobs import job
from cartlake.plans.views import merge_by_id, progress_sort_key
from cartlake.sources.merge_table import MergeTable
from cartlake.sources.topics import SEND_ORDER_COLUMNS
from cartlake.streaming.runner import LiveTable, held

# Sort key for when a value was sent. It is null for lake values, so they sort before any topic record.
SEND_ORDER_SCHEMA = StructType(
    [
        StructField(name, dtype)
        for name, dtype in zip(SEND_ORDER_COLUMNS, (TIME, LongType(), LongType()))
    ]
)


def _build_merge_writer(table: MergeTable, records: DataFrame) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(table.merge(batch_df)) as changes:
            table.apply(batch_id, changes)

    return records.writeStream.foreachBatch(upsert_batch)


def newest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest row per order by ``sent``, with ``in_lake`` true if it is true for any of the order's rows."""
    latest = F.max(struct("sent", *ORDERS.attributes)).alias("newest")
    per_order = orders.groupBy("order_id").agg(
        latest, bool_or("in_lake").alias("in_lake")
    )
    return per_order.select("order_id", "newest.*", "in_lake")


class CurrentOrders(LiveTable):
    """The latest state of each order. A record overwrites the entire row, including with nulls."""

    name = "current_orders"

    def _table(self) -> MergeTable:
        schema = ORDERS.schema.add("sent", SEND_ORDER_SCHEMA).add("in_lake", "boolean")
        return MergeTable(
            self.spark, f"{self.folder}/orders", schema, newest_orders, "order_id"
        )

    def _furthest_lake_rows(self) -> DataFrame:
        """Deduplicate lake orders, keeping the row with the most stages reached, as the lake has no arrival order."""
        deduplicated = self.lake.orders.groupBy("order_id").agg(
            F.max(progress_sort_key(ORDERS)).alias("row")
        )
        return deduplicated.select(
            "order_id",
            "row.*",
            lit(None).cast(SEND_ORDER_SCHEMA).alias("sent"),
            lit(True).alias("in_lake"),
        )

    def writer(self) -> DataStreamWriter:
        table = self._table()
        table.seed(self._furthest_lake_rows)
        records = self.rows_of(ORDERS, SEND_ORDER_COLUMNS).withColumns(
            {"sent": struct(*SEND_ORDER_COLUMNS), "in_lake": lit(False)}
        )
        return _build_merge_writer(table, records)

    def read(self) -> DataFrame:
        origin = (
            when(col("sent").isNull(), "lake")
            .when(col("in_lake"), "updated")
            .otherwise("inserted")
        )
        return self._table().read().select(*ORDERS.columns, origin.alias("origin"))


class Catalogue(LiveTable):
    """The latest non-null value of each column per product. Missing or unparseable values never overwrite data."""

    name = "catalogue"

    @staticmethod
    def _newest_values(products: DataFrame) -> DataFrame:
        candidates = {
            name: when(col(name).isNotNull(), struct(f"{name}_sent", name))
            for name in PRODUCTS.attributes
        }
        latest = products.groupBy("product_id").agg(
            F.max("updated_at").alias("updated_at"),
            *(F.max(value).alias(name) for name, value in candidates.items()),
        )
        return latest.select(
            "product_id", "updated_at", *(f"{name}.*" for name in candidates)
        )

    def _table(self) -> MergeTable:
        sent_fields = [
            StructField(f"{name}_sent", SEND_ORDER_SCHEMA)
            for name in PRODUCTS.attributes
        ]
        schema = StructType(
            [*PRODUCTS.schema, StructField("updated_at", TIME), *sent_fields]
        )
        return MergeTable(
            self.spark,
            f"{self.folder}/products",
            schema,
            self._newest_values,
            "product_id",
        )

    def writer(self) -> DataStreamWriter:
        def with_send_order(products: DataFrame, send_order) -> DataFrame:
            sent_columns = {f"{name}_sent": send_order for name in PRODUCTS.attributes}
            return products.withColumns(
                {"updated_at": send_order["msg_time"], **sent_columns}
            )

        table = self._table()
        table.seed(
            lambda: with_send_order(
                merge_by_id(self.lake, PRODUCTS), lit(None).cast(SEND_ORDER_SCHEMA)
            )
        )
        changes = with_send_order(
            self.rows_of(PRODUCTS, SEND_ORDER_COLUMNS), struct(*SEND_ORDER_COLUMNS)
        )
        return _build_merge_writer(table, changes)

    def read(self) -> DataFrame:
        return self._table().read().select(*PRODUCTS.columns, "updated_at")


@job
def orders_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each order's current state, seeded from the lake and upserted from the orders topic."""
    return CurrentOrders.over(spark, data_dir, output).catch_up()


@job
def products_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a catalogue with one row per product, never overwriting an existing value with null."""
    return Catalogue.over(spark, data_dir, output).catch_up()
