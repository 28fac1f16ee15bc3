"""Enrich streaming order items with product and seller attributes from the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import ORDER_ITEMS, PRODUCTS, SELLERS, Entity
from cartlake.jobs import job
from cartlake.operators.joins import join_skewed
from cartlake.plans.views import category, merge_by_id
from cartlake.sources.storage import materialize
from cartlake.streaming.runner import LiveTable

_SCHEMA = (
    "msg_partition long, msg_offset long, order_id string, product_id string, seller_id string, category string, "
    "seller_state string, product_known boolean, seller_known boolean, gross_value double"
)


class EnrichedItems(LiveTable):
    """One enriched row per valid item record. Lookup tables are snapshotted at query start, not refreshed per batch."""

    name = "enriched_items"

    def _attach(
        self, items: DataFrame, entity: Entity, attribute_col: str, flag_col: str
    ) -> DataFrame:
        lookup = merge_by_id(self.lake, entity).select(
            entity.id_column, attribute_col, lit(True).alias(flag_col)
        )
        return join_skewed(
            items, materialize(lookup, entity.name), entity.id_column, "left"
        ).fillna({flag_col: False})

    def writer(self) -> DataStreamWriter:
        items = self.rows_of(ORDER_ITEMS, keep=["msg_partition", "msg_offset"])
        items = self._attach(items, PRODUCTS, "product_category_name", "product_known")
        items = self._attach(items, SELLERS, "seller_state", "seller_known")
        enriched = items.select(
            "msg_partition",
            "msg_offset",
            "order_id",
            "product_id",
            "seller_id",
            category(),
            "seller_state",
            "product_known",
            "seller_known",
            (col("price") + col("freight_value")).alias("gross_value"),
        )
        return enriched.writeStream.format("parquet").option(
            "path", f"{self.folder}/items"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/items")


@job
def stream_enrich_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich streaming order items with the product category and seller state from the lake."""
    return EnrichedItems.over(spark, data_dir, output).catch_up()
