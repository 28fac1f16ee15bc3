"""Estimate the top-selling products in the order items stream using a fixed-size summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from cartlake.entities import ORDER_ITEMS
from cartlake.functions.numbers import or_zero
from cartlake.jobs import job
from cartlake.sources.lake import Lake
from cartlake.sources.merge_table import MergeTable
from cartlake.sources.topics import Topics
from cartlake.streaming.runner import LiveTable, held


class BestSellers(LiveTable):
    """A Misra-Gries summary, merged with each batch's exact counts (Agarwal et al., "Mergeable Summaries", 2012).

    Each merge keeps the top ``counters`` counts and decrements them by the largest evicted count. Estimates
    never overcount, and undercount by at most the total number of items divided by ``counters``.
    """

    name = "best_sellers"

    def __init__(
        self,
        topics: Topics,
        lake: Lake,
        folder: str,
        counters: int = 10_000,
        top_n: int = 20,
    ):
        super().__init__(topics, lake, folder)
        self.counters = counters
        self.listed = top_n

    def _summary(self) -> MergeTable:
        schema = "product_id string, estimated_items long, total_items long"
        return MergeTable(self.spark, f"{self.folder}/summary", schema)

    @staticmethod
    def _leading(counts: DataFrame, top_n: int) -> DataFrame:
        return counts.orderBy(desc("estimated_items"), "product_id").limit(top_n)

    def writer(self) -> DataStreamWriter:
        summary = self._summary()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            increments = batch_df.select(
                "product_id", lit(1).alias("estimated_items"), lit(1).alias("new_items")
            )
            merged = (
                increments.unionByName(summary.read(), allowMissingColumns=True)
                .groupBy("product_id")
                .agg(
                    *(
                        or_zero(F.sum(name)).alias(name)
                        for name in ("estimated_items", "new_items", "total_items")
                    )
                )
            )
            with held(merged) as counts:
                total = counts.agg(F.max("total_items") + F.sum("new_items")).scalar()
                largest_evicted = self._leading(counts, self.counters + 1).offset(
                    self.counters
                )
                decrement = largest_evicted.select("estimated_items").scalar()
                updated_cols = {
                    "estimated_items": col("estimated_items") - or_zero(decrement),
                    "total_items": total,
                }
                summary.replace(
                    batch_id,
                    self._leading(counts, self.counters).withColumns(updated_cols),
                )

        return (
            self.rows_of(ORDER_ITEMS)
            .select("product_id")
            .writeStream.foreachBatch(process_batch)
        )

    def read(self) -> DataFrame:
        return self._leading(self._summary().read(), self.listed)


@job
def stream_heavy_hitter_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the 20 top-selling products in the order items stream, with state bounded regardless of catalogue size."""
    return BestSellers.over(spark, data_dir, output).catch_up()
