"""A daily sales table partitioned by month, with an incremental refresh that overwrites only changed partitions."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, trunc

from cartlake.entities import ORDER_ITEMS, ORDERS
from cartlake.functions.numbers import Money
from cartlake.functions.times import utc_date
from cartlake.jobs import job
from cartlake.operators.cleaning import pending_rows
from cartlake.operators.joins import join_skewed
from cartlake.operators.reshape import sum_by_key, union_by_name
from cartlake.plans.views import (
    PURCHASED_AT,
    drop_null_purchase_times,
    item_price,
    get_sold_items,
)
from cartlake.sources import storage
from cartlake.sources.lake import Lake
from cartlake.sources.topics import FolderTopics

# Source columns used to build the table. All item columns are needed for deduplication.
_INPUT_COLUMNS = {
    ORDERS: ("order_id", "order_status", PURCHASED_AT),
    ORDER_ITEMS: tuple(ORDER_ITEMS.columns),
}
_SCHEMA = "sales_date date, item_count long, order_count long, item_revenue double, sales_month date"
_BUILT = "_BUILT"
_MANIFEST_FILE = "_lake_files.json"


def _daily_totals(lake: Lake) -> DataFrame:
    """Return unrounded totals per date. Each order has one date, so totals are additive across disjoint sets of orders."""
    items_by_date = drop_null_purchase_times(get_sold_items(lake)).groupBy(
        utc_date(PURCHASED_AT).alias("sales_date")
    )
    return items_by_date.agg(
        count("*").alias("item_count"),
        count_distinct("order_id").alias("order_count"),
        item_price().sum().alias("item_revenue"),
    )


def _finalize_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(col("item_count") > 0).withColumns(
        {
            "item_revenue": Money.stored("item_revenue").rounded(),
            "sales_month": trunc("sales_date", "month"),
        }
    )


def daily_sales(lake: Lake) -> DataFrame:
    """Return the distinct item count, order count and revenue per purchase date for non-canceled orders."""
    return _finalize_totals(_daily_totals(lake))


def _compute_deltas(lake: Lake, incoming: Lake, scratch: storage.Scratch) -> DataFrame:
    """Return totals for the orders affected by ``incoming``, before (``sign`` -1) and after (``sign`` 1) applying it."""
    lake, incoming = lake.narrowed(_INPUT_COLUMNS), incoming.narrowed(
        _INPUT_COLUMNS
    ).held_in(scratch, *_INPUT_COLUMNS)
    affected_ids = scratch.hold(
        union_by_name(
            incoming.table(entity).select("order_id") for entity in _INPUT_COLUMNS
        ).distinct()
    )
    before = Lake(
        lambda entity: join_skewed(
            lake.table(entity), affected_ids, "order_id", "left_semi"
        )
    )
    before = before.held_in(scratch, *_INPUT_COLUMNS)
    signs = {before: -1, before.plus(incoming): 1}
    return union_by_name(
        _daily_totals(snapshot).withColumn("sign", lit(sign))
        for snapshot, sign in signs.items()
    )


def _update_totals(
    totals: DataFrame, lake: Lake, incoming: Lake, scratch: storage.Scratch
) -> DataFrame:
    """Return the lake's ``totals`` updated with the deltas from the incoming rows."""
    signed_totals = totals.withColumn("sign", lit(1)).unionByName(
        _compute_deltas(lake, incoming, scratch)
    )
    return sum_by_key(signed_totals, ["sales_date"], times="sign")


def _list_input_files(lake: Lake) -> dict[str, list[str]]:
    return {
        entity.name: sorted(lake.table(entity).inputFiles())
        for entity in _INPUT_COLUMNS
    }


class DailySales:
    """The daily sales table, stored as Parquet at ``path``.

    The sibling folder ``<path>_totals`` holds the lake's unrounded totals and a manifest of their source files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._totals_path = f"{self.path}_totals"

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def is_built(self) -> bool:
        return storage.exists(self.spark, f"{self.path}/{_BUILT}")

    def rebuild(self, lake: Lake) -> None:
        self._write(
            _finalize_totals(self._store_totals(_daily_totals(lake), lake)), "static"
        )
        storage.touch(self.spark, f"{self.path}/{_BUILT}")

    def refresh(self, lake: Lake, incoming: Lake) -> list[date]:
        """Refresh from the current lake and the incoming rows, which may overlap, and return the rewritten months.

        Only orders referenced by incoming rows or new lake files are re-aggregated. Incoming rows are never saved
        to the lake's totals, so a refresh is idempotent and rerunning it recovers from a partial failure.
        """
        with storage.Scratch(self.spark, "daily-sales") as scratch:
            updated = scratch.hold(
                _finalize_totals(
                    _update_totals(
                        self._lake_totals(lake, scratch), lake, incoming, scratch
                    )
                )
            )
            month_has_rows = self._changed_months(updated)
            if any(month_has_rows.values()):
                self._write(
                    updated.filter(col("sales_month").isin(list(month_has_rows))),
                    "dynamic",
                )
            # Dynamic partition overwrite skips months with no rows, so clear those partitions explicitly.
            for month in (
                month for month in month_has_rows if not month_has_rows[month]
            ):
                updated.limit(0).drop("sales_month").write.parquet(
                    f"{self.path}/sales_month={month}", mode="overwrite"
                )
        return sorted(month_has_rows)

    def _store_totals(self, totals: DataFrame, lake: Lake) -> DataFrame:
        """Overwrite the totals. The manifest is deleted with the old totals and rewritten only after the write completes."""
        stored = storage.overwrite(totals, self._totals_path)
        storage.write_text(
            self.spark,
            f"{self._totals_path}/{_MANIFEST_FILE}",
            json.dumps(_list_input_files(lake)),
        )
        return stored

    def _lake_totals(self, lake: Lake, scratch: storage.Scratch) -> DataFrame:
        """Update the stored totals with new lake files and return them. Recompute in full if any files were removed."""
        manifest = storage.read_text(
            self.spark, f"{self._totals_path}/{_MANIFEST_FILE}"
        )
        current_files = _list_input_files(lake)
        processed_files = json.loads(manifest) if manifest.endswith("]}") else None
        if processed_files is None or any(
            set(processed_files[name]) - set(current_files[name])
            for name in current_files
        ):
            return self._store_totals(_daily_totals(lake), lake)
        totals = self.spark.read.parquet(self._totals_path)
        if processed_files == current_files:
            return totals
        new_files = {
            name: sorted(set(current_files[name]) - set(processed_files[name]))
            for name in current_files
        }
        processed_data, new_data = (
            Lake.of_files(self.spark, files) for files in (processed_files, new_files)
        )
        return self._store_totals(
            scratch.hold(_update_totals(totals, processed_data, new_data, scratch)),
            lake,
        )

    def _changed_months(self, updated: DataFrame) -> dict[date, bool]:
        """Map each month whose updated rows differ from the stored rows to whether it still has any rows."""
        combined = updated.withColumn("is_fresh", lit(True)).unionByName(
            self.read().withColumn("is_fresh", lit(False))
        )
        row_counts = combined.groupBy(*updated.columns).agg(
            count("*").alias("copies"), bool_or("is_fresh").alias("is_fresh")
        )
        months = row_counts.groupBy("sales_month").agg(
            bool_or("is_fresh"), F.min("copies").alias("copies")
        )
        return dict(months.filter(col("copies") == 1).drop("copies").collect())

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.repartition("sales_month").write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, mode="overwrite", partitionBy="sales_month")


@job
def daily_sales_partition_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build daily sales from the lake, then apply the topics' orders and items by overwriting only changed months."""
    lake = Lake.open(spark, data_dir)
    table = DailySales(
        spark, f"{storage.resolve_output_folder(spark, output)}/daily_sales"
    )
    if not table.is_built():
        table.rebuild(lake)
    rewritten_months = table.refresh(lake, pending_rows(FolderTopics(spark, data_dir)))
    return (
        table.read()
        .withColumn("month_rewritten", col("sales_month").isin(rewritten_months))
        .drop("sales_month")
    )
