"""An archive of the KPI tables, with one restorable snapshot per refresh."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, row_number, struct

from cartlake.jobs import job
from cartlake.operators.cleaning import pending_rows
from cartlake.operators.reshape import union_by_name
from cartlake.plans.gold.kpi import Kpi
from cartlake.plans.gold.refresh import KPIS, refresh_gold
from cartlake.sources import storage
from cartlake.sources.lake import Lake
from cartlake.sources.mart import Mart
from cartlake.sources.topics import FolderTopics

_COMPLETE = "_COMPLETE"


class GoldSnapshots:
    """Immutable snapshots in numbered subfolders of ``folder``, each committed once all three tables are written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def numbers(self) -> list[int]:
        entries = (
            storage.list_entries(self.spark, self.folder)
            if storage.exists(self.spark, self.folder)
            else []
        )
        return sorted(
            int(entry.name)
            for entry in entries
            if storage.exists(self.spark, f"{entry.path}/{_COMPLETE}")
        )

    def take(self, lake: Lake) -> int:
        """Write the lake's KPIs as a new snapshot and return its version number."""
        version = max(self.numbers(), default=0) + 1
        refresh_gold(lake, f"{self.folder}/{version}")
        storage.touch(self.spark, f"{self.folder}/{version}/{_COMPLETE}")
        return version

    def read(self, version: int, kpi: Kpi) -> DataFrame:
        if not storage.exists(self.spark, f"{self.folder}/{version}/{_COMPLETE}"):
            raise FileNotFoundError(
                f"{self.folder} has no complete snapshot {version}."
            )
        return self.spark.read.parquet(f"{self.folder}/{version}/{kpi.name}")

    def restore(self, version: int, gold_folder: str, mart: Mart | None = None) -> None:
        """Restore a snapshot by overwriting the KPI tables in the gold folder and, if given, the mart."""
        for kpi in KPIS:
            storage.require_disjoint_paths(
                self.spark, self.folder, f"{gold_folder}/{kpi.name}"
            )
            restored = storage.overwrite(
                kpi.ranked(self.read(version, kpi)), f"{gold_folder}/{kpi.name}"
            )
            if mart:
                mart.replace(kpi.name, restored)

    def movements(self) -> DataFrame:
        """Return each group's primary metric, rank and stored position per snapshot, with its previous value and rank."""

        def read_kpi_values(version: int, kpi: Kpi) -> DataFrame:
            value = col(kpi.headline).cast("double").alias("ranked_value")
            file_position = struct("_metadata.file_name", "_metadata.row_index").alias(
                "place"
            )
            return self.read(version, kpi).select(
                lit(version).alias("snapshot_number"),
                *kpi.labels(),
                value,
                file_position,
            )

        table_window = Window.partitionBy("snapshot_number", "kpi_table")
        ranked = union_by_name(
            read_kpi_values(version, kpi) for version in self.numbers() for kpi in KPIS
        ).withColumns(
            {
                "kpi_rank": rank()
                .over(table_window.orderBy(desc("ranked_value")))
                .cast("long"),
                "stored_position": row_number()
                .over(table_window.orderBy("place"))
                .cast("long"),
            }
        )
        group_window = Window.partitionBy(
            "kpi_table", "customer_state", "detail"
        ).orderBy("snapshot_number")
        source_columns = {"previous_value": "ranked_value", "previous_rank": "kpi_rank"}
        previous_columns = {
            name: F.max(column).over(group_window.rangeBetween(-1, -1))
            for name, column in source_columns.items()
        }
        return ranked.drop("place").withColumns(previous_columns)


@job
def gold_snapshot_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot KPIs over the lake and topics and report changes, taking a lake-only baseline on the first run."""
    lake = Lake.open(spark, data_dir)
    snapshots = GoldSnapshots(
        spark, f"{storage.resolve_output_folder(spark, output)}/snapshots"
    )
    if not snapshots.numbers():
        snapshots.take(lake)
    snapshots.take(lake.plus(pending_rows(FolderTopics(spark, data_dir))))
    return snapshots.movements()
