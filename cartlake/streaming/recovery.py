"""Resume lake ingestion from checkpoints after a stop and restart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartlake.entities import ENTITIES, Entity
from cartlake.functions.numbers import or_zero
from cartlake.jobs import job
from cartlake.operators.reshape import union_by_name
from cartlake.sources.lake import Lake
from cartlake.sources.storage import resolve_output_folder
from cartlake.sources.topics import FolderTopics, Topics
from cartlake.streaming.ingestion import Ingestion
from cartlake.streaming.runner import supervise_queries


def ingest_with_restart(
    topics: Topics, history_folder: str, lake_folder: str
) -> DataFrame:
    """Ingest the topics on top of an existing lake's rows, interrupt the run, resume it, then rerun with no new data.

    The first run stops as soon as one topic finishes, even if the others are mid-batch. The resulting lake is written
    to ``lake_folder``. Returns per-table row counts for detecting lost or duplicated records.
    """
    ingestion = Ingestion(topics, lake_folder, history_folder=history_folder)
    supervise_queries(ingestion.start(ENTITIES), until_all_end=False)
    resumed_lake = ingestion.catch_up(ENTITIES)
    # Opening a table snapshots its file list, so these DataFrames exclude anything the final run adds.
    resumed_snapshots = {entity: resumed_lake.table(entity) for entity in ENTITIES}
    history_lake = Lake.open(topics.spark, history_folder)
    final_lake = ingestion.catch_up(ENTITIES)

    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    def summarize_counts(entity: Entity) -> DataFrame:
        rows_after = or_zero(F.sum("count"))
        return (
            final_lake.table(entity)
            .groupBy(entity.id_column)
            .count()
            .agg(rows_after.alias("rows_after"), count("*").alias("distinct_ids"))
            .select(
                lit(entity.name).alias("table_name"),
                count_rows(history_lake.table(entity)).alias("rows_before"),
                "*",
                (col("rows_after") - count_rows(resumed_snapshots[entity])).alias(
                    "idle_run_rows"
                ),
            )
        )

    return union_by_name(map(summarize_counts, ENTITIES))


@job
def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest into a copy of the lake across a stop and two restarts, and return row counts to check for data loss."""
    return ingest_with_restart(
        FolderTopics(spark, data_dir), data_dir, resolve_output_folder(spark, output)
    )
