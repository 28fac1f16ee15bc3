"""Curation of the append-only lake into tables without duplicate, superseded or orphaned rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, stack, when

from cartlake.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Entity,
)
from cartlake.jobs import job
from cartlake.operators.joins import deduplicate_with_counts, join_skewed
from cartlake.operators.reshape import union_by_name
from cartlake.plans.views import progress_sort_key
from cartlake.session import run_concurrently
from cartlake.sources import storage
from cartlake.sources.lake import Lake, table_path

OUTCOMES = ("copy", "superseded", "orphan", "kept")

# A row is an orphan unless its parent is in the curated lake. Product and seller references are not checked.
_PARENT_ENTITIES = {ORDERS: CUSTOMERS, ORDER_ITEMS: ORDERS, ORDER_PAYMENTS: ORDERS}
_DEPENDENCY_LEVELS = (
    (CUSTOMERS, PRODUCTS, SELLERS),
    (ORDERS,),
    (ORDER_ITEMS, ORDER_PAYMENTS),
)
_LABEL_COLUMNS = {
    ORDERS: "order_status",
    CUSTOMERS: "customer_state",
    PRODUCTS: "product_category_name",
    SELLERS: "seller_state",
}


def _classify_rows(lake: Lake, curated: Lake, entity: Entity) -> DataFrame:
    """Return each distinct row with its occurrence count (``copies``) and its ``outcome`` after deduplication."""
    df = deduplicate_with_counts(lake.table(entity), "copies")
    is_superseded = lit(False)
    is_orphan = lit(False)
    if entity.natural_key == (entity.id_column,):
        max_sort_keys = (
            lake.table(entity)
            .groupBy(entity.id_column)
            .agg(F.max(progress_sort_key(entity)).alias("winner"))
        )
        df = join_skewed(df, max_sort_keys, entity.id_column)
        is_superseded = progress_sort_key(entity) != col("winner")
    if parent := _PARENT_ENTITIES.get(entity):
        parent_ids = curated.table(parent).select(
            parent.id_column, lit(True).alias("has_parent")
        )
        df = join_skewed(df, parent_ids, parent.id_column, "left")
        is_orphan = isnull("has_parent")
    outcome = (
        when(is_superseded, "superseded").when(is_orphan, "orphan").otherwise("kept")
    )
    return df.select(*entity.columns, "copies", outcome.alias("outcome"))


def read_removed_rows(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read the removed rows with their ``reason``. Identical rows are stored once, with a ``row_count``."""
    schema = entity.schema.add("reason", "string").add("row_count", "long")
    return spark.read.schema(schema).parquet(f"{folder}/removed/{entity.name}")


def curate(spark: SparkSession, lake_folder: str, folder: str) -> Lake:
    """Write a curated lake to ``folder`` and the removed rows to its ``removed`` subfolder. The source is not modified.

    When an id has several versions, the one with the highest :func:`progress_sort_key` supersedes the rest. Each table
    is marked as verified once its kept and removed row counts add up to the source row count.
    """
    lake = Lake.open(spark, lake_folder)
    curated = Lake.open(spark, folder)
    for entity in ENTITIES:
        storage.require_disjoint_paths(
            spark, table_path(spark, lake_folder, entity), folder
        )

    def curate_table(entity: Entity) -> None:
        with storage.Scratch(spark, "judged") as scratch:
            classified = scratch.hold(_classify_rows(lake, curated, entity))
            valid_rows = classified.filter(col("outcome") == "kept").select(
                *entity.columns
            )
            valid_rows = storage.overwrite(valid_rows, f"{folder}/{entity.name}")
            outcomes = stack(
                lit(2), lit("copy"), col("copies") - 1, "outcome", lit(1).cast("long")
            )
            outcomes = classified.select(
                *entity.columns, outcomes.alias("reason", "row_count")
            )
            storage.overwrite(
                outcomes.filter("reason <> 'kept' AND row_count > 0"),
                f"{folder}/removed/{entity.name}",
            )
        removed_count = (
            read_removed_rows(spark, folder, entity).agg(F.sum("row_count")).first()[0]
            or 0
        )
        storage.verify_row_count(
            spark,
            f"{folder}/{entity.name}",
            valid_rows.count() + removed_count,
            lake.table(entity).count(),
        )

    for entities in _DEPENDENCY_LEVELS:
        run_concurrently(spark, curate_table, entities)
    return curated


@job
def lake_curated_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the lake without duplicate, superseded or orphaned rows, and report row counts by outcome for each id."""
    folder = f"{storage.resolve_output_folder(spark, output)}/curated"
    curated = curate(spark, data_dir, folder)

    def read_outcomes(entity: Entity) -> DataFrame:
        label = (
            col(_LABEL_COLUMNS[entity])
            if entity in _LABEL_COLUMNS
            else lit(None).cast("string")
        )
        key_columns = lit(entity.name).alias("table_name"), col(entity.id_column).alias(
            "record_id"
        )
        removed_rows = read_removed_rows(spark, folder, entity).select(
            *key_columns, "reason", "row_count", lit(None).alias("label")
        )
        return removed_rows.union(
            curated.table(entity).select(*key_columns, lit("kept"), lit(1), label)
        )

    outcome_counts = (
        F.sum(when(col("reason") == outcome, col("row_count")).otherwise(0)).alias(
            f"{outcome}_rows"
        )
        for outcome in OUTCOMES
    )
    records = union_by_name(map(read_outcomes, ENTITIES)).groupBy(
        "table_name", "record_id"
    )
    return records.agg(*outcome_counts, F.max("label").alias("kept_label"))
