"""Topic quality reports: silent cast failures, schema drift, and key, offset and partitioning checks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_keys,
)

from cartlake.entities import DOUBLE, ENTITIES, EVENT_ENTITIES, INTEGER, TIME, Entity
from cartlake.functions.casts import from_text
from cartlake.jobs import job
from cartlake.operators.cleaning import (
    parse_valid_records,
    parse_payload_map,
    with_payload_fields,
)
from cartlake.operators.reshape import union_by_name
from cartlake.sources.topics import FolderTopics, Topics


def _union_topic_records(topics: Topics, entities: tuple[Entity, ...]) -> DataFrame:
    return union_by_name(
        topics.read(entity).withColumn("topic", lit(entity.name)) for entity in entities
    )


def count_cast_outcomes(topics: Topics) -> DataFrame:
    """Count missing, empty, unparseable, non-finite and valid values in each typed column of the accepted records."""

    def count_outcomes(entity: Entity, name: str) -> Column:
        typed_name = f"typed_{name}"
        non_finite_count = (
            f"count_if(abs({typed_name}) >= double('inf'))"
            if entity.columns[name] == DOUBLE
            else "0L"
        )
        return expr(f"""struct(
                '{entity.name}' AS topic, '{name}' AS column_name, count_if({name} IS NULL) AS missing_count,
                count_if({name} = '') AS empty_count, count_if({name} <> '') - count({typed_name}) AS failed_count,
                {non_finite_count} AS non_finite_count, count({typed_name}) - {non_finite_count} AS typed_count
            )""")

    def build_report(entity: Entity, names: list[str]) -> DataFrame:
        casts = {
            f"typed_{name}": from_text(col(name), entity.columns[name])
            for name in names
        }
        records = parse_valid_records(topics.read(entity), entity).withColumns(casts)
        return records.agg(
            array(*(count_outcomes(entity, name) for name in names)).alias("rows")
        ).select(inline("rows"))

    typed_columns = {
        entity: entity.columns_of(INTEGER, DOUBLE, TIME) for entity in ENTITIES
    }
    return union_by_name(
        build_report(entity, names) for entity, names in typed_columns.items() if names
    )


def profile_json_fields(topics: Topics) -> DataFrame:
    """Profile each topic's top-level JSON fields: presence in the schema, record count, and first and last seen times."""
    field_names = array_distinct(map_keys(parse_payload_map()))
    fields = _union_topic_records(topics, ENTITIES).withColumn(
        "member_name", explode(field_names)
    )
    declared_fields = [
        f"{entity.name}.{name}" for entity in ENTITIES for name in entity.columns
    ]
    return fields.groupBy("topic", "member_name").agg(
        concat_ws(".", "topic", "member_name").isin(declared_fields).alias("declared"),
        count("*").alias("record_count"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )


def audit_partitions(topics: Topics) -> DataFrame:
    """Audit each partition of the keyed topics for offset gaps, missing or wrong keys, and orders spanning partitions."""
    records = with_payload_fields(
        _union_topic_records(topics, EVENT_ENTITIES), ["order_id"]
    )
    per_order = records.groupBy("topic", "msg_partition", "order_id").agg(
        count("*").alias("records"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
        count_if(col("msg_key").isNull()).alias("unkeyed"),
        count_if(col("msg_key").cast("string") != col("order_id")).alias("wrong_key"),
    )
    # After the aggregation, each order has at most one row per topic partition.
    is_split = (col("order_id") != "") & (
        count("*").over(Window.partitionBy("topic", "order_id")) > 1
    )
    return (
        per_order.withColumn("is_split", is_split)
        .groupBy("topic", "msg_partition")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (F.max("last") - F.min("first") + 1 - F.sum("records")).alias(
                "missing_offsets"
            ),
            F.sum("unkeyed").alias("unkeyed_records"),
            F.sum("wrong_key").alias("wrong_key_records"),
            count_if("is_split").alias("split_orders"),
        )
    )


@job
def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per typed column, the values that ingestion casts to null or a non-finite number."""
    return count_cast_outcomes(FolderTopics(spark, data_dir))


@job
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic's JSON fields and when they first appeared, to detect fields missing from the schemas."""
    return profile_json_fields(FolderTopics(spark, data_dir))


@job
def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the keyed topics for offset gaps and for orders whose records span multiple partitions."""
    return audit_partitions(FolderTopics(spark, data_dir))
