"""Customer address history (SCD Type 2) and point-in-time address lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from cartlake.entities import CUSTOMERS, ORDERS
from cartlake.jobs import job
from cartlake.operators.cleaning import clean
from cartlake.operators.sequences import Sequences, lead_value, max_before, position
from cartlake.plans.views import PURCHASED_AT, drop_null_purchase_times, merge_by_id
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize, resolve_output_folder, overwrite
from cartlake.sources.topics import SEND_ORDER_COLUMNS, FolderTopics

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def build_address_history(records: DataFrame) -> DataFrame:
    """Collapse a customer's consecutive records with the same address into one version, valid until the next begins."""
    addresses = clean(records, CUSTOMERS, SEND_ORDER_COLUMNS).select(
        "customer_id", *SEND_ORDER_COLUMNS, *ADDRESS
    )
    address_changes = Sequences.of(
        addresses, ["customer_id"], SEND_ORDER_COLUMNS
    ).changes_of(*ADDRESS)
    return address_changes.scan(
        version=position(), valid_to=lead_value(col("msg_time"))
    ).rows.select(
        "customer_id",
        col("version").cast("int"),
        *ADDRESS,
        col("msg_time").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def with_lake_versions(versions: DataFrame, lake: Lake) -> DataFrame:
    """Add each customer's lake address as version 0, valid for all times before the customer's first topic record."""
    first_versions = versions.filter(col("version") == 1).select(
        "customer_id", col("valid_from").alias("valid_to")
    )
    lake_addresses = (
        merge_by_id(lake, CUSTOMERS)
        .select("customer_id", *ADDRESS)
        .join(first_versions, "customer_id", "left")
    )
    return versions.unionByName(
        lake_addresses.withColumns(
            {"version": lit(0), "is_current": isnull("valid_to")}
        ),
        True,
    )


def addresses_at_purchase(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each checkout to its customer's :func:`build_address_history` version valid at purchase time, if any.

    This is an as-of join. Versions and checkouts are unioned into one sequence per customer and the latest
    version is forward-filled, which avoids a many-to-many join for customers with many of both.
    """
    address = struct("version", *ADDRESS, "is_current").alias("address")
    address_changes = versions.select(
        "customer_id", col("valid_from").alias("time"), "version", address
    )
    checkouts = drop_null_purchase_times(
        orders.select("order_id", "customer_id", PURCHASED_AT).distinct()
    )
    events = checkouts.withColumn("time", col(PURCHASED_AT)).unionByName(
        address_changes, allowMissingColumns=True
    )
    # Nulls sort first, so an address change precedes a checkout with the same timestamp.
    timeline = Sequences.of(events, ["customer_id"], ["time", "order_id", "version"])
    forward_filled = timeline.scan(valid=max_before(col("address"))).rows
    return forward_filled.dropna(subset="order_id").select(
        *checkouts.columns, "valid.*"
    )


@job
def customer_address_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each customer's address history with validity periods, built from the customers topic."""
    history = build_address_history(FolderTopics(spark, data_dir).read(CUSTOMERS))
    return overwrite(
        history, f"{resolve_output_folder(spark, output)}/customer_address_history"
    )


@job
def order_address_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each checkout in the orders topic with the customer's address at purchase time."""
    topics = FolderTopics(spark, data_dir)
    lake = Lake.open(spark, data_dir)
    versions = materialize(build_address_history(topics.read(CUSTOMERS)), "addresses")
    return addresses_at_purchase(
        clean(topics.read(ORDERS), ORDERS), with_lake_versions(versions, lake)
    )
