"""Identity resolution: cluster accounts that belong to the same buyer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from cartlake.functions.numbers import or_zero
from cartlake.jobs import job
from cartlake.operators.components import component_roots
from cartlake.operators.joins import deduplicate_with_counts, join_skewed
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Assign each account to a cluster of accounts transitively linked by shared person IDs.

    Only accounts with multiple person IDs create edges, and these are rare. Connected components are therefore
    computed on those IDs alone, and each account is joined to its cluster on its minimum person ID.
    """
    account_person_ids = customers.select(
        "customer_id", nullif("customer_unique_id", lit("")).alias("person")
    )
    accounts = account_person_ids.groupBy("customer_id").agg(
        F.min("person").alias("node"),
        (F.min("person") < F.max("person")).alias("bridges"),
    )
    accounts = materialize(accounts, "accounts")
    edges = (
        join_skewed(account_person_ids, accounts.filter("bridges"), "customer_id")
        .select("person", "node")
        .dropna()
    )
    roots = component_roots(edges)

    identified_accounts = join_skewed(
        accounts.dropna(subset="node"), roots, "node", "left"
    )
    members = identified_accounts.select(
        "customer_id", coalesce("root", "node").alias("root")
    )
    clusters = (
        members.groupBy("root")
        .agg(
            F.min("customer_id").alias("cluster_id"), count("*").alias("account_count")
        )
        .join(
            deduplicate_with_counts(roots.select("root"), "other_ids"), "root", "left"
        )
        .select(
            "root",
            "cluster_id",
            "account_count",
            (or_zero("other_ids") + 1).alias("person_id_count"),
        )
    )
    anonymous_accounts = accounts.filter(col("node").isNull()).select(
        "customer_id",
        col("customer_id").alias("cluster_id"),
        lit(1).alias("account_count"),
        lit(0).alias("person_id_count"),
    )
    return (
        join_skewed(members, clusters, "root")
        .drop("root")
        .unionByName(anonymous_accounts)
    )


@job
def buyer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by buyer using person IDs shared across all versions of the customer records."""
    return identity_clusters(Lake.open(spark, data_dir).customers)
