"""Detection of labels with inconsistent case or whitespace.

The KPIs use exact string comparison, so ``Canceled`` orders count as revenue, ``delivered`` with a trailing
space is excluded from the delivery KPI, and a lowercase state forms a separate group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, min_by, struct, trim

from cartlake.entities import CUSTOMERS, ORDER_PAYMENTS, ORDERS, PRODUCTS, SELLERS
from cartlake.jobs import job
from cartlake.operators.joins import deduplicate_with_counts, join_skewed
from cartlake.operators.reshape import union_by_name
from cartlake.sources.lake import Lake

# The columns that reports filter or group by.
LABEL_COLUMNS = {
    "order_status": ORDERS,
    "payment_type": ORDER_PAYMENTS,
    "customer_state": CUSTOMERS,
    "product_category_name": PRODUCTS,
    "seller_state": SELLERS,
}


def find_label_variants(lake: Lake) -> DataFrame:
    """Find case and padding variants of each label's most frequent spelling. Ties go to the spelling that sorts first."""
    labels = union_by_name(
        lake.table(entity).select(
            lit(name).alias("column_name"), col(name).alias("label")
        )
        for name, entity in LABEL_COLUMNS.items()
    )
    label_counts = deduplicate_with_counts(labels.dropna(), "row_count").withColumn(
        "plain", lower(trim("label"))
    )
    canonical_labels = label_counts.groupBy("plain", "column_name").agg(
        min_by("label", struct(-col("row_count"), "label")).alias("usual_label"),
        F.max("row_count").alias("usual_row_count"),
    )
    joined = join_skewed(label_counts, canonical_labels, ["plain", "column_name"])
    return joined.filter(col("label") != col("usual_label")).drop("plain")


@job
def lake_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inconsistently spelled statuses, types, states and categories, which distort the KPIs."""
    return find_label_variants(Lake.open(spark, data_dir))
