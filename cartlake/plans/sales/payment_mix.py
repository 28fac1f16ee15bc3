"""Monthly breakdown of payments by type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cartlake.functions.numbers import Money, finite_or_null
from cartlake.functions.times import utc_month
from cartlake.jobs import job
from cartlake.operators.joins import join_skewed
from cartlake.plans.views import PURCHASED_AT, drop_null_purchase_times, merged_orders
from cartlake.sources.lake import Lake


def compute_payment_mix(lake: Lake) -> DataFrame:
    """Aggregate distinct payments by purchase month and type, with each type's value share. Includes all order statuses."""
    payments = join_skewed(
        lake.order_payments.distinct(),
        drop_null_purchase_times(merged_orders(lake)),
        "order_id",
    )
    totals = payments.groupBy(
        utc_month(PURCHASED_AT).alias("sales_month"), "payment_type"
    ).agg(
        count("*").alias("payment_count"),
        count_if(col("payment_installments") > 1).alias("installment_payments"),
        Money.of(finite_or_null("payment_value"))
        .or_zero()
        .sum()
        .cents()
        .alias("cents"),
    )
    cents = col("cents")
    month_cents = F.sum("cents").over(Window.partitionBy("sales_month"))
    value_columns = {
        "total_value": cents / 100,
        "value_share": when(month_cents > 0, cents / month_cents),
    }
    return totals.withColumns(value_columns).drop("cents")


@job
def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment type shares and installment usage by month."""
    return compute_payment_mix(Lake.open(spark, data_dir))
