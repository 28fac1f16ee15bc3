"""Monthly receivables schedule for installment payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode_outer,
    greatest,
    lit,
    sequence,
    when,
)

from cartlake.functions.numbers import Money, is_finite
from cartlake.functions.times import month_number, utc_month
from cartlake.jobs import job
from cartlake.operators.joins import join_skewed
from cartlake.plans.views import (
    PURCHASED_AT,
    drop_null_purchase_times,
    get_non_canceled_orders,
)
from cartlake.sources.lake import Lake

# December 9999, the last month supported for date conversion.
_MAX_MONTH_INDEX = 9999 * 12 + 12


def build_installment_schedule(lake: Lake) -> DataFrame:
    """Return the installments due per month and payment type, including the amount from earlier months' purchases.

    Distinct positive payments for non-canceled orders are split into equal monthly installments in whole
    cents, starting in the purchase month. The remainder is added to the first installment. Payments are
    pre-aggregated by month, type and number of installments before being exploded into due months.

    A payment with no installments is due immediately. Plans that extend past December 9999 cannot be
    scheduled, so their installments and amounts are reported under a null month.
    """
    value = col("payment_value")
    num_installments = col("length")
    cents = Money.of("payment_value").cents()
    payments = lake.order_payments.filter(is_finite(value) & (value > 0)).distinct()
    plans = (
        join_skewed(
            payments,
            drop_null_purchase_times(get_non_canceled_orders(lake)),
            "order_id",
        )
        .withColumn("length", greatest("payment_installments", lit(1)))
        .groupBy(utc_month(PURCHASED_AT).alias("sales_month"), "payment_type", "length")
        .agg(
            count("*").alias("payments"),
            F.sum(cents).alias("cents"),
            F.sum(cents % num_installments).alias("left_over"),
        )
    )
    month_offset = col("number")
    remainder = col("left_over")
    base_cents = (col("cents") - remainder) / num_installments
    month_offsets = when(
        num_installments - 1 <= _MAX_MONTH_INDEX - month_number("sales_month"),
        sequence(lit(0), num_installments - 1),
    )
    cents_due = (
        when(month_offset == 0, base_cents + remainder)
        .when(month_offset > 0, base_cents)
        .otherwise(col("cents"))
    )
    return (
        plans.withColumn("number", explode_outer(month_offsets))
        .groupBy(
            add_months("sales_month", month_offset).alias("due_month"), "payment_type"
        )
        .agg(
            F.sum(
                col("payments")
                * when(month_offset.isNull(), num_installments).otherwise(1)
            ).alias("installment_count"),
            (F.sum(cents_due) / 100).alias("amount_due"),
            (F.sum(when(month_offset > 0, base_cents).otherwise(0)) / 100).alias(
                "from_earlier_months"
            ),
        )
    )


@job
def installment_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments into monthly installments to show when amounts are due, including after the last sale."""
    return build_installment_schedule(Lake.open(spark, data_dir))
