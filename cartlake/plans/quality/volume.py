"""Detection of daily order volume anomalies, such as those caused by a missing export, an outage or a sale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    sqrt,
    transform,
    when,
)

from cartlake.functions.numbers import or_zero
from cartlake.jobs import job
from cartlake.plans.views import daily_orders
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize

# Converts the median absolute deviation (MAD) of normally distributed data to its standard deviation.
_MAD_SCALE_FACTOR = 1.4826


def _median(values: Column, count: int) -> Column:
    sorted_values = sort_array(values)
    return (sorted_values[(count - 1) // 2] + sorted_values[count // 2]) / 2


def detect_volume_anomalies(
    daily_counts: DataFrame, weeks: int = 8, threshold: float = 3.5
) -> DataFrame:
    """Find the states and dates in :func:`daily_orders` that deviate from the same weekday in the preceding weeks.

    ``deviation`` is a robust z-score: the difference from those weeks' median, divided by the greater of
    their scaled MAD and the Poisson noise (at least 1). Days without orders count as 0, so gaps are
    detected too. The first ``weeks`` weeks of data are skipped because they lack a full baseline.
    """
    date = col("sales_date")
    week_offset = col("weeks_back")
    baseline = col("usual_orders")
    first_date, last_date = (
        daily_counts.agg(agg_func(date)).scalar() for agg_func in (F.min, F.max)
    )

    def get_order_count(weeks_back: int) -> Column:
        return or_zero(F.max(when(week_offset == weeks_back, col("order_count"))))

    with_baseline = (
        daily_counts.withColumn("weeks_back", explode(sequence(lit(0), lit(weeks))))
        .groupBy("customer_state", date_add(date, 7 * week_offset).alias("sales_date"))
        .agg(
            get_order_count(0).alias("order_count"),
            array(*map(get_order_count, range(1, weeks + 1))).alias("earlier"),
        )
        .filter(date.between(date_add(first_date, 7 * weeks), last_date))
        .withColumn("usual_orders", _median(col("earlier"), weeks))
    )
    scaled_mad = _MAD_SCALE_FACTOR * _median(
        transform("earlier", lambda count: F.abs(count - baseline)), weeks
    )
    deviation = (col("order_count") - baseline) / greatest(
        scaled_mad, sqrt(baseline), lit(1)
    )
    return (
        with_baseline.withColumn("deviation", deviation)
        .filter(F.abs("deviation") > threshold)
        .drop("earlier")
    )


@job
def daily_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a state's order count deviates sharply from the same weekday in the previous eight weeks."""
    return detect_volume_anomalies(
        materialize(daily_orders(Lake.open(spark, data_dir)), "daily-orders")
    )
