"""Recency, frequency and monetary (RFM) metrics per buyer, each scored from 1 to 5."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, lit, when

from cartlake.functions.numbers import Money
from cartlake.functions.times import utc_day_number
from cartlake.jobs import job
from cartlake.operators.joins import deduplicate_with_counts
from cartlake.operators.sequences import Sequences, sum_before
from cartlake.plans.views import PURCHASED_AT, buyer_orders, item_price
from cartlake.sources.lake import Lake
from cartlake.sources.storage import Scratch, materialize

BEST_SCORE = 5


def buyer_measures(lake: Lake) -> DataFrame:
    """Compute each buyer's recency in days (as of the lake's latest purchase), order count and deduplicated item spend."""
    spend_per_order = (
        lake.order_items.distinct()
        .groupBy("order_id")
        .agg(item_price().sum().alias("amount"))
    )
    buyers = (
        buyer_orders(lake)
        .join(spend_per_order, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            utc_day_number(F.max(PURCHASED_AT)).alias("last_day"),
            count("*").alias("order_count"),
            Money.stored("amount").or_zero().sum().rounded().alias("spend"),
        )
    )
    buyers = materialize(buyers, "buyers")
    latest_day = lit(buyers.agg(F.max("last_day")).first()[0]).cast("int")
    recency = (latest_day - col("last_day")).alias("recency_days")
    return buyers.select("customer_unique_id", recency, "order_count", "spend")


def _score_thresholds(
    buyers: DataFrame, metrics: dict[str, Column]
) -> dict[str, list[float]]:
    """Return each metric's minimum values for scores 2 to 5, omitting thresholds that no buyer reaches.

    Thresholds come from cumulative counts over distinct values. They reduce scoring to a projection,
    which avoids a skewed join or sort on the many buyers with a single order.
    """
    values = buyers.unpivot(
        [],
        [metric.cast("double").alias(name) for name, metric in metrics.items()],
        "score",
        "value",
    )
    buyer_count = buyers.count()
    with Scratch(buyers.sparkSession, "merits") as scratch:
        histogram = Sequences.of(
            deduplicate_with_counts(values, "buyers"), ["score"], ["value"], scratch
        )
        ranked = histogram.scan(worse=sum_before(col("buyers"))).rows
        quintile_conditions = [
            BEST_SCORE * col("worse") >= quintile * buyer_count
            for quintile in range(1, BEST_SCORE)
        ]
        thresholds = [
            F.min(when(condition, col("value"))) for condition in quintile_conditions
        ]
        return dict(
            ranked.groupBy("score").agg(array_compact(array(*thresholds))).collect()
        )


def with_rfm_scores(buyers: DataFrame) -> DataFrame:
    """Add RFM quintile scores: 1, plus 1 for each full 20% of buyers who rank strictly lower on the metric."""
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend"),
    }
    thresholds = _score_thresholds(buyers, metrics)

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] >= threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


@job
def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend."""
    return with_rfm_scores(buyer_measures(Lake.open(spark, data_dir)))
