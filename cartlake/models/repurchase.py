"""Repurchase prediction from buyers' order frequency and recency.

The model is trained on the most recent fully observed period: features are computed as of one horizon before the
training date, and the label is whether the buyer ordered again within that horizon.
"""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    exp,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from cartlake.functions.times import utc_date
from cartlake.jobs import job
from cartlake.models.linear import fit_linear
from cartlake.plans.views import PURCHASED_AT, TRAINING_CUTOFF_DATE, buyer_orders
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize, resolve_output_folder

HORIZON_DAYS = 180

NUMERIC_FEATURES = ("frequency", "recent_frequency", "recency", "tenure", "is_regular")


def _build_buyer_features(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Build ``NUMERIC_FEATURES`` and the ``ordered_again`` label for buyers with an order before ``as_of_date``."""
    age = datediff(lit(as_of_date), utc_date(PURCHASED_AT))
    past_order_age = when(age > 0, age)
    buyers = orders.groupBy("customer_unique_id").agg(
        count(past_order_age).alias("past_orders"),
        bool_or(age.between(1 - HORIZON_DAYS, 0)).cast("int").alias("ordered_again"),
        log(count(past_order_age)).alias("frequency"),
        log1p(F.sum(exp(-past_order_age / HORIZON_DAYS))).alias("recent_frequency"),
        sqrt(F.min(past_order_age) / HORIZON_DAYS).alias("recency"),
        sqrt(F.max(past_order_age) / HORIZON_DAYS).alias("tenure"),
        (count(past_order_age) > 1).cast("int").alias("is_regular"),
    )
    return buyers.filter(col("past_orders") > 0)


def train(orders: DataFrame, cutoff_date: date) -> PipelineModel:
    """Fit a model to the :func:`buyer_orders` placed before ``cutoff_date``."""
    return fit_linear(
        LogisticRegression,
        _build_buyer_features(
            orders, cutoff_date - timedelta(HORIZON_DAYS)
        ).withColumnRenamed("ordered_again", "label"),
        labels=[],
        numbers=NUMERIC_FEATURES,
    )


def score_buyers(
    orders: DataFrame, model: PipelineModel, as_of_date: date
) -> DataFrame:
    """Return each buyer's repurchase ``probability`` for the horizon from ``as_of_date``, with the outcome so far."""
    scored = model.transform(_build_buyer_features(orders, as_of_date))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return scored.select(
        "customer_unique_id", "past_orders", "ordered_again", probability
    )


@job
def buyer_repurchase_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the 180-day repurchase model, and score buyers as of the training cutoff."""
    orders = materialize(
        buyer_orders(Lake.open(spark, data_dir)).drop("order_id"), "buyer-orders"
    )
    model = train(orders, TRAINING_CUTOFF_DATE)
    model.write().overwrite().save(
        f"{resolve_output_folder(spark, output)}/repurchase_model"
    )
    return score_buyers(orders, model, TRAINING_CUTOFF_DATE)
