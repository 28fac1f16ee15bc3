"""Checkout-time prediction of delivery duration and late delivery risk.

Both are linear models on the same features: route, promised delivery time, season, payment type,
product weight, and the historical handover time of the order's slowest seller.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    month,
    struct,
    trim,
    upper,
    when,
)

from cartlake.entities import ORDER_ITEMS, ORDER_PAYMENTS, ORDERS
from cartlake.functions.numbers import finite_or_null, or_zero
from cartlake.functions.times import days_between, seconds_between, utc_date
from cartlake.jobs import job
from cartlake.models.linear import fit_linear
from cartlake.operators.cleaning import pending_rows
from cartlake.operators.joins import semi_join_skewed, join_skewed
from cartlake.plans.views import (
    APPROVED_AT,
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    TRAINING_CUTOFF_DATE,
    merged_orders,
    with_customer,
    with_product,
    with_seller,
)
from cartlake.sources.lake import Lake
from cartlake.sources.storage import (
    Scratch,
    exists,
    materialize,
    resolve_output_folder,
    overwrite,
    touch,
)
from cartlake.sources.topics import FolderTopics

CATEGORICAL_FEATURES = ("route", "payment_type", "season")
NUMERIC_FEATURES = ("promise", "heaviest", "sellers", "is_local", "slowest_seller")
OUTCOMES = ("actual_delivery_days", "is_delayed")

_ORDER_DETAIL_ENTITIES = (ORDER_ITEMS, ORDER_PAYMENTS)
# Smoothing prior: at this many handovers, a seller's own history has the same weight as the global mean.
_SELLER_PRIOR = 3
# The exponential of anything larger would overflow a double.
_MAX_LOG_VALUE = 709.0
# Success marker. Written last, into the folder that training overwrites first.
_SAVED_MARKER = "sellers/_SAVED"


@dataclass(frozen=True)
class Target:
    """A prediction target: output column name, label expression, estimator class and prediction expression."""

    name: str
    label: Callable[[], Column]
    learner: type[Estimator]
    prediction: Callable[[], Column]


def _safe_log1p(value: Column) -> Column:
    """Return ``log(1 + value)``, or 0 if the value is null or negative."""
    return log1p(greatest(value, lit(0)))


RISK = Target(
    "risk",
    lambda: col("is_delayed"),
    LogisticRegression,
    lambda: vector_to_array(col("probability"))[1],
)

# Fitting in log space targets the median, which is robust to the long tail of lost parcels.
DAYS = Target(
    "predicted_days",
    lambda: _safe_log1p(col("actual_delivery_days")),
    LinearRegression,
    lambda: expm1(least(greatest("prediction", lit(0)), lit(_MAX_LOG_VALUE))),
)


def shipments(lake: Lake) -> DataFrame:
    """Return one row per order and seller, for orders with purchase and promised delivery timestamps.

    An order without items gets a single row. The result includes outcome columns that are unknown at
    checkout and may only be used for training.
    """
    parcels = (
        with_product(lake.order_items, lake)
        .groupBy("order_id", "seller_id")
        .agg(F.max(finite_or_null("product_weight_g")).alias("grams"))
    )
    primary_payment_type = F.max(struct("payment_value", "payment_type"))[
        "payment_type"
    ].alias("payment_type")
    payments = lake.order_payments.groupBy("order_id").agg(primary_payment_type)
    eligible_orders = merged_orders(lake).dropna(subset=[PURCHASED_AT, PROMISED_AT])
    orders = with_customer(eligible_orders.join(payments, "order_id", "left"), lake)
    # Use two joins because a single outer join could not split the skewed partition of an order with many sellers.
    with_items = join_skewed(with_seller(parcels, lake), orders, "order_id")
    without_items = orders.join(
        lake.order_items.select("order_id").distinct(), "order_id", "left_anti"
    )
    handover_days = seconds_between(APPROVED_AT, SHIPPED_AT) / 86_400
    return with_items.unionByName(without_items, allowMissingColumns=True).select(
        "order_id",
        "seller_id",
        "customer_state",
        "payment_type",
        "grams",
        or_zero((col("seller_state") == col("customer_state")).cast("int")).alias(
            "is_local"
        ),
        utc_date(PURCHASED_AT).alias("purchased_on"),
        days_between(PURCHASED_AT, PROMISED_AT).alias("promised_days"),
        utc_date(DELIVERED_AT).alias("delivered_on"),
        when(handover_days >= 0, log1p(handover_days)).alias("handover"),
        days_between(PURCHASED_AT, DELIVERED_AT).alias("actual_delivery_days"),
        (days_between(PROMISED_AT, DELIVERED_AT) > 0).cast("int").alias("is_delayed"),
    )


def _delivered_shipments(lake: Lake) -> DataFrame:
    return materialize(shipments(lake).dropna(subset="delivered_on"), "shipments")


def _build_features(
    shipments_df: DataFrame, seller_stats: DataFrame, excluded_delay: Column
) -> DataFrame:
    """Build one row of ``CATEGORICAL_FEATURES`` and ``NUMERIC_FEATURES`` per order.

    ``excluded_delay`` is the shipment's own delay, which is removed from its seller's statistics (leave-one-out).
    """
    other_handovers = col("handovers") - excluded_delay.isNotNull().cast("int")
    smoothed_delay = or_zero(
        (col("total_delay") - or_zero(excluded_delay))
        / (other_handovers + _SELLER_PRIOR)
    )
    orders = (
        join_skewed(shipments_df, seller_stats, "seller_id", "left")
        .groupBy(
            "order_id",
            "customer_state",
            "payment_type",
            "purchased_on",
            "promised_days",
            *OUTCOMES,
        )
        .agg(
            F.min("is_local").alias("is_local"),
            log(count("*")).alias("sellers"),
            _safe_log1p(F.max("grams") / 1000).alias("heaviest"),
            F.max(smoothed_delay).alias("slowest_seller"),
        )
    )
    return orders.withColumns(
        {
            "route": concat_ws(
                ":", upper(trim("customer_state")), col("is_local").cast("string")
            ),
            "season": month("purchased_on").cast("string"),
            "promise": _safe_log1p(col("promised_days")),
        }
    )


@dataclass(frozen=True)
class DeliveryModel:
    """A fitted pipeline and the per-seller handover statistics it needs for scoring."""

    target: Target
    stages: PipelineModel
    sellers: DataFrame

    @classmethod
    def train(cls, target: Target, delivered: DataFrame, folder: str) -> DeliveryModel:
        """Fit a model to delivered :func:`shipments` and save it in ``folder``."""
        spark = delivered.sparkSession
        delay = col("handover") - (delivered.agg(avg("handover")).first()[0] or 0.0)
        seller_stats = delivered.groupBy("seller_id").agg(
            count(delay).alias("handovers"), F.sum(delay).alias("total_delay")
        )
        saved_stats = overwrite(seller_stats, f"{folder}/sellers")
        train_df = _build_features(delivered, saved_stats, delay).withColumn(
            "label", target.label()
        )
        pipeline_model = fit_linear(
            target.learner, train_df, CATEGORICAL_FEATURES, NUMERIC_FEATURES
        )
        pipeline_model.write().overwrite().save(f"{folder}/stages")
        touch(spark, f"{folder}/{_SAVED_MARKER}")
        return cls(target, pipeline_model, saved_stats)

    @classmethod
    def load(cls, spark: SparkSession, target: Target, folder: str) -> DeliveryModel:
        return cls(
            target,
            PipelineModel.load(f"{folder}/stages"),
            spark.read.parquet(f"{folder}/sellers"),
        )

    def score(self, shipments_df: DataFrame) -> DataFrame:
        """Return a prediction for each order in the given :func:`shipments`, with its ``OUTCOMES`` where known."""
        scored = self.stages.transform(
            _build_features(shipments_df, self.sellers, lit(None).cast("double"))
        )
        return scored.select(
            "order_id", *OUTCOMES, self.target.prediction().alias(self.target.name)
        )


def backtest(
    lake: Lake, target: Target, folder: str, cutoff_date: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Train on orders purchased and delivered before ``cutoff_date``, and score delivered orders purchased since."""
    delivered = _delivered_shipments(lake)
    train_df = delivered.filter(greatest("purchased_on", "delivered_on") < cutoff_date)
    model = DeliveryModel.train(target, train_df, folder)
    return model.score(delivered.filter(col("purchased_on") >= cutoff_date))


def score_arrivals(
    lake: Lake, incoming: Lake, target: Target, folder: str
) -> DataFrame:
    """Score incoming orders with the model saved in ``folder``. If there is none, train one on the whole lake."""
    spark = lake.orders.sparkSession
    if exists(spark, f"{folder}/{_SAVED_MARKER}"):
        model = DeliveryModel.load(spark, target, folder)
    else:
        model = DeliveryModel.train(target, _delivered_shipments(lake), folder)
    scratch = Scratch(spark, "arrivals")
    scoring_lake = (
        lake.plus(incoming).replacing(orders=incoming.orders).held_in(scratch, ORDERS)
    )
    detail_tables = {
        entity.name: semi_join_skewed(
            scoring_lake.table(entity), scoring_lake.orders, "order_id"
        )
        for entity in _ORDER_DETAIL_ENTITIES
    }
    return model.score(
        shipments(
            scoring_lake.replacing(**detail_tables).held_in(
                scratch, *_ORDER_DETAIL_ENTITIES
            )
        )
    )


@job
def late_delivery_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the late delivery risk model, and score orders purchased since the training cutoff."""
    scored = backtest(
        Lake.open(spark, data_dir),
        RISK,
        f"{resolve_output_folder(spark, output)}/late_delivery_model",
    )
    return scored.select("order_id", "is_delayed", RISK.name)


@job
def delivery_days_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the delivery duration model, and score orders purchased since the training cutoff."""
    scored = backtest(
        Lake.open(spark, data_dir),
        DAYS,
        f"{resolve_output_folder(spark, output)}/delivery_days_model",
    )
    return scored.select("order_id", "actual_delivery_days", DAYS.name)


@job
def incoming_order_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the orders in the topics with the saved risk model, training it on the lake first if none exists."""
    lake = Lake.open(spark, data_dir)
    incoming = pending_rows(FolderTopics(spark, data_dir))
    scored = score_arrivals(
        lake,
        incoming,
        RISK,
        f"{resolve_output_folder(spark, output)}/late_delivery_model",
    )
    return scored.select("order_id", "is_delayed", RISK.name)
