"""Delivery times and freight costs by seller and state. A shipment is one seller's part of an order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    when,
)

from cartlake.functions.numbers import Money, finite_or_null, is_finite
from cartlake.functions.times import days_between
from cartlake.jobs import job
from cartlake.operators.joins import join_skewed
from cartlake.operators.linear import solve_bipartite_system
from cartlake.operators.reshape import sum_by_key
from cartlake.plans.views import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    merged_orders,
    with_customer,
    with_product,
    with_seller,
)
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize

EFFECT_PENALTY = 10.0
EFFECT_ACCURACY_DAYS = 1e-5


def lane_performance(lake: Lake) -> DataFrame:
    """Return shipment count, mean delivery days, delay rate and mean freight per seller state and customer state."""
    orders = with_customer(
        merged_orders(lake).dropna(subset=[PURCHASED_AT, DELIVERED_AT, PROMISED_AT]),
        lake,
    )
    freight = Money.of(finite_or_null("freight_value")).or_zero().sum().alias("freight")
    shipments = (
        lake.order_items.distinct().groupBy("order_id", "seller_id").agg(freight)
    )
    return (
        with_seller(join_skewed(shipments, orders, "order_id"), lake)
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("shipment_count"),
            avg(days_between(PURCHASED_AT, DELIVERED_AT)).alias("avg_delivery_days"),
            avg((days_between(PROMISED_AT, DELIVERED_AT) > 0).cast("int")).alias(
                "delayed_share"
            ),
            (Money.stored("freight").sum().unrounded() / count("*")).alias(
                "avg_freight"
            ),
        )
    )


def freight_tariffs(lake: Lake) -> DataFrame:
    """Fit a least-squares regression of freight on product weight per customer state, using deduplicated items."""
    freight = col("freight_value")
    grams = col("product_weight_g")
    items = lake.order_items.filter(is_finite(freight) & (freight > 0)).distinct()
    items_with_weight = with_product(items, lake, "inner").filter(
        is_finite(grams) & (grams > 0)
    )
    items_with_state = join_skewed(
        items_with_weight, with_customer(merged_orders(lake), lake, "inner"), "order_id"
    )
    # Detect constant columns by comparing min and max, since their computed variance may not be exactly 0.
    weight_varies = F.min(grams) < F.max(grams)
    freight_varies = F.min(freight) < F.max(freight)
    return items_with_state.groupBy("customer_state").agg(
        count("*").alias("item_count"),
        when(weight_varies, regr_intercept(freight, grams / 1000)).alias("base_fee"),
        when(weight_varies, regr_slope(freight, grams / 1000)).alias("fee_per_kg"),
        when(weight_varies & freight_varies, regr_r2(freight, grams / 1000)).alias(
            "r_squared"
        ),
    )


def _shipment_days(lake: Lake) -> DataFrame:
    """Count ``shipments`` and sum their delivery ``days`` per seller (``hub``) and customer state (``node``)."""
    delivered = merged_orders(lake).dropna(subset=[PURCHASED_AT, DELIVERED_AT])
    orders = with_customer(delivered, lake, "inner").dropna(subset="customer_state")
    shipments = join_skewed(
        lake.order_items.select("order_id", "seller_id").distinct(), orders, "order_id"
    )
    return shipments.groupBy(
        col("seller_id").alias("hub"), col("customer_state").alias("node")
    ).agg(
        count("*").alias("shipments"),
        F.sum(days_between(PURCHASED_AT, DELIVERED_AT)).alias("days"),
    )


def delivery_effects(lake: Lake, penalty: float = EFFECT_PENALTY) -> DataFrame:
    """Return mean delivery days plus each seller's and each state's effect, fitted jointly by ridge regression.

    Given the state effects, a seller's effect is the shrunken mean of its residuals. Substituting this
    into the state equations gives a system in the state effects alone, with the sellers as its hubs.
    It is diagonally dominant by at least ``penalty``, so the error is bounded by the solver residual / ``penalty``.
    """
    pair_totals = materialize(_shipment_days(lake), "shipments")
    shipments = col("shipments")
    excess_days = col("excess")
    regularized_count = col("mass")
    mean_days = pair_totals.agg(F.sum("days") / F.sum(shipments)).first()[0] or 0.0
    pair_totals = pair_totals.select(
        "hub", "node", shipments, (col("days") - mean_days * shipments).alias("excess")
    )
    sellers = sum_by_key(pair_totals.drop("node"), ["hub"]).select(
        "hub", (shipments + penalty).alias("mass"), excess_days.alias("seller_excess")
    )
    edges = materialize(
        join_skewed(pair_totals, sellers, "hub").withColumn(
            "weight", shipments / sqrt(regularized_count)
        ),
        "links",
    )

    equations = edges.groupBy("node").agg(
        F.sum(shipments).alias("shipment_count"),
        (F.sum(shipments) + penalty).alias("diagonal"),
        (F.sum(shipments - col("weight") ** 2) + penalty).alias("scale"),
        F.sum(excess_days - shipments * col("seller_excess") / regularized_count).alias(
            "target"
        ),
    )
    states = solve_bipartite_system(
        equations, edges, lambda _: lit(EFFECT_ACCURACY_DAYS * penalty)
    )
    seller_effects = (
        join_skewed(edges, states.select("node", "solution"), "node")
        .groupBy("hub")
        .agg(
            F.sum(shipments),
            mean_days
            + F.sum(excess_days - shipments * col("solution"))
            / F.max(regularized_count),
        )
    )
    state_effects = states.select(
        lit("state"), "node", "shipment_count", mean_days + col("solution")
    )
    all_effects = seller_effects.select(lit("seller"), "*").union(state_effects)
    return all_effects.toDF("factor", "factor_value", "shipment_count", "adjusted_days")


@job
def shipping_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery time, delay rate and freight for each pair of seller state and customer state."""
    return lane_performance(Lake.open(spark, data_dir))


@job
def freight_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a base freight fee and a price per kilogram for each customer state."""
    return freight_tariffs(Lake.open(spark, data_dir))


@job
def delivery_time_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivery time into seller and destination effects, so sellers who serve remote states compare fairly."""
    return delivery_effects(Lake.open(spark, data_dir))
