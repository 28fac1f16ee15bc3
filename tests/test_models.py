"""Tests for model accuracy on holdout data, absence of data leakage, and prediction coverage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, lit, spark_partition_id, when

from cartlake.definitions import build_definition_sql
from cartlake.models import checkout, forecast, repurchase
from cartlake.models.imputation import product_category_imputation, suggested_categories
from cartlake.models.linear import fit_linear
from cartlake.models.recommendations import (
    buyer_product_recommendations,
    recommendations,
)
from cartlake.models.segments import MEASURES, buyer_segments
from cartlake.plans.views import buyer_orders
from cartlake.sources.csv_export import CsvFile
from cartlake.sources.lake import Lake
from tests.support import append_rows, assert_same_rows, at, create_df, rows_of, sql

DELIVERED_ORDERS_SQL = f"""
    SELECT order_id, order_purchase_timestamp::DATE AS purchased, order_delivered_customer_date::DATE AS delivered,
        delivered - purchased AS days, (delivered > order_estimated_delivery_date::DATE)::INTEGER AS is_delayed
    FROM ({build_definition_sql("merged_orders")})
    WHERE days IS NOT NULL AND is_delayed IS NOT NULL
"""

PURCHASES_SQL = f"""
    SELECT DISTINCT customer_unique_id, product_id, coalesce(product_category_name, 'unspecified'),
        sales_date < '2023-07-01'
    FROM lake_order_items JOIN ({build_definition_sql("buyer_orders")}) USING (order_id)
    LEFT JOIN ({build_definition_sql("merged_products")}) USING (product_id)
    WHERE product_id <> ''
"""


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def held_out(data_dir: str, label_col: str):
    return sql(
        data_dir,
        f"SELECT order_id, {label_col} FROM ({DELIVERED_ORDERS_SQL}) WHERE purchased >= '2023-07-01'",
    )


def area_under_roc(risks: pd.DataFrame) -> float:
    late, on_time = (
        risks.risk[risks.is_delayed == label].to_numpy() for label in (1, 0)
    )
    return (late[:, None] > on_time).mean()


def test_late_orders_get_higher_risk_scores(spark, sample):
    scored = checkout.late_delivery_risk(spark, sample).toArrow()
    assert_same_rows(scored.drop("risk"), held_out(sample, "is_delayed"))
    scored_pdf = scored.to_pandas()
    assert scored_pdf.risk.between(0, 1).all()
    assert area_under_roc(scored_pdf) >= 0.75


def test_incoming_orders_are_scored_by_model_trained_once_on_lake(
    spark, sample, tmp_path
):
    scored = checkout.incoming_order_risk(spark, sample, str(tmp_path)).toArrow()
    has_dates = "count(order_purchase_timestamp) > 0 AND count(order_estimated_delivery_date) > 0"
    orders = sql(
        sample,
        f"SELECT order_id FROM ({build_definition_sql('stream_clean_orders')}) GROUP BY 1 HAVING {has_dates}",
    )
    assert_same_rows(scored.select(["order_id"]), orders)
    assert area_under_roc(scored.to_pandas()) >= 0.75

    saved_paths = set(tmp_path.rglob("*"))
    assert_same_rows(checkout.incoming_order_risk(spark, sample, str(tmp_path)), scored)
    assert set(tmp_path.rglob("*")) == saved_paths


def test_delivery_days_prediction_beats_median_baseline(spark, sample):
    scored = checkout.delivery_days_prediction(spark, sample).toArrow()
    assert_same_rows(scored.drop("predicted_days"), held_out(sample, "days"))
    median_sql = f"SELECT median(days) FROM ({DELIVERED_ORDERS_SQL}) WHERE greatest(purchased, delivered) < '2023-07-01'"
    ((median_days,),) = rows_of(sql(sample, median_sql))
    scored_pdf = scored.to_pandas()
    actual = scored_pdf.actual_delivery_days
    assert (actual - scored_pdf.predicted_days).abs().mean() <= 0.8 * (
        actual - median_days
    ).abs().mean()


def test_saved_model_reproduces_scores_without_post_checkout_data(
    spark, awkward, tmp_path
):
    lake = Lake.open(spark, awkward)
    backtest_risks = dict(
        rows_of(
            checkout.backtest(lake, checkout.RISK, str(tmp_path)).select(
                "order_id", "risk"
            )
        )
    )
    assert (
        sorted(backtest_risks)
        == sorted(held_out(awkward, "days")["order_id"].to_pylist())
        != []
    )

    post_checkout_cols = (
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    null_cols = dict.fromkeys(post_checkout_cols, lit(None).cast("timestamp"))
    checkout_lake = lake.replacing(
        orders=lake.orders.withColumns({"order_status": lit("created"), **null_cols})
    )
    model = checkout.DeliveryModel.load(spark, checkout.RISK, str(tmp_path))
    risks = dict(
        rows_of(
            model.score(checkout.shipments(checkout_lake)).select("order_id", "risk")
        )
    )
    assert {order_id: risks[order_id] for order_id in backtest_risks} == pytest.approx(
        backtest_risks
    )


def test_scores_order_without_items_customer_or_history(spark, tmp_path):
    timestamp_cols = (
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    order = {
        "order_id": "o",
        "customer_id": "c",
        **dict.fromkeys(timestamp_cols, at("2023-08-01")),
    }
    data_dir = append_rows(tmp_path, lake_orders=[order])
    assert 0 <= checkout.late_delivery_risk(spark, data_dir).first().risk <= 1
    assert (
        0
        <= checkout.delivery_days_prediction(spark, data_dir).first().predicted_days
        < np.inf
    )


@pytest.mark.parametrize(
    ("data", "accuracy"), [("sample", 0.6), ("awkward", 0), ("empty", 0)]
)
def test_imputes_categories_from_labelled_products(spark, request, data, accuracy):
    data_dir = request.getfixturevalue(data)
    products = rows_of(product_category_imputation(spark, data_dir))
    category_expr = "nullif(nullif(product_category_name, ''), 'unspecified')"
    labels_sql = f"SELECT product_id, {category_expr} FROM ({build_definition_sql('merged_products')})"
    assert_same_rows([row[:2] for row in products], sql(data_dir, labels_sql))
    labelled = [(label, predicted) for _, label, predicted in products if label]
    assert {predicted for *_, predicted in products} <= set(dict(labelled))
    assert sum(label == predicted for label, predicted in labelled) >= accuracy * len(
        labelled
    )


def test_imputation_does_not_leak_own_label(spark, tmp_path):
    products = [
        {
            "product_id": str(n),
            "product_category_name": f"only {n}",
            "product_weight_g": 2.0**n,
        }
        for n in range(40)
    ]
    predictions_df = suggested_categories(
        Lake.open(spark, append_rows(tmp_path, lake_products=products))
    )
    assert predictions_df.where("known_category <> predicted_category").count() == len(
        products
    )


def test_leave_one_out_matches_retraining_without_product(spark, awkward):
    lake = Lake.open(spark, awkward)
    predictions = sorted(row for row in rows_of(suggested_categories(lake)) if row[1])
    for product, _, predicted in predictions[::4]:
        masked_category = when(
            col("product_id") != product, col("product_category_name")
        )
        masked_lake = lake.replacing(
            products=lake.products.withColumn("product_category_name", masked_category)
        )
        assert (product, None, predicted) in rows_of(suggested_categories(masked_lake))


def test_imputation_is_independent_of_block_size(spark, sample):
    lake = Lake.open(spark, sample)
    assert_same_rows(
        suggested_categories(lake, block_size=15), suggested_categories(lake)
    )


def test_single_labelled_product_is_used_to_impute_only_other_products(spark, tmp_path):
    products = [
        {"product_id": "known", "product_category_name": "toys"},
        {"product_id": "new"},
    ]
    predictions_df = product_category_imputation(
        spark, append_rows(tmp_path, lake_products=products)
    )
    assert_same_rows(predictions_df, [("known", "toys", None), ("new", None, "toys")])


def test_segments_have_low_within_cluster_variance(spark, sample):
    buyers_pdf = table(buyer_segments(spark, sample))
    log_features = np.log1p(buyers_pdf[list(MEASURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    assert set(buyers_pdf.segment) == set(range(5))
    residuals = scaled_features - scaled_features.groupby(buyers_pdf.segment).transform(
        "mean"
    )
    assert (residuals**2).sum().sum() <= 0.4 * (scaled_features**2).sum().sum()


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_every_buyer_has_a_segment(spark, request, data):
    data_dir = request.getfixturevalue(data)
    buyers = rows_of(buyer_segments(spark, data_dir))
    rfm_scores = rows_of(sql(data_dir, build_definition_sql("buyer_rfm_scores")))
    assert_same_rows([row[:4] for row in buyers], [row[:4] for row in rfm_scores])
    assert {row[4] for row in buyers} <= set(range(5))


def purchases(data_dir: str) -> tuple[dict, dict, dict]:
    """Return each buyer's products before and after the training cutoff, and each product's category."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    categories = {}
    for buyer, product, category, is_training in rows_of(sql(data_dir, PURCHASES_SQL)):
        (train_purchases if is_training else holdout_purchases)[buyer].add(product)
        categories[product] = category
    return train_purchases, holdout_purchases, categories


@pytest.mark.parametrize(
    ("data", "count"), [("sample", 1), ("awkward", 10), ("empty", 10)]
)
def test_recommendations_match_brute_force_top_k(spark, request, data, count):
    data_dir = request.getfixturevalue(data)
    train_purchases, _, categories = purchases(data_dir)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    category_totals = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    total = buyer_counts.total()

    actual = defaultdict(list)
    for buyer, rank, product, score in sorted(
        rows_of(recommendations(Lake.open(spark, data_dir), count=count))
    ):
        actual[buyer].append((rank, product, score))
    assert set(actual) <= set(train_purchases)
    for buyer, products in train_purchases.items():
        category_counts = Counter(categories[product] for product in products)
        affinity = {
            category: n / len(products) / category_totals[category]
            for category, n in category_counts.items()
        }
        scores = {
            product: (
                affinity.get(categories[product], 0) * num_buyers + num_buyers / total
            )
            / 2
            for product, num_buyers in buyer_counts.items()
            if product not in products
        }
        top_scores = sorted(scores.values(), reverse=True)[:count]
        assert [rank for rank, _, _ in actual[buyer]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [score for *_, score in actual[buyer]] == pytest.approx(top_scores)
        assert [
            scores.pop(product) for _, product, _ in actual[buyer]
        ] == pytest.approx(top_scores)


def test_recommendation_task_count_scales_with_buyers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cartlake.models.recommendations.CANDIDATES_PER_TASK", 1000)
    buyers = [str(n) for n in range(2000)]
    order_fields = {"order_purchase_timestamp": at("2023-01-01")}
    data_dir = append_rows(
        tmp_path,
        lake_orders=[
            {"order_id": buyer, "customer_id": buyer, **order_fields}
            for buyer in buyers
        ],
        lake_customers=[
            {"customer_id": buyer, "customer_unique_id": buyer} for buyer in buyers
        ],
        lake_order_items=[
            {"order_id": buyer, "product_id": buyer[-2:], "seller_id": "s"}
            for buyer in buyers
        ],
    )
    rows_per_task = Counter(
        rows_of(
            recommendations(Lake.open(spark, data_dir)).select(spark_partition_id())
        )
    )
    assert rows_per_task.total() == 10 * len(buyers)
    assert max(rows_per_task.values()) <= 1000


def test_recommendations_beat_bestseller_baseline(spark, large_sample):
    train_purchases, holdout_purchases, _ = purchases(large_sample)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend_bestsellers(buyer: str) -> set[str]:
        return set(
            [
                p
                for p in bestsellers[: 10 + len(train_purchases[buyer])]
                if p not in train_purchases[buyer]
            ][:10]
        )

    recommended = rows_of(buyer_product_recommendations(spark, large_sample))
    assert len(recommended) == 10 * len(train_purchases)
    hits = {
        buyer
        for buyer, _, product, _ in recommended
        if product in holdout_purchases[buyer]
    }
    assert len(hits) > sum(
        bool(recommend_bestsellers(buyer) & holdout_purchases[buyer])
        for buyer in train_purchases
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample):
    orders_sql = f"SELECT customer_state, order_purchase_timestamp::DATE FROM ({build_definition_sql('order_fact_table')})"
    order_counts = Counter(
        row for row in rows_of(sql(large_sample, orders_sql)) if row[1]
    )
    start = max(day for _, day in order_counts) - timedelta(days=27)
    grid = [
        (state, start + timedelta(days=day))
        for state in {state for state, _ in order_counts}
        for day in range(28)
    ]

    rows = rows_of(forecast.daily_order_forecast(spark, large_sample))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, order_counts[key]) for key in grid]
    )
    baseline_dates = {
        day: start + timedelta((day - start).days % 7 - 7) for _, day in grid
    }
    baseline_sse = sum(
        (actual - order_counts[state, baseline_dates[day]]) ** 2
        for state, day, actual, _ in rows
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in rows) < baseline_sse
    )


def test_forecast_ignores_actuals_in_forecast_horizon(spark, sample):
    daily_df = forecast.daily_orders(Lake.open(spark, sample))
    start = date(2023, 10, 1)
    is_past = col("sales_date") < start
    inflated_df = daily_df.withColumn(
        "order_count", when(is_past, col("order_count")).otherwise(999)
    )
    assert_same_rows(
        forecast.forecast(inflated_df, start), forecast.forecast(daily_df, start)
    )


def test_trend_is_robust_to_sales_spike():
    history = [10 + week for week in range(8) for _ in range(7)]
    history[42:49] = [500] * 7
    assert forecast.forecast_volume(history, 14) == pytest.approx([18] * 7 + [19] * 7)


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_forecast_handles_missing_recent_history(spark, request, data):
    forecast_pdf = table(
        forecast.daily_order_forecast(spark, request.getfixturevalue(data))
    )
    assert len(forecast_pdf) == 28 * forecast_pdf.customer_state.nunique(dropna=False)
    assert forecast_pdf.predicted_orders.between(0, 1000).all()


def test_forecast_uses_full_history(spark):
    start = date(2024, 1, 1)
    rows = [
        ("steady", start - timedelta(lag), 300 if 358 <= lag <= 364 else 100)
        for lag in range(1, 701)
    ]
    rows.append(("dormant", start - timedelta(600), 1))
    daily_df = create_df(
        spark, rows, "customer_state string, sales_date date, order_count long"
    )
    predicted = {
        (state, (day - start).days): orders
        for state, day, orders in rows_of(forecast.forecast(daily_df, start))
    }
    assert predicted["steady", 0] > 130 and predicted["steady", 7] == pytest.approx(
        100, rel=0.001
    )
    assert predicted["dormant", 0] > 0


def test_predicted_days_are_clipped_to_non_negative_double_range(spark):
    predictions_df = create_df(
        spark, [(np.log1p(5000),), (1e6,), (-3.0,)], "prediction double"
    )
    large, overflow, negative = (
        days for (days,) in rows_of(predictions_df.select(checkout.DAYS.prediction()))
    )
    assert large == pytest.approx(5000) and 1e300 < overflow < np.inf and negative == 0


def test_session_stays_serialisable_after_reading_csv_export(spark, tmp_path):
    # A fitted model's session is serialised into tasks, and some Spark features make a session unserialisable.
    (tmp_path / "any.csv").write_text("a\n1\n")
    CsvFile(spark, str(tmp_path / "any.csv")).rows()
    train_df = spark.range(10).selectExpr("id AS size", "double(id > 4) AS label")
    assert (
        len(
            fit_linear(LogisticRegression, train_df, [], ["size"])
            .transform(train_df)
            .collect()
        )
        == 10
    )


def test_fit_logs_non_convergence_at_max_steps(spark, caplog):
    train_df = spark.range(50).selectExpr("id AS size", "double(id % 7 > 2) AS label")
    fit_linear(LogisticRegression, train_df, [], ["size"], max_steps=1)
    assert "did not converge" in caplog.text


def test_repeat_buyers_get_higher_repurchase_probabilities(
    spark, large_sample, tmp_path
):
    scored = repurchase.buyer_repurchase_prediction(
        spark, large_sample, str(tmp_path)
    ).toArrow()
    labels_sql = f"""
        SELECT customer_unique_id, count_if(sales_date < '2023-07-01')::BIGINT AS past_orders,
            bool_or(sales_date - DATE '2023-07-01' BETWEEN 0 AND 179)::INTEGER
        FROM ({build_definition_sql("buyer_orders")}) GROUP BY 1 HAVING past_orders > 0
    """
    assert_same_rows(scored.drop("probability"), sql(large_sample, labels_sql))
    buyers_pdf = scored.to_pandas()
    assert (
        area_under_roc(
            buyers_pdf.rename(
                columns={"probability": "risk", "ordered_again": "is_delayed"}
            )
        )
        >= 0.75
    )
    assert (
        (buyers_pdf.probability - buyers_pdf.ordered_again) ** 2
    ).mean() < buyers_pdf.ordered_again.var(ddof=0)

    history_df = buyer_orders(Lake.open(spark, large_sample)).where(
        col("order_purchase_timestamp") < at("2023-07-01")
    )
    saved_model = PipelineModel.load(f"{tmp_path}/repurchase_model")
    for model in (saved_model, repurchase.train(history_df, date(2023, 7, 1))):
        rescored_df = repurchase.score_buyers(history_df, model, date(2023, 7, 1)).drop(
            "ordered_again"
        )
        assert_same_rows(rescored_df, scored.drop("ordered_again"), tolerance=1e-6)


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_every_buyer_has_a_repurchase_probability(spark, request, data):
    buyers_pdf = table(
        repurchase.buyer_repurchase_prediction(spark, request.getfixturevalue(data))
    )
    assert buyers_pdf.probability.between(0, 1).all()
