"""Tests that compare sketches and iterative algorithms with exact reference implementations."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from cartlake.definitions import build_definition_sql
from cartlake.entities import ENTITIES
from cartlake.plans.buyers.activity import approx_rolling_active_buyers
from cartlake.plans.buyers.identity import buyer_identity_clusters
from cartlake.plans.logistics.shipping import delivery_time_attribution
from cartlake.plans.quality.lake_reports import lake_column_profile
from cartlake.plans.sales.baskets import product_copurchase_rank
from tests.support import assert_same_rows, rows_of, sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def keyed(rows: list[tuple], num_key_columns: int) -> dict:
    by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_rolling_active_buyers(spark, folder):
    buyers_by_day = defaultdict(list)
    for _, buyer, day in rows_of(sql(folder, build_definition_sql("buyer_orders"))):
        buyers_by_day[day].append(buyer)

    def count_active_buyers(end_date, days: int) -> int:
        return len(
            {
                buyer
                for day in buyers_by_day
                if 0 <= (end_date - day).days < days
                for buyer in buyers_by_day[day]
            }
        )

    expected = {
        (day, len(buyers_by_day[day])): tuple(
            approx_count(count_active_buyers(day, days)) for days in (1, 7, 30)
        )
        for day in buyers_by_day
    }
    assert keyed(rows_of(approx_rolling_active_buyers(spark, folder)), 2) == expected


def test_column_profile(spark, folder):
    expected = {}
    for entity in ENTITIES:
        rows = rows_of(sql(folder, f"FROM lake_{entity.name}"))
        for index, name in enumerate(entity.columns):
            value_counts = Counter(row[index] for row in rows)
            exact_counts = (
                len(rows),
                value_counts[None],
                value_counts[""],
                value_counts["NaN"] + value_counts[np.inf] + value_counts[-np.inf],
            )
            expected[f"lake_{entity.name}", name] = (
                *exact_counts,
                approx_count(len(set(value_counts) - {None})),
            )
    assert keyed(rows_of(lake_column_profile(spark, folder)), 2) == expected


def test_identity_clusters(spark, folder):
    id_pairs = rows_of(
        sql(folder, "SELECT customer_id, customer_unique_id FROM lake_customers")
    )
    clusters = {}
    for account, unique_id in id_pairs:
        linked_nodes = (
            {("account", account), ("person", unique_id)}
            if unique_id
            else {("account", account)}
        )
        merged_cluster = linked_nodes.union(
            *(clusters.get(node, ()) for node in linked_nodes)
        )
        clusters.update(dict.fromkeys(merged_cluster, merged_cluster))

    def build_expected_row(account: str) -> tuple:
        cluster = clusters["account", account]
        accounts = [node_id for node_type, node_id in cluster if node_type == "account"]
        return account, min(accounts), len(accounts), len(cluster) - len(accounts)

    assert_same_rows(
        buyer_identity_clusters(spark, folder),
        list(map(build_expected_row, dict(id_pairs))),
    )


def test_copurchase_rank(spark, folder):
    baskets_sql = """
        SELECT list(DISTINCT product_id) FROM lake_order_items
        WHERE order_id <> '' AND product_id <> '' GROUP BY order_id
    """
    edges = Counter(
        pair
        for (basket,) in rows_of(sql(folder, baskets_sql))
        for pair in permutations(basket, 2)
    )
    degrees = Counter(product for product, _ in edges)
    index = {product: i for i, product in enumerate(degrees)}
    weights = np.zeros((len(index), len(index)))
    for (src, dst), weight in edges.items():
        weights[index[src], index[dst]] = weight
    restart_vector = np.full(len(index), 0.15) / len(index)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0), restart_vector
    )

    expected = {
        (product, degrees[product]): (pytest.approx(score, rel=1e-3),)
        for product, score in zip(index, scores)
    }
    assert keyed(rows_of(product_copurchase_rank(spark, folder)), 2) == expected


def test_delivery_time_attribution(spark, folder):
    delivery_days_sql = f"""
        SELECT DISTINCT order_id, seller_id, customer_state,
            order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days
        FROM lake_order_items JOIN ({build_definition_sql("order_fact_table")}) USING (order_id)
        WHERE days IS NOT NULL AND customer_state IS NOT NULL
    """
    shipments = [
        ((("seller", seller), ("state", state)), days)
        for _, seller, state, days in rows_of(sql(folder, delivery_days_sql))
    ]
    counts = Counter(factor for factors, _ in shipments for factor in factors)
    design_matrix = np.array(
        [[factor in factors for factor in counts] for factors, _ in shipments], float
    )
    design_matrix = design_matrix.reshape(len(shipments), len(counts))
    days = np.array([days for _, days in shipments], float)
    mean_days = days.sum() / max(len(days), 1)
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + 10 * np.eye(len(counts)),
        design_matrix.T @ (days - mean_days),
    )

    expected = {
        factor: (counts[factor], pytest.approx(mean_days + effect, abs=1e-4))
        for factor, effect in zip(counts, effects)
    }
    assert keyed(rows_of(delivery_time_attribution(spark, folder)), 2) == expected
