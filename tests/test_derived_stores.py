"""Tests for stores derived from the lake or topics: archives, snapshots, the curated lake and the star schema."""

import pytest
from pyspark.sql.functions import lit, xxhash64
from cartlake.definitions import build_definition_sql
from cartlake.entities import ORDERS, SELLERS
from cartlake.operators import codes
from cartlake.operators.cleaning import pending_rows
from cartlake.plans.gold import star_schema
from cartlake.plans.gold.snapshots import gold_snapshot_history
from cartlake.plans.gold.star_schema import StarSchema, mart_star_schema_load
from cartlake.plans.maintenance.expiry import customer_data_expiry
from cartlake.sources.lake import Lake
from cartlake.sources.topics import FolderTopics, open_topics
from cartlake.streaming.archive import topic_raw_archive
from cartlake.streaming.ingestion import Ingestion
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    make_order_record,
    record,
    rows_of,
    sql,
)


def test_lake_can_be_rebuilt_from_archive(spark, tmp_path):
    # The second payload is deliberately not UTF-8.
    batches = [
        [make_order_record(0, "o1"), record(1, None) | {"msg_value": b"\xff\x00"}],
        [make_order_record(5, "o2")],
        [],
    ]
    for batch in batches:
        data_dir = append_rows(tmp_path / "data", topic_orders=batch)
        topic_raw_archive(spark, data_dir, str(tmp_path))
    archive = open_topics(spark, f"archive:{tmp_path}/topic_archive/records")
    topics = FolderTopics(spark, data_dir)
    assert_same_rows(archive.read(ORDERS), topics.read(ORDERS))
    rebuilt_lake = Ingestion(archive, str(tmp_path / "lake")).catch_up(
        [ORDERS, SELLERS]
    )
    assert_same_rows(rebuilt_lake.orders, pending_rows(topics).orders)
    assert rebuilt_lake.sellers.isEmpty()


def test_inactive_account_expires_unless_directly_linked_to_active_customer(
    spark, tmp_path
):
    id_pairs = [
        ("active", "a"),
        ("active", ""),
        ("near", "a"),
        ("near", "b"),
        ("far", "b"),
        ("blank", ""),
        ("new", "n"),
    ]
    customers = [
        {
            "customer_id": account,
            "customer_unique_id": unique_id,
            "customer_state": "AA",
        }
        for account, unique_id in id_pairs
    ]
    order_times = {"active": "2023-01-01"} | dict.fromkeys(
        ["near", "far", "blank"], "2022-12-31 23:59"
    )
    orders = [
        {
            "order_id": "o",
            "customer_id": account,
            "order_purchase_timestamp": at(order_times[account]),
        }
        for account in order_times
    ]
    expected = [
        (account, None if account in ("far", "blank") else unique_id, "AA")
        for account, unique_id in id_pairs
    ]
    for run_name in ("first", "on its own output"):
        data_dir = append_rows(
            tmp_path / run_name, lake_customers=customers, lake_orders=orders
        )
        actual_df = customer_data_expiry(spark, data_dir, str(tmp_path))
        assert_same_rows(
            actual_df.select("customer_id", "customer_unique_id", "customer_state"),
            expected,
        )
        customers = (
            spark.read.parquet(f"{tmp_path}/customer_expiry/customers")
            .toArrow()
            .to_pylist()
        )
    expiry_log_df = spark.read.parquet(f"{tmp_path}/customer_expiry/expired_accounts")
    assert_same_rows(
        expiry_log_df,
        [(account, at(order_times[account])) for account in ("far", "blank")],
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_surrogate_keys_are_stable_and_increase_across_loads(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    star = StarSchema(spark, f"{tmp_path}/star")
    star.load(1, Lake.open(spark, data_dir))
    initial_keys = rows_of(
        star.member_totals().select("dimension", "member_id", "member_key")
    )

    members = mart_star_schema_load(spark, data_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        members.drop("member_key"), sql(data_dir, build_definition_sql("star_members"))
    )
    assert_same_rows([row[:3] for row in rows_of(members) if row[3] == 1], initial_keys)
    keys = sorted(
        (dimension, load_id, key) for dimension, _, key, load_id, *_ in rows_of(members)
    )
    assert all(
        prev[0] != curr[0] or prev[2] < curr[2] for prev, curr in zip(keys, keys[1:])
    )
    assert_same_rows(mart_star_schema_load(spark, data_dir, str(tmp_path)), members)


@pytest.mark.parametrize("giant_order", [2, 100])
def test_facts_are_correct_without_shuffling_item_id_columns(
    spark, tmp_path, monkeypatch, shuffles, giant_order
):
    def make_item(order_id: str, product_id: str, price: float) -> dict:
        return {
            "order_id": order_id,
            "product_id": product_id,
            "seller_id": "s",
            "price": price,
        }

    # Force a hash collision between all IDs on the first attempt.
    monkeypatch.setattr(
        codes,
        "_hashed",
        lambda column, attempt: xxhash64(column) if attempt else lit(0),
    )
    monkeypatch.setattr(star_schema, "GIANT_ORDER", giant_order)
    data_dir = append_rows(
        tmp_path / "data",
        lake_orders=[{"order_id": f"o{n}", "customer_id": f"c{n}"} for n in (1, 2, 3)],
        lake_order_items=[make_item("o1", "b", 1.0)] * 2
        + [
            make_item("o1", "c", 1.0),
            make_item("o2", "b", 1.0),
            make_item("x", "a", 5.0),
        ],
    )
    star = StarSchema(spark, f"{tmp_path}/star")
    star.load(1, Lake.open(spark, data_dir))
    facts_df = star.facts.read().select(
        "order_id", "customer_key", "product_key", "seller_key", "price"
    )
    assert_same_rows(
        facts_df, [("o1", 1, 1, 1, 1.0), ("o1", 1, 2, 1, 1.0), ("o2", 2, 1, 1, 1.0)]
    )
    item_shuffles = [columns for columns, _ in shuffles if "price" in columns]
    assert item_shuffles and not any(
        columns & {"order_id", "product_id", "seller_id"} for columns in item_shuffles
    )


def test_duplicate_surrogate_key_fails_load_and_preserves_facts(spark, tmp_path):
    items = [
        {"order_id": "o", "product_id": "p", "seller_id": seller_id}
        for seller_id in "ab"
    ]
    data_dir = append_rows(
        tmp_path / "data",
        lake_orders=[{"order_id": "o", "customer_id": "c"}],
        lake_order_items=items,
    )
    star = StarSchema(spark, f"{tmp_path}/star")
    star.load(1, Lake.open(spark, data_dir))
    seller_dim = star.dimension("seller")
    seller_dim.replace(
        2, seller_dim.read().withColumn("member_key", lit(7).cast("long"))
    )
    with pytest.raises(RuntimeError, match="exactly one seller"):
        star.load(2, Lake.open(spark, data_dir))
    assert not star.facts.has_batch(2)
    assert_same_rows(star.facts.read().select("seller_key"), [(1,), (2,)])
