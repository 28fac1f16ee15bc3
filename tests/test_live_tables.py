"""Tests that live tables converge to the same result regardless of batching, reordering, replays or interruptions."""

import time
from collections import Counter
from random import Random

import pytest

from cartlake.definitions import build_definition_sql
from cartlake.streaming.deduplication import stream_dedup_orders_within_watermark
from cartlake.streaming.heavy_hitters import stream_heavy_hitter_products
from cartlake.streaming.order_tracking import stream_overdue_orders
from cartlake.streaming.runner import STATE_STORE_CONF
from tests.awkward import generate_edge_case_tables
from tests.support import (
    TOPIC_SCHEMAS,
    append_rows,
    assert_same_rows,
    make_order_record,
    record,
    rows_of,
    sql,
)


def append_topic_batches(data_dir, batch_ids: list[int], num_batches: int) -> str:
    """Append the given batches of edge-case topic records, one file per batch. Batch 0 also writes the lake tables."""
    tables = generate_edge_case_tables()
    for batch_id in batch_ids:
        topic_rows = {
            name: rows[batch_id::num_batches]
            for name, rows in tables.items()
            if name in TOPIC_SCHEMAS
        }
        append_rows(data_dir, **(tables | topic_rows if batch_id == 0 else topic_rows))
    return str(data_dir)


def test_order_becomes_overdue_without_updates_and_is_not_reopened(spark, tmp_path):
    def ingest_and_get_overdue(event: dict) -> list[tuple]:
        overdue_df = stream_overdue_orders(
            spark, append_rows(tmp_path / "data", topic_orders=[event]), str(tmp_path)
        )
        return rows_of(overdue_df.select("order_id", "days_overdue"))

    estimated_delivery = {"order_estimated_delivery_date": "2024-01-10"}
    assert (
        ingest_and_get_overdue(
            make_order_record(0, "slow", sent="2024-01-10 23:59", **estimated_delivery)
        )
        == []
    )
    assert ingest_and_get_overdue(make_order_record(1, "other", sent="2024-01-12")) == [
        ("slow", 2)
    ]
    assert ingest_and_get_overdue(record(2, "rejected", sent="2024-02-01")) == [
        ("slow", 2)
    ]
    assert (
        ingest_and_get_overdue(
            make_order_record(3, "slow", sent="2024-01-13", order_status="delivered")
        )
        == []
    )
    assert (
        ingest_and_get_overdue(
            make_order_record(4, "slow", sent="2024-01-02", **estimated_delivery)
        )
        == []
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_deduplicates_orders_only_within_watermark(spark, tmp_path):
    def ingest_and_count(*events: tuple[str, str]) -> Counter:
        records = [
            make_order_record(
                n,
                order_id,
                event_time and f"2024-01-01 {event_time}",
                sent="2030-01-01",
            )
            for n, (order_id, event_time) in enumerate(events)
        ]
        data_dir = append_rows(tmp_path / "data", topic_orders=records)
        deduped_df = stream_dedup_orders_within_watermark(
            spark, data_dir, str(tmp_path)
        )
        return Counter(
            order_id for (order_id,) in rows_of(deduped_df.select("order_id"))
        )

    assert ingest_and_count(
        *[("a", "10:00")] * 100, ("undated", ""), ("undated", "")
    ) == {"a": 1, "undated": 1}
    assert ingest_and_count(("a", "10:30"), ("b", "15:00")) == {
        "a": 1,
        "undated": 1,
        "b": 1,
    }
    assert ingest_and_count(("late", "11:00"), ("a", "15:00"), ("b", "15:00")) == {
        "a": 2,
        "undated": 1,
        "b": 1,
    }


def test_single_batch_keeps_one_valid_record_per_order(spark, sample):
    deduped_rows = rows_of(stream_dedup_orders_within_watermark(spark, sample))
    valid_rows = rows_of(sql(sample, build_definition_sql("stream_clean_orders")))
    assert set(deduped_rows) <= set(valid_rows)
    assert sorted(row[0] for row in deduped_rows) == sorted(
        {row[0] for row in valid_rows}
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_heavy_hitters_are_exact_within_capacity(spark, request, data):
    data_dir = request.getfixturevalue(data)
    items_sql = build_definition_sql("stream_clean_order_items")
    counts_sql = f"SELECT product_id, count(*) AS n, (sum(n) OVER ())::BIGINT FROM ({items_sql}) GROUP BY 1"
    assert_same_rows(
        stream_heavy_hitter_products(spark, data_dir),
        sql(data_dir, f"{counts_sql} ORDER BY 2 DESC, 1 LIMIT 20"),
    )
