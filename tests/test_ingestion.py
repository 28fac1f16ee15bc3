"""Tests for record cleaning and exactly-once ingestion. The malformed payloads are synthetic."""

import time
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from cartlake.entities import ENTITIES, EVENT_ENTITIES, ORDER_ITEMS, ORDERS, SELLERS
from cartlake.operators.cleaning import pending_rows
from cartlake.sources.lake import Lake
from cartlake.sources.topics import FolderTopics
from cartlake.streaming.ingestion import Ingestion, stream_clean_orders
from cartlake.streaming.quarantine import rejected_records_quarantine
from cartlake.streaming.recovery import ingest_resume_after_stop
from cartlake.streaming.runner import supervise_queries
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    delete_last_commit,
    make_order_record,
    record,
    rows_of,
)

ACCEPTED_PAYLOADS = {
    '{"seller_id": ""}': ("", None),
    ' {"seller_id": "trailing"} text': ("trailing", None),
    '{"seller_id": "first", "seller_id": "last"}': ("last", None),
    '{"seller_state": true, "seller_id": 7, "extra": [1]}': ("7", "true"),
    '{"seller_id": {"a": [1, 2]}, "SELLER_STATE": "AA"}': ('{"a":[1,2]}', None),
    '{"seller_id": " e\\u0301\\n", "seller_state": null}': (" é\n", None),
}

REJECTED_PAYLOADS = {
    None: ("empty", None),
    "": ("empty", None),
    " ": ("malformed", None),
    "null": ("malformed", None),
    "plain text": ("malformed", None),
    "{'seller_id': 'single'}": ("malformed", None),
    '{"seller_id": "cut", "seller_state": "A': ("malformed", None),
    '[{"seller_id": "listed"}]': ("malformed", None),
    "{}": ("missing_required", "seller_id"),
    '{"SELLER_ID": "upper"}': ("missing_required", "seller_id"),
    '{"seller_id": "undone", "seller_id": null}': ("missing_required", "seller_id"),
}


def test_every_record_is_either_accepted_or_quarantined(spark, tmp_path):
    records = [
        record(n, payload, topic="sellers")
        for n, payload in enumerate([*ACCEPTED_PAYLOADS, *REJECTED_PAYLOADS])
    ]
    data_dir = append_rows(
        tmp_path,
        topic_reference=[*records, record(0, "another topic", topic="Sellers")],
    )
    accepted_df = pending_rows(FolderTopics(spark, data_dir)).table(SELLERS)
    assert_same_rows(
        accepted_df.select("seller_id", "seller_state"),
        list(ACCEPTED_PAYLOADS.values()),
    )
    rejected_df = rejected_records_quarantine(spark, data_dir).select(
        "payload", "reason", "missing_fields"
    )
    assert_same_rows(
        rejected_df,
        [(payload, *rejection) for payload, rejection in REJECTED_PAYLOADS.items()],
    )


def test_watermark_does_not_drop_late_duplicate_or_null_timestamp_records(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    lake_dir = str(tmp_path / "lake")
    batches = [
        [("new", "2024-03-01")],
        [("newer", "2024-03-02")],
        [("old", "2010-01-01"), ("new", "2024-03-01"), ("undated", "")],
        [],
    ]
    for batch in batches:
        append_rows(
            data_dir,
            topic_orders=[
                make_order_record(0, order_id, purchased_at)
                for order_id, purchased_at in batch
            ],
        )
        orders_df = stream_clean_orders(spark, str(data_dir), lake_dir)
    expected = [
        (order_id, at(purchased_at) if purchased_at else None)
        for batch in batches
        for order_id, purchased_at in batch
    ]
    assert_same_rows(orders_df.select("order_id", "order_purchase_timestamp"), expected)


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path):
    data_dir = tmp_path / "data"
    lake_dir = tmp_path / "lake"
    for order_id in ("first", "second"):
        stream_clean_orders(
            spark,
            append_rows(data_dir, topic_orders=[make_order_record(0, order_id)]),
            str(lake_dir),
        )
    # Simulate a crash after the second batch's files are written but before it commits.
    delete_last_commit(lake_dir / "checkpoints/orders/commits")
    delete_last_commit(lake_dir / "orders/_spark_metadata")
    assert rows_of(Lake.open(spark, str(lake_dir)).orders.select("order_id")) == [
        ("first",)
    ]
    assert_same_rows(
        stream_clean_orders(spark, str(data_dir), str(lake_dir)).select("order_id"),
        [("first",), ("second",)],
    )


def test_stream_restarts_after_interrupted_first_offset_log_write(spark, tmp_path):
    data_dir = append_rows(
        tmp_path / "data", topic_orders=[make_order_record(0, "first")]
    )
    lake_dir = tmp_path / "lake"
    offsets_dir = lake_dir / "checkpoints/orders/offsets"
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.unfinished.tmp").touch()
    original_conf = spark.conf.getAll
    for _ in range(2):
        assert rows_of(
            stream_clean_orders(spark, data_dir, str(lake_dir)).select("order_id")
        ) == [("first",)]
    assert spark.conf.getAll == original_conf


def test_rejects_checkpoint_with_commits_but_no_offsets(spark, tmp_path):
    data_dir = append_rows(
        tmp_path / "data", topic_orders=[make_order_record(0, "first")]
    )
    lake_dir = tmp_path / "lake"
    for name, text in {
        "offsets/.0.unfinished.tmp": "",
        "commits/0": 'v1\n{"nextBatchWatermarkMs":0}',
    }.items():
        file = lake_dir / "checkpoints/orders" / name
        file.parent.mkdir(parents=True)
        file.write_text(text)
    with pytest.raises(StreamingQueryException, match="CHECKPOINT_LOCATION_NOT_EMPTY"):
        stream_clean_orders(spark, data_dir, str(lake_dir))


def test_rejects_existing_table_without_matching_checkpoint(spark, tmp_path):
    existing_orders = [{"order_id": "o0", "customer_id": "c"}]
    data_dir = append_rows(
        tmp_path / "data",
        topic_orders=[make_order_record(0, "o1")],
        lake_orders=existing_orders,
    )
    topics = FolderTopics(spark, data_dir)
    lake_dir = str(tmp_path / "lake")
    Ingestion(topics, lake_dir).catch_up([ORDERS])
    for ingestion in (
        Ingestion(topics, lake_dir, str(tmp_path / "elsewhere")),
        Ingestion(topics, data_dir),
    ):
        with pytest.raises(FileExistsError):
            ingestion.catch_up([ORDERS])


def test_resume_after_stop_retains_lake_without_copying_topics(
    spark, awkward, tmp_path
):
    first_run_rows = rows_of(ingest_resume_after_stop(spark, awkward, str(tmp_path)))
    assert {path.name for path in tmp_path.iterdir()} == {
        "checkpoints",
        *(entity.name for entity in ENTITIES),
    }
    expected = Lake.open(spark, awkward).plus(
        pending_rows(FolderTopics(spark, awkward))
    )
    assert_same_rows(Lake.open(spark, str(tmp_path)).orders, expected.orders)
    assert_same_rows(
        ingest_resume_after_stop(spark, awkward, str(tmp_path)), first_run_rows
    )


def test_startup_failure_stops_all_queries(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path))
    topics.create(ORDERS)
    with pytest.raises(AnalysisException):
        Ingestion(topics, str(tmp_path / "lake")).follow([ORDERS, ORDER_ITEMS])
    assert spark.streams.active == []


@pytest.fixture
def running(spark, tmp_path):
    """Yield the data directory and the three streaming queries that ingest its event topics."""
    data_dir = append_rows(tmp_path / "data")
    queries = Ingestion(FolderTopics(spark, data_dir), str(tmp_path / "lake")).start(
        EVENT_ENTITIES, "100 milliseconds"
    )
    yield data_dir, queries
    for query in queries:
        query.stop()


def test_named_queries_run_concurrently_until_one_terminates(spark, tmp_path, running):
    data_dir, queries = running
    assert [query.name for query in queries if query.isActive] == [
        "orders",
        "order_items",
        "order_payments",
    ]
    for order_id in ("o1", "o2"):
        append_rows(
            data_dir,
            topic_orders=[make_order_record(0, order_id, "2024-03-01 12:00:00")],
        )
        time.sleep(0.3)
        queries[0].processAllAvailable()
    assert Lake.open(spark, str(tmp_path / "lake")).orders.count() == 2
    assert (
        queries[0].lastProgress["eventTime"]["watermark"] == "2024-03-01T11:00:00.000Z"
    )
    queries[1].stop()
    supervise_queries(queries, until_all_end=False)
    assert spark.streams.active == []


def test_query_failure_raises_and_stops_all_queries(spark, running):
    data_dir, queries = running
    (Path(data_dir) / "topic_order_payments.parquet/damaged.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(StreamingQueryException):
        supervise_queries(queries, until_all_end=False)
    assert spark.streams.active == []
