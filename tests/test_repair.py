"""Tests for repairing rejected records. The malformed payloads are synthetic."""

from cartlake.operators.cleaning import pending_rows
from cartlake.plans.export.repair import rejected_records_repair
from cartlake.sources.topics import FolderTopics
from cartlake.streaming.upserts import orders_upsert
from tests.support import append_rows, assert_same_rows, make_order_record, record

PAYMENT_RECORDS = [
    ({"order_id": "accepted", "payment_value": "0"}, b"accepted"),
    ({"ORDER_ID": "upper", "Payment_Value": 1}, b"other"),
    ({"order_id": None, "payment_value": "2"}, b"keyed"),
    (
        '[{"order_id": "first", "payment_value": "3"}, {"payment_value": "4"}, {}]',
        b"second",
    ),
    (
        '[{"order_id": "twice", "payment_value": "6"}, {"payment_value": "6", "ORDER_ID": "twice"}]',
        None,
    ),
    ({"payment_value": "no id anywhere"}, None),
    ({"unrelated": "member"}, b"nothing to save"),
    ('{"order_id": "cut", "payment_value": "5', b"cut"),
    (None, b"deleted"),
]


def test_repaired_records_are_published_once_and_accepted(spark, tmp_path):
    records = [
        record(n, payload, msg_key=key)
        for n, (payload, key) in enumerate(PAYMENT_RECORDS)
    ]
    data_dir = append_rows(tmp_path / "data", topic_order_payments=records)
    output_dir = str(tmp_path / "topics")

    expected = [
        (1, 0, "upper", False),
        (2, 0, "keyed", True),
        (3, 0, "first", False),
        (3, 1, "second", True),
    ]
    expected.append((4, 0, "twice", False))
    for _ in range(2):
        repaired_df = rejected_records_repair(spark, data_dir, output_dir)
        assert_same_rows(
            repaired_df.select("msg_offset", "element", "record_key", "id_from_key"),
            expected,
        )
        payments_df = pending_rows(
            FolderTopics(spark, output_dir)
        ).order_payments.select("order_id", "payment_value")
        assert_same_rows(
            payments_df,
            [
                ("upper", 1.0),
                ("keyed", 2.0),
                ("first", 3.0),
                ("second", 4.0),
                ("twice", 6.0),
            ],
        )


def test_repaired_record_does_not_overwrite_newer_order_state(spark, tmp_path):
    stale_record = record(
        0,
        {"ORDER_ID": "o", "CUSTOMER_ID": "c", "ORDER_STATUS": "created"},
        "2024-01-01",
    )
    data_dir = append_rows(
        tmp_path,
        topic_orders=[
            stale_record,
            make_order_record(1, "o", sent="2024-01-05", order_status="delivered"),
        ],
    )
    assert rejected_records_repair(spark, data_dir, output=data_dir).count() == 1
    assert pending_rows(FolderTopics(spark, data_dir)).orders.count() == 2
    assert_same_rows(
        orders_upsert(spark, data_dir).select("order_status"), [("delivered",)]
    )
