"""Tests for the KPI tables: hand-computed expected values, both output targets and end-to-end runs from an export."""

import time
from contextlib import nullcontext
from unittest.mock import Mock, call

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from cartlake.sources.mart import CONF_PREFIX, Mart, embedded_mart, open_mart
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    create_df,
    rows_of,
    settings,
    sql,
)


def order(
    order_id: str,
    customer_id: str,
    status: str | None,
    delivered_at: str = "2023-01-10 23:59",
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": at("2023-01-01 23:00"),
        "order_delivered_customer_date": at(delivered_at),
        "order_estimated_delivery_date": at("2023-01-10"),
    }


def make_item(
    order_id: str, product_id: str, price: float | None, freight: float | None
) -> dict:
    return {
        "order_id": order_id,
        "product_id": product_id,
        "seller_id": "s",
        "price": price,
        "freight_value": freight,
    }


def make_payment(
    order_id: str, payment_type: str | None, value: float | None, installments: int
) -> dict:
    return {
        "order_id": order_id,
        "payment_type": payment_type,
        "payment_value": value,
        "payment_installments": installments,
    }


@pytest.fixture
def shop(tmp_path) -> str:
    """Write a test lake. Customer ``twice`` has two rows, so the join fans out and double-counts order ``late``."""
    return append_rows(
        tmp_path / "shop",
        lake_orders=[
            order("on time", "once", "delivered"),
            order("late", "twice", "delivered", "2023-01-11 00:00"),
            order("canceled", "once", "canceled"),
            order("no status", "once", None),
            order("no customer", "unknown", "delivered"),
        ],
        lake_customers=[
            {"customer_id": account, "customer_state": "AA"}
            for account in ("once", "twice", "twice")
        ],
        lake_products=[
            {"product_id": "toy", "product_category_name": "toys"},
            {"product_id": "blank", "product_category_name": ""},
        ],
        lake_order_items=[
            make_item("on time", "toy", 1.005, 1.0),
            make_item("on time", "toy", 2.0, None),
            make_item("on time", "blank", None, 3.0),
            make_item("late", "unknown", 10.0, 0.5),
            *(
                make_item(excluded_id, "toy", 99.0, 9.0)
                for excluded_id in ("canceled", "no status", "no customer", "no order")
            ),
        ],
        lake_order_payments=[
            make_payment("on time", "card", 1.0, 1),
            make_payment("canceled", "card", 1.01, 2),
            make_payment("late", None, None, 3),
        ],
    )


def test_failed_upsert_leaves_table_unchanged(spark):
    with embedded_mart(spark) as mart:
        mart.replace(
            "counts", create_df(spark, [("a", 1), ("b", 2)], "id string, n int"), "id"
        )
        mart.upsert(
            "counts", create_df(spark, [("b", 3), ("c", 4)], "id string, n int"), "id"
        )
        with pytest.raises(Py4JJavaError):
            mart.upsert(
                "counts", create_df(spark, [("a", 9)], "id string, misnamed int"), "id"
            )
        assert_same_rows(mart.read("counts"), [("a", 1), ("b", 3), ("c", 4)])


def test_failed_replace_leaves_table_unchanged(spark):
    with embedded_mart(spark) as mart:
        mart.replace("numbers", spark.range(2))
        with pytest.raises(Exception, match="halfway"):
            mart.replace(
                "numbers",
                spark.range(9).selectExpr(
                    "if(id < 5, id, raise_error('halfway')) AS id"
                ),
            )
        assert_same_rows(mart.read("numbers"), [(0,), (1,)])


def test_task_retry_does_not_duplicate_rows_in_target_table(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice_on_first_call(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice_on_first_call)
    with embedded_mart(spark) as mart:
        mart.replace("numbers", spark.range(2))
        assert_same_rows(mart.read("numbers"), [(0,), (1,)])


def test_non_derby_replace_uses_alter_table_rename_in_one_transaction(
    spark, monkeypatch
):
    connection, staging_tables = Mock(), []
    statement = connection.createStatement.return_value
    statement.executeQuery.side_effect = lambda query: Mock(
        next=Mock(side_effect=[1, 0]), getString=lambda _: "2"
    )
    monkeypatch.setattr(Mart, "_connection", lambda mart: nullcontext(connection))
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, url, table, **options: staging_tables.append(table),
    )
    # No connection is opened, so any JDBC driver on the classpath works.
    mart = Mart(
        spark,
        "jdbc:postgresql://mart.invalid/shop",
        {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
    )
    for _ in range(2):
        connection.reset_mock()
        mart.replace("numbers", spark.range(2))
    transaction_calls = [
        c
        for c in connection.mock_calls
        if not c[0].endswith(("createStatement", "executeQuery"))
    ]
    assert transaction_calls == [
        call.setAutoCommit(False),
        call.createStatement().executeUpdate("DROP TABLE numbers"),
        call.createStatement().executeUpdate(
            f"ALTER TABLE {staging_tables[1]} RENAME TO numbers"
        ),
        call.commit(),
    ]
    assert staging_tables[0] != staging_tables[1]


def test_open_mart_uses_session_config_and_embedded_mart_drops_tables_on_exit(spark):
    with embedded_mart(spark) as embedded:
        with settings(spark, {f"{CONF_PREFIX}url": embedded.url}), open_mart(
            spark
        ) as configured:
            configured.replace("numbers", spark.range(3))
        assert embedded.read("numbers").count() == 3
    with pytest.raises(Py4JJavaError, match="does not exist"):
        embedded.read("numbers")
