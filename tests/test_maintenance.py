"""Tests for compaction, incremental refreshes, sampling and address history."""

import math
from collections import Counter
from datetime import date

import pytest

from cartlake.definitions import build_definition_sql
from cartlake.plans.maintenance.addresses import order_address_at_purchase
from cartlake.plans.maintenance.compaction import compact_orders, read_compacted
from cartlake.plans.maintenance.daily_sales import (
    DailySales,
    daily_sales,
    daily_sales_partition_refresh,
)
from cartlake.plans.maintenance.sampling import (
    sample_orders_by_state,
    order_sample_by_state,
)
from cartlake.sources import storage
from cartlake.sources.lake import Lake
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    make_order_record,
    record,
    rows_of,
    sql,
)


def order(
    order_id: str,
    purchased_at: str = "2023-01-01",
    status: str = "delivered",
    customer_id: str = "c",
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": at(purchased_at),
    }


def item(order_id: str, product_id: str = "p", price: float | None = 1.0) -> dict:
    return {
        "order_id": order_id,
        "product_id": product_id,
        "seller_id": "s",
        "price": price,
        "freight_value": 0.0,
    }


def test_compaction_splits_large_partition_and_can_be_rerun(spark, tmp_path):
    for month in range(1, 7):
        append_rows(
            tmp_path,
            lake_orders=[order("copy", "2023-01-15")] * 300
            + [order("quiet", f"2023-0{month}-01")],
        )
    source = str(tmp_path / "lake_orders.parquet")
    destination = tmp_path / "copy"
    source_files = storage.list_entries(spark, source)

    compact_orders(
        spark,
        source,
        str(destination),
        file_bytes=storage.total_size(spark, source) // 4,
    )
    assert len(list(destination.glob("purchase_month=2023-01/*.parquet"))) >= 4
    compact_orders(spark, source, str(destination))
    assert len(list(destination.glob("*/*.parquet"))) == 6
    assert_same_rows(
        read_compacted(spark, str(destination)).drop("purchase_month"),
        spark.read.parquet(source),
    )
    assert storage.list_entries(spark, source) == source_files

    (destination / "_VERIFIED").unlink()
    with pytest.raises(storage.UnverifiedTableError):
        read_compacted(spark, str(destination))


@pytest.mark.parametrize("destination", ["orders", "orders/inside", "."])
def test_compaction_rejects_destination_overlapping_source(
    spark, tmp_path, destination
):
    with pytest.raises(ValueError, match="overlaps"):
        compact_orders(
            spark, str(tmp_path / "orders"), f"file:{tmp_path / destination}"
        )


@pytest.fixture
def lake_and_arrivals(spark, tmp_path) -> list[Lake]:
    """Return two lakes with disjoint orders, each holding half of the customers and products that both reference."""

    def build_lake(index: int) -> Lake:
        order_ids = range(40 * index, 40 * index + 40)
        dimension_ids = range(index, 30, 2)
        items = [
            {
                "order_id": f"o{n}",
                "product_id": str(n % 29),
                "seller_id": "s",
                "price": n + 0.5,
            }
            for n in order_ids
        ]
        data_dir = append_rows(
            tmp_path / f"part{index}",
            lake_orders=[
                {
                    "order_id": f"o{n}",
                    "customer_id": str(n % 30),
                    "order_status": "paid",
                }
                for n in order_ids
            ],
            lake_order_items=items,
            lake_customers=[
                {"customer_id": str(n), "customer_state": f"state{n % 3}"}
                for n in dimension_ids
            ],
            lake_products=[
                {"product_id": str(n), "product_category_name": f"category{n % 5}"}
                for n in dimension_ids
            ],
        )
        return Lake.open(spark, data_dir)

    return [build_lake(0), build_lake(1)]


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    purchase_dates = {
        "untouched": "2023-01-31",
        "resent": "2023-02-01",
        "extended": "2023-03-01",
        "canceled": "2023-04-01",
        "moved": "2023-05-01",
    }
    lake_dir = append_rows(
        tmp_path / "lake",
        lake_orders=[order(*pair) for pair in purchase_dates.items()],
        lake_order_items=list(map(item, purchase_dates)),
    )
    updates_dir = append_rows(
        tmp_path / "arrivals",
        lake_orders=[
            order("canceled", "2023-04-01", "canceled"),
            order("moved", "2023-06-01"),
        ],
        lake_order_items=[item("resent"), item("extended", price=2.0)],
    )
    lake = Lake.open(spark, lake_dir)
    updates = Lake.open(spark, updates_dir)
    table = DailySales(spark, str(tmp_path / "daily"))

    def list_partition_files(pattern: str) -> set:
        return set((tmp_path / "daily").glob(f"sales_month={pattern}/*.parquet"))

    table.rebuild(lake)
    unchanged_files = list_partition_files("2023-0[12]-01")
    assert table.refresh(lake, updates) == [
        date(2023, month, 1) for month in (3, 4, 5, 6)
    ]
    assert list_partition_files("2023-0[12]-01") == unchanged_files != set()
    refreshed_files = list_partition_files("*")
    assert table.refresh(lake, updates) == []
    assert list_partition_files("*") == refreshed_files
    assert_same_rows(table.read(), daily_sales(lake.plus(updates)))


def test_daily_sales_refresh_handles_lake_appends_and_rewrites(spark, tmp_path):
    def append_and_refresh(**new_rows) -> list[tuple]:
        daily_df = daily_sales_partition_refresh(
            spark, append_rows(data_dir, **new_rows), str(tmp_path)
        )
        return rows_of(daily_df.select("item_count", "item_revenue", "month_rewritten"))

    data_dir = tmp_path / "the data"
    late_item = item("o", price=5.0)
    initial_rows = {
        "lake_orders": [order("o")],
        "lake_order_items": [item("o")],
        "topic_order_items": [record(0, late_item)],
    }
    assert append_and_refresh(**initial_rows) == [(2, 6.0, True)]
    assert append_and_refresh(lake_order_items=[late_item]) == [(2, 6.0, False)]
    assert append_and_refresh(lake_order_items=[item("o", price=2.0)]) == [
        (3, 8.0, True)
    ]
    min((data_dir / "lake_order_items.parquet").iterdir()).unlink()
    assert append_and_refresh() == [(2, 7.0, True)]


@pytest.mark.parametrize("data", ["large_sample", "awkward", "empty"])
def test_stratified_sample_takes_ten_percent_per_state_with_related_rows(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    sampled = order_sample_by_state(spark, data_dir, str(tmp_path)).collect()
    columns = "order_id, customer_state, strftime(order_purchase_timestamp, '%Y-%m')"
    population = rows_of(
        sql(
            data_dir,
            f"SELECT {columns} FROM ({build_definition_sql('order_fact_table')})",
        )
    )
    state_counts = Counter(state for _, state, _ in population)
    sampled_ids = {row.order_id for row in sampled}
    quotas = {state: math.ceil(size / 10) for state, size in state_counts.items()}
    assert Counter(row.customer_state for row in sampled) == quotas
    assert sorted(row[:2] for row in sampled) == sorted(
        row[:2] for row in population if row[0] in sampled_ids
    )
    assert sum(row.sample_weight for row in sampled) == pytest.approx(len(population))

    for table, count_col in (
        ("orders", None),
        ("order_items", "item_rows"),
        ("order_payments", "payment_rows"),
    ):
        expected = [
            row
            for row in rows_of(sql(data_dir, f"FROM lake_{table}"))
            if row[0] in sampled_ids
        ]
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/order_sample/{table}"), expected
        )
        if count_col:
            assert Counter(
                {row.order_id: row[count_col] for row in sampled}
            ) == Counter(row[0] for row in expected)

    if len(sampled) >= 1000:
        sampled_per_month = Counter(
            month for order_id, _, month in population if order_id in sampled_ids
        )
        for month, size in Counter(month for *_, month in population).items():
            assert sampled_per_month[month] / len(sampled) == pytest.approx(
                size / len(population), abs=0.02
            )


def test_sample_depends_only_on_seed(spark, awkward):
    lake = Lake.open(spark, awkward)
    lake_with_duplicates = lake.replacing(
        orders=lake.orders.union(lake.orders).repartition(5)
    )
    sampled = rows_of(sample_orders_by_state(lake, one_in=3))
    assert_same_rows(
        sample_orders_by_state(lake_with_duplicates, one_in=3, bucket_bits=2), sampled
    )
    assert set(rows_of(sample_orders_by_state(lake, one_in=3, seed=1))) != set(sampled)


@pytest.mark.usefixtures("like_a_cluster")
def test_order_uses_address_as_of_purchase_time(spark, tmp_path):
    address_changes = [
        ("2024-01-10", "old"),
        ("2024-01-20", "overtaken"),
        ("2024-01-20", "new"),
    ]
    customers = [
        record(
            n, {"customer_id": "c", "customer_city": city}, sent_at, topic="customers"
        )
        for n, (sent_at, city) in enumerate(address_changes)
    ]
    orders = [
        make_order_record(day, str(day), f"2024-01-{day:02d}") for day in range(1, 31)
    ]
    result_df = order_address_at_purchase(
        spark, append_rows(tmp_path, topic_reference=customers, topic_orders=orders)
    )
    expected = [
        (str(day), None if day < 10 else "old" if day < 20 else "new")
        for day in range(1, 31)
    ]
    assert_same_rows(result_df.select("order_id", "customer_city"), expected)


def test_order_uses_lake_address_before_first_address_change(spark, tmp_path):
    customers = [
        {"customer_id": customer, "customer_city": "home"}
        for customer in ("mover", "stayer")
    ]
    address_change = record(
        0,
        {"customer_id": "mover", "customer_city": "away"},
        "2024-01-10",
        topic="customers",
    )
    checkouts = [("mover", 5), ("mover", 15), ("stayer", 15), ("stranger", 15)]
    orders = [
        make_order_record(n, str(n), f"2024-01-{day}", customer_id=customer)
        for n, (customer, day) in enumerate(checkouts)
    ]
    data_dir = append_rows(
        tmp_path,
        lake_customers=customers,
        topic_reference=[address_change],
        topic_orders=orders,
    )
    result_df = (
        order_address_at_purchase(spark, data_dir)
        .orderBy("order_id")
        .select("version", "customer_city", "is_current")
    )
    assert rows_of(result_df) == [
        (0, "home", False),
        (1, "away", True),
        (0, "home", True),
        (None, None, None),
    ]
