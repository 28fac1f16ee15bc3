"""Test reports against small datasets with hand-computed expected results."""

from datetime import date, timedelta

from cartlake.plans.logistics.promises import delivery_promise_calibration
from cartlake.plans.quality.arrivals import ingestion_preview, order_part_timings
from cartlake.plans.quality.labels import lake_label_variants
from cartlake.plans.quality.lateness import simulate_watermark_losses
from cartlake.plans.quality.volume import detect_volume_anomalies
from cartlake.plans.sales.receivables import installment_receivables
from cartlake.sources.topics import FolderTopics
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    create_df,
    make_order_record,
    record,
    rows_of,
)


def test_volume_anomalies_flag_gaps_and_spikes_but_not_weekly_seasonality(spark):
    days = [date(2023, 1, 2) + timedelta(n) for n in range(90)]
    order_counts = {day: 400 if day.weekday() == 0 else 100 for day in days} | {
        days[80]: 200
    }
    rows = [
        (None, day, count) for day, count in order_counts.items() if day != days[65]
    ]
    result = detect_volume_anomalies(
        create_df(
            spark, rows, "customer_state string, sales_date date, order_count long"
        )
    )
    assert_same_rows(
        result, [(None, days[65], 0, 100.0, -10.0), (None, days[80], 200, 100.0, 10.0)]
    )


def test_installments_sum_to_payment_value(spark, tmp_path):
    order = {
        "order_id": "o",
        "customer_id": "c",
        "order_purchase_timestamp": at("2023-11-30 23:00"),
    }
    payments = [
        {"order_id": "o", "payment_value": value, "payment_installments": installments}
        for value, installments in [(100.0, 3), (100.0, 3), (1.0, 0), (2.0, 2**31 - 1)]
    ]
    data = append_rows(tmp_path, lake_orders=[order], lake_order_payments=payments)
    expected = [
        (date(2023, 11, 1), 2, 34.34, 0.0),
        (date(2023, 12, 1), 1, 33.33, 33.33),
        (date(2024, 1, 1), 1, 33.33, 33.33),
        (None, 2**31 - 1, 2.0, 0.0),
    ]
    assert_same_rows(
        installment_receivables(spark, data).drop("payment_type"), expected
    )


def test_long_installment_plan_covers_all_due_months(spark, tmp_path):
    order = {
        "order_id": "o",
        "customer_id": "c",
        "order_purchase_timestamp": at("2023-01-15"),
    }
    payment = {"order_id": "o", "payment_value": 1210.0, "payment_installments": 121}
    result = installment_receivables(
        spark, append_rows(tmp_path, lake_orders=[order], lake_order_payments=[payment])
    )
    expected = [
        (date(2023 + offset // 12, offset % 12 + 1, 1), 10.0) for offset in range(121)
    ]
    assert_same_rows(result.select("due_month", "amount_due"), expected)


def test_label_variants_map_to_most_frequent_spelling(spark, tmp_path):
    states = ["AA", "AA", "aa", " AA", "BB", "bb", "CC", None]
    data = append_rows(
        tmp_path,
        lake_sellers=[{"seller_id": "s", "seller_state": state} for state in states],
    )
    result = lake_label_variants(spark, data).select(
        "label", "row_count", "usual_label", "usual_row_count"
    )
    assert_same_rows(
        result, [("aa", 1, "AA", 2), (" AA", 1, "AA", 2), ("bb", 1, "BB", 1)]
    )


def test_payment_lag_is_measured_from_earliest_order_record(spark, tmp_path):
    orders = [
        make_order_record(0, "o", sent="2024-01-02 12:00"),
        make_order_record(1, "o", sent="2024-01-01 12:00"),
    ]
    events = [
        ("o", "01 11:59"),
        ("o", "01 12:01"),
        ("o", "01 12:01:01"),
        ("o", "09"),
        ("old", "01"),
        ("lost", "01"),
    ]
    payments = [
        record(n, {"order_id": order_id}, f"2024-01-{time}")
        for n, (order_id, time) in enumerate(events)
    ]
    lake_orders = [{"order_id": "old", "customer_id": "c"}]
    data = append_rows(
        tmp_path,
        topic_orders=orders,
        topic_order_payments=payments,
        lake_orders=lake_orders,
    )
    timings = [
        "before_order",
        "within_a_minute",
        "within_an_hour",
        "later",
        "order_in_lake",
        "no_order",
    ]
    assert_same_rows(
        order_part_timings(spark, data),
        [("order_payments", timing, 1, 1 / 6) for timing in timings],
    )


def test_watermark_drops_order_only_if_all_its_records_are_late(spark, tmp_path):
    purchases = [
        ("resent", "02:00"),
        ("ahead", "10:00"),
        ("resent", "02:00"),
        ("just", "09:00"),
        ("slow", "08:59"),
    ]
    orders = [
        make_order_record(n, order_id, f"2024-01-01 {time}")
        for n, (order_id, time) in enumerate(purchases)
    ]
    losses = simulate_watermark_losses(
        FolderTopics(spark, append_rows(tmp_path, topic_orders=orders)), [1, 6, 24]
    )
    assert_same_rows(losses, [(1, 5, 2, 4, 1), (6, 5, 1, 4, 0), (24, 5, 0, 4, 0)])


def test_delivery_promise_is_calibrated_on_history_and_evaluated_on_holdout(
    spark, tmp_path
):
    deliveries = [("2023-01-01", days) for days in range(1, 21)] + [
        ("2023-08-01", days) for days in (5, 10, 19, 20)
    ]
    orders = [
        {
            "order_id": str(n),
            "customer_id": "c",
            "order_purchase_timestamp": at(purchase_date),
            "order_delivered_customer_date": at(purchase_date)
            + timedelta(delivery_days),
            "order_estimated_delivery_date": at(purchase_date) + timedelta(10),
        }
        for n, (purchase_date, delivery_days) in enumerate(
            [*deliveries, ("2023-06-30", 90)]
        )
    ]
    result = delivery_promise_calibration(
        spark, append_rows(tmp_path, lake_orders=orders)
    )
    assert rows_of(result) == [(None, 19, 20, 4, 10.0, 0.5, 0.75)]


def test_ingestion_preview_counts_each_row_in_exactly_one_category(spark, tmp_path):
    sellers = [
        ("old", "AA"),
        ("old", "BB"),
        ("new", "AA"),
        ("new", "AA"),
        ("new", "BB"),
    ]
    rows = [
        {"seller_id": seller_id, "seller_state": state} for seller_id, state in sellers
    ]
    records = [record(n, row, topic="sellers") for n, row in enumerate(rows)]
    preview = ingestion_preview(
        spark, append_rows(tmp_path, lake_sellers=rows[:1], topic_reference=records)
    )
    assert rows_of(preview.filter("arriving_rows > 0")) == [("sellers", 5, 1, 1, 2, 1)]
