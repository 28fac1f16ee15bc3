"""Tests for the CLI commands, using a single-order dataset."""

import pytest

from cartlake.cli import main
from cartlake.jobs import get_all_jobs
from tests.support import rows_of

EXPORT_FILES = {
    "orders": "order_id,customer_id,order_status,order_purchase_timestamp\no1,c1,shipped,2024-04-01 10:00:00\n",
    "order_items": "order_id,product_id,seller_id,price,freight_value\no1,p1,s1,10.50,2\n",
    "customers": "customer_id,customer_state\nc1,AA\n",
}
EXPECTED_REVENUE = [("AA", "unspecified", 1, 1, 10.5, 2.0, 12.5)]


@pytest.fixture
def run(spark, tmp_path):
    """Write the CSV export and return a CLI runner that expands ``@`` to the test's temp directory."""
    (tmp_path / "export").mkdir()
    for name, text in EXPORT_FILES.items():
        (tmp_path / f"export/{name}.csv").write_text(text)
    return lambda line: main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()], spark
    )


def test_end_to_end_is_idempotent(spark, tmp_path, run):
    for _ in range(2):
        assert run("end-to-end @export @shop") == 0
        assert (
            rows_of(
                spark.read.parquet(
                    f"{tmp_path}/shop/gold/kpi_revenue_by_state_category"
                )
            )
            == EXPECTED_REVENUE
        )


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("publish @nowhere @topics", "no export folder"),
        ("run revenue_cube @lake --output @cube", "Use --save"),
        ("run order_sample_by_state @lake --set size=3", "['one_in', 'seed']"),
        ("live mart_payments @topics @lake @live", "needs --mart"),
    ],
)
def test_invalid_arguments_fail_with_error_message(run, caplog, line, message):
    assert run(line) == 1
    assert message in caplog.text


def test_list_prints_all_jobs_with_descriptions(run, capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_all_jobs())
    assert all(description.endswith(".") for description in descriptions.values())
