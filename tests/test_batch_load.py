"""End-to-end tests for the batch load, from CSV files to published tables and reports."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.datasets import SHOP_TABLES, EXPECTED_SHOP_REVENUE
from tests.support import MULTI_PARTITION_CONF, rows_of, write_inputs
from tillroll.operators.validation import ValidationError
from tillroll.plans import reports
from tillroll.plans.batch_load import REJECTED_LOADS_DIR, run_load
from tillroll.plans.load_log import read_log
from tillroll.plans.loaded import (
    summarize_published_load,
    read_published_tables,
    run_sql,
)
from tillroll.queries.revenue import revenue_report_pack
from tillroll.session import settings
from tillroll.sources.csv_inputs import InputError
from tillroll.sources.warehouse import MissingTableError, Warehouse

NEXT_DAY_TABLES = SHOP_TABLES | {
    "transactions": [(8, 1, 10, "2024-04-01", "1", "7.00")]
}


@pytest.fixture(scope="module")
def loaded_dir(spark, tmp_path_factory):
    """Return the output directory of a completed load, shared by read-only tests."""
    base_dir = tmp_path_factory.mktemp("load")
    run_load(spark, write_inputs(base_dir / "in", **SHOP_TABLES), str(base_dir / "out"))
    return base_dir / "out"


@pytest.fixture
def output_dir(spark, tmp_path):
    """Return the output directory of a completed load that the test may overwrite."""
    export_df = run_load(
        spark, write_inputs(tmp_path / "first", **SHOP_TABLES), str(tmp_path / "out")
    )
    assert rows_of(export_df) == EXPECTED_SHOP_REVENUE
    return str(tmp_path / "out")


def read_output_rows(spark, output_dir):
    return [rows_of(table) for table in read_published_tables(spark, output_dir)]


def test_summary_file_lists_all_metrics(loaded_dir):
    assert (loaded_dir / reports.SUMMARY_FILE).read_text().splitlines() == [
        "customers_count: 3",
        "products_count: 2",
        "transactions_count: 3",
        "revenue_records_count: 2",
        "avg_customer_revenue: 70.12",
        "max_customer_revenue: 100.00",
        "min_customer_revenue: 40.25",
        "total_revenue: 140.25",
    ]


def test_published_tables_are_cleaned(spark, loaded_dir):
    tables = read_published_tables(spark, loaded_dir)
    assert rows_of(tables.customers)[1][:3] == (3, "Unknown", 'Kay, "K"\nJr')
    assert rows_of(tables.products) == [
        (10, "Stapler", "Office Supplies", Decimal("12.50")),
        (11, "Unknown Product", "Toys", Decimal("20.00")),
    ]
    assert rows_of(tables.transactions.select("transaction_id")) == [(1,), (5,), (7,)]


def test_load_summary_reports_row_counts_and_total_revenue(spark, loaded_dir, tmp_path):
    assert rows_of(summarize_published_load(spark, loaded_dir)) == [
        ("Customer Revenue", 2, "Total Revenue: $140.25"),
        ("Customers", 3, None),
        ("Products", 2, None),
        ("Transactions", 3, None),
    ]
    with pytest.raises(MissingTableError, match="No load has stored"):
        summarize_published_load(spark, tmp_path)


def test_run_sql_queries_published_tables(spark, loaded_dir):
    tables = read_published_tables(spark, loaded_dir)
    query = "SELECT email FROM customers NATURAL JOIN customer_revenue WHERE total_amount > :sum"
    assert rows_of(run_sql(tables, query, {"sum": 50})) == [("kay@shop.example",)]
    for invalid_query in ("SELEC 1", "SELECT nothing FROM products"):
        with pytest.raises(AnalysisException):
            run_sql(tables, invalid_query)


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", customers=SHOP_TABLES["customers"])
    with pytest.raises(
        InputError, match="products.csv is absent.*transactions.csv is absent"
    ):
        run_load(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_reloading_same_input_is_idempotent(spark, output_dir, tmp_path):
    before = read_output_rows(spark, output_dir)
    run_load(spark, str(tmp_path / "first"), output_dir)
    assert read_output_rows(spark, output_dir) == before


def test_base_tables_are_replaced_and_revenue_is_upserted(spark, output_dir, tmp_path):
    input_dir = write_inputs(tmp_path / "next", **NEXT_DAY_TABLES)
    updated_row = (1, Decimal("7.00"), 1)
    assert rows_of(run_load(spark, input_dir, output_dir)) == [
        updated_row,
        EXPECTED_SHOP_REVENUE[1],
    ]
    assert read_published_tables(spark, output_dir).transactions.count() == 1
    assert rows_of(run_load(spark, input_dir, output_dir, full_refresh=True)) == [
        updated_row
    ]
    export_df = spark.read.csv(f"{output_dir}/{reports.REVENUE_EXPORT}", header=True)
    assert rows_of(export_df) == [("1", "7.00", "1")]


def test_load_log_keeps_earlier_dates_and_overwrites_rerun_date(spark, tmp_path):
    full_dir = write_inputs(tmp_path / "a", **SHOP_TABLES)
    small_dir = write_inputs(tmp_path / "b", **NEXT_DAY_TABLES)
    for input_dir, day in ((small_dir, 1), (small_dir, 2), (full_dir, 2)):
        run_load(spark, input_dir, str(tmp_path / "out"), run_date=date(2025, 1, day))
    log = [
        (run_date.day, *rest)
        for run_date, *rest in rows_of(read_log(spark, tmp_path / "out"))
    ]
    assert log[2:] == [
        (1, "transactions", 1, 0, 0, 0, 0, 0, 0, 0, 1),
        (2, "customers", 4, 1, 0, 0, 0, 0, 0, 0, 3),
        (2, "products", 3, 0, 0, 0, 1, 0, 0, 0, 2),
        (2, "transactions", 7, 0, 1, 1, 0, 1, 1, 2, 3),
    ]


def test_sample_dataset_produces_expected_output_files(spark, tmp_path):
    # Synthetic names and emails; four emails and three dates are deliberately invalid.
    invalid_emails = {2: "b@shop", 4: "", 7: "g.shop.example", 10: "j@shop"}
    sales = [
        (1, "01-10", "99.98"),
        (2, "01-12", "10"),
        (3, "13-45", "10"),
        (1, "02-10", "25.50"),
    ]
    sales += [
        (4, "02-12", "10"),
        (5, "03-10", "49.99"),
        (2, "03-12", "10"),
        (6, "04-10", "199.99"),
    ]
    sales += [
        (7, "", "10"),
        (8, "05-10", "224.97"),
        (1, "01-10", "99.98"),
        (9, "06-10", "39.99"),
    ]
    sales += [(10, "02-30", "10"), (3, "07-10", "49.99"), (5, "08-10", "89.98")]
    emails = {n: invalid_emails.get(n, f"c{n}@shop.example") for n in range(1, 11)}
    input_dir = write_inputs(
        tmp_path / "in",
        customers=[(n, "Al", "Ek", email, "2023-01-01") for n, email in emails.items()],
        products=[(n, "Pen", "toys", "5") for n in range(101, 111)],
        transactions=[
            (n, customer_id, 101, day and f"2024-{day}", 1, amount)
            for n, (customer_id, day, amount) in enumerate(sales, 1)
        ],
    )
    run_load(spark, input_dir, str(tmp_path / "out"))
    assert (
        tmp_path / "out" / reports.REVENUE_EXPORT / "part-0000000.csv"
    ).read_text().split() == [
        "customer_id,total_amount,transaction_count",
        *(
            "1,125.48,2",
            "3,49.99,1",
            "5,139.97,2",
            "6,199.99,1",
            "8,224.97,1",
            "9,39.99,1",
        ),
    ]
    metrics = (tmp_path / "out" / reports.SUMMARY_FILE).read_text().split()[1::2]
    assert metrics == ["6", "10", "8", "6", "130.06", "224.97", "39.99", "780.39"]


def test_rejected_load_leaves_tables_unchanged_and_records_failed_check(
    spark, output_dir, tmp_path
):
    before = read_output_rows(spark, output_dir)
    no_sales_tables = SHOP_TABLES | {
        "customers": SHOP_TABLES["customers"][:1],
        "transactions": [],
    }
    input_dir = write_inputs(tmp_path / "next", **no_sales_tables)
    with pytest.raises(ValidationError):
        run_load(spark, input_dir, output_dir, validate_first=True)
    assert read_output_rows(spark, output_dir) == before
    [record_path] = Path(output_dir, REJECTED_LOADS_DIR).glob("*.json")
    assert json.loads(record_path.read_text())["check_name"] == "transactions_empty"


def test_mid_load_failure_leaves_tables_unchanged(spark, output_dir, tmp_path):
    before = read_output_rows(spark, output_dir)
    malformed_tables = SHOP_TABLES | {
        "customers": SHOP_TABLES["customers"][:1],
        "transactions": [range(9)],
    }
    with pytest.raises(SparkRuntimeException, match="Malformed record"):
        run_load(spark, write_inputs(tmp_path / "next", **malformed_tables), output_dir)
    assert read_output_rows(spark, output_dir) == before


def test_report_rows_are_sorted_across_part_files(spark, small_dir, tmp_path):
    with settings(spark, MULTI_PARTITION_CONF):
        revenue_report_pack(spark, small_dir, str(tmp_path))
    sort_keys = {
        "customer_segments": lambda row: (-row["total_amount"], row["customer_id"]),
        "category_revenue": lambda row: (-row["category_revenue"], row["category"]),
        "monthly_revenue": lambda row: row["month"],
        "inactive_customers": lambda row: -row["registration_date"].toordinal(),
    }
    for report, sort_key in sort_keys.items():
        [report_dir] = Warehouse(spark, tmp_path).paths(report)
        parts = sorted(Path(report_dir).glob("*.parquet"))
        rows = [row for part in parts for row in pq.read_table(part).to_pylist()]
        assert len(parts) > 1
        assert rows == sorted(rows, key=sort_key)
