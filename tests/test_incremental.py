"""Incremental loads must produce the same result as a single full load."""

import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, create_df, make_transaction_row, rows_of
from tillroll.plans.incremental import IncrementalLoad
from tillroll.plans.ledger import LEDGER_TABLE, TransactionLedger
from tillroll.plans.retail_data import RetailData
from tillroll.session import settings
from tillroll.sources.warehouse import Warehouse

TEN = Decimal(10)


@pytest.fixture
def new_job(spark, tmp_path):
    customers_df = create_df(spark, "customer_id bigint", [(1,), (2,)])
    products_df = create_df(spark, "product_id bigint", [(10,)])
    return lambda: IncrementalLoad(str(tmp_path), customers_df, products_df)


def batch(spark, *rows):
    return create_df(spark, "raw_transactions", rows)


def test_late_arriving_duplicates_retract_and_restore_a_transaction(spark, new_job):
    steps = [
        (make_transaction_row(5), [5]),
        (make_transaction_row(7), [5]),
        (make_transaction_row(3, quantity="0"), []),
        (make_transaction_row(4), []),
        (make_transaction_row(1), [1]),
    ]
    for row, expected_lines in steps:
        job = new_job()
        job.apply(f"line {row[0]}", batch(spark, row))
        assert [
            stored_row.line_no for stored_row in job.transactions().collect()
        ] == expected_lines
        assert rows_of(job.customer_revenue()) == [(1, TEN, 1) for _ in expected_lines]


def test_reapplying_a_batch_is_idempotent_regardless_of_name(spark, new_job):
    batch_df = batch(
        spark, make_transaction_row(1), make_transaction_row(2, customer=2)
    )
    assert [new_job().apply(name, batch_df) for name in ("a", "a", "b")] == [
        True,
        False,
        True,
    ]
    assert new_job().applied_batches() == ["a", "b"]
    assert rows_of(new_job().customer_revenue()) == [(1, TEN, 1), (2, TEN, 1)]


def test_backfill_rewrites_only_partitions_with_late_rows(spark, new_job, tmp_path):
    new_job().apply(
        "first",
        batch(
            spark, make_transaction_row(5, day="2024-01-09"), make_transaction_row(6)
        ),
    )
    january_path, march_path = Warehouse(spark, tmp_path).paths(LEDGER_TABLE)
    late_df = batch(
        spark,
        make_transaction_row(1, quantity="0"),
        make_transaction_row(7, day="2024-04-01"),
        make_transaction_row(8, day="?"),
    )
    assert rows_of(new_job().backfill("late", late_df)) == [
        ("2024-01", 1, TEN, 1, TEN, 0),
        ("2024-03", 1, TEN, 0, 0, 1),
        ("2024-04", 0, 0, 1, TEN, 1),
    ]
    paths = Warehouse(spark, tmp_path).paths(LEDGER_TABLE)
    assert (january_path in paths, march_path in paths, len(paths)) == (True, False, 3)
    new_job().backfill("late again", late_df)
    assert Warehouse(spark, tmp_path).paths(LEDGER_TABLE) == paths


def test_ledger_matches_full_load_after_compaction(spark, awkward_dir, tmp_path):
    data = RetailData(spark, awkward_dir)
    warehouse = Warehouse(spark, tmp_path)
    ledger = TransactionLedger(warehouse, max_folders_per_month=2)
    for bucket in range(4):
        batch_df = data.raw_transactions.filter(
            F.pmod(F.hash("line_no"), F.lit(4)) == bucket
        )
        ledger.merge(batch_df, data.customers, data.products)
    assert warehouse.partitions(LEDGER_TABLE).count("2024-06") == 2
    assert rows_of(ledger.transactions()) == rows_of(data.transactions)


def test_lookup_pushes_down_date_filter_to_date_sorted_files(spark, new_job, tmp_path):
    rows = [
        make_transaction_row(n, day=f"2024-03-{n * 11 % 28 + 1}") for n in range(28)
    ]
    new_job().apply("first", batch(spark, *rows))
    [file] = (tmp_path / LEDGER_TABLE).rglob("*.parquet")
    dates = pq.ParquetFile(file).read()["transaction_date"].to_pylist()
    assert dates == sorted(dates)
    keys_df = create_df(
        spark, "transaction_date date", [(date(2024, 3, 2),), (date(2024, 3, 9),)]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_executed_plan(
            TransactionLedger(Warehouse(spark, tmp_path)).entries_like(keys_df)
        )
    assert re.search(
        r"PushedFilters: \[In\(transaction_date, \[2024-03-02,2024-03-09]", plan
    )


def test_batch_is_read_once(spark, new_job):
    new_job().apply("first", batch(spark, make_transaction_row(1)))
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(value):
        read_count.add(1)
        return value

    batch_df = batch(spark, make_transaction_row(2)).repartition(1)
    new_job().apply(
        "second",
        batch_df.withColumn("transaction_date", count_reads("transaction_date")),
    )
    assert read_count.value == 1
