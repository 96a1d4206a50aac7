"""Streaming output must match the batch result across restarts and replayed micro-batches."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import plain_python
from tests.support import assert_same_rows, create_df, make_transaction_row, rows_of
from tillroll.functions.money import value_segment
from tillroll.plans.delivery_load import REJECTED_FILES_TABLE
from tillroll.plans.retail_data import RetailData
from tillroll.schemas import INPUT_COLUMNS
from tillroll.streaming.deliveries import DeliveryStream
from tillroll.streaming.monitors import LateArrivalStream, QualityAlertStream
from tillroll.streaming.orphans import OrphanRecoveryStream
from tillroll.streaming.transactions import (
    CustomerRevenueStream,
    DailyCategoryRevenueStream,
    SegmentUpgradeStream,
    TransactionStream,
)


@pytest.fixture
def data(spark, awkward_dir):
    return RetailData(spark, awkward_dir)


@pytest.fixture
def run_disturbed(tmp_path):
    """Process batches in order, failing the second just before and just after publishing."""

    def run_with_failure(job, after_publishing):
        original_publish = job.warehouse.publish

        def failing_publish():
            if after_publishing:
                original_publish()
            raise InterruptedError("stopped by the test")

        job.warehouse.publish = failing_publish
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up()

    def run(job_factory, batches):
        create_job = partial(
            job_factory, str(tmp_path / "landing"), str(tmp_path / "out")
        )
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(str(tmp_path / "landing"))
            if batch_index == 1:
                run_with_failure(create_job(), after_publishing=False)
                run_with_failure(create_job(), after_publishing=True)
            create_job().catch_up()
        return create_job()

    return run


def split_into_micro_batches(df, key="line_no"):
    return [df.filter(F.pmod(F.hash(key), F.lit(3)) == bucket) for bucket in range(3)]


def bind_dimension_tables(job_class, data):
    return partial(job_class, customers=data.customers, products=data.products)


def create_transaction_batch(spark, received_at, *transactions):
    rows = [(*row[:-1], datetime.fromisoformat(received_at)) for row in transactions]
    return create_df(spark, "raw_transactions", rows)


def test_every_row_is_loaded_or_rejected_exactly_once(data, run_disturbed):
    job = run_disturbed(
        bind_dimension_tables(TransactionStream, data),
        split_into_micro_batches(data.raw_transactions),
    )
    assert rows_of(job.result()) == rows_of(data.transactions)
    rejected_df = job.warehouse.read(job.REJECTED_TABLE).filter("reason IS NOT NULL")
    line_numbers_df = rejected_df.select("line_no").union(
        job.result().select("line_no")
    )
    assert rows_of(line_numbers_df) == rows_of(data.raw_transactions.select("line_no"))


def test_streamed_revenue_replaces_initial_revenue(data, run_disturbed):
    def create_seeded_job(landing_dir, output_dir):
        job = CustomerRevenueStream(
            landing_dir, output_dir, data.customers, data.products
        )
        job.open_with(data.table("stored_revenue"))
        return job

    job = run_disturbed(
        create_seeded_job, split_into_micro_batches(data.raw_transactions)
    )
    expected = data.next_load.customer_revenue.select(
        "*", value_segment(F.col("total_amount"))
    )
    assert rows_of(job.result()) == rows_of(expected)


def test_initial_revenue_is_restored_when_the_only_sale_is_superseded(spark, tmp_path):
    customers = create_df(spark, "customer_id bigint", [(1,), (2,)])
    products = create_df(spark, "product_id bigint", [(10,)])
    job = CustomerRevenueStream(
        tmp_path / "landing", tmp_path / "out", customers, products
    )
    job.open_with(create_df(spark, "stored_revenue", [(1, Decimal(250), 4)]))
    sales = [make_transaction_row(5), make_transaction_row(6, customer=2)]
    voids = [
        make_transaction_row(1, quantity="0"),
        make_transaction_row(2, customer=2, quantity="0"),
    ]
    for batch_rows, expected in [
        (sales, [(1, 10, 1, "Low Value"), (2, 10, 1, "Low Value")]),
        (voids, [(1, 250, 4, "High Value")]),
    ]:
        batch_df = create_df(spark, "raw_transactions", batch_rows)
        batch_df.write.mode("append").parquet(str(tmp_path / "landing"))
        job.catch_up()
        assert rows_of(job.result()) == expected


def test_daily_category_revenue_is_corrected_by_late_rows(data, run_disturbed):
    batches = split_into_micro_batches(data.raw_transactions)
    job = run_disturbed(
        bind_dimension_tables(DailyCategoryRevenueStream, data), batches
    )
    expected = data.facts.groupBy("transaction_date", "category").agg(
        F.sum("amount"), F.count("*"), F.count_distinct("customer_id")
    )
    assert rows_of(job.result()) == rows_of(expected)


def test_each_segment_upgrade_is_stored_exactly_once(data, run_disturbed):
    predicates = ["line_no < 3e5", "line_no >= 3e5 AND line_no < 6e5", "line_no >= 6e5"]
    batches = [data.raw_transactions.filter(predicate) for predicate in predicates]
    job = run_disturbed(bind_dimension_tables(SegmentUpgradeStream, data), batches)
    running_total = F.sum("amount").over(
        Window.partitionBy("customer_id").orderBy("line_no")
    )
    expected = [
        (row.customer_id, segment, row.line_no, row.transaction_date, row.so_far)
        for row in data.transactions.withColumn("so_far", running_total).collect()
        for segment, threshold in (("Medium Value", 100), ("High Value", 200))
        if row.so_far - row.amount < threshold <= row.so_far
    ]
    assert_same_rows(job.result(), expected)


def test_orphan_transactions_are_buffered_until_customer_arrives(
    spark, run_disturbed, tmp_path
):
    def append_customers(*registrations):
        rows = [(n, "Al", "Ek", "al@shop.example", day) for n, day in registrations]
        create_df(spark, "raw_customers", rows).write.mode("append").parquet(
            str(tmp_path / "people")
        )

    append_customers((1, "2024-02-02"))
    products = create_df(spark, "product_id bigint", [(10,)])
    create_job = partial(
        OrphanRecoveryStream, customers_dir=tmp_path / "people", products=products
    )
    batches = [
        [make_transaction_row(5), make_transaction_row(6, customer=2)],
        [make_transaction_row(1), make_transaction_row(2, customer=2)],
    ]
    job = run_disturbed(
        create_job, [create_df(spark, "raw_transactions", batch) for batch in batches]
    )
    pending_row = (2, 2, 10, "waiting", None)
    assert rows_of(job.result()) == [
        (1, 1, 10, "loaded", date(2024, 2, 2)),
        pending_row,
    ]
    append_customers((1, "2024-01-01"), (2, "2024-01-01"), (2, "2024-05-05"))
    job.catch_up()
    assert rows_of(job.result()) == [
        (n, n, 10, "loaded", date(2024, 1, 1)) for n in (1, 2)
    ]
    assert job.transactions().count() == 2


def test_quality_alert_requires_daily_error_rate_above_20_percent(spark, run_disturbed):
    valid_rows = [make_transaction_row(line_no) for line_no in range(4)]
    batches = [
        create_transaction_batch(spark, "2024-06-02 23:59:59", *valid_rows),
        create_transaction_batch(
            spark,
            "2024-06-02 00:00:00",
            make_transaction_row(5, customer=None, day="?", amount="0"),
        ),
        create_transaction_batch(
            spark,
            "2020-01-01 12:00:00",
            *valid_rows[:3],
            make_transaction_row(6, quantity=None),
        ),
    ]
    job = run_disturbed(partial(QualityAlertStream, spark), batches)
    assert rows_of(job.result()) == [
        (date(2020, 1, 1), 4, 0, 1, 0, 1, True),
        (date(2024, 6, 2), 5, 1, 1, 1, 1, False),
    ]


def test_late_arrival_cutoff_is_6am_the_next_day(spark, run_disturbed):
    batches = [
        create_transaction_batch(
            spark,
            "2024-03-06 05:59:59",
            make_transaction_row(1),
            make_transaction_row(2, day="2024-03-09"),
        ),
        create_transaction_batch(
            spark,
            "2024-03-06 06:00:00",
            make_transaction_row(3),
            make_transaction_row(4, day=None),
        ),
        create_transaction_batch(
            spark, "2024-03-20 01:00:00", make_transaction_row(5, amount="-4")
        ),
    ]
    job = run_disturbed(partial(LateArrivalStream, spark), batches)
    assert rows_of(job.result()) == [
        (date(2024, 3, 5), 3, 2, 10, 15),
        (date(2024, 3, 9), 1, 0, 0, -3),
    ]
    assert rows_of(job.warehouse.read(job.LATE_TABLE).select("line_no")) == [(3,), (5,)]


def test_delivery_files_are_ingested_once_in_any_order(spark, small_dir, run_disturbed):
    files_df = RetailData(spark, small_dir).table("delivery_files")
    job = run_disturbed(
        partial(DeliveryStream, spark), split_into_micro_batches(files_df, "file_id")
    )
    expected = plain_python.delivery_progress(plain_python.delivery_files(small_dir))
    assert_same_rows(job.result(), expected)
    warehouse = job.warehouse
    staged_count = sum(
        warehouse.read(f"staged_{table}").count() for table in INPUT_COLUMNS
    )
    assert staged_count == sum(row[4] for row in expected)
    assert (
        warehouse.read(REJECTED_FILES_TABLE).count()
        == sum(row[3] for row in expected)
        > 0
    )


def test_backlog_processing_respects_max_files_per_batch(spark, tmp_path):
    df = create_df(
        spark,
        "raw_transactions",
        [make_transaction_row(line_no) for line_no in range(30)],
    )
    df.repartition(3).write.parquet(str(tmp_path / "landing"))
    job = LateArrivalStream(
        spark, tmp_path / "landing", tmp_path / "out", max_files_per_batch=1
    )
    job.catch_up()
    assert (job.warehouse.release, job.result().first().row_count) == (3, 30)
