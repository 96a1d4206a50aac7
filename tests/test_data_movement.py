"""Tests that bound shuffle volume, task size, storage and recomputation. All data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import movement
from tests.support import get_executed_plan, create_df, rows_of, write_inputs
from tillroll.learning.recommendations import product_recommendations
from tillroll.operators import frames, rejects, screening, sieve, tiles
from tillroll.operators.identity import near_duplicate_emails
from tillroll.operators.profiling import column_profile
from tillroll.operators.repairs import cell_repair_suggestions
from tillroll.plans import ledger
from tillroll.plans.batch_load import load_tables
from tillroll.plans.daily_run import DailyRun
from tillroll.plans.incremental import revenue_increments
from tillroll.plans.quarantine import load_with_quarantine, replay_quarantine
from tillroll.plans.retail_data import RetailData
from tillroll.session import settings
from tillroll.sources.csv_lines import read_records
from tillroll.sources.warehouse import Warehouse, publish_table
from tillroll.streaming import transactions
from tillroll.streaming.orphans import OrphanRecoveryStream

TRANSACTION_COUNT = 6000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(screening, "MIN_SCREENED_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Build sales data with 1% each of duplicates, spelled-out quantities and unknown customers."""
    data_dir = tmp_path_factory.mktemp("mostly-sound")
    last_name_expr = "translate(string(id % 980), '0123456789', 'bcdfghjklm')"
    tables = {
        "raw_customers": spark.range(990, numPartitions=2).selectExpr(
            "id AS customer_id",
            "'Ann' AS first_name",
            f"{last_name_expr} AS last_name",
            "left(md5(string(id % 985)), 16) || if(id = 989, 'x', '') || '@a.test' AS email",
            "'2020-01-01' AS registration_date",
        ),
        "raw_products": spark.range(61, numPartitions=1).selectExpr(
            "id AS product_id",
            "'Kite' AS product_name",
            "'Toys' AS category",
            "'5' AS price",
        ),
        "raw_transactions": spark.range(TRANSACTION_COUNT, numPartitions=2)
        .selectExpr(
            "id", f"if(id % 100 = 1, (id + 2001) % {TRANSACTION_COUNT}, id) AS n"
        )
        .selectExpr(
            "id AS line_no",
            "id AS transaction_id",
            "n % 1000 AS customer_id",
            "n % 61 AS product_id",
            "string(DATE '2024-03-01' + int(n % 40)) AS transaction_date",
            "if(id % 100 = 50, 'two', '1') AS quantity",
            "string(20 + n % 37) AS amount",
            "TIMESTAMP_NTZ '2024-05-01 00:00:00' AS received_at",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return RetailData(spark, str(data_dir))


def test_load_shuffles_only_duplicate_and_orphan_candidates(data, tmp_path):
    with movement.recorded_writes() as writes:
        tables = load_tables(data.raw, str(tmp_path))
    assert (
        0
        < movement.count_shuffled_rows(writes, "amount", "product_id")
        < TRANSACTION_COUNT / 4
    )
    assert rows_of(tables.transactions.drop("received_at")) == rows_of(
        data.transactions
    )


def test_tables_use_high_compression_unless_session_sets_codec(spark, tmp_path):
    def publish_and_get_size(name):
        publish_table(session.range(100_000, numPartitions=1), tmp_path, name)
        return sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))

    session = spark.newSession()
    default_size = publish_and_get_size("default")
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert default_size < publish_and_get_size("snappy") / 2


def test_partition_count_scales_with_recommendation_candidates(data, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 2000)
    result_df = product_recommendations(data.facts, date(2024, 10, 1))
    candidate_shuffles = [
        s
        for s in movement.collect_shuffles(result_df)
        if {"customer_id", "rank"} <= set(s.columns)
    ]
    assert candidate_shuffles and all(
        s.rows / s.partitions <= 2000 for s in candidate_shuffles
    )
    assert result_df.count() == 10 * data.customer_revenue.count()
    assert result_df.join(data.facts, ["customer_id", "product_id"]).isEmpty()


def test_quarantine_replay_does_not_shuffle_stored_transactions(
    data, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 10)
    load_with_quarantine(data.raw_transactions, data.customers, data.products, tmp_path)
    with movement.recorded_writes() as writes:
        changes_df = replay_quarantine(
            cell_repair_suggestions(data.raw_transactions), tmp_path
        )
    assert (
        max(
            s.rows
            for s in movement.find_shuffles_with_columns(writes, "transaction_id")
        )
        < TRANSACTION_COUNT / 10
    )
    assert (
        changes_df.filter("outcome_after = 'loaded'").count() == TRANSACTION_COUNT / 100
    )


def test_single_multiline_record_does_not_shuffle_all_record_text(spark, tmp_path):
    expected = ["id,name", *(f"{n},plain" for n in range(2000))]
    expected[700] = '7,"three\nshort\nlines"'
    (tmp_path / "names.csv").write_text("\n".join(expected))
    records_df = read_records(spark, str(tmp_path))
    assert (
        0
        < sum(
            s.rows for s in movement.collect_shuffles(records_df) if "text" in s.columns
        )
        < 200
    )
    assert [record for _, _, record in rows_of(records_df)] == expected


def test_profile_aggregates_columns_separately_without_sorting(data):
    profile_df = column_profile(data.raw)
    assert (
        max(shuffle.rows for shuffle in movement.collect_shuffles(profile_df))
        == TRANSACTION_COUNT
    )
    assert "Sort [" not in get_executed_plan(profile_df)
    assert (
        "transactions",
        "quantity",
        TRANSACTION_COUNT,
        0,
        2,
        1,
        3,
        "1",
        5940,
    ) in rows_of(profile_df)


def test_orphan_recovery_shuffles_large_batch_once(data, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "LARGE_BATCH_ROWS", 500)
    monkeypatch.setattr(sieve, "MAX_BROADCAST_KEYS", 500)
    landing_dir, output_dir, customers_dir = (
        str(tmp_path / name) for name in ("in", "out", "customers")
    )
    data.raw_transactions.write.parquet(landing_dir)
    data.raw_customers.write.parquet(customers_dir)
    job = OrphanRecoveryStream(landing_dir, output_dir, customers_dir, data.products)
    with movement.recorded_writes() as writes:
        job.catch_up()
    assert 0 < movement.count_shuffled_rows(writes, "amount") < 1.25 * TRANSACTION_COUNT
    assert rows_of(job.transactions()) == rows_of(data.transactions)


def test_segment_upgrade_stream_computes_running_totals_once(data, tmp_path):
    data.raw_transactions.write.parquet(landing_dir := str(tmp_path / "in"))
    parent_tables = data.customers, data.products
    job = transactions.SegmentUpgradeStream(
        landing_dir, str(tmp_path / "out"), *parent_tables
    )
    with movement.recorded_writes() as writes:
        job.catch_up()
    assert (
        movement.count_shuffled_rows(writes, "_slice", "line_no")
        == data.transactions.count()
    )
    upgraded_df = (
        job.result().filter("customer_segment = 'High Value'").select("customer_id")
    )
    high_value_df = data.customer_revenue.filter("total_amount >= 200").select(
        "customer_id"
    )
    assert rows_of(upgraded_df) == rows_of(high_value_df) != []


def test_email_keys_are_shuffled_once_with_bounded_partition_size(data, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 1000)
    with movement.recorded_writes() as writes:
        pairs_df = near_duplicate_emails(data.customers)
    assert all(
        s.rows / s.partitions <= 1000
        for s in movement.find_shuffles_with_columns(writes, "rest")
    )
    assert 0 < movement.count_shuffled_rows(writes, "rest") < 9 * 990
    [pair] = pairs_df.collect()
    assert pair.email_b == pair.email_a.replace("@", "x@")


def test_get_rejected_rows_does_not_shuffle_loaded_rows(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "LARGE_BATCH_ROWS", 500)
    inputs = data.raw_transactions, data.customers, data.products
    entries = ledger.TransactionLedger(Warehouse(spark, tmp_path)).merge(*inputs)
    rejected_df = ledger.get_rejected_rows(data.raw_transactions, entries)
    shuffled_row_count = sum(
        s.rows for s in movement.collect_shuffles(rejected_df) if "amount" in s.columns
    )
    assert 0 < shuffled_row_count < TRANSACTION_COUNT / 10
    expected_df = rejects.get_quarantined_rows(rejects.classify_transactions(*inputs))
    assert rows_of(rejected_df) == rows_of(expected_df)


def test_batch_revenue_is_aggregated_once(spark, data, tmp_path, monkeypatch):
    evaluation_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def count_evaluation(customer_id):
        evaluation_count.add(1)
        return customer_id

    def instrumented_increments(entries):
        return revenue_increments(entries).withColumn(
            "customer_id", count_evaluation("customer_id")
        )

    monkeypatch.setattr(transactions, "revenue_increments", instrumented_increments)
    data.raw_transactions.write.parquet(landing_dir := str(tmp_path / "in"))
    parent_tables = data.customers, data.products
    job = transactions.CustomerRevenueStream(
        landing_dir, str(tmp_path / "out"), *parent_tables
    )
    job.open_with(data.customer_revenue.filter("customer_id < 10"))
    job.catch_up()
    assert evaluation_count.value == data.customer_revenue.count()
    assert rows_of(job.result().drop("customer_segment")) == rows_of(
        data.customer_revenue
    )


def test_daily_run_result_does_not_rescan_output_tables(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        customers=[(1, "Ann", "Lee", "ann@a.test", "2020-01-01")],
        products=[(10, "Kite", "Toys", "5")],
        transactions=[(100, 1, 10, "2024-03-05", "1", "5")],
    )
    target_dirs = str(tmp_path / "out"), str(tmp_path / "archive")
    result_df = DailyRun(spark, date(2025, 1, 1), input_dir, *target_dirs).attempt()
    assert not any(target_dirs[0] in file for file in result_df.inputFiles())
    assert rows_of(
        result_df.select("transactions_count", "total_revenue", "passed")
    ) == [(1, 5, True)]


def test_load_with_quarantine_shuffles_only_duplicate_and_orphan_candidates(
    data, tmp_path
):
    inputs = data.raw_transactions, data.customers, data.products
    with movement.recorded_writes() as writes:
        quarantined_df = load_with_quarantine(*inputs, tmp_path)
    assert (
        0
        < movement.count_shuffled_rows(writes, "amount", "product_id")
        < TRANSACTION_COUNT / 2
    )
    expected_df = rejects.get_quarantined_rows(rejects.classify_transactions(*inputs))
    assert rows_of(quarantined_df) == rows_of(expected_df)
