"""Key prefiltering is an optimization and must never change results."""

import pytest

from tests.support import rows_of
from tillroll.operators import rejects, screening, sieve
from tillroll.plans import ledger
from tillroll.plans.retail_data import RetailData
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(autouse=True)
def screening_any_number_of_rows(monkeypatch):
    monkeypatch.setattr(screening, "MIN_SCREENED_ROWS", 0)


@pytest.mark.parametrize("words", [1, 100_000])
def test_prefiltering_preserves_results_regardless_of_filter_saturation(
    spark, awkward_dir, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_KEYS", words)
    data = RetailData(spark, awkward_dir)
    raw_df = data.raw_transactions.withColumnRenamed("received_at", "seen at.")
    inputs = raw_df, data.customers, data.products
    expected = rows_of(rejects.deduplicate_and_flag_purchases(*inputs))
    assert (
        rows_of(rejects.deduplicate_and_flag_purchases(*inputs, screened=True))
        == expected
    )


@pytest.mark.parametrize("limit", [20, 1000])
def test_anti_join_keys_matches_left_anti_join(spark, monkeypatch, limit):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_KEYS", limit)
    df = spark.range(2000).selectExpr("nullif(id % 900, 7) AS key", "id")
    keys_df = spark.range(100).selectExpr("int(nullif(id % 90 * 7, 14)) AS key")
    assert rows_of(sieve.anti_join_keys(df, keys_df)) == rows_of(
        df.join(keys_df, "key", "left_anti")
    )


@pytest.mark.parametrize("limit", [20, 1000])
def test_rows_are_split_by_key_status(spark, monkeypatch, limit):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_KEYS", limit)
    df = spark.range(2000).selectExpr("nullif(id % 600, 7) AS key", "id")
    key_status_df = df.selectExpr("key", "key % 3 = 0 AS passed").distinct()
    passed_df, failed_df = sieve.split_by_key_status(df, key_status_df)
    assert rows_of(passed_df) == rows_of(df.filter("key % 3 = 0"))
    assert rows_of(failed_df) == rows_of(df.filter("key % 3 > 0 OR key IS NULL"))


def test_large_and_small_batch_paths_produce_same_ledger_entries(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def build_ledger_entries(subdir):
        transaction_ledger = ledger.TransactionLedger(
            Warehouse(spark, tmp_path / subdir)
        )
        for bucket in range(3):
            batch_df = data.raw_transactions.filter(
                f"pmod(hash(line_no), 3) = {bucket}"
            )
            transaction_ledger.merge(batch_df, data.customers, data.products)
        return rows_of(transaction_ledger.entries())

    data = RetailData(spark, awkward_dir)
    expected = build_ledger_entries("small")
    monkeypatch.setattr(ledger, "LARGE_BATCH_ROWS", 0)
    assert build_ledger_entries("large") == expected
