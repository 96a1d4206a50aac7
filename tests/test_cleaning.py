"""Tests for deduplication, referential integrity and rejected-row reporting on small inputs."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, make_transaction_row, rows_of
from tillroll.operators import cleaning, integrity, rejects
from tillroll.operators.validation import ValidationError
from tillroll.plans.quarantine import load_with_quarantine
from tillroll.sources.warehouse import Warehouse


@pytest.fixture
def parents(spark):
    return (
        create_df(spark, "customer_id bigint", [(1,), (1,), (None,)]),
        create_df(spark, "product_id bigint", [(10,), (10,), (None,)]),
    )


def get_clean_line_numbers(spark, rows):
    clean_df = cleaning.clean_transactions(create_df(spark, "raw_transactions", rows))
    return sorted(row.line_no for row in clean_df.collect())


def test_deduplication_compares_parsed_values_and_keeps_lowest_line_number(spark):
    duplicates = [
        make_transaction_row(9),
        make_transaction_row(4, day="2024-3-5", amount="1e1", quantity="7"),
        make_transaction_row(6),
    ]
    assert get_clean_line_numbers(spark, duplicates) == [4]


def test_deduplication_treats_null_ids_as_equal(spark):
    assert get_clean_line_numbers(
        spark,
        [
            make_transaction_row(1, customer=None),
            make_transaction_row(2, customer=None),
        ],
    ) == [1]


@pytest.mark.parametrize("quantity", ["0", None, "1.5"])
def test_valid_duplicates_are_dropped_when_first_occurrence_is_invalid(spark, quantity):
    duplicates = [make_transaction_row(1, quantity=quantity), make_transaction_row(2)]
    assert get_clean_line_numbers(spark, duplicates) == []
    report_df = rejects.duplicate_transactions(
        create_df(spark, "raw_transactions", duplicates)
    )
    assert rows_of(report_df) == [(2, 1002, 1, 1001, 2, True, True)]


def test_extra_columns_come_from_first_occurrence(spark):
    raw_df = create_df(
        spark, "raw_transactions", [make_transaction_row(2), make_transaction_row(1)]
    )
    extended_df = raw_df.withColumn(
        "till no.", F.concat(F.lit("till "), F.col("line_no").cast("string"))
    )
    assert cleaning.clean_transactions(extended_df).first()["till no."] == "till 1"


def test_null_keys_do_not_match_and_duplicate_parent_keys_do_not_fan_out(
    spark, parents
):
    rows = [
        make_transaction_row(1),
        make_transaction_row(2, customer=None),
        make_transaction_row(3, customer=7, product=None),
    ]
    clean_df = cleaning.clean_transactions(create_df(spark, "raw_transactions", rows))
    assert [
        row.line_no
        for row in integrity.filter_valid_transactions(clean_df, *parents).collect()
    ] == [1]
    assert rows_of(integrity.integrity_report(clean_df, *parents)) == [(2, 1, 1, 3)]


def test_quarantine_reports_first_failed_rule_and_preserves_raw_values(
    spark, parents, tmp_path
):
    rows_by_reason = {
        "invalid_date": make_transaction_row(2, day="N/A", quantity="0"),
        "duplicate": make_transaction_row(3, quantity="0"),
        "invalid_quantity": make_transaction_row(4, quantity="two", amount="-1"),
        "invalid_amount": make_transaction_row(5, amount="$5", customer=7),
        "orphan_customer": make_transaction_row(6, customer=7, product=70),
        "orphan_product": make_transaction_row(7, product=70),
    }
    raw_df = create_df(
        spark, "raw_transactions", [make_transaction_row(1), *rows_by_reason.values()]
    )
    quarantined_df = load_with_quarantine(raw_df, *parents, str(tmp_path))
    assert rows_of(quarantined_df) == [
        (*row[:7], reason) for reason, row in rows_by_reason.items()
    ]
    loaded_df = Warehouse(spark, tmp_path).read("transactions")
    assert rows_of(loaded_df.select("line_no", "amount")) == [(1, Decimal(10))]


def test_quarantine_is_not_published_if_row_counts_do_not_reconcile(
    spark, parents, tmp_path, monkeypatch
):
    monkeypatch.setattr(rejects, "loaded_rows", lambda outcomes: outcomes.limit(0))
    raw_df = create_df(spark, "raw_transactions", [make_transaction_row(1)])
    with pytest.raises(ValidationError, match="outputs_add_up_to_input"):
        load_with_quarantine(raw_df, *parents, str(tmp_path))
    assert Warehouse(spark, tmp_path).tables == {}
