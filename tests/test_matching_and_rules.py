"""Tests for fuzzy account matching and rule suggestions. All names and emails are fictional."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tests.datasets import write_tables
from tests.support import make_transaction_row
from tillroll.plans.reports import SUGGESTED_RULES_FILE
from tillroll.plans.retail_data import RetailData
from tillroll.queries.customers import fuzzy_customer_matching
from tillroll.queries.quality import validation_rule_suggestions

PLACEHOLDER_EMAIL = "none@shop.example"

# Accounts with the same customer_id // 10 belong to the same person.
ACCOUNTS = [
    (10, "Mira", "Holt", "mira.holt@post.example", "2021-01-01"),
    (11, None, "HOLT ", "Mira.Holt@post.example", "2022-01-01"),
    (12, "N/A", "Holdt", "mira.holdt@post.example", "2023-01-01"),
    (20, "Jon", "Reed", "jon.reed7305@post.example", "2021-01-01"),
    (21, "jon", "Reed", "jon_reed7305@work.example", "2021-01-01"),
    (30, "Jon", "Reed", "reedy@post.example", "2021-01-01"),
    (40, "Ida", "Berg", "ida@post.example", "2021-01-01"),
    (41, "Ida", "Berg", PLACEHOLDER_EMAIL, "2024-01-01"),
    (50, "Ida", "Falk", PLACEHOLDER_EMAIL, "2021-01-01"),
    (60, "Ida", "Gran", PLACEHOLDER_EMAIL, "2021-01-01"),
    (70, "Tom", "Gran", PLACEHOLDER_EMAIL, "2021-01-01"),
    (80, "Tom", "Wahl", PLACEHOLDER_EMAIL, "2021-01-01"),
    (90, "Ada", "Lund", "ada@post.example", "2021-01-01"),
    (100, None, None, "x1@post.example", "2021-01-01"),
    (110, None, None, "x2@post.example", "2021-01-01"),
    (120, "Jon", "Smith", "jon.smith@post.example", "2021-01-01"),
    (130, "Jan", "Smith", "jan.smith@post.example", "2021-01-01"),
    (140, "Dan", "Smith", "dan.smith@post.example", "2021-01-01"),
    (150, "Wei", "Li", "wei.li@a.example", "2021-01-01"),
    (160, "Wei", "Li", "wei.li@b.example", "2021-01-01"),
    (170, "Katherine", "Oram", "katherine.oram@post.example", "2021-01-01"),
    (171, "Katharine", "Oram", "katharine.oram@post.example", "2022-01-01"),
    (180, "Maria", "Bell", "bells@post.example", "2021-01-01"),
    (190, "Mario", "Bell", "bells@post.example", "2021-01-01"),
    (200, None, "Bell", "bells@post.example", "2021-01-01"),
    *(
        (1000 + 10 * n, f"Su{a}{b}n", "Kim", f"kim{n}@post.example", "2021-01-01")
        for n, (a, b) in enumerate(product("abcdefghij", "abcdefghijklmnopqrst"))
    ),
    (None, "Mira", "Holt", "mira.holt@post.example", "2021-01-01"),
]


@pytest.fixture(scope="module")
def matches(spark, tmp_path_factory):
    milk_buyers = [10, 12, 20, 30, 150, 160, *range(1000, 3000, 10)]
    purchases = [*product([40, 41], [1, 3, 4]), *product(milk_buyers, [2])]
    product_names = ["Oboe reed", "Milk", "Cork grease", "Reed knife"]
    data_dir = write_tables(
        tmp_path_factory.mktemp("people"),
        raw_customers=ACCOUNTS,
        raw_products=[
            (n, name, "Any", "10") for n, name in enumerate(product_names, 1)
        ],
        raw_transactions=[
            make_transaction_row(n, *ids) for n, ids in enumerate(purchases, 1)
        ],
    )
    return {
        row.customer_id: row
        for row in fuzzy_customer_matching(spark, data_dir).collect()
    }


def test_merges_duplicate_accounts_without_false_matches(matches):
    master_ids = {customer_id: row.master_id for customer_id, row in matches.items()}
    assert master_ids == {row[0]: row[0] // 10 * 10 for row in ACCOUNTS if row[0]}


def test_each_match_reports_its_matching_rule(matches):
    assert {
        customer_id: matches[customer_id].matched_by
        for customer_id in (10, 12, 21, 30, 41)
    } == {
        10: "same_email",
        12: "similar_email",
        21: "same_mailbox",
        30: None,
        41: "shared_purchases",
    }


def test_master_record_has_latest_known_values_and_total_revenue(matches):
    latest_values = ("Mira", "Holdt", "mira.holdt@post.example")
    assert matches[11][3:] == (*latest_values, date(2021, 1, 1), 3, Decimal(20), 2)
    assert matches[41].email == "ida@post.example"


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_master_records_reconcile_with_source_ids_and_revenue(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    data = RetailData(spark, data_dir)
    rows = fuzzy_customer_matching(spark, data_dir).collect()
    customer_ids = {row.customer_id for row in data.customers.collect()} - {None}
    assert sorted(row.customer_id for row in rows) == sorted(customer_ids)
    master_records = [row for row in rows if row.customer_id == row.master_id]
    revenue = sum(row.amount for row in data.transactions.collect())
    assert sum(row.total_amount for row in master_records) == revenue


def test_rule_suggestions_tolerate_and_count_rare_violations(spark, tmp_path):
    customers = [
        (n, "Al", None, f"al{n}@shop.example", f"202{n % 3}-01-01") for n in range(197)
    ]
    customers += [
        (0, "Al", "Ek", "broken", "1900-01-01"),
        (None, "NA", None, "broken", "soon"),
    ]
    purchases = [
        make_transaction_row(n, customer=n // 2, amount=f"{20 + n % 50}.50")
        for n in range(400)
    ]
    data_dir = write_tables(
        tmp_path, raw_customers=customers, raw_transactions=purchases
    )

    suggestions = validation_rule_suggestions(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    violations = {
        f"{row.table_name}: {row.rule}": row.violations for row in suggestions
    }
    assert (
        violations.items()
        >= {
            "customers: customer_id is unique": 1,
            "customers: customer_id is not missing": 1,
            "customers: email is an email address": 2,
            "customers: registration_date is a date": 1,
            "customers: registration_date has a year from 2020 to 2022": 1,
            "transactions: quantity is a whole number": 0,
            "transactions: amount is a number": 0,
            "transactions: amount has a value from 10 to 100": 0,
            "transactions: customer_id occurs in customers.customer_id": 6,
        }.items()
    )
    assert "customers: last_name is not missing" not in violations
    assert "transactions: customer_id is unique" not in violations
    report = (tmp_path / "out" / SUGGESTED_RULES_FILE).read_text()
    assert all(row.rule in report for row in suggestions)


def test_rule_suggestions_on_edge_case_and_empty_tables(spark, awkward_dir, empty_dir):
    supports = [
        row.support for row in validation_rule_suggestions(spark, awkward_dir).collect()
    ]
    assert 0.9 <= min(supports) <= max(supports) <= 1
    assert validation_rule_suggestions(spark, empty_dir).isEmpty()
