"""Check queries against hand-calculated results on a small synthetic dataset of boundary values."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.datasets import write_tables
from tests.support import assert_same_rows, make_transaction_row, rows_of
from tillroll.queries.catalogue import all_queries

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

# Customer, product, date, quantity and amount. Customers 1 to 4 total 1600, 200, 100 and 100.
SALES = [
    (1, 10, "2024-01-01", "1", "100"),
    (1, 10, "2024-01-07", "4", "200"),
    (1, 20, "2024-03-01", "1", "1300"),
    (2, 10, "2024-01-08", "9", "150"),
    (2, 10, "2024-02-04", "9", "49.99"),
    (2, 10, "2024-02-04", "9", "0.01"),
    (3, 10, "2024-02-05", "9", "100"),
    (4, 20, "2025-01-01", "1", "100"),
]
REJECTED_SALES = [
    (6, 10, "2024-01-02", "1", "5"),
    (6, 99, "2024-01-03", "1", "7"),
    (1, 10, "03/04/2024", "Two", "$5"),
    (1, 10, "13/13/2024", "1.5", "4,50"),
]
SNAPSHOTS = [
    *((day, 1, Decimal(100), 1) for day in (JANUARY, FEBRUARY)),
    (MARCH, 1, Decimal(200), 2),
    *((day, 2, Decimal("99.99"), 1) for day in (JANUARY, MARCH)),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    customers = [
        (n, "Al", "Ek", f"c{n}@shop.example", "2023-06-01") for n in (1, 2, 3, 4, 5, 5)
    ]
    customers += [
        (None, "Al", "Ek", "C1@shop.example", "2023-06-01"),
        (6, "Al", "Ek", "", ""),
    ]
    products = [
        (10, "Kite", "Toys", "100"),
        (20, "Saw", "Tools", "50"),
        (20, "Saw", "toys", "50"),
    ]
    headers = [
        f"product_id,product_name,category,{last}" for last in ("price", '"price"\r1')
    ]
    headers += [
        '\n price,category,product_id,"a,""b",category\n"',
        '"product_id\n',
        " \n",
        None,
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        raw_customers=customers,
        raw_products=products,
        raw_transactions=[
            make_transaction_row(n, *row)
            for n, row in enumerate(SALES + REJECTED_SALES)
        ],
        stored_revenue=[(1, Decimal(5), 1), (77, Decimal(5), 1)],
        revenue_archive=SNAPSHOTS,
        delivery_files=[
            (n, n, "products.csv", content) for n, content in enumerate(headers)
        ],
    )
    return lambda query_name: all_queries()[query_name](spark, data_dir)


def test_customer_profiles_round_the_mean_and_preserve_duplicate_customers(run):
    inactive_metrics = (0, 0, 0, date(2023, 6, 1), date(2023, 6, 1))
    assert [(row[0], *row[4:]) for row in rows_of(run("customer_profile"))] == [
        (1, 1600, 3, Decimal("533.33"), JANUARY, MARCH),
        (2, 200, 3, Decimal("66.67"), date(2024, 1, 8), date(2024, 2, 4)),
        (3, 100, 1, 100, date(2024, 2, 5), date(2024, 2, 5)),
        (4, 100, 1, 100, date(2025, 1, 1), date(2025, 1, 1)),
        *((customer_id, *inactive_metrics) for customer_id in (5, 5, None)),
    ]


def test_duplicate_product_counts_in_both_categories(run):
    expected = [("Toys", 4, 2000, 8, 250), ("Tools", 2, 1400, 2, 700)]
    assert run("category_revenue").collect() == expected


def test_audit_reports_only_injected_constraint_violations(run):
    audit_rows = rows_of(run("constraint_audit"))
    assert len(audit_rows) == 29
    assert [row for row in audit_rows if row[3]] == [
        ("customer_revenue", "foreign_key", "customer_id", 1),
        ("customers", "not_null", "customer_id", 1),
        ("customers", "unique", "customer_id", 1),
        ("customers", "unique", "email", 1),
        ("products", "unique", "product_id", 1),
    ]


def test_cube_counts_distinct_customers_and_uses_inclusive_segment_thresholds(run):
    metrics_by_group = {row[:3]: row[3:] for row in rows_of(run("revenue_cube"))}
    assert metrics_by_group["ALL", "ALL", "ALL"] == (2000, 8, 4)
    assert metrics_by_group["ALL", "ALL", "High Value"] == (1800, 6, 2)
    assert metrics_by_group["ALL", "Tools", "Medium Value"] == (100, 1, 1)
    assert metrics_by_group["2024-02", "Toys", "ALL"] == (150, 3, 2)
    assert ("ALL", "ALL", "Low Value") not in metrics_by_group


def test_rolling_windows_include_start_date_and_exclude_earlier_dates(run):
    assert [
        (str(day), *metrics) for day, *metrics in rows_of(run("rolling_daily_revenue"))
    ] == [
        ("2024-01-01", 100, 100, 100, 1),
        ("2024-01-07", 200, 300, 300, 1),
        ("2024-01-08", 150, 350, 450, 2),
        ("2024-02-04", 50, 50, 200, 1),
        ("2024-02-05", 100, 150, 150, 2),
        ("2024-03-01", 1300, 1300, 1450, 3),
        ("2025-01-01", 100, 100, 100, 1),
    ]


def test_customers_lapse_once_per_gap_and_not_after_the_last_month(run):
    assert rows_of(run("monthly_customer_movement")) == [
        ("2024-01", "new", 2, 450, 0),
        ("2024-02", "lapsed", 1, 0, 300),
        ("2024-02", "new", 1, 100, 0),
        ("2024-02", "retained", 1, 50, 150),
        ("2024-03", "lapsed", 2, 0, 150),
        ("2024-03", "returned", 1, 1300, 0),
        ("2024-04", "lapsed", 1, 0, 1300),
        ("2025-01", "new", 1, 100, 0),
    ]


def test_rfm_scores_count_strictly_lower_ranked_customers_and_exclude_run_date(run):
    assert rows_of(run("customer_rfm_scores")) == [
        (1, 306, 3, 1600, 4, 4, 4),
        (2, 332, 2, 200, 1, 2, 2),
        (3, 331, 1, 100, 2, 1, 1),
    ]


def test_abc_class_boundaries_are_inclusive_at_80_and_95_percent(run):
    assert rows_of(run("revenue_concentration")) == [
        (1, 1600, 1600, 0.8, "A"),
        (2, 200, 1800, 0.9, "B"),
        (3, 100, 1900, 0.95, "B"),
        (4, 100, 2000, 1.0, "C"),
    ]


def test_drift_groups_tied_amounts(run):
    assert_same_rows(run("amount_drift"), [("Toys", "2024-02", 3, 3, 2 / 3)])


def test_elasticity_includes_amounts_from_half_to_twice_the_list_price(run):
    slope = math.log(4) / math.log(0.5)
    assert_same_rows(
        run("price_elasticity"), [("Tools", 1, None, None), ("Toys", 2, slope, 0.0)]
    )


def test_snapshot_gap_appears_in_migration_history_and_completeness_reports(run):
    low_revenue = Decimal("99.99")
    assert rows_of(run("segment_migration")) == [
        (JANUARY, FEBRUARY, "Low Value", "Absent", 1, -low_revenue),
        (JANUARY, FEBRUARY, "Medium Value", "Medium Value", 1, 0),
        (FEBRUARY, MARCH, "Absent", "Low Value", 1, low_revenue),
        (FEBRUARY, MARCH, "Medium Value", "High Value", 1, 100),
    ]
    assert rows_of(run("revenue_history_intervals")) == [
        (1, JANUARY, MARCH, 100, 1),
        (1, MARCH, None, 200, 2),
        (2, JANUARY, FEBRUARY, low_revenue, 1),
        (2, MARCH, None, low_revenue, 1),
    ]
    assert rows_of(run("snapshot_completeness")) == [
        (JANUARY, 2, 2, 0, 0, True),
        (FEBRUARY, 1, 2, 1, 0, False),
        (MARCH, 2, 2, 0, 0, True),
    ]


def test_transaction_missing_both_parents_is_not_attributed_solely_to_either(run):
    assert run("missing_parents").collect() == [
        ("customers", 6, "removed", 2, 12, 5, date(2024, 1, 3)),
        ("products", 99, "unknown", 1, 7, 0, date(2024, 1, 3)),
    ]


def test_repairs_are_suggested_only_for_recognized_formats(run):
    assert rows_of(run("cell_repair_suggestions")) == [
        (10, "amount", "$5", "currency_sign", "5.00"),
        (10, "quantity", "Two", "number_word", "2"),
        (10, "transaction_date", "03/04/2024", "month_first", "2024-03-04"),
        (11, "amount", "4,50", "decimal_comma", "4.50"),
    ]
    assert rows_of(run("quarantine_replay")) == [
        (10, 3, "invalid_date", "loaded", 5),
        (11, 1, "invalid_date", "invalid_date", 0),
    ]


def test_layout_drift_ignores_redundant_quotes_and_malformed_data_rows(run):
    drifted_header = ' price,category,product_id,"a,""b",category'
    assert [row[1:] for row in rows_of(run("delivery_layout_drift"))] == [
        (
            drifted_header,
            1,
            ["product_name", "price"],
            [" price", 'a,"b', "category"],
            True,
        ),
        ("product_id,product_name,category,price", 2, [], [], False),
    ]
