"""Small test datasets. All names, email addresses and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillroll.schemas import TABLE_SCHEMAS

# Minimal retail dataset: customer 2 has an invalid email, product 12 has an invalid price, and
# transaction 4 duplicates transaction 1. The two customers' mean revenue, 70.125, is a rounding tie.
SHOP_TABLES = {
    "customers": [
        (1, "Ana", "Voss", "ana@shop.example", "2023-01-15"),
        (2, "Bo", "Lind", "bo@nowhere", "2023-02-01"),
        (3, "NA", 'Kay, "K"\nJr', "kay@shop.example", "2023-3-9 08:30:00"),
        (4, "Dee", "Moor", "dee@shop.example", "2023-04-01"),
    ],
    "products": [
        (10, "Stapler", "office_supplies", "12.50"),
        (11, "", " toys\t", "2e1"),
        (12, "Kite", "Toys", "$5"),
    ],
    "transactions": [
        (1, 1, 10, "2024-01-05", "2", "25.00"),
        (2, 2, 10, "2024-01-06", "1", "12.50"),
        (3, 3, 11, "2024-02-30", "1", "20.00"),
        (4, 1, 10, "2024-1-5", "2", "25"),
        (5, 3, 11, "2024-02-10", "5", "100.00"),
        (6, 1, 12, "2024-02-11", "1", "5.00"),
        (7, 1, 11, "2024-03-01", "1", "15.25"),
    ],
}
EXPECTED_SHOP_REVENUE = [(1, Decimal("40.25"), 2), (3, Decimal("100.00"), 1)]

_NAMES = [
    "Ana",
    "bo",
    " Cy ",
    "O'Dell",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
]
_NAMES += ["Ирина", "李", "\U0001f600", "  ", "#1", "lone\rcr", "NA", "null", "", None]
_BAD_EMAILS = [
    "a@b",
    "@b.example",
    " a@b.example",
    "a@b.example\r",
    "é@b.example",
    "plain",
]
_BAD_EMAILS += ["N/A", None]
_BAD_DATES = [
    "2023-02-29",
    "2024-13-01",
    "2024",
    " 2024-01-05",
    "0000-01-01",
    "05/01/2024",
    "nan",
]
_BAD_DATES += [None, "20240105", "2024-01-05T10:00", "31.01.2024", "13/13/2024"]
_BOUNDARY_DATES = ["0001-01-01", "1582-10-10", "1970-01-01", "2099-12-31", "9999-12-31"]
_BAD_NUMBERS = [
    "0",
    "-3",
    "0.004",
    "$5",
    "4,50",
    "inf",
    "two",
    "1e9",
    "١٢",
    "NULL",
    "",
    None,
]
_CATEGORIES = [
    "Toys",
    "toys",
    "\ttOYS\xa0",
    "OFFICE_SUPPLIES",
    "office supplies",
    "men's wear",
]
_CATEGORIES += ["3d-printers", "игры", "文具", "  ", "N/A", None]
_PRODUCT_NAMES_BY_CATEGORY = {
    "Toys": ["Kite", "Yoyo"],
    "Tools": ["Saw", "Drill"],
    "Pantry": ["Rice", "Tea"],
    "Cycling": ["Bell", "Pump"],
}


def write_tables(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with many nulls, duplicates, extreme values, hot keys and late arrivals."""
    rng = random.Random(seed)
    transactions = _generate_edge_case_transactions(rng)
    snapshot_dates = [
        date(2024, 3, 1),
        date(2024, 6, 15),
        date(2024, 9, 1),
        date(2025, 1, 1),
    ]
    totals = [
        Decimal(text)
        for text in ("0.00", "99.99", "100.00", "100.00", "100.00", "200.00")
    ]
    return {
        "raw_customers": _generate_edge_case_customers(rng),
        "raw_products": _generate_edge_case_products(rng),
        "raw_transactions": transactions,
        "stored_revenue": [
            (n, rng.choice(totals), rng.randint(1, 3)) for n in range(-2, 90, 2)
        ],
        "revenue_archive": [
            (snapshot_date, n, rng.choice(totals), rng.choice([1, 1, 1, 2]))
            for snapshot_date in snapshot_dates
            for n in range(1, 50)
            if rng.random() < 0.8
        ],
        "transaction_reviews": [
            (rng.choice(transactions)[0], rng.choice([True, False, False, None]))
            for _ in range(400)
        ],
    }


def generate_patterned_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate retail data with learnable patterns, plus the edge-case customers and products.

    Each customer buys from one category at a low or high rate, and more often on weekends; two
    thirds churn early. Product names predict categories. About 5% of amounts are off by a factor
    of ten, and reviews usually flag these anomalies.
    """
    rng = random.Random(seed)
    products = [
        (
            1000 + n,
            f"{rng.choice(['Red', 'Blue'])} {rng.choice(names)} {n}",
            category,
            "10",
        )
        for n, (category, names) in enumerate(
            [*_PRODUCT_NAMES_BY_CATEGORY.items()] * 40
        )
    ]
    customers, transactions, reviews = [], [], []
    for customer_id in range(1000, 1240):
        customers.append(
            (customer_id, "Al", "Ek", f"c{customer_id}@shop.example", "2022-01-01")
        )
        preferred_products = products[
            rng.randrange(len(_PRODUCT_NAMES_BY_CATEGORY)) :: len(
                _PRODUCT_NAMES_BY_CATEGORY
            )
        ]
        purchase_rate = rng.choice([0.04, 0.16])
        for day_offset in range(366 if customer_id % 3 == 0 else rng.randint(30, 200)):
            timestamp = datetime(2024, 1, 1, 12) + timedelta(day_offset)
            if rng.random() < purchase_rate * (3 if timestamp.weekday() >= 5 else 1):
                line_no = len(transactions)
                quantity = rng.randint(1, 3)
                is_anomaly = rng.random() < 0.05
                amount = 10 * quantity * (rng.choice([0.1, 10]) if is_anomaly else 1)
                raw_date = _maybe_inject_edge_case(
                    rng, str(timestamp.date()), _BAD_DATES + _BOUNDARY_DATES, 0.02
                )
                raw_fields = (
                    raw_date,
                    _maybe_inject_edge_case(rng, str(quantity), _BAD_NUMBERS, 0.02),
                    str(amount),
                )
                product_id = _maybe_inject_edge_case(
                    rng, rng.choice(preferred_products)[0], [None, 1], 0.02
                )
                transactions.append(
                    (line_no, None, customer_id, product_id, *raw_fields, timestamp)
                )
                reviews.append(
                    (line_no, _maybe_inject_edge_case(rng, is_anomaly, [None, False]))
                )
    return {
        "raw_customers": customers + _generate_edge_case_customers(rng),
        "raw_products": products + _generate_edge_case_products(rng),
        "raw_transactions": transactions,
        "transaction_reviews": rng.choices(reviews, k=len(reviews) // 2),
    }


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: Sequence, probability: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_edge_case_customers(rng: random.Random) -> list[tuple]:
    rows = [(1, "Walk", "In", "till@shop.example", "2020-01-01")]
    for _ in range(110):
        local_part = rng.choice(["user", "User", "uuser", "usr"]) + str(
            rng.randint(1, 25)
        )
        email = (
            f"{local_part}@{rng.choice(['shop', 'Mail'])}.example"
            + _maybe_inject_edge_case(rng, "", ["\n"])
        )
        raw_date = f"2024-{rng.randint(1, 6)}-{rng.randint(1, 28)}"
        raw_date += _maybe_inject_edge_case(
            rng, "", [" 23:59:59", "T00:00:00", " 24:00:00", " 7:00"], 0.2
        )
        rows.append(
            (
                _maybe_inject_edge_case(rng, rng.randint(-2, 70), [None, 2**63 - 1]),
                rng.choice(_NAMES),
                rng.choice(_NAMES),
                _maybe_inject_edge_case(rng, email, _BAD_EMAILS),
                _maybe_inject_edge_case(rng, raw_date, _BAD_DATES + _BOUNDARY_DATES),
            )
        )
    return rows + rng.sample(rows, 10)


def _generate_edge_case_products(rng: random.Random) -> list[tuple]:
    rows = [(1, "Best Seller", "Toys", "10")]
    for _ in range(50):
        price = rng.choice(["10", " 12.5 ", "+25.00", "5e1", "0.005", "99999999.99"])
        rows.append(
            (
                _maybe_inject_edge_case(rng, rng.randint(-1, 30), [None]),
                rng.choice(_NAMES),
                rng.choice(_CATEGORIES),
                _maybe_inject_edge_case(rng, price, _BAD_NUMBERS),
            )
        )
    return rows + rng.sample(rows, 5)


def _generate_edge_case_transactions(rng: random.Random) -> list[tuple]:
    purchases = [(1, 1, "2024-06-30", "10.00")] * 300
    for _ in range(450):
        random_customer_id = _maybe_inject_edge_case(
            rng, rng.randint(-2, 60), [None, 2**63 - 1]
        )
        customer_id = rng.choice([1, random_customer_id, random_customer_id])
        purchase_date = date(2023, 10, 1) + timedelta(rng.randint(0, 460))
        raw_date = _maybe_inject_edge_case(
            rng, purchase_date.isoformat(), _BAD_DATES + _BOUNDARY_DATES
        )
        for _ in range(rng.randint(1, 5)):
            product_id = rng.choice(
                [
                    1,
                    rng.randint(2, 4),
                    _maybe_inject_edge_case(rng, rng.randint(-1, 32), [None]),
                ]
            )
            amount = rng.choice(
                ["5", "10.00", "12.5", "1250E-2", "20", "25.005", "50", "100"]
            )
            amount = _maybe_inject_edge_case(
                rng, amount, [*_BAD_NUMBERS, "900", "7000", "99999999.99"]
            )
            purchases.append((customer_id, product_id, raw_date, amount))
    purchases += rng.sample(purchases, 400)
    edge_case_quantities = [*_BAD_NUMBERS, "1.5", "99999999"]
    # Arrival time is independent of line number, so originals often arrive after their duplicates.
    line_numbers = rng.sample(range(-50, 10**6), len(purchases))
    return [
        (
            line_no,
            _maybe_inject_edge_case(rng, rng.randint(1, 3000), [None]),
            customer_id,
            product_id,
            purchase_date,
            _maybe_inject_edge_case(
                rng, rng.choice(["1", "2", " 3", "4.0"]), edge_case_quantities, 0.2
            ),
            amount,
            datetime(2024, 3, 1) + timedelta(hours=6 * rng.randint(0, 1500)),
        )
        for line_no, (customer_id, product_id, purchase_date, amount) in zip(
            line_numbers, purchases, strict=True
        )
    ]
