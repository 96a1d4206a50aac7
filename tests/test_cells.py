"""Tests for parsing cell values. Malformed values are synthetic and exercise the parsing rules."""

import random
from datetime import date
from decimal import Decimal

import pytest

from tests import plain_python
from tests.support import create_df
from tillroll.functions import cells, money, text


def evaluate(spark, column_fn, values):
    df = create_df(spark, "cell string", [(value,) for value in values])
    return dict(df.select("cell", column_fn("cell")).collect())


def generate_random_texts(tokens, count=3000, max_tokens=7):
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    }


def test_missing_markers_become_null_and_whitespace_is_preserved(spark):
    expected = dict.fromkeys(["NA", "#N/A N/A", "", None]) | {
        " ": " ",
        "na": "na",
        " NA": " NA",
    }
    assert evaluate(spark, cells.null_if_missing, expected) == expected


def test_date_parsing(spark):
    expected = {"2021-1-5": date(2021, 1, 5), "2020-02-29": date(2020, 2, 29)}
    expected |= dict.fromkeys(
        [
            "2021-02-30",
            "2021",
            "2021-01-05 10:00:00",
            "0000-01-01",
            "2021-01-05\n",
            "+2021-01-05",
        ]
    )
    assert evaluate(spark, cells.read_date, expected) == expected


def test_registration_dates_accept_valid_time_suffix(spark):
    suffixes = [
        "",
        " 23:59:59",
        "T00:00:00",
        " 24:00:00",
        " 7:00:00",
        " 10:00",
        "T",
        " 10:00:00Z",
    ]
    values = [
        day + suffix for day in ("2024-2-29", "2023-02-29") for suffix in suffixes
    ]
    expected = {
        value: plain_python.read_date(value, allow_time=True) for value in values
    }
    assert evaluate(spark, cells.read_date_dropping_time, values) == expected


@pytest.mark.parametrize("reader", ["read_number", "read_quantity", "read_id"])
def test_numeric_parsing_matches_python_reference(spark, reader):
    values = generate_random_texts([*"0015599..+-eE \t,", "99999999", "٣", "\x01"])
    values |= {
        "0.005",
        "-0.005",
        "2.996",
        "99999999.995",
        "NaN",
        "inf",
        str(2**63),
        str(2**63 - 1),
    }
    expected = {value: getattr(plain_python, reader)(value) for value in values}
    assert evaluate(spark, getattr(cells, reader), values) == expected


def test_extreme_exponents_are_parsed_without_expansion(spark):
    expected = {
        "1e-999999999": Decimal(0),
        "0e999999999": Decimal(0),
        "1e999999999": None,
    }
    assert evaluate(spark, cells.read_number, expected) == expected


def test_email_validation(spark):
    valid = ["a.b+c%d_e-f@x-y.co.example", "A@B.EXAMPLE", "a@b.example\n"]
    invalid = [None, "", "a@b", "a@b.c", "é@b.example"]
    invalid += [" a@b.example", "a@b.example\r", "a@b.example\n\n"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, text.is_valid_email, expected) == expected


def test_category_normalization(spark):
    expected = {
        " OFFICE_supplies\xa0": "Office Supplies",
        "home_garden": "Home_Garden",
        "men's  wear": "Men'S  Wear",
        "\t3d-printers": "3D-Printers",
        "n/a": "Unknown",
        None: "Unknown",
        " n/a": "N/A",
        "  ": "",
    }
    assert evaluate(spark, text.standard_category, expected) == expected


def test_capitalization_matches_python_title_case_for_unicode(spark):
    values = generate_random_texts([*"aZéÉßяЯωǆ文3_' -\t\n"])
    expected = {value: value.title() for value in values}
    assert evaluate(spark, text.capitalize_letter_runs, values) == expected


@pytest.mark.parametrize(
    ("total", "count", "half_up", "half_even"),
    [
        ("780.39", 6, "130.07", "130.06"),
        ("20.27", 2, "10.14", "10.14"),
        ("10125000000000.01", 10**12, "10.13", "10.13"),
        ("10134999999999.99", 10**12, "10.13", "10.13"),
    ],
)
def test_means_are_rounded_from_the_exact_quotient(
    spark, total, count, half_up, half_even
):
    totals_df = create_df(
        spark, "total decimal(20,2), n bigint", [(Decimal(total), count)]
    )
    means_df = totals_df.select(
        money.mean_half_up(totals_df.total, totals_df.n),
        money.mean_half_even(totals_df.total, totals_df.n),
    )
    assert tuple(means_df.first()) == (Decimal(half_up), Decimal(half_even))


def test_segment_thresholds_are_inclusive(spark):
    expected = {
        "99.99": "Low Value",
        "100": "Medium Value",
        "200": "High Value",
        None: None,
    }
    segments = evaluate(
        spark, lambda cell: money.value_segment(cells.read_number(cell)), expected
    )
    assert segments == expected
