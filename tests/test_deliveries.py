"""Compare branch delivery loads with a pure-Python reference. Malformed files are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.datasets import write_tables
from tests.support import assert_same_rows, create_df, rows_of
from tillroll.functions import csv_text
from tillroll.plans.delivery_load import FAILED_DELIVERIES_TABLE, REJECTED_FILES_TABLE
from tillroll.queries import deliveries
from tillroll.sources.warehouse import Warehouse

BOM = "\N{BYTE ORDER MARK}"
CUSTOMERS_CSV = "customer_id,first_name,last_name,email,registration_date\n1,A,B,a@b.example,2024-1-1\n"
PRODUCTS_CSV = "product_id,product_name,category,price\n7,Pen,office,2\n"
EDGE_CASE_PRODUCTS_CSV = f'{BOM} \r\n"price",email,category,product_name,product_id,price\r2,x,"NA","a\r\n""b"c,07,0'
TRANSACTION_HEADER = (
    "transaction_id,customer_id,product_id,transaction_date,quantity,amount\n"
)
TRANSACTION_LINE = "1,1,7,2024-02-02,1,2.50\n"
VALID_DELIVERY = {
    "customers.csv": CUSTOMERS_CSV,
    "products.csv": PRODUCTS_CSV,
    "transactions.csv": TRANSACTION_HEADER + TRANSACTION_LINE,
}

DELIVERY_CASES = [
    VALID_DELIVERY,
    VALID_DELIVERY | {"notes.txt": '"never closed'},
    VALID_DELIVERY | {"transactions.csv": TRANSACTION_HEADER},
    VALID_DELIVERY
    | {
        "transactions.csv": f"{TRANSACTION_HEADER}2,1,7,2024-2-2,0,2.5\n{TRANSACTION_LINE}3,+1,7,2024-3-3,1,9\n4,1"
    },
    VALID_DELIVERY | {"customers.csv": CUSTOMERS_CSV.replace("\n1,", "\n2,")},
    VALID_DELIVERY | {"products.csv": EDGE_CASE_PRODUCTS_CSV},
    VALID_DELIVERY | {"products.csv": PRODUCTS_CSV + '8,"cut off'},
    VALID_DELIVERY
    | {"products.csv": PRODUCTS_CSV + "8,Ink,office,3,", "customers.csv": None},
    VALID_DELIVERY
    | {
        "products.csv": PRODUCTS_CSV.replace("price", "Price"),
        "customers.csv": f"{BOM}\t\n\n",
    },
    {"Customers.csv": CUSTOMERS_CSV},
    {name: content.split("\n")[0] for name, content in VALID_DELIVERY.items()},
    VALID_DELIVERY
    | {"products.csv": PRODUCTS_CSV + '8,"' + 'x,""\n' * 100_000 + '",office,3\n'},
]


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory):
    files = [
        (delivery_id, *file)
        for delivery_id, delivery in enumerate(DELIVERY_CASES)
        for file in delivery.items()
    ]
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    return write_tables(tmp_path_factory.mktemp("broken"), delivery_files=rows)


@pytest.fixture(params=["medium_dir", "broken_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_csv_parsing_matches_reference_parser_on_random_text(spark):
    rng = random.Random(3)
    tokens = ['"', '"', ",", ",", "\n", "\r", "\r\n", " ", "\t", "a", "\\", BOM, "\x85"]
    texts = {"".join(rng.choices(tokens, k=rng.randint(0, 12))) for _ in range(6000)}
    content = F.col("content")
    records = F.transform(csv_text.split_records(content), csv_text.split_fields)
    parsed_df = create_df(spark, "content string", [(text,) for text in texts]).select(
        content, F.when(~csv_text.has_unclosed_quote(content), records)
    )
    assert dict(parsed_df.collect()) == {
        text: plain_python.parse_csv(text) for text in texts
    }


def test_file_checks_match_reference(spark, data_dir):
    expected = plain_python.file_checks(plain_python.delivery_files(data_dir))
    assert_same_rows(deliveries.input_files_check(spark, data_dir), expected)


def test_extracted_records_match_reference(spark, data_dir):
    expected = plain_python.reference_extract_records(
        plain_python.delivery_files(data_dir)
    )
    assert_same_rows(deliveries.csv_extract(spark, data_dir), expected)


def test_deliveries_are_loaded_independently(spark, data_dir):
    files_by_delivery = plain_python.delivery_files(data_dir)
    expected = [
        (delivery_id, *plain_python.reference_delivery_summary(files))
        for delivery_id, files in files_by_delivery.items()
    ]
    assert_same_rows(deliveries.delivery_etl_runs(spark, data_dir), expected)


def test_unreadable_files_are_stored_with_rejection_reason(spark, broken_dir, tmp_path):
    deliveries.csv_extract(spark, broken_dir, str(tmp_path))
    rejected_df = (
        Warehouse(spark, tmp_path).read(REJECTED_FILES_TABLE).filter("delivery_id = 7")
    )
    assert rows_of(rejected_df.select("file_name", "reason", "content")) == [
        ("customers.csv", "empty", None),
        ("products.csv", "malformed", DELIVERY_CASES[7]["products.csv"]),
    ]


def test_failed_deliveries_are_recorded_and_load_no_rows(spark, broken_dir, tmp_path):
    deliveries.delivery_etl_runs(spark, broken_dir, str(tmp_path))
    warehouse = Warehouse(spark, tmp_path)
    failures = dict(warehouse.read(FAILED_DELIVERIES_TABLE).collect())
    assert sorted(failures) == [6, 7, 8, 9]
    assert failures[8] == "customers.csv: empty; products.csv: missing_columns"
    assert (
        warehouse.read("customers")
        .filter(F.col("delivery_id").isin(*failures))
        .isEmpty()
    )
