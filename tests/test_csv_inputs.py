"""Tests for reading CSV files from an input directory. The malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException

from tests.plain_python import parse_csv
from tests.support import MULTI_PARTITION_CONF, get_executed_plan, rows_of
from tillroll.session import settings
from tillroll.sources.csv_inputs import InputError, CsvInputReader

PRODUCT_HEADER = "product_id,product_name,category,price\n"
TRANSACTION_HEADER = (
    "transaction_id,customer_id,product_id,transaction_date,quantity,amount\n"
)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def read_products(spark, input_dir, content):
    (input_dir / "products.csv").write_bytes(content.encode())
    return CsvInputReader(spark, input_dir).read("products")


def build_transactions_csv(ids):
    return TRANSACTION_HEADER + "".join(f"{n},1,1,2024-01-01,1,1\n" for n in ids)


def ids_in_line_order(transactions):
    rows = rows_of(transactions.select("line_no", "transaction_id"))
    assert len({line_no for line_no, _ in rows} - {None}) == len(rows)
    return [transaction_id for _, transaction_id in rows]


def test_check_reports_all_invalid_inputs(spark, tmp_path):
    (tmp_path / "products.csv").write_text("product_id,category\n")
    (tmp_path / "transactions.csv").write_text(" \n")
    expected = "customers.csv is absent; .*products.csv lacks product_name, price; .*s.csv is empty"
    with pytest.raises(InputError, match=expected):
        CsvInputReader(spark, tmp_path).check()


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_columns_are_resolved_by_header_name(spark, tmp_path, ending):
    lines = ["\N{BYTE ORDER MARK}price,shelf no.,category,product_name,product_id"]
    lines += ['2,A1,toys," a ""b"", c\\",7.0', "", "3,B2"]
    content = ending.join(lines)
    products = read_products(spark, tmp_path, content)
    assert products.columns == [
        "price",
        "shelf no.",
        "category",
        "product_name",
        "product_id",
    ]
    assert rows_of(products) == [
        ("2", "A1", "toys", ' a "b", c\\', 7),
        ("3", "B2", None, None, None),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_quoted_fields_round_trip_unchanged(spark, tmp_path, ending):
    rng = random.Random(4)
    tokens = [*'",\\\n\r\t #a', "\r\n", "\U0001f600"]
    values = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(900)]
    rows = [(n, *values[n::300]) for n in range(300)]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=ending, quoting=csv.QUOTE_NONNUMERIC)
    writer.writerows([PRODUCT_HEADER.strip().split(","), *rows])
    assert rows_of(read_products(spark, tmp_path, buffer.getvalue())) == rows


def test_duplicate_header_name_resolves_to_first_column(spark, tmp_path):
    products = read_products(
        spark, tmp_path, "price," + PRODUCT_HEADER + "1,7,Pen,toys,2\n"
    )
    assert products.first()["price"] == "1"


@pytest.mark.parametrize(
    ("record", "error"),
    [
        ("7,Pen,toys,4,50\n", SparkRuntimeException),
        ('7,"a\nb",toys,4,50\n', SparkRuntimeException),
        ('7,"Pen\n', InputError),
    ],
)
def test_malformed_record_raises_error(spark, tmp_path, record, error):
    with pytest.raises(error, match="ends inside a quoted field|Malformed record"):
        read_products(spark, tmp_path, PRODUCT_HEADER + record).collect()


@pytest.mark.parametrize(
    ("rest", "names"),
    [
        ('\r1,"a\rb"\r2,c\r3,d\r', ["a\rb", "c", "d"]),
        ("\n1,a\r\n2,b\r\n", ["a", "b"]),
        ('\r\n1,"a\r\n"\r\n', ["a\r\n"]),
        ("\n1,a\n  \t\n2,b", ["a", "b"]),
        ('\n1,a\r2,"b\nc"\n3,d\n', ["a", "b\nc", "d"]),
        (',"two\nlines"\n1,a', ["a"]),
    ],
)
def test_mixed_line_endings_are_supported(spark, tmp_path, rest, names):
    products = read_products(spark, tmp_path, PRODUCT_HEADER.strip() + rest)
    assert [row[:2] for row in rows_of(products)] == list(enumerate(names, 1))


@pytest.mark.parametrize("split_bytes", [60, 700, 10**6])
@pytest.mark.parametrize("usual", ["\n", "\r"])
def test_random_files_match_reference_parser_at_any_split_size(
    spark, tmp_path, usual, split_bytes
):
    rng = random.Random(split_bytes)
    fields = [
        '"a\nb"',
        '"\r"',
        '"x\n\n""\n,y"',
        '"\r\n,"',
        '12" disc',
        '"q"r',
        "plain",
        '","',
        "",
    ]
    fields += ['""', f'"{(" ," + usual) * 50}"', '"\n \n"']
    line_endings = [usual, usual, "\r\n", "\n", "\r", "\n \t\r"]
    (tmp_path / "transactions.csv").mkdir()
    expected = []
    for part, choices in (("a", fields), ("b", ["plain", '"q"']), ("c", fields)):
        records = [
            ",".join([f"{n},1,1", *rng.choices(choices, k=3)]) for n in range(30, 0, -1)
        ]
        lines = ["", TRANSACTION_HEADER.strip(), *records]
        content = "".join(line + rng.choice(line_endings) for line in lines)
        (tmp_path / "transactions.csv" / f"{part}.csv").write_bytes(content.encode())
        for row in parse_csv(content)[1:]:
            expected.append((int(row[0]), 1, 1, *(cell or None for cell in row[3:])))
    split_conf = SMALL_SPLITS_CONF | {
        "spark.sql.files.maxPartitionBytes": str(split_bytes)
    }
    with settings(spark, split_conf):
        transactions = CsvInputReader(spark, tmp_path).read("transactions")
    with settings(spark, MULTI_PARTITION_CONF):
        assert [row[1:] for row in rows_of(transactions)] == expected


def test_files_without_quoted_line_breaks_are_not_shuffled(spark, tmp_path):
    products = read_products(spark, tmp_path, PRODUCT_HEADER + '1,"a,b",toys,4\n')
    assert "ShuffleQueryStage" not in get_executed_plan(products)


def test_part_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    table_dir = tmp_path / "products.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text(PRODUCT_HEADER + '7,"a\nb",toys,4\n')
    (table_dir / "b.csv").write_text(
        "price,product_name,category,product_id\n4,Pen,toys,8\n"
    )
    with pytest.raises(SparkRuntimeException, match="Another header"):
        CsvInputReader(spark, tmp_path).read("products").collect()


def test_line_numbers_follow_path_order_for_same_named_files_with_skewed_sizes(
    spark, tmp_path
):
    ids_by_dir = {
        "day=1": [7],
        "day=2": range(200_000, 0, -1),
        "day=2/x": [3],
        "day=3": [9, 8],
    }
    for subdir, ids in ids_by_dir.items():
        (tmp_path / "transactions.csv" / subdir).mkdir(parents=True)
        (tmp_path / "transactions.csv" / subdir / "part.csv").write_text(
            build_transactions_csv(ids)
        )
    (tmp_path / "transactions.csv" / "a.csv").touch()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        transactions = CsvInputReader(spark, tmp_path).read("transactions")
    assert ids_in_line_order(transactions) == [
        n for ids in ids_by_dir.values() for n in ids
    ]


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    ids = list(range(500, 0, -1))
    (tmp_path / "transactions.csv").write_text(build_transactions_csv(ids))
    with settings(spark, SMALL_SPLITS_CONF):
        transactions = CsvInputReader(spark, tmp_path).read("transactions")
        assert transactions.rdd.getNumPartitions() > 10
        assert ids_in_line_order(transactions) == ids


def test_line_numbers_follow_part_file_name_order(spark, tmp_path):
    table_dir = tmp_path / "transactions.csv"
    table_dir.mkdir()
    (table_dir / "a 1+1%.csv").write_text(build_transactions_csv([9, 3]))
    (table_dir / "b.csv").write_text(build_transactions_csv(range(100, 200)))
    (table_dir / "c.csv.gz").write_bytes(
        gzip.compress(build_transactions_csv([5] * 900).encode())
    )
    (table_dir / "d.csv").write_text(build_transactions_csv([1]))
    (table_dir / "_SUCCESS").touch()
    transactions = CsvInputReader(spark, tmp_path).read("transactions")
    assert ids_in_line_order(transactions) == [9, 3, *range(100, 200), *[5] * 900, 1]


def test_plain_files_are_read_without_being_copied(spark, tmp_path):
    products = read_products(
        spark, tmp_path, "\n" + PRODUCT_HEADER + '1,"a, b",toys,2\r\n \n'
    )
    assert [file.rpartition("/")[2] for file in products.inputFiles()] == [
        "products.csv"
    ]
    assert rows_of(products) == [(1, "a, b", "toys", "2")]


def test_repeated_header_line_is_read_as_data(spark, tmp_path):
    products = read_products(
        spark, tmp_path, PRODUCT_HEADER + "1,a,toys,2\n" + PRODUCT_HEADER
    )
    assert rows_of(products) == [
        (1, "a", "toys", "2"),
        (None, "product_name", "category", "price"),
    ]
