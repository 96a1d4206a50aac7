"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INPUT_COLUMNS, TABLE_SCHEMAS, input_file_name

# Disable AQE coalescing so each shuffle partition runs as its own task, as with large inputs.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(20,2)": pa.decimal128(20, 2),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows. `schema` is a DDL string or a raw table name."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def make_transaction_row(
    line_no, customer=1, product=10, day="2024-03-05", quantity="1", amount="10.00"
):
    """Build a `raw_transactions` row."""
    return (
        line_no,
        1000 + line_no,
        customer,
        product,
        day,
        quantity,
        amount,
        datetime(2024, 3, 5),
    )


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a canonical order."""
    return _sort_rows(
        tuple(row.asDict(recursive=True).values()) for row in result.collect()
    )


def assert_same_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    approx_rows = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-11) if isinstance(v, float) else v
            for v in row
        )
        for row in _sort_rows(map(tuple, expected))
    ]
    assert rows_of(result) == approx_rows


def run_duckdb(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection.sql(statement)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_duckdb(data_dir, statement)
    assert result.columns == expected.columns
    for (name, dtype), sql_type in zip(result.dtypes, expected.types, strict=True):
        type_name = str(sql_type).lower()
        assert (
            dtype == _SPARK_TYPE_NAMES.get(type_name, type_name) or "<" in dtype
        ), name
    assert_same_rows(result, expected.fetchall())


def write_inputs(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Create an input directory with one CSV file per table and return its path."""
    directory.mkdir(parents=True)
    for table, rows in tables.items():
        with open(
            directory / input_file_name(table), "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator="\n").writerows(
                [INPUT_COLUMNS[table], *rows]
            )
    return str(directory)


def get_executed_plan(result: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (v is None, 0 if v is None or isinstance(v, float | dict) else v)
            for v in row
        ]

    return sorted(rows, key=sort_key)
