"""Test data and helpers for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows
from tillroll.llm import queries

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 -- 56",
    "nul\0 and\xa0no-break space\x85",
    "\U0001f600 é İstanbul ß ﻿",
    "<|endoftext|><|im_end|>",
    "x" * 200_000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions from literal rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each set to its own name, to test for column name collisions."""
    return df.withColumns({name: F.lit(name) for name in names})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def words(
    rng: random.Random, count: int, letters: str = "abcdefghiklmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_sentence(
    rng: random.Random, num_words: int = 12, letters: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(words(rng, num_words, letters)).capitalize() + "."


def generate_paragraph(
    rng: random.Random, num_sentences: int, letters: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        generate_sentence(rng, letters=letters) for _ in range(num_sentences)
    )


def assert_query_matches_sql(
    spark: SparkSession, data_dir: str, query_name: str
) -> None:
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(
        (queries.SQL_FOLDER / f"{query_name}.sql").read_text(encoding="utf-8")
    )
    actual_df = getattr(queries, query_name)(spark, data_dir)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
