"""Read and query the four tables of a completed load."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.revenue import REVENUE_COLUMNS
from tillroll.operators.summary import load_overview
from tillroll.schemas import LoadedTables
from tillroll.sources.warehouse import Warehouse

REVENUE_TABLE = "customer_revenue"


def get_loaded_tables(warehouse: Warehouse) -> LoadedTables:
    """Return the four tables in `warehouse`. Raises `MissingTableError` if any is missing."""
    tables = LoadedTables(*map(warehouse.read, LoadedTables._fields))
    return tables._replace(
        customer_revenue=tables.customer_revenue.select(*REVENUE_COLUMNS)
    )


def read_published_tables(spark: SparkSession, output_dir: str) -> LoadedTables:
    """Return the tables of the latest load published to `output_dir`."""
    return get_loaded_tables(Warehouse(spark, output_dir))


def summarize_published_load(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row counts and total revenue of the latest load published to `output_dir`."""
    return load_overview(read_published_tables(spark, output_dir))


def run_sql(
    tables: LoadedTables, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL against `customers`, `products`, `transactions` and `customer_revenue`.

    `parameters` are bound to the statement's `:name` markers. An invalid statement raises Spark's
    `AnalysisException` immediately, before anything is executed.
    """
    for name, df in tables._asdict().items():
        df.createOrReplaceTempView(name)
    return tables.customers.sparkSession.sql(statement, args=dict(parameters or {}))
