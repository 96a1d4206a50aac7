"""Load raw tables from a data directory, and export or query the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.batch_load import load_tables
from tillroll.plans.keyed_load import load_with_key_constraints
from tillroll.plans.loaded import summarize_published_load, run_sql
from tillroll.plans.reports import export_tables
from tillroll.plans.retail_data import RetailData
from tillroll.scratch import scratch_path

REVENUE_BY_EMAIL_DOMAIN = r"""
    SELECT domain,
           count(*) AS customers,
           count(total_amount) AS buyers,
           cast(coalesce(sum(total_amount), 0) AS decimal(20,2)) AS revenue
    FROM (
        SELECT DISTINCT
               customer_id,
               lower(trim(TRAILING '\n' FROM substring_index(email, '@', -1))) AS domain
        FROM customers
        WHERE customer_id IS NOT NULL
    )
    LEFT JOIN customer_revenue USING (customer_id)
    GROUP BY domain
"""


def load_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the base tables with the cleaned inputs and return the loaded transactions."""
    raw_inputs = RetailData(spark, data_dir).raw
    tables = load_tables(raw_inputs, output_dir or scratch_path(spark, "load"))
    return tables.transactions.drop("received_at")


def key_enforced_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load tables, enforcing key and unique email constraints, and return the rejected rows."""
    data = RetailData(spark, data_dir)
    output_dir = output_dir or scratch_path(spark, "load")
    return load_with_key_constraints(
        data.customers, data.products, data.transactions, output_dir
    )


def loaded_data_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the inputs and return the row counts of the four tables and total revenue."""
    output_dir = output_dir or scratch_path(spark, "load")
    load_tables(RetailData(spark, data_dir).raw, output_dir)
    return summarize_published_load(spark, output_dir)


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four loaded tables as CSV and read back the customers export."""
    tables = RetailData(spark, data_dir).materialized().first_load
    return export_tables(tables, output_dir or scratch_path(spark, "export"))[
        "customers"
    ]


def sql_query(
    spark: SparkSession, data_dir: str, statement: str = REVENUE_BY_EMAIL_DOMAIN
) -> DataFrame:
    """Run a SQL statement against the four loaded tables. Defaults to revenue by email domain."""
    return run_sql(RetailData(spark, data_dir).first_load, statement)
