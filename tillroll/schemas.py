"""Column names and schemas for the raw retail inputs and the loaded tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

# Required columns of the three inputs, in schema order.
INPUT_COLUMNS = {
    "customers": (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "registration_date",
    ),
    "products": ("product_id", "product_name", "category", "price"),
    "transactions": (
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_date",
        "quantity",
        "amount",
    ),
}

ID_COLUMNS = ("transaction_id", "customer_id", "product_id")

# Parquet schemas for a data directory. Raw tables store dates and measures as unparsed strings.
TABLE_SCHEMAS = {
    "raw_customers": (
        "customer_id bigint, first_name string, last_name string, email string, "
        "registration_date string"
    ),
    "raw_products": "product_id bigint, product_name string, category string, price string",
    "raw_transactions": (
        "line_no bigint, transaction_id bigint, customer_id bigint, product_id bigint, "
        "transaction_date string, quantity string, amount string, received_at timestamp_ntz"
    ),
    "delivery_files": "file_id bigint, delivery_id bigint, file_name string, content string",
    "stored_revenue": "customer_id bigint, total_amount decimal(12,2), transaction_count bigint",
    "revenue_archive": (
        "snapshot_date date, customer_id bigint, total_amount decimal(12,2), "
        "transaction_count bigint"
    ),
    "transaction_reviews": "line_no bigint, is_anomaly boolean",
}


class RawInputs(NamedTuple):
    """The three input tables before cleaning."""

    customers: DataFrame
    products: DataFrame
    transactions: DataFrame


class LoadedTables(NamedTuple):
    """The four output tables of a load. Field names match the table names in storage and SQL."""

    customers: DataFrame
    products: DataFrame
    transactions: DataFrame
    customer_revenue: DataFrame


def input_file_name(table_name: str) -> str:
    """Return the CSV file name for an input table."""
    return f"{table_name}.csv"
