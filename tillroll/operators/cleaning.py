"""Cleaning rules for customers, products and transactions.

Every rule passes unrelated columns through, so extra columns in an export reach the load step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cells, text
from tillroll.operators.frames import with_columns_evaluated_once

UNKNOWN_NAME = "Unknown"
UNKNOWN_PRODUCT_NAME = "Unknown Product"

# Deduplication key: transactions that match on these columns are the same purchase.
PURCHASE_KEY = ("customer_id", "product_id", "transaction_date", "amount")


def filter_valid_emails(customers: DataFrame) -> DataFrame:
    """Keep customers with a well-formed email address. Addresses are not trimmed or lower-cased."""
    return customers.filter(text.is_valid_email("email"))


def fill_customer_names(customers: DataFrame) -> DataFrame:
    """Fill missing first and last names with `Unknown`."""
    return _fill_missing(customers, ["first_name", "last_name"], UNKNOWN_NAME)


def parse_registration_dates(customers: DataFrame) -> DataFrame:
    """Parse `registration_date` as a date and drop rows where parsing fails."""
    parsed = cells.read_date_dropping_time("registration_date")
    return customers.withColumn("registration_date", parsed).filter(
        "registration_date IS NOT NULL"
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Return customers with a valid email and registration date, keeping duplicate rows and ids."""
    return parse_registration_dates(
        fill_customer_names(filter_valid_emails(raw_customers))
    )


def standardize_categories(products: DataFrame) -> DataFrame:
    """Normalize each category to its standard spelling."""
    return products.withColumn("category", text.standard_category("category"))


def fill_product_names(products: DataFrame) -> DataFrame:
    """Call a product without a name `Unknown Product`."""
    return _fill_missing(products, ["product_name"], UNKNOWN_PRODUCT_NAME)


def coerce_prices(products: DataFrame) -> DataFrame:
    """Parse `price` as a monetary amount and keep products with a positive price."""
    return products.withColumn("price", cells.read_number("price")).filter("price > 0")


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Standardize categories, fill names and drop invalid prices. Keeps duplicate rows and ids."""
    return coerce_prices(fill_product_names(standardize_categories(raw_products)))


def parse_transaction_columns(raw_transactions: DataFrame) -> DataFrame:
    """Parse date, quantity and amount. Unparseable values become null; no rows are dropped."""
    return with_columns_evaluated_once(
        raw_transactions,
        {
            "transaction_date": cells.read_date("transaction_date"),
            "quantity": cells.read_quantity("quantity"),
            "amount": cells.read_number("amount"),
        },
    )


def filter_valid_dates(raw_transactions: DataFrame) -> DataFrame:
    """Parse the transaction columns and keep rows with a valid date."""
    return parse_transaction_columns(raw_transactions).filter(
        "transaction_date IS NOT NULL"
    )


def deduplicate_purchases(
    transactions: DataFrame,
    extra_keys: Sequence[str] = (),
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate purchases, keeping the row with the lowest `line_no`.

    Rows are matched on `extra_keys` and `PURCHASE_KEY`, with nulls treated as equal. This uses an
    aggregation rather than a window, so heavily duplicated records are combined map-side before the
    shuffle. If `count_as` is set, a column of that name holds the number of rows per key.
    """
    keys = [*extra_keys, *PURCHASE_KEY]
    value_columns = [
        name for name in transactions.columns if name not in (*keys, "line_no")
    ]
    count_columns = [count_as] if count_as else []
    deduplicated = transactions.groupBy(*keys).agg(
        F.min("line_no").alias("line_no"),
        *(
            F.min_by(_quote_identifier(name), "line_no").alias(name)
            for name in value_columns
        ),
        *(F.count("*").alias(name) for name in count_columns),
    )
    return deduplicated.select(
        *map(_quote_identifier, transactions.columns), *count_columns
    )


def is_sale() -> Column:
    """Return a never-null predicate that is true when quantity and amount are both positive."""
    return cells.is_positive("quantity") & cells.is_positive("amount")


def filter_positive_transactions(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a positive quantity and amount."""
    return transactions.filter("quantity > 0 AND amount > 0")


def clean_transactions(
    raw_transactions: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Drop invalid dates, deduplicate, then keep rows with a positive quantity and amount.

    The order matters: a first occurrence with quantity 0 is kept over later valid duplicates and is
    then filtered out itself.
    """
    with_valid_dates = filter_valid_dates(raw_transactions)
    return filter_positive_transactions(
        deduplicate_purchases(with_valid_dates, extra_keys)
    )


def _fill_missing(df: DataFrame, columns: Sequence[str], fill_value: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.coalesce(cells.null_if_missing(name), F.lit(fill_value))
            for name in columns
        }
    )


def _quote_identifier(name: str) -> str:
    """Quote a column name, since extra columns from a CSV header may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
