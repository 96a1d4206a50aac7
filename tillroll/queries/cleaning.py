"""Queries for individual cleaning rules, fully cleaned tables and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, integrity, rejects, repairs
from tillroll.plans.quarantine import load_with_quarantine, replay_quarantine
from tillroll.plans.retail_data import RetailData
from tillroll.scratch import scratch_path


def filter_valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customers with a well-formed email address."""
    return cleaning.filter_valid_emails(RetailData(spark, data_dir).raw_customers)


def fill_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names in the raw customers with `Unknown`."""
    return cleaning.fill_customer_names(RetailData(spark, data_dir).raw_customers)


def parse_registration_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw customer registration dates, dropping rows that fail to parse."""
    return cleaning.parse_registration_dates(RetailData(spark, data_dir).raw_customers)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a valid email and registration date, filling missing names."""
    return RetailData(spark, data_dir).customers


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize category spellings in the raw products."""
    return cleaning.standardize_categories(RetailData(spark, data_dir).raw_products)


def fill_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw products with `Unknown Product` for missing names."""
    return cleaning.fill_product_names(RetailData(spark, data_dir).raw_products)


def coerce_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw product prices to numbers, keeping only rows with a positive price."""
    return cleaning.coerce_prices(RetailData(spark, data_dir).raw_products)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a positive price, a name and a standardized category."""
    return RetailData(spark, data_dir).products


def filter_valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw transaction values, keeping only rows with a valid date."""
    raw_df = RetailData(spark, data_dir).raw_transactions
    return cleaning.filter_valid_dates(raw_df.select(*rejects.TRANSACTION_COLUMNS))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions with a valid date, keeping the first occurrence.

    Quantity and amount are not validated.
    """
    return cleaning.deduplicate_purchases(filter_valid_dates(spark, data_dir))


def filter_positive_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a valid date and positive quantity and amount; keep duplicates."""
    return cleaning.filter_positive_transactions(filter_valid_dates(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions with a valid date and positive quantity and amount.

    Orphan transactions are included.
    """
    return RetailData(spark, data_dir).clean_transactions


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned transactions that reference both a cleaned customer and a cleaned product."""
    return RetailData(spark, data_dir).transactions


def orphan_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned transactions with no match in the cleaned customers."""
    data = RetailData(spark, data_dir)
    return integrity.find_orphans(
        data.clean_transactions, data.customers, "customer_id"
    )


def orphan_product_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned transactions with no match in the cleaned products."""
    data = RetailData(spark, data_dir)
    return integrity.find_orphans(data.clean_transactions, data.products, "product_id")


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned transactions missing a customer or product, with each parent's status."""
    data = RetailData(spark, data_dir)
    return integrity.orphan_transactions(
        data.clean_transactions,
        integrity.get_parent_statuses(
            data.raw_customers, data.customers, "customer_id"
        ),
        integrity.get_parent_statuses(data.raw_products, data.products, "product_id"),
    )


def missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize missing customers and products by the revenue of their orphan transactions."""
    return repairs.missing_parents(orphan_transactions(spark, data_dir))


def cell_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed transaction values that have a clear fix, with the defect and correction."""
    return repairs.cell_repair_suggestions(RetailData(spark, data_dir).raw_transactions)


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid emails and transaction dates for correction in the source system."""
    data = RetailData(spark, data_dir)
    return rejects.rejected_values(data.raw_customers, data.raw_transactions)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction dropped as a duplicate, paired with its first occurrence."""
    return rejects.duplicate_transactions(RetailData(spark, data_dir).raw_transactions)


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw category spelling with its standardized value and row count."""
    return rejects.category_spellings(RetailData(spark, data_dir).raw_products)


def transaction_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid transactions and quarantine the rest; return quarantined rows with reasons."""
    data = RetailData(spark, data_dir)
    output_dir = output_dir or scratch_path(spark, "quarantine")
    return load_with_quarantine(
        data.raw_transactions, data.customers, data.products, output_dir
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load with a quarantine, apply all suggested repairs and return the recovered revenue."""
    output_dir = output_dir or scratch_path(spark, "quarantine")
    transaction_quarantine(spark, data_dir, output_dir)
    return replay_quarantine(cell_repair_suggestions(spark, data_dir), output_dir)
