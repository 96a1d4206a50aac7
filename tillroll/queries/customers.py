"""Queries for customer purchase behaviour and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, identity, matching
from tillroll.plans.retail_data import RetailData
from tillroll.queries.dates import RUN_DATE


def customer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the customer's cumulative revenue and resulting segment."""
    return customers.customer_running_revenue(RetailData(spark, data_dir).transactions)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    visits_df = RetailData(spark, data_dir).visits
    return customers.rfm_scores(customers.recency_frequency_revenue(visits_df, as_of))


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each registration-month cohort."""
    data = RetailData(spark, data_dir)
    return customers.registration_cohort_retention(
        data.customers, data.with_known_product
    )


def registration_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first- and second-purchase conversion and time to convert by registration month."""
    data = RetailData(spark, data_dir)
    return customers.registration_conversion(data.customers, data.with_known_product)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers with their cumulative revenue share and ABC class."""
    return customers.revenue_concentration(RetailData(spark, data_dir).customer_revenue)


def near_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer email addresses with an edit distance of one."""
    return identity.near_duplicate_emails(RetailData(spark, data_dir).customers)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs transitively linked by shared emails, with revenue per cluster."""
    data = RetailData(spark, data_dir)
    return identity.customer_identity_clusters(data.customers, data.customer_revenue)


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each account to a master record using names, emails and purchase behaviour."""
    data = RetailData(spark, data_dir)
    return matching.match_customers(data.customers, data.transactions)
