"""Queries for standard revenue reports, trends and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import history, revenue, summary, trends
from tillroll.plans import reports
from tillroll.plans.retail_data import RetailData
from tillroll.scratch import scratch_path
from tillroll.sources.warehouse import publish_table


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and transaction count per buyer."""
    return RetailData(spark, data_dir).customer_revenue


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned customer with revenue, average amount and first and last purchase."""
    data = RetailData(spark, data_dir)
    return revenue.customer_profile(data.customers, data.with_known_product)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment paying customers into High, Medium or Low Value by revenue."""
    return revenue.customer_segments(customer_profile(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, buyer count, transaction count and average amount by category."""
    data = RetailData(spark, data_dir)
    return revenue.category_revenue(data.with_known_customer, data.products)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, buyer count, transaction count and average amount by month."""
    return revenue.monthly_revenue(RetailData(spark, data_dir).transactions)


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned customers with no valid transactions, newest registration first."""
    data = RetailData(spark, data_dir)
    return revenue.inactive_customers(data.customers, data.with_known_product)


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid transactions with customer and product names, newest first."""
    data = RetailData(spark, data_dir)
    return revenue.recent_transactions(
        data.clean_transactions, data.customers, data.products
    )


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned product rows per category."""
    return revenue.products_per_category(RetailData(spark, data_dir).products)


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by revenue in descending order."""
    return revenue.revenue_ranking(RetailData(spark, data_dir).customer_revenue)


def total_revenue_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format total revenue as a single line of text."""
    return summary.total_revenue_label(RetailData(spark, data_dir).customer_revenue)


def revenue_report_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profile table and four standard reports; return their row counts and revenue."""
    tables = RetailData(spark, data_dir).materialized().first_load
    return reports.write_report_pack(
        tables, output_dir or scratch_path(spark, "reports")
    )


def transaction_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the denormalized fact table, partitioned by month, and return it."""
    facts_df = (
        RetailData(spark, data_dir).facts.drop("received_at").hint("rebalance", "month")
    )
    output_dir = output_dir or scratch_path(spark, "facts")
    return publish_table(
        facts_df, output_dir, "transaction_facts", partition_by="month"
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, category and customer segment, with all subtotals."""
    return trends.revenue_cube(RetailData(spark, data_dir).facts)


def category_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly category revenue with growth rates, year-to-date total and monthly share."""
    return trends.category_revenue_growth(RetailData(spark, data_dir).facts)


def rolling_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with rolling 7- and 28-day totals and active customer counts."""
    return trends.rolling_daily_revenue(RetailData(spark, data_dir).visits)


def monthly_customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue change by new, retained, returned and lapsed customers."""
    return trends.monthly_customer_movement(RetailData(spark, data_dir).visits)


def revenue_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare newly computed revenue with the stored table before the upsert."""
    data = RetailData(spark, data_dir)
    return revenue.revenue_changes(data.table("stored_revenue"), data.customer_revenue)


def revenue_history_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collapse archived snapshots into validity intervals (SCD Type 2); write and return them."""
    archive_df = RetailData(spark, data_dir).table("revenue_archive")
    intervals_df = history.revenue_history_intervals(archive_df)
    return publish_table(
        intervals_df, output_dir or scratch_path(spark, "history"), "revenue_history"
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer transitions between value segments across consecutive archived snapshots."""
    return history.segment_migration(
        RetailData(spark, data_dir).table("revenue_archive")
    )


def revenue_by_segment_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the buyer's archived segment as of the purchase date."""
    data = RetailData(spark, data_dir)
    return history.revenue_by_segment_at_purchase(
        data.visits, data.table("revenue_archive")
    )
