"""Data quality checks and profiling for the raw inputs and loaded tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    history,
    integrity,
    outliers,
    profiling,
    rejects,
    summary,
    validation,
)
from tillroll.plans import reports
from tillroll.plans.daily_run import scheduled_time
from tillroll.plans.retail_data import RetailData
from tillroll.queries.dates import RUN_DATE
from tillroll.scratch import scratch_path


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan, valid and total transactions after cleaning."""
    data = RetailData(spark, data_dir)
    return integrity.integrity_report(
        data.clean_transactions, data.customers, data.products
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning rule drops from each input."""
    return rejects.cleaning_audit(RetailData(spark, data_dir).raw)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows an initial load would write to each of its four tables."""
    return summary.table_counts(RetailData(spark, data_dir).first_load)


def data_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an initial load's row counts and revenue metrics to a text file and return them."""
    summary_df = summary.data_summary(RetailData(spark, data_dir).first_load)
    return reports.write_summary(
        summary_df, output_dir or scratch_path(spark, "summary")
    )


def validate_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load checks on the loaded tables and, for comparison, on the raw tables."""
    data = RetailData(spark, data_dir)
    return validation.checks_by_stage(
        data.raw, data.table("stored_revenue"), data.next_load
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write a daily run's JSON quality report and return it without the generation timestamp."""
    summary_df = summary.data_summary(RetailData(spark, data_dir).next_load)
    output_dir = output_dir or scratch_path(spark, "quality")
    report_df = reports.write_quality_report(
        summary_df, output_dir, scheduled_time(run_date)
    )
    return report_df.drop("report_generated")


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the not-null, uniqueness, positivity and foreign key constraints."""
    return validation.constraint_audit(
        RetailData(spark, data_dir).materialized().next_load
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs loaded more than once, either as exact duplicates or as conflicting records."""
    return validation.key_conflicts(RetailData(spark, data_dir).first_load)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly raw revenue with the amount loaded and the amount each rule drops."""
    data = RetailData(spark, data_dir)
    purchases_df = rejects.deduplicate_and_flag_purchases(
        data.raw_transactions, data.customers, data.products
    )
    return rejects.revenue_reconciliation(purchases_df)


def implausible_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid transactions inconsistent with registration date, arrival time or list price."""
    return outliers.implausible_transactions(RetailData(spark, data_dir).facts)


def clipped_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect amount outliers within each category using iterative three-sigma clipping."""
    return outliers.clipped_amount_outliers(RetailData(spark, data_dir).facts)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input column: missing values, distinct values, lengths and mode."""
    return profiling.column_profile(RetailData(spark, data_dir).raw)


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each category's amount distribution."""
    return profiling.amount_drift(RetailData(spark, data_dir).facts)


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag truncated archive snapshots and count the totals that decreased in each snapshot."""
    return history.snapshot_completeness(
        RetailData(spark, data_dir).table("revenue_archive")
    )


def validation_rule_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest format, range and key rules that nearly all rows pass; also write a Markdown copy."""
    raw_inputs = RetailData(spark, data_dir).raw
    return reports.write_rule_suggestions(
        raw_inputs, output_dir or scratch_path(spark, "rules")
    )
