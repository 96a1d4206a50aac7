"""Queries that validate and ingest deliveries, the CSV batches submitted by branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.delivery_load import extract_deliveries, load_deliveries
from tillroll.plans.retail_data import RetailData
from tillroll.scratch import scratch_path
from tillroll.sources import deliveries


def input_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before loading that each delivery's three required files exist and are readable."""
    files_df = RetailData(spark, data_dir).table("delivery_files")
    return deliveries.validate_required_files(deliveries.parse_files(files_df))


def delivery_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV header layout, its frequency and its drift from the expected schema."""
    return deliveries.summarize_header_layouts(
        RetailData(spark, data_dir).table("delivery_files")
    )


def csv_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract numbered records from readable files and store rejected files with reasons."""
    files_df = RetailData(spark, data_dir).table("delivery_files")
    return extract_deliveries(files_df, output_dir or scratch_path(spark, "extract"))


def delivery_etl_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each delivery independently and return its status and summary metrics."""
    files_df = RetailData(spark, data_dir).table("delivery_files")
    return load_deliveries(files_df, output_dir or scratch_path(spark, "deliveries"))
