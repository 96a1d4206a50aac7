"""Sketch-based approximate queries, which shuffle far less data than their exact equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sketches
from tillroll.plans.retail_data import RetailData
from tillroll.scratch import scratch_path
from tillroll.sources.warehouse import publish_table


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per month and category; estimate distinct buyers for all subtotals."""
    sketches_df = sketches.buyer_sketches(RetailData(spark, data_dir).facts)
    stored_df = publish_table(
        sketches_df, output_dir or scratch_path(spark, "sketches"), "buyer_sketches"
    )
    return sketches.unique_customers_from_sketches(stored_df)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of transaction amounts per category."""
    return sketches.amount_percentiles(RetailData(spark, data_dir).facts)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that appear in more than 0.5% of raw transactions."""
    return sketches.heavy_hitters(RetailData(spark, data_dir).raw_transactions)


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return sketches.category_overlap(RetailData(spark, data_dir).facts)
