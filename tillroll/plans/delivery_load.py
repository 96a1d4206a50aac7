"""Batch load that processes all branch deliveries together.

Ids are scoped to a delivery, so `delivery_id` is part of every key. This lets thousands of
independent loads run as a single Spark job, with large deliveries spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import cleaning, integrity, revenue
from tillroll.operators.frames import lookup_join
from tillroll.operators.summary import data_summary
from tillroll.schemas import LoadedTables, RawInputs
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources import deliveries
from tillroll.sources.warehouse import Warehouse, publish_table

FAILED_DELIVERIES_TABLE = "failed_deliveries"
REJECTED_FILES_TABLE = "rejected_files"

_SCOPE_COLUMNS = ("delivery_id",)


def extract_deliveries(files: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine unreadable files in `output_dir` and return the records of the remaining files."""
    parsed = materialize(deliveries.parse_files(files))
    publish_table(
        deliveries.get_unreadable_files(files, parsed), output_dir, REJECTED_FILES_TABLE
    )
    return deliveries.extract_records(parsed)


def load_deliveries(files: DataFrame, output_dir: str) -> DataFrame:
    """Publish the four tables for all valid deliveries, and the failure reasons for the rest.

    Returns one row per delivery: `loaded` with its summary metrics, or `failed` with nulls.
    """
    spark = files.sparkSession
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark):
        parsed = materialize(deliveries.parse_files(files))
        checks = warehouse.replace(
            "file_checks", deliveries.validate_required_files(parsed)
        )
        failures = warehouse.replace(
            FAILED_DELIVERIES_TABLE, _summarize_failures(checks)
        )
        records = deliveries.extract_records(
            lookup_join(parsed, failures, _SCOPE_COLUMNS, "left_anti")
        )
        raw = RawInputs(
            *(deliveries.to_raw_table(records, table) for table in RawInputs._fields)
        )
        tables = _stage_tables(warehouse, raw)
    warehouse.publish()

    summaries = data_summary(tables, _SCOPE_COLUMNS)
    is_ready = F.col("delivery_ready")
    status = F.when(is_ready, "loaded").otherwise("failed").alias("status")
    metrics = [
        F.when(is_ready, F.zeroifnull(name)).cast(data_type).alias(name)
        for name, data_type in summaries.drop(*_SCOPE_COLUMNS).dtypes
    ]
    return (
        checks.select("delivery_id", is_ready)
        .distinct()
        .join(summaries, "delivery_id", "left")
        .select("delivery_id", status, *metrics)
    )


def _summarize_failures(checks: DataFrame) -> DataFrame:
    """Each failed delivery with a reason such as `products.csv: absent`, for up to three files."""
    reasons = F.sort_array(F.collect_list(F.concat_ws(": ", "file_name", "status")))
    return (
        checks.filter(F.col("status") != deliveries.OK)
        .groupBy("delivery_id")
        .agg(F.array_join(reasons, "; ").alias("reason"))
    )


def _stage_tables(warehouse: Warehouse, raw: RawInputs) -> LoadedTables:
    def stage_table(name: str, df: DataFrame) -> DataFrame:
        # Partitioning by delivery would create millions of small files; sorted files prune as well.
        return warehouse.replace(name, df.sortWithinPartitions(*_SCOPE_COLUMNS))

    customers = stage_table("customers", cleaning.clean_customers(raw.customers))
    products = stage_table("products", cleaning.clean_products(raw.products))
    cleaned = cleaning.clean_transactions(raw.transactions, _SCOPE_COLUMNS)
    transactions = stage_table(
        "transactions",
        integrity.filter_valid_transactions(
            cleaned, customers, products, _SCOPE_COLUMNS
        ),
    )
    totals = stage_table(
        "customer_revenue", revenue.customer_revenue(transactions, _SCOPE_COLUMNS)
    )
    return LoadedTables(customers, products, transactions, totals)
