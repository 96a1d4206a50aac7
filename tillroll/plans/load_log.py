"""Audit log of the rows each load read, removed and stored, persisted across runs.

The counts are observed while the tables are written, so they need no extra pass. They are collected
in the final stage of each write, where Spark counts each task once even if it is retried.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, rejects
from tillroll.operators.validation import ValidationError
from tillroll.sources.warehouse import Warehouse

LOG_TABLE = "load_log"
COUNT_COLUMNS = (
    "rows_in",
    *rejects.AUDITED_RULES,
    "orphaned_customers",
    "orphaned_products",
    "orphans",
    "rows_stored",
)

logger = logging.getLogger(__name__)


def stage_base_table(
    warehouse: Warehouse, table: str, raw: DataFrame
) -> dict[str, int]:
    """Clean one input, write it without publishing and return its `COUNT_COLUMNS` values.

    Parent tables must be staged before transactions. Raises `ValidationError` if the removed and
    stored row counts do not reconcile with the input row count.
    """
    observation, metrics = Observation(), rejects.removal_count_aggregates(table)

    def observe_metrics(df: DataFrame) -> DataFrame:
        return df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )

    if table == "customers":
        cleaned = cleaning.clean_customers(observe_metrics(raw))
    elif table == "products":
        cleaned = cleaning.clean_products(observe_metrics(raw))
    else:
        is_clean = F.col("transaction_date").isNotNull() & cleaning.is_sale()
        has_customer = F.col("has_customer")
        has_product = F.col("has_product")
        metrics |= {
            "orphaned_customers": F.count_if(is_clean & ~has_customer),
            "orphaned_products": F.count_if(is_clean & ~has_product),
            "orphans": F.count_if(is_clean & ~(has_customer & has_product)),
        }
        parents = warehouse.read("customers"), warehouse.read("products")
        purchases = observe_metrics(
            rejects.deduplicate_and_flag_purchases(raw, *parents, screened=True)
        )
        valid = purchases.filter(is_clean & has_customer & has_product)
        cleaned = valid.drop("_copies", "has_customer", "has_product")

    observed = {
        "rows_stored": warehouse.replace(table, cleaned).count()
    } | observation.get
    counts = {name: observed.get(name) or 0 for name in COUNT_COLUMNS}
    logger.info(
        "Staged %s: %s", table, ", ".join(f"{name} {counts[name]}" for name in observed)
    )
    accounted_for = sum(
        counts[name] for name in (*rejects.AUDITED_RULES, "orphans", "rows_stored")
    )
    if accounted_for != counts["rows_in"]:
        raise ValidationError(f"{table}_add_up", abs(counts["rows_in"] - accounted_for))
    return counts


def stage_log(
    warehouse: Warehouse, run_date: date, counts: Mapping[str, dict[str, int]]
) -> None:
    """Overwrite the log's `run_date` partition with each table's counts, without publishing."""
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            *(F.expr(f"{table_counts[name]}L AS {name}") for name in COUNT_COLUMNS),
        )
        for table, table_counts in counts.items()
    ]
    df = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(run_date).alias("run_date"), F.inline(F.array(*entries))
    )
    warehouse.replace_partitions(LOG_TABLE, df, "run_date", [str(run_date)])


def read_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the `COUNT_COLUMNS` of every published load, by `run_date` and `table_name`."""
    return Warehouse(spark, output_dir).read(LOG_TABLE)
