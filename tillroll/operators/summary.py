"""Summary metrics for a load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.frames import union_all
from tillroll.schemas import LoadedTables

COUNT_COLUMNS = {
    "customers": "customers_count",
    "products": "products_count",
    "transactions": "transactions_count",
    "customer_revenue": "revenue_records_count",
}
REVENUE_METRICS = (
    "avg_customer_revenue",
    "max_customer_revenue",
    "min_customer_revenue",
    "total_revenue",
)


def data_summary(tables: LoadedTables, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each table's row count and the mean, maximum, minimum and total customer revenue.

    Returns a single row, or one row per group of the `scope` columns. The mean is rounded
    half-even, and all revenue metrics are zero when there is no revenue.
    """
    tagged = union_all(
        df.select(
            *scope,
            F.lit(name).alias("table_name"),
            *(["total_amount"] if name == "customer_revenue" else []),
        )
        for name, df in tables._asdict().items()
    )
    revenue = F.col("total_amount")
    metrics = (
        money.mean_half_even(F.sum(revenue), F.count(revenue)),
        F.max(revenue),
        F.min(revenue),
        F.sum(revenue),
    )
    return tagged.groupBy(*scope).agg(
        *(
            F.count_if(F.col("table_name") == table).alias(name)
            for table, name in COUNT_COLUMNS.items()
        ),
        *(
            money.cast_to_total(metric).alias(name)
            for name, metric in zip(REVENUE_METRICS, metrics, strict=True)
        ),
    )


def quality_report(
    summary: DataFrame, execution_date: datetime, generated_at: datetime
) -> DataFrame:
    """Reshape a `data_summary` into the nested schema of the daily quality report."""
    counts = (
        F.struct(F.col(name).alias("record_count")).alias(table)
        for table, name in COUNT_COLUMNS.items()
    )
    return summary.select(
        F.lit(execution_date.isoformat()).alias("execution_date"),
        F.lit(generated_at.isoformat()).alias("report_generated"),
        F.struct(*counts).alias("tables"),
        F.struct(*REVENUE_METRICS).alias("revenue_metrics"),
    )


def table_counts(tables: LoadedTables) -> DataFrame:
    """The row count of each loaded table under its display name, such as `Customer Revenue`."""
    return union_all(
        df.agg(
            F.lit(_display_name(name)).alias("table_name"),
            F.count("*").alias("record_count"),
        )
        for name, df in tables._asdict().items()
    )


def total_revenue_label(revenue: DataFrame) -> DataFrame:
    """Return a one-row `summary` like `Total Revenue: $1234.50`, null if there is no revenue."""
    grand_total = F.sum("total_amount").cast("string")
    return revenue.agg(
        F.concat(F.lit("Total Revenue: $"), grand_total).alias("summary")
    )


def load_overview(tables: LoadedTables) -> DataFrame:
    """Return `table_counts` with the `total_revenue_label` added to the revenue table's row."""
    label = total_revenue_label(tables.customer_revenue).withColumn(
        "table_name", F.lit(_display_name("customer_revenue"))
    )
    return (
        union_all([table_counts(tables), label])
        .groupBy("table_name")
        .agg(
            F.max("record_count").alias("record_count"),
            F.max("summary").alias("summary"),
        )
    )


def _display_name(table: str) -> str:
    return table.replace("_", " ").title()
