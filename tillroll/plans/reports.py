"""Report writers: CSV exports, the pipeline summary and the data quality report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.money import DEFAULT_THRESHOLDS, SegmentThresholds
from tillroll.operators import revenue
from tillroll.operators.frames import union_all
from tillroll.operators.rule_suggestions import render_rules_markdown, suggest_rules
from tillroll.operators.summary import quality_report
from tillroll.schemas import LoadedTables, RawInputs
from tillroll.sources.csv_exports import write_export
from tillroll.sources.files import Folder
from tillroll.sources.warehouse import MissingTableError, Warehouse, publish_table

REVENUE_EXPORT = "exports/customer_revenue"
SUMMARY_FILE = "pipeline_summary.txt"
QUALITY_REPORT_FILE = "data_quality_report.json"
SUGGESTED_RULES_FILE = "suggested_rules.md"

# Maps each table in the report pack to its revenue column, if any.
_PACK_REVENUE_COLUMNS = {
    "customer_profile": "total_amount",
    "customer_segments": "total_amount",
    "category_revenue": "category_revenue",
    "monthly_revenue": "monthly_revenue",
    "inactive_customers": None,
}


def export_tables(
    tables: LoadedTables,
    export_dir: str,
    table_names: Sequence[str] = LoadedTables._fields,
) -> dict[str, DataFrame]:
    """Export each table to `<export_dir>/<name>` in overwrite mode and read it back."""
    unknown_tables = [name for name in table_names if name not in tables._fields]
    if unknown_tables:
        raise MissingTableError(
            f"A load has no table named {', '.join(unknown_tables)}"
        )
    return {
        name: write_export(getattr(tables, name), f"{export_dir}/{name}")
        for name in table_names
    }


def export_revenue(tables: LoadedTables, output_dir: str) -> DataFrame:
    """Export customer revenue, sorted by customer ID, to `REVENUE_EXPORT` under `output_dir`."""
    sorted_df = tables.customer_revenue.orderBy("customer_id")
    return write_export(sorted_df, f"{output_dir}/{REVENUE_EXPORT}")


def write_summary(summary_df: DataFrame, output_dir: str) -> DataFrame:
    """Write a single-row summary as `name: value` lines and read it back as a DataFrame."""
    folder = Folder(summary_df.sparkSession, output_dir)
    lines = [
        f"{name}: {value}\n" for name, value in summary_df.first().asDict().items()
    ]
    folder.write_text(SUMMARY_FILE, "".join(lines))
    text_df = summary_df.sparkSession.read.text(
        folder.path_of(SUMMARY_FILE), wholetext=True
    )
    metrics = F.str_to_map("value", F.lit("\n"), F.lit(": "))
    return text_df.select(
        *(metrics[name].cast(dtype).alias(name) for name, dtype in summary_df.dtypes)
    )


def write_quality_report(
    summary_df: DataFrame, output_dir: str, execution_date: datetime
) -> DataFrame:
    """Write the JSON data quality report, overwriting any existing file, and read it back."""
    report_df = quality_report(summary_df, execution_date, datetime.now(UTC))
    report_json = report_df.select(
        F.to_json(F.struct("*"), {"pretty": "true"})
    ).first()[0]
    folder = Folder(summary_df.sparkSession, output_dir)
    folder.write_text(QUALITY_REPORT_FILE, report_json + "\n")
    return summary_df.sparkSession.read.json(
        folder.path_of(QUALITY_REPORT_FILE), schema=report_df.schema, multiLine=True
    )


def write_rule_suggestions(raw_inputs: RawInputs, output_dir: str) -> DataFrame:
    """Infer validation rules from the raw inputs, save as a table and Markdown, and return them."""
    rules_df = publish_table(suggest_rules(raw_inputs), output_dir, "suggested_rules")
    folder = Folder(rules_df.sparkSession, output_dir)
    # Safe to collect: there are only a few rules for each of the 15 input columns.
    folder.write_text(SUGGESTED_RULES_FILE, render_rules_markdown(rules_df.collect()))
    return rules_df


def write_report_pack(
    tables: LoadedTables,
    output_dir: str,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish the customer profile table and the four standard reports, replacing existing ones.

    Each report's part files preserve its sort order. Returns the row count and revenue per output.
    """
    warehouse = Warehouse(tables.customers.sparkSession, output_dir)
    profiles_df = warehouse.replace(
        "customer_profile",
        revenue.customer_profile(tables.customers, tables.transactions),
    )
    reports = {
        "customer_segments": revenue.customer_segments(profiles_df, thresholds),
        "category_revenue": revenue.category_revenue(
            tables.transactions, tables.products
        ),
        "monthly_revenue": revenue.monthly_revenue(tables.transactions),
        "inactive_customers": revenue.inactive_customers(
            tables.customers, tables.transactions
        ),
    }
    for name, report_df in reports.items():
        warehouse.replace(name, report_df)
    warehouse.publish()
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            *([money.total(revenue_col).alias("revenue")] if revenue_col else []),
        )
        for name, revenue_col in _PACK_REVENUE_COLUMNS.items()
    )
