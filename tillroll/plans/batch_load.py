"""Batch load that turns three CSV inputs into four tables, a revenue export and a summary.

Each table is written once and read back by downstream steps, so no input is parsed twice.
"""

from __future__ import annotations

import logging
import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import revenue
from tillroll.operators.summary import data_summary
from tillroll.operators.validation import ValidationError, validate_tables
from tillroll.plans import reports
from tillroll.plans.load_log import stage_base_table, stage_log
from tillroll.plans.loaded import REVENUE_TABLE, get_loaded_tables
from tillroll.schemas import LoadedTables, RawInputs
from tillroll.scratch import scratch_scope
from tillroll.session import run_concurrently
from tillroll.sources.csv_inputs import CsvInputReader
from tillroll.sources.warehouse import Warehouse

REJECTED_LOADS_DIR = "_refused_loads"

logger = logging.getLogger(__name__)


def run_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    run_date: date | None = None,
    full_refresh: bool = False,
    validate_first: bool = False,
) -> DataFrame:
    """Run `load_tables` on an input directory, write the reports and return the revenue export.

    Raises `InputError`, before any output is written, if an input is missing or invalid.
    """
    reader = CsvInputReader(spark, input_dir)
    reader.check()
    with scratch_scope(spark):
        tables = load_tables(
            RawInputs(**run_concurrently(spark, reader.read, RawInputs._fields)),
            output_dir,
            run_date=run_date,
            full_refresh=full_refresh,
            validate_first=validate_first,
        )
    return write_load_reports(tables, output_dir)


def load_tables(
    raw: RawInputs,
    output_dir: str,
    *,
    run_date: date | None = None,
    full_refresh: bool = False,
    validate_first: bool = False,
) -> LoadedTables:
    """Overwrite the three base tables, upsert the revenue table and publish all four atomically.

    Args:
        run_date: The date recorded for this load in the load log. Defaults to today in UTC.
        full_refresh: Drop the stored revenue of customers who have no transaction in this input.
        validate_first: Publish only if the post-load checks pass. Otherwise readers keep the last
            good tables, and the `ValidationError` is recorded under `_refused_loads` and raised.
    """
    warehouse = Warehouse(raw.customers.sparkSession, output_dir)

    def stage_table(table: str) -> dict[str, int]:
        return stage_base_table(warehouse, table, getattr(raw, table))

    counts = run_concurrently(warehouse.spark, stage_table, ("customers", "products"))
    with scratch_scope(warehouse.spark):
        counts["transactions"] = stage_table("transactions")
    stage_log(warehouse, run_date or datetime.now(UTC).date(), counts)
    stage_revenue(warehouse, full_refresh)
    if validate_first:
        _validate_or_reject_load(warehouse)
    warehouse.publish()
    logger.info("Published release %d of %s", warehouse.release, output_dir)
    return get_loaded_tables(warehouse)


def stage_revenue(warehouse: Warehouse, full_refresh: bool = False) -> None:
    """Upsert the staged transactions' totals into the revenue table without publishing it."""
    totals = revenue.customer_revenue(warehouse.read("transactions"))
    if REVENUE_TABLE in warehouse and not full_refresh:
        totals = revenue.upsert_revenue(warehouse.read(REVENUE_TABLE), totals).drop(
            "action"
        )
    warehouse.replace(REVENUE_TABLE, totals)


def upsert_stored_revenue(updates: DataFrame, output_dir: str) -> DataFrame:
    """Upsert `updates` into the stored revenue table, outside a load, and return the result.

    Until the next load, each stored row also has the `action` that this upsert applied to it.
    """
    warehouse = Warehouse(updates.sparkSession, output_dir)
    existing = (
        warehouse.read(REVENUE_TABLE)
        if REVENUE_TABLE in warehouse
        else updates.limit(0)
    )
    merged = warehouse.replace(REVENUE_TABLE, revenue.upsert_revenue(existing, updates))
    warehouse.publish()
    return merged


def write_load_reports(
    tables: LoadedTables, output_dir: str, summary: DataFrame | None = None
) -> DataFrame:
    """Write the summary file and the revenue export, sorted by customer id; return the export.

    Pass `summary` to reuse a precomputed `data_summary` of `tables`.
    """
    reports.write_summary(
        data_summary(tables) if summary is None else summary, output_dir
    )
    return reports.export_revenue(tables, output_dir)


def _validate_or_reject_load(warehouse: Warehouse) -> None:
    try:
        validate_tables(get_loaded_tables(warehouse))
    except ValidationError as error:
        now = datetime.now(UTC)
        warehouse.folder.create_record(
            f"{REJECTED_LOADS_DIR}/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}.json",
            {
                "refused_at": now.isoformat(),
                "check_name": error.check_name,
                "violations": error.violations,
                "staged_at": {
                    name: warehouse.paths(name) for name in LoadedTables._fields
                },
            },
        )
        raise
