"""The daily job: check inputs, archive, load, report, validate, write the quality report.

Each completed step writes a checkpoint under `_runs/<run date>/` in the output directory, and
retries skip checkpointed steps. A step that failed before its checkpoint is safe to rerun. In
particular, the archive step never reruns once the load has started, so the archive always holds
the previous day's state.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import cross_join_single_rows
from tillroll.operators.summary import data_summary
from tillroll.operators.validation import ValidationError, validate_tables
from tillroll.plans import batch_load, load_log, reports
from tillroll.plans.archive import RevenueArchive
from tillroll.plans.loaded import read_published_tables
from tillroll.schemas import INPUT_COLUMNS, LoadedTables
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.csv_inputs import CsvInputReader
from tillroll.sources.files import Folder
from tillroll.sources.warehouse import TableEntry, Warehouse

RUN_HOUR = 6

logger = logging.getLogger(__name__)


def scheduled_time(run_date: date) -> datetime:
    """Return the scheduled start time for `run_date`."""
    return datetime(run_date.year, run_date.month, run_date.day, RUN_HOUR)


@dataclass(frozen=True)
class DailyRun:
    """The daily job for one run date. `on_step` is called right after each step is checkpointed."""

    spark: SparkSession
    run_date: date
    input_dir: str
    output_dir: str
    archive_dir: str
    on_step: Callable[[str], None] | None = None

    def run(
        self, retries: int = 3, retry_delay: timedelta = timedelta(minutes=5)
    ) -> DataFrame:
        """Run the job, retrying up to `retries` times on failure."""
        for attempt_no in range(1, retries + 1):
            try:
                return self.attempt()
            except Exception as error:
                logger.warning(
                    "Attempt %d for %s stopped: %s", attempt_no, self.run_date, error
                )
                time.sleep(retry_delay.total_seconds())
        return self.attempt()

    def attempt(self) -> DataFrame:
        """Run the pending steps and return a one-row summary of the stored data.

        If the loaded tables fail validation, they remain published, `passed` is false and no
        quality report is written.
        """
        archive = RevenueArchive(self.spark, self.archive_dir)
        if not self._progress().exists("revenue.json"):
            self._load(archive)
        tables = read_published_tables(self.spark, self.output_dir)
        summary = materialize(data_summary(tables))
        self._once("reports", self._write_reports, tables, summary)
        failure = self._once("validation", _first_validation_failure, tables)
        if failure:
            logger.error("The load of %s failed validation: %s", self.run_date, failure)
        else:
            self._once("quality_report", self._write_quality_report, summary)

        archived = archive.read().filter(F.col("snapshot_date") == self.run_date)
        return cross_join_single_rows(
            [archived.agg(F.count("*").alias("archived_rows")), summary]
        ).select(
            F.lit(self.run_date).alias("run_date"),
            "*",
            F.lit(failure is None).alias("passed"),
        )

    def _load(self, archive: RevenueArchive) -> None:
        inputs = CsvInputReader(self.spark, self.input_dir)
        inputs.check()
        self._once("archive", archive.archive_outputs, self.output_dir, self.run_date)
        warehouse = Warehouse(self.spark, self.output_dir)
        counts = {}
        for table in INPUT_COLUMNS:
            staged = self._once(table, _stage_table, warehouse, inputs, table)
            warehouse.tables[table], counts[table] = staged
        self._once("revenue", _upsert_and_publish, warehouse, self.run_date, counts)

    def _once(self, step: str, func: Callable[..., Any], *args: Any) -> Any:
        """Return a step's checkpointed result, running the step first if it has no checkpoint."""
        checkpoint_dir = self._progress()
        file_name = f"{step}.json"
        if not checkpoint_dir.exists(file_name):
            start_time = time.monotonic()
            result = func(*args)
            seconds = round(time.monotonic() - start_time, 3)
            checkpoint_dir.create_record(
                file_name, {"result": result, "seconds": seconds}
            )
            logger.info(
                "Finished step %s of %s in %.1f s", step, self.run_date, seconds
            )
            if self.on_step:
                self.on_step(step)
        return checkpoint_dir.read_record(file_name)["result"]

    def _progress(self) -> Folder:
        return Folder(self.spark, f"{self.output_dir}/_runs/{self.run_date}")

    def _write_reports(self, tables: LoadedTables, summary: DataFrame) -> None:
        batch_load.write_load_reports(tables, self.output_dir, summary)

    def _write_quality_report(self, summary: DataFrame) -> None:
        reports.write_quality_report(
            summary, self.output_dir, scheduled_time(self.run_date)
        )


def _stage_table(
    warehouse: Warehouse, inputs: CsvInputReader, table: str
) -> tuple[TableEntry, dict]:
    with scratch_scope(warehouse.spark):
        counts = load_log.stage_base_table(warehouse, table, inputs.read(table))
    return warehouse.tables[table], counts


def _upsert_and_publish(
    warehouse: Warehouse, run_date: date, counts: dict[str, dict]
) -> int:
    load_log.stage_log(warehouse, run_date, counts)
    batch_load.stage_revenue(warehouse)
    warehouse.publish()
    return warehouse.release


def _first_validation_failure(tables: LoadedTables) -> str | None:
    try:
        validate_tables(tables)
    except ValidationError as error:
        return str(error)
    return None
