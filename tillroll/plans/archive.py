"""Dated snapshots of the revenue table and the full output, taken before a load updates them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.plans import reports
from tillroll.plans.loaded import REVENUE_TABLE, get_loaded_tables
from tillroll.schemas import LoadedTables
from tillroll.sources.warehouse import Warehouse

ARCHIVE_TABLE = "revenue_archive"
ARCHIVE_SCHEMA = (
    f"snapshot_date date, customer_id bigint, total_amount {money.TOTAL_TYPE}, "
    "transaction_count bigint"
)


class RevenueArchive:
    """Revenue snapshots partitioned by date. Writing one date never modifies another's files."""

    def __init__(self, spark: SparkSession, archive_dir: str) -> None:
        self._warehouse = Warehouse(spark, archive_dir)

    def read(self) -> DataFrame:
        """Return all snapshots. Filtering on `snapshot_date` prunes partitions."""
        self._warehouse.refresh()
        if ARCHIVE_TABLE not in self._warehouse:
            return self._warehouse.spark.createDataFrame([], ARCHIVE_SCHEMA)
        return self._warehouse.read(ARCHIVE_TABLE)

    def import_snapshots(self, snapshots: DataFrame) -> None:
        """Import external snapshots, overwriting any existing ones for the same dates."""
        self._warehouse.refresh()
        dates = [
            row[0] for row in snapshots.select("snapshot_date").distinct().collect()
        ]
        self._replace(snapshots, dates)
        self._warehouse.publish()

    def archive_outputs(self, output_dir: str, run_date: date) -> bool:
        """Archive `output_dir` under `run_date` and return whether there was anything to archive.

        The revenue table is saved as a snapshot. The four tables of a completed load, its export
        and its reports are also copied to the self-contained directory `output_of(run_date)`.
        """
        outputs = Warehouse(self._warehouse.spark, output_dir)
        if REVENUE_TABLE not in outputs:
            return False
        self._warehouse.refresh()
        snapshot = outputs.read(REVENUE_TABLE).withColumn(
            "snapshot_date", F.lit(run_date)
        )
        self._replace(snapshot, [run_date])
        if all(name in outputs for name in LoadedTables._fields):
            _copy_output(outputs, self.output_of(run_date))
        self._warehouse.publish()
        return True

    def output_of(self, run_date: date) -> str:
        """Return the archived output path for a date, readable with `read_published_tables`."""
        return self._warehouse.folder.path_of(f"outputs/{run_date}")

    def restore(self, run_date: date, output_dir: str) -> None:
        """Restore the tables, export and reports archived on `run_date`.

        The tables are restored atomically and the load log is preserved. Raises
        `MissingTableError`, without changing anything, if no load was archived on that date.
        """
        _copy_output(
            Warehouse(self._warehouse.spark, self.output_of(run_date)), output_dir
        )

    def expire(self, keep: int) -> list[str]:
        """Expire all snapshots except those of the latest `keep` dates.

        Returns the expired directories. The archive's owner is responsible for deleting them.
        """
        if keep < 1:
            raise ValueError("At least one date must be kept")
        self._warehouse.refresh()
        expired = sorted(set(self._warehouse.partitions(ARCHIVE_TABLE)))[:-keep]
        if not expired:
            return []
        paths = self._warehouse.drop_partitions(ARCHIVE_TABLE, expired)
        self._warehouse.publish()
        output_dates = sorted(
            set(expired) & set(self._warehouse.folder.names("outputs"))
        )
        return paths + [self.output_of(date.fromisoformat(day)) for day in output_dates]

    def _replace(self, snapshots: DataFrame, dates: list[date]) -> None:
        df = snapshots.select(
            "snapshot_date",
            "customer_id",
            F.col("total_amount").cast(money.TOTAL_TYPE),
            "transaction_count",
        )
        self._warehouse.replace_partitions(
            ARCHIVE_TABLE, df, "snapshot_date", map(str, dates)
        )


def _copy_output(source: Warehouse, output_dir: str) -> None:
    """Copy a load's output, emptying any report missing from `source` as it would be stale."""
    target = Warehouse(source.spark, output_dir)
    for name, df in get_loaded_tables(source)._asdict().items():
        target.replace(name, df)
    target.publish()
    reports.export_revenue(get_loaded_tables(target), output_dir)
    for name in (reports.SUMMARY_FILE, reports.QUALITY_REPORT_FILE):
        if source.folder.exists(name):
            target.folder.write_text(name, source.folder.read_text(name))
        elif target.folder.exists(name):
            target.folder.write_text(name, "")
