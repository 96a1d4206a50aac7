"""Clean retail exports, load them and analyse revenue."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillroll.operators.validation import ValidationError
from tillroll.plans import reports
from tillroll.plans.archive import RevenueArchive
from tillroll.plans.batch_load import run_load
from tillroll.plans.daily_run import DailyRun
from tillroll.plans.delivery_load import load_deliveries
from tillroll.plans.incremental import IncrementalLoad
from tillroll.plans.load_log import read_log
from tillroll.plans.loaded import (
    summarize_published_load,
    read_published_tables,
    run_sql,
)
from tillroll.queries.catalogue import all_queries
from tillroll.schemas import TABLE_SCHEMAS, LoadedTables
from tillroll.session import build_session
from tillroll.sources.csv_inputs import InputError
from tillroll.sources.deliveries import read_delivery_folders
from tillroll.sources.warehouse import MissingTableError, Warehouse
from tillroll.streaming import transactions
from tillroll.streaming.deliveries import DeliveryStream
from tillroll.streaming.monitors import LateArrivalStream, QualityAlertStream
from tillroll.streaming.orphans import OrphanRecoveryStream

STREAMS = {
    "transactions": transactions.TransactionStream,
    "customer-revenue": transactions.CustomerRevenueStream,
    "daily-category-revenue": transactions.DailyCategoryRevenueStream,
    "segment-upgrades": transactions.SegmentUpgradeStream,
    "quality-alerts": QualityAlertStream,
    "late-arrivals": LateArrivalStream,
    "deliveries": DeliveryStream,
}

_FOLDER_HELP = {
    "input": "folder with customers.csv, products.csv and transactions.csv",
    "output": "folder in which this job keeps its tables",
    "archive": "folder with the dated copies of earlier outputs",
    "load": "output folder of a finished load",
    "batch": "folder with Parquet files of raw transactions",
    "deliveries": "folder with a numbered subfolder of CSV files for each delivery",
    "landing": "folder into which Parquet files arrive",
    "customers": "folder into which Parquet files of raw customers arrive",
    "data": "folder with the raw Parquet tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        return options.handler(options) or 0
    except (InputError, MissingTableError, ValidationError, AnalysisException) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1


def _load(options: argparse.Namespace) -> None:
    """Clean and load the three CSV inputs, aggregate revenue and write the reports."""
    spark = build_session()
    run_load(
        spark,
        options.input_dir,
        options.output_dir,
        full_refresh=options.full_refresh,
        validate_first=options.validate_first,
    )
    summarize_published_load(spark, options.output_dir).show(truncate=False)


def _daily(options: argparse.Namespace) -> int:
    """Archive, load, validate and report for one run date, resuming any interrupted attempt."""
    dirs = (options.input_dir, options.output_dir, options.archive_dir)
    job = DailyRun(build_session(), options.run_date, *dirs)
    result = job.run(options.retries, timedelta(seconds=options.retry_seconds)).first()
    for name, value in result.asDict().items():
        print(f"{name}: {value}")
    return 0 if result["passed"] else 1


def _restore(options: argparse.Namespace) -> None:
    """Restore the output archived on a given run date."""
    archive = RevenueArchive(build_session(), options.archive_dir)
    archive.restore(options.run_date, options.output_dir)


def _expire(options: argparse.Namespace) -> None:
    """Expire all but the latest archived snapshots and print the directories safe to delete."""
    for path in RevenueArchive(build_session(), options.archive_dir).expire(
        options.keep
    ):
        print(path)


def _log(options: argparse.Namespace) -> None:
    """Show the number of rows each load read, removed and stored, most recent first."""
    log_df = read_log(build_session(), options.load_dir)
    _save_or_show(log_df.orderBy(log_df["run_date"].desc(), "table_name"), options)


def _increment(options: argparse.Namespace) -> None:
    """Merge one batch of raw transactions into stored transactions and revenue."""
    spark = build_session()
    tables = read_published_tables(spark, options.load_dir)
    job = IncrementalLoad(options.output_dir, tables.customers, tables.products)
    batch_df = spark.read.schema(TABLE_SCHEMAS["raw_transactions"]).parquet(
        options.batch_dir
    )
    if options.backfill:
        job.backfill(options.batch_name, batch_df).filter("late_rows > 0").orderBy(
            "month"
        ).show(1000)
    else:
        print(
            "applied" if job.apply(options.batch_name, batch_df) else "already applied"
        )


def _deliveries(options: argparse.Namespace) -> None:
    """Load each branch delivery independently, so an invalid one does not block the others."""
    files_df = read_delivery_folders(build_session(), options.deliveries_dir)
    load_deliveries(files_df, options.output_dir).groupBy("status").count().show()


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    spark = build_session()
    job_class = STREAMS[options.job]
    dirs = (options.landing_dir, options.output_dir)
    if not issubclass(job_class, transactions.BaseTransactionStream):
        job = job_class(spark, *dirs, options.max_files)
    elif options.load_dir is None:
        raise InputError(
            f"The {options.job} stream needs --load-dir for customers and products"
        )
    else:
        tables = read_published_tables(spark, options.load_dir)
        dimension_tables = (tables.customers, tables.products)
        job = job_class(*dirs, *dimension_tables, max_files_per_batch=options.max_files)
        if isinstance(job, transactions.CustomerRevenueStream):
            job.open_with(tables.customer_revenue)
    job.start(options.interval).awaitTermination()


def _recover(options: argparse.Namespace) -> None:
    """Stream transactions and registrations, buffering orphans until their customer arrives."""
    products = read_published_tables(build_session(), options.load_dir).products
    dirs = (options.landing_dir, options.output_dir, options.customers_dir)
    job = OrphanRecoveryStream(*dirs, products, options.max_files)
    job.start(options.interval).awaitTermination()


def _check(options: argparse.Namespace) -> None:
    """Show the row counts and total revenue of a completed load."""
    summarize_published_load(build_session(), options.load_dir).show(truncate=False)


def _report(options: argparse.Namespace) -> None:
    """Write the customer profiles and the segment, category, month and inactivity reports."""
    tables = read_published_tables(build_session(), options.load_dir)
    reports.write_report_pack(tables, options.output_dir).show(truncate=False)


def _export(options: argparse.Namespace) -> None:
    """Export loaded tables as CSV and print the output paths."""
    spark = build_session()
    names = options.table or LoadedTables._fields
    reports.export_tables(
        read_published_tables(spark, options.load_dir), options.output_dir, names
    )
    print(*(f"{options.output_dir}/{name}" for name in names), sep="\n")


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement against customers, products, transactions and customer_revenue."""
    _save_or_show(
        run_sql(
            read_published_tables(build_session(), options.load_dir), options.statement
        ),
        options,
    )


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of raw Parquet tables."""
    _save_or_show(
        all_queries()[options.name](build_session(), options.data_dir), options
    )


def _queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _paths(options: argparse.Namespace) -> None:
    """Print the current or superseded table directories of a job."""
    warehouse = Warehouse(build_session(), options.output_dir)
    current_paths = (
        path for name in warehouse.tables for path in warehouse.paths(name)
    )
    for path in warehouse.superseded_paths() if options.superseded else current_paths:
        print(path)


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for dir_arg in dir_args:
            subparser.add_argument(
                f"--{dir_arg}-dir", required=True, help=_FOLDER_HELP[dir_arg]
            )
        return subparser

    load = add_command("load", _load, "input", "output")
    load.add_argument(
        "--full-refresh", action="store_true", help="drop stale customers' revenue"
    )
    load.add_argument(
        "--validate-first", action="store_true", help="publish only if checks pass"
    )

    daily = add_command("daily", _daily, "input", "output", "archive")
    daily.add_argument("--run-date", type=date.fromisoformat, required=True)
    daily.add_argument("--retries", type=int, default=3)
    daily.add_argument("--retry-seconds", type=float, default=300)

    restore = add_command("restore", _restore, "archive", "output")
    restore.add_argument("--run-date", type=date.fromisoformat, required=True)
    add_command("expire", _expire, "archive").add_argument(
        "--keep", type=int, required=True
    )

    increment = add_command("increment", _increment, "batch", "load", "output")
    increment.add_argument(
        "--batch-name", required=True, help="a name is applied only once"
    )
    increment.add_argument(
        "--backfill", action="store_true", help="rewrite and report its months"
    )

    add_command("deliveries", _deliveries, "deliveries", "output")

    stream = add_command("stream", _stream, "landing", "output")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--load-dir", help=_FOLDER_HELP["load"])
    recover = add_command("recover", _recover, "landing", "customers", "load", "output")
    for job in (stream, recover):
        job.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and stop"
        )
        job.add_argument(
            "--max-files", type=int, help="most files to take in one micro-batch"
        )

    add_command("check", _check, "load")
    add_command("report", _report, "load", "output")

    export = add_command("export", _export, "load", "output")
    export.add_argument("--table", action="append", choices=LoadedTables._fields)

    sql = add_command("sql", _sql, "load")
    sql.add_argument("statement")
    query = add_command("query", _query, "data")
    query.add_argument("name", choices=all_queries(), metavar="name")
    for subparser in (sql, query, add_command("log", _log, "load")):
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )
        subparser.add_argument(
            "--save", help="new folder to write all rows to, as Parquet"
        )

    add_command("queries", _queries)
    add_command("paths", _paths, "output").add_argument(
        "--superseded", action="store_true"
    )
    return parser
