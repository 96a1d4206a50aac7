"""Tests for the daily job, including archiving and recovery after failures."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.datasets import SHOP_TABLES, EXPECTED_SHOP_REVENUE
from tests.support import create_df, rows_of, write_inputs
from tillroll.plans.archive import ARCHIVE_TABLE, RevenueArchive
from tillroll.plans.daily_run import DailyRun
from tillroll.plans.loaded import REVENUE_TABLE, read_published_tables
from tillroll.plans.reports import QUALITY_REPORT_FILE, REVENUE_EXPORT, SUMMARY_FILE
from tillroll.sources.csv_inputs import InputError
from tillroll.sources.files import Folder
from tillroll.sources.warehouse import MissingTableError, Warehouse, publish_table

TODAY = date(2025, 1, 1)
TOMORROW = date(2025, 1, 2)
STALE_REVENUE_ROW = (9, Decimal("5.00"), 1)
EARLIER_REVENUE = [(1, Decimal("999.00"), 9), STALE_REVENUE_ROW]
NO_DELAY = timedelta(0)


@pytest.fixture
def first_run(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", **SHOP_TABLES)
    return DailyRun(
        spark, TODAY, input_dir, str(tmp_path / "out"), str(tmp_path / "archive")
    )


@pytest.fixture
def job(spark, first_run):
    previous_revenue_df = create_df(spark, "stored_revenue", EARLIER_REVENUE)
    publish_table(previous_revenue_df, first_run.output_dir, REVENUE_TABLE)
    return first_run


def read_archived_rows(job):
    return rows_of(RevenueArchive(job.spark, job.archive_dir).read())


def assert_finished(job):
    assert rows_of(
        read_published_tables(job.spark, job.output_dir).customer_revenue
    ) == [*EXPECTED_SHOP_REVENUE, STALE_REVENUE_ROW]
    assert read_archived_rows(job) == [(TODAY, *row) for row in EARLIER_REVENUE]
    assert Path(job.output_dir, QUALITY_REPORT_FILE).exists()


def test_run_succeeds_and_rerun_is_noop(spark, job):
    revenue_metrics = [Decimal(text) for text in ("48.42", "100.00", "5.00", "145.25")]
    expected = [(TODAY, 2, 3, 2, 3, 3, *revenue_metrics, True)]
    assert rows_of(job.attempt()) == expected
    assert_finished(job)

    report = json.loads(Path(job.output_dir, QUALITY_REPORT_FILE).read_text())
    assert report["execution_date"] == "2025-01-01T06:00:00"
    assert datetime.fromisoformat(report["report_generated"])
    assert report["tables"]["customer_revenue"] == {"record_count": 3}
    assert report["revenue_metrics"]["total_revenue"] == 145.25

    tables = Warehouse(spark, job.output_dir).tables
    assert rows_of(replace(job, on_step=pytest.fail).attempt()) == expected
    assert Warehouse(spark, job.output_dir).tables == tables


def test_interrupted_run_resumes_without_repeating_steps(job):
    steps = []

    def interrupt_after_step(step):
        steps.append(step)
        raise InterruptedError

    replace(job, on_step=interrupt_after_step).run(retries=8, retry_delay=NO_DELAY)
    expected = "archive customers products transactions revenue reports validation quality_report"
    assert steps == expected.split()
    assert_finished(job)


def test_steps_are_idempotent_when_checkpoint_write_fails(job, monkeypatch):
    create_record = Folder.create_record
    failed_records = set()

    def fail_each_checkpoint_once(folder, name, record):
        if "/_runs/" in folder.path and name not in failed_records:
            failed_records.add(name)
            raise InterruptedError
        create_record(folder, name, record)

    monkeypatch.setattr(Folder, "create_record", fail_each_checkpoint_once)
    job.run(retries=8, retry_delay=NO_DELAY)
    assert_finished(job)


def test_run_fails_after_three_retries_without_publishing(spark, job):
    steps = []

    def interrupt_after_step(step):
        steps.append(step)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        replace(job, on_step=interrupt_after_step).run(retry_delay=NO_DELAY)
    assert len(steps) == 4
    assert list(Warehouse(spark, job.output_dir).tables) == [REVENUE_TABLE]


def test_all_missing_inputs_are_reported_before_archiving(job, tmp_path):
    with pytest.raises(
        InputError, match="customers.csv.*products.csv.*transactions.csv"
    ):
        replace(job, input_dir=str(tmp_path / "nowhere")).attempt()
    assert read_archived_rows(job) == []


def test_validation_failure_keeps_loaded_tables_and_skips_quality_report(
    spark, job, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "no_sales", **SHOP_TABLES | {"transactions": []}
    )
    result = replace(job, input_dir=input_dir).attempt().first()
    assert (result.passed, result.customers_count, result.transactions_count) == (
        False,
        3,
        0,
    )
    assert not Path(job.output_dir, QUALITY_REPORT_FILE).exists()
    record_path = Path(job.output_dir, f"_runs/{TODAY}/validation.json")
    assert "transactions_empty" in record_path.read_text()


def test_archiving_is_skipped_until_outputs_exist(first_run):
    assert first_run.attempt().first().archived_rows == 0
    assert not Path(first_run.archive_dir).exists()
    replace(first_run, run_date=TOMORROW).attempt()
    assert read_archived_rows(first_run) == [
        (TOMORROW, *row) for row in EXPECTED_SHOP_REVENUE
    ]
    assert Path(first_run.archive_dir, f"outputs/{TOMORROW}/{SUMMARY_FILE}").exists()


def test_archived_output_is_self_contained_and_restorable(spark, first_run, tmp_path):
    def read_outputs(output_dir):
        files = [
            SUMMARY_FILE,
            QUALITY_REPORT_FILE,
            f"{REVENUE_EXPORT}/part-0000000.csv",
        ]
        tables = read_published_tables(spark, output_dir)
        assert all(
            output_dir in file for table in tables for file in table.inputFiles()
        )
        return [
            *map(rows_of, tables),
            *(Path(output_dir, name).read_text() for name in files),
        ]

    first_run.attempt()
    before = read_outputs(first_run.output_dir)
    updated_tables = SHOP_TABLES | {
        "transactions": [(8, 4, 10, "2024-04-01", "1", "7.00")]
    }
    input_dir = write_inputs(tmp_path / "next", **updated_tables)
    replace(first_run, run_date=TOMORROW, input_dir=input_dir).attempt()
    archive = RevenueArchive(spark, first_run.archive_dir)
    with pytest.raises(MissingTableError):
        archive.restore(TODAY, first_run.output_dir)
    assert read_outputs(first_run.output_dir) != before
    archive.restore(TOMORROW, first_run.output_dir)
    assert (
        read_outputs(first_run.output_dir)
        == read_outputs(archive.output_of(TOMORROW))
        == before
    )


def test_expire_unpublishes_only_older_snapshots_without_deleting_files(
    spark, tmp_path
):
    archive = RevenueArchive(spark, tmp_path)
    archive.import_snapshots(
        create_df(
            spark,
            "revenue_archive",
            [(TODAY, *STALE_REVENUE_ROW), (TOMORROW, *STALE_REVENUE_ROW)],
        )
    )
    [expired_path] = archive.expire(keep=1)
    assert expired_path.endswith(str(TODAY)) and Path(expired_path).exists()
    assert (rows_of(archive.read()), archive.expire(keep=1)) == (
        [(TOMORROW, *STALE_REVENUE_ROW)],
        [],
    )


def test_archiving_empty_table_overwrites_only_its_date_partition(spark, tmp_path):
    archive = RevenueArchive(spark, tmp_path / "archive")
    archive.import_snapshots(
        create_df(
            spark,
            "revenue_archive",
            [(TODAY, *STALE_REVENUE_ROW), (TOMORROW, *STALE_REVENUE_ROW)],
        )
    )
    today_path = Warehouse(spark, tmp_path / "archive").paths(ARCHIVE_TABLE)[0]
    publish_table(
        create_df(spark, "stored_revenue", []), tmp_path / "out", REVENUE_TABLE
    )
    archive.archive_outputs(tmp_path / "out", TOMORROW)
    assert rows_of(archive.read()) == [(TODAY, *STALE_REVENUE_ROW)]
    assert Warehouse(spark, tmp_path / "archive").paths(ARCHIVE_TABLE) == [today_path]
