"""End-to-end tests for the CLI, from argument parsing to exit status."""

from pathlib import Path

import pytest

from tests.datasets import SHOP_TABLES
from tests.support import create_df, make_transaction_row, rows_of, write_inputs
from tillroll.cli import main
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def load_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    input_dir = write_inputs(base_dir / "in", **SHOP_TABLES)
    assert (
        main(["load", "--input-dir", input_dir, "--output-dir", str(base_dir / "out")])
        == 0
    )
    return base_dir / "out"


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([*args, *flags]) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def arrivals_dir(spark, tmp_path):
    batch_df = create_df(
        spark, "raw_transactions", [make_transaction_row(1), make_transaction_row(2)]
    )
    batch_df.write.parquet(str(tmp_path / "new"))
    return tmp_path / "new"


def test_check_sql_report_and_paths_commands(run, load_dir, tmp_path):
    assert "Total Revenue: $140.25" in run("check", load_dir=load_dir)
    assert "Office Supplies" in run(
        "sql", "SELECT category FROM products", load_dir=load_dir
    )
    assert "inactive_customers" in run("report", load_dir=load_dir, output_dir=tmp_path)
    assert len(run("paths", output_dir=tmp_path).splitlines()) == 5


def test_user_errors_print_message_and_exit_nonzero(run, load_dir, tmp_path):
    assert "No load has stored" in run("check", load_dir=tmp_path, status=1)
    assert "is absent" in run("load", input_dir=tmp_path, output_dir=tmp_path, status=1)
    assert "Syntax error" in run("sql", "SELEC 1", load_dir=load_dir, status=1)
    options = {"landing_dir": tmp_path, "output_dir": tmp_path}
    assert "--load-dir" in run("stream", "transactions", status=1, **options)


def test_export_prints_output_directory(run, load_dir, tmp_path):
    export_dir = run(
        "export", load_dir=load_dir, output_dir=tmp_path, table="customer_revenue"
    ).strip()
    lines = {
        line
        for part in Path(export_dir).glob("*.csv")
        for line in part.read_text().splitlines()
    }
    assert lines == {
        "customer_id,total_amount,transaction_count",
        "1,40.25,2",
        "3,100.00,1",
    }


def test_daily_exits_nonzero_on_validation_failure(run, tmp_path):
    input_dir = write_inputs(tmp_path / "in", **SHOP_TABLES | {"products": []})
    options = {
        "input_dir": input_dir,
        "output_dir": tmp_path,
        "archive_dir": tmp_path / "archive",
    }
    assert "passed: False" in run(
        "daily", run_date="2025-01-01", retries=0, status=1, **options
    )


def test_increment_applies_a_batch_once(run, load_dir, arrivals_dir, tmp_path):
    options = {
        "load_dir": load_dir,
        "batch_dir": arrivals_dir,
        "output_dir": tmp_path / "out",
    }
    assert run("increment", batch_name="monday", **options).strip() == "applied"
    assert run("increment", batch_name="monday", **options).strip() == "already applied"


def test_stream_is_initialized_from_loaded_revenue(
    spark, run, load_dir, arrivals_dir, tmp_path
):
    options = {
        "load_dir": load_dir,
        "landing_dir": arrivals_dir,
        "output_dir": tmp_path / "out",
    }
    run("stream", "customer-revenue", **options)
    assert Warehouse(spark, tmp_path / "out").read("live_customer_revenue").count() == 3


def test_deliveries_are_read_from_numbered_directories(spark, run, tmp_path):
    write_inputs(tmp_path / "branches" / "7", **SHOP_TABLES)
    write_inputs(tmp_path / "branches" / "8", products=SHOP_TABLES["products"])
    run("deliveries", deliveries_dir=tmp_path / "branches", output_dir=tmp_path / "out")
    warehouse = Warehouse(spark, tmp_path / "out")
    assert rows_of(
        warehouse.read("customer_revenue").groupBy("delivery_id").count()
    ) == [(7, 2)]
    assert rows_of(warehouse.read("failed_deliveries").select("delivery_id")) == [(8,)]


def test_listed_query_can_be_run_and_saved(spark, run, small_dir, tmp_path):
    assert "cleaning_audit" in run("queries")
    run("query", "cleaning_audit", data_dir=small_dir, save=tmp_path / "audit")
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 3
