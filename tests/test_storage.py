"""Tests for table publishing, upserts, CSV exports and scratch storage."""

import random
from itertools import pairwise
from pathlib import Path

import pytest

from tests.support import create_df, rows_of
from tillroll import scratch
from tillroll.plans.reports import export_tables
from tillroll.plans.retail_data import RetailData
from tillroll.session import settings
from tillroll.sources.csv_exports import write_export
from tillroll.sources.upserts import UpsertTable
from tillroll.sources.warehouse import MissingTableError, Warehouse, publish_table


def create_sales_df(spark, *rows):
    return create_df(spark, "month string, units bigint", rows)


def test_writes_are_invisible_until_published_atomically(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    writer.replace("a", create_sales_df(spark, ("2024-01", 1)))
    writer.replace("b", create_sales_df(spark, ("2024-01", 2)))
    with pytest.raises(MissingTableError):
        Warehouse(spark, tmp_path).read("a")
    writer.publish()
    assert sorted(Warehouse(spark, tmp_path).tables) == ["a", "b"]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path):
    snapshot_df = publish_table(
        create_sales_df(spark, ("2024-01", 1)), tmp_path, "sales"
    )
    old_paths = Warehouse(spark, tmp_path).paths("sales")
    publish_table(
        snapshot_df.selectExpr("month", "units + 1 AS units"), tmp_path, "sales"
    )
    assert rows_of(snapshot_df) == [("2024-01", 1)]
    assert rows_of(Warehouse(spark, tmp_path).read("sales")) == [("2024-01", 2)]
    assert Warehouse(spark, tmp_path).superseded_paths() == old_paths


def test_write_conflict_rejects_stale_writer(spark, tmp_path):
    stale_writer = Warehouse(spark, tmp_path)
    stale_writer.replace("sales", create_sales_df(spark, ("2024-01", 1)))
    publish_table(create_sales_df(spark, ("2024-01", 2)), tmp_path, "sales")
    with pytest.raises(FileExistsError):
        stale_writer.publish()
    stale_writer.refresh()
    assert rows_of(stale_writer.read("sales")) == [("2024-01", 2)]


def test_partitions_support_append_overwrite_and_truncate(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append(
        "sales",
        create_sales_df(spark, ("2024-01", 1), ("2024-02", 2), ("2024-03", 3)),
        "month",
    )
    warehouse.append("sales", create_sales_df(spark, ("2024-01", 4)), "month")
    replacement_df = create_sales_df(spark, ("2024-02", 5))
    warehouse.replace_partitions(
        "sales", replacement_df, "month", ["2024-02", "2024-03"]
    )
    assert rows_of(warehouse.read("sales")) == [
        ("2024-01", 1),
        ("2024-01", 4),
        ("2024-02", 5),
    ]
    assert rows_of(warehouse.read("sales", ["2024-02"])) == [("2024-02", 5)]
    assert warehouse.read("sales", ["2024-03"]).columns == ["month", "units"]


def test_upserts_keep_latest_row_and_compact_at_fan_in(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    table = UpsertTable(warehouse, "sales", ["month"], fan_in=3)
    table.upsert(create_sales_df(spark, ("a", 1), ("b", 2)))
    table.upsert(create_sales_df(spark, ("b", None), ("c", 3)))
    table.add(create_sales_df(spark, ("c", 4), ("d", 5)))
    assert len(warehouse.paths("sales")) == 1
    table.add(create_sales_df(spark, ("a", -1)))
    assert rows_of(table.read()) == [("a", 0), ("b", None), ("c", 7), ("d", 5)]


def test_upserts_match_dict_updates_without_rewriting_base_layer(spark, tmp_path):
    rng = random.Random(1)
    expected = {}
    base_paths = []
    warehouse = Warehouse(spark, tmp_path)
    table = UpsertTable(warehouse, "sales", ["month"], fan_in=2)
    for units in range(7):
        updates = dict.fromkeys(rng.sample("abcdef", 3), units)
        table.upsert(create_sales_df(spark, *updates.items()))
        expected |= updates
        base_paths.append(warehouse.paths("sales")[0])
        assert rows_of(table.read()) == sorted(expected.items())
    assert len(set(base_paths[3:])) == 1


@pytest.mark.parametrize(
    "wanted", [(5, 999_999, 90_000), (500_000, 501_000, 1), (0, 0, 1)]
)
def test_key_lookup_avoids_full_table_scan(spark, tmp_path, wanted):
    table = UpsertTable(Warehouse(spark, tmp_path), "totals", ["id"])
    table.upsert(
        spark.range(10**6, numPartitions=1).selectExpr("id * 7919 % 1000000 AS id")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(spark.range(*wanted))
        assert sorted(row.id for row in matched_df.collect()) == list(range(*wanted))
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 300_000


@pytest.mark.parametrize("days", [3, 400])
def test_key_lookup_finds_dates_in_julian_gregorian_cutover_gap(spark, tmp_path, days):
    df = spark.range(days).selectExpr(
        "DATE '1582-10-07' + int(id) AS day", "1L AS units"
    )
    table = UpsertTable(Warehouse(spark, tmp_path), "sales", ["day"])
    table.upsert(df)
    assert table.read(df).count() == days


def test_all_csv_exports_round_trip_losslessly(spark, awkward_dir, tmp_path):
    tables = RetailData(spark, awkward_dir).first_load
    for name, exported_df in export_tables(tables, str(tmp_path)).items():
        original_df = getattr(tables, name)
        assert rows_of(exported_df) == rows_of(original_df)
        part_files = (tmp_path / name).glob("*.csv")
        headers = {
            part_file.read_text("utf-8").split("\n")[0] for part_file in part_files
        }
        assert headers == {",".join(original_df.columns)}


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(2)
    tokens = [*'",\\\n\r\t #a\0\x85', "\r\n", "\N{BYTE ORDER MARK}", "\U0001f600"]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(4000)),
    ]
    df = create_df(spark, "first string, second string", pairwise(texts))
    assert rows_of(write_export(df, str(tmp_path))) == rows_of(df)


def test_csv_reader_sees_only_last_successful_export(spark, tmp_path):
    (tmp_path / "_notes").write_text("not part of any export")
    write_export(spark.range(100, numPartitions=4), str(tmp_path))
    write_export(spark.range(200, 203, numPartitions=2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_export(
            spark.range(9).selectExpr("bigint(raise_error('stopped'))"), str(tmp_path)
        )
    assert rows_of(spark.read.csv(str(tmp_path), header=True)) == [
        ("200",),
        ("201",),
        ("202",),
    ]
    assert [path.name for path in tmp_path.glob("_*")] == ["_notes"]


def test_frequent_appends_use_tiered_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    path_counts = []
    for units in range(5):
        warehouse.append_and_compact(
            "sales", create_sales_df(spark, ("a", units)), fan_in=2
        )
        path_counts.append(len(warehouse.paths("sales")))
    assert path_counts == [1, 1, 2, 1, 2]
    assert rows_of(warehouse.read("sales")) == [("a", units) for units in range(5)]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_iterative_checkpoint_retains_only_latest_version(spark):
    initial_df = scratch.materialize(spark.range(3))
    checkpoint = scratch.IterativeCheckpoint()
    df = initial_df
    files = []
    for _ in range(3):
        df = checkpoint.advance(df.selectExpr("2 * id AS id"))
        files.append(Path(df.inputFiles()[0].removeprefix("file:")))
    assert [file.exists() for file in files] == [False, False, True]
    assert rows_of(df) == [(0,), (8,), (16,)]
    assert initial_df.count() == 3


def test_scratch_path_is_under_configured_shared_directory(spark):
    configured_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
    shared_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert scratch.scratch_path(spark, "rows").startswith(shared_dir)


def test_scratch_path_raises_on_cluster_without_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.scratch_path(spark, "rows")
