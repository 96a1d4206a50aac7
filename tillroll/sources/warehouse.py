"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and covers only one
table. Instead, every write goes to a new folder, and a numbered JSON manifest (a release) lists the
folders in each table. Readers use the latest release, so creating that file publishes a whole load
atomically, and a job that fails earlier leaves no visible changes::

    <root>/_releases/0000000002.json
    <root>/customers/_version=2-1f0c9a7be3d4/part-*.parquet
    <root>/transactions/_version=2-77aa01c2d9e0/month=2024-01/part-*.parquet
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterable
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import get_parquet_compression_options, splitting_hot_keys
from tillroll.sources.files import Folder

_RELEASES_DIR = "_releases"


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


class TableEntry(TypedDict):
    """A table's entry in a release manifest. `folders` are relative to the table folder."""

    schema: dict[str, Any]
    folders: list[str]


class Warehouse:
    """A snapshot of the latest release under `root`, plus this instance's unpublished writes.

    `notes` holds metadata that is published atomically with the tables. Jobs checkpoint their
    progress there so that each batch is applied exactly once.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        releases = self.folder.names(_RELEASES_DIR)
        self.release = int(releases[-1].removesuffix(".json")) if releases else 0
        self.tables: dict[str, TableEntry] = {}
        self.notes: dict[str, Any] = {}
        self.refresh()

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def refresh(self) -> None:
        """Discard unpublished writes and load the latest release."""
        while self.folder.exists(_release_file_path(self.release + 1)):
            self.release += 1
        manifest = (
            self.folder.read_record(_release_file_path(self.release))
            if self.release
            else {}
        )
        self.tables, self.notes = manifest.get("tables", {}), manifest.get("notes", {})

    def as_published(self) -> Warehouse:
        """Return a snapshot of the latest release, without this instance's unpublished writes."""
        snapshot = copy.copy(self)
        snapshot.refresh()
        return snapshot

    def publish(self) -> None:
        """Commit all pending writes atomically. Fails if another job has published in the meantime."""
        manifest = {"tables": self.tables, "notes": self.notes}
        self.folder.create_record(_release_file_path(self.release + 1), manifest)
        self.release += 1

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of a table or selected partitions. Later writes do not affect it."""
        entry = self._entry(name)
        if partitions is not None:
            selected = set(partitions)
            entry = {
                **entry,
                "folders": [
                    f for f in entry["folders"] if _parse_partition_value(f) in selected
                ],
            }
        return self._load(name, entry)

    def paths(self, name: str) -> list[str]:
        """Return a table's data folder paths, for consumers that read the files directly."""
        return self._paths(name, self._entry(name))

    def partitions(self, name: str) -> list[str]:
        """Return the partition value of each data folder. Appends can produce duplicate values."""
        return [_parse_partition_value(folder) for folder in self._folders(name)]

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with `df`. Like other writes, reads back and returns the written rows."""
        return self._write(name, df, partition_by, kept=[])

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append `df` to a table, creating the table if it does not exist."""
        return self._write(name, df, partition_by, kept=self._folders(name))

    def appends(self, name: str) -> int:
        """Return the number of writes in an unpartitioned table, including compacted ones."""
        return self.notes.get("appends", {}).get(name, len(self._folders(name)))

    def append_and_compact(
        self,
        name: str,
        df: DataFrame,
        fan_in: int = 16,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    ) -> None:
        """Append with tiered compaction, for unpartitioned tables with frequent small writes.

        Every `fan_in` folders with the same number of appends are compacted into one, so the folder
        count and write amplification grow only logarithmically with the number of appends.
        `merge` transforms the rows of those folders into the compacted output.
        """
        count = self.appends(name) + 1
        self.append(name, df)
        self.notes.setdefault("appends", {})[name] = count
        while count % fan_in == 0:
            folders = self._folders(name)
            tier_df = self._load(
                name, {**self._entry(name), "folders": folders[-fan_in:]}
            )
            self._write(name, merge(tier_df), None, kept=folders[:-fan_in])
            count //= fan_in

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, partitions: Iterable[str]
    ) -> DataFrame:
        """Overwrite the given partitions with `df`, dropping any for which it has no rows."""
        replaced = set(partitions)
        retained = [
            folder
            for folder in self._folders(name)
            if _parse_partition_value(folder) not in replaced
        ]
        return self._write(name, df, partition_by, retained)

    def drop_partitions(self, name: str, partitions: Iterable[str]) -> list[str]:
        """Drop partitions from a table and return their paths. Data files are not deleted."""
        dropped = set(partitions)
        entry = self._entry(name)
        previous_paths = self.paths(name)
        retained = [
            folder
            for folder in entry["folders"]
            if _parse_partition_value(folder) not in dropped
        ]
        self.tables[name] = {**entry, "folders": retained}
        return sorted(set(previous_paths) - set(self.paths(name)))

    def superseded_paths(self) -> list[str]:
        """List version folders unreferenced by this release. They are never deleted automatically."""
        superseded = []
        for name, entry in self.tables.items():
            in_use = {folder.split("/")[0] for folder in entry["folders"]}
            versions = [v for v in self.folder.names(name) if v.startswith("_version=")]
            superseded += [
                self.folder.path_of(f"{name}/{v}") for v in versions if v not in in_use
            ]
        return superseded

    def _entry(self, name: str) -> TableEntry:
        if name not in self.tables:
            raise MissingTableError(
                f"No load has stored a table {name!r} in {self.folder.path}"
            )
        return self.tables[name]

    def _folders(self, name: str) -> list[str]:
        return self.tables[name]["folders"] if name in self.tables else []

    def _paths(self, name: str, entry: TableEntry) -> list[str]:
        return [self.folder.path_of(f"{name}/{folder}") for folder in entry["folders"]]

    def _load(self, name: str, entry: TableEntry) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if not entry["folders"]:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path_of(name)
        )
        return reader.parquet(*self._paths(name, entry)).to(schema)

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, kept: list[str]
    ) -> DataFrame:
        version = f"_version={self.release + 1}-{uuid.uuid4().hex[:12]}"
        writer = df.write.options(**get_parquet_compression_options(df.sparkSession))
        with splitting_hot_keys(df.sparkSession):
            writer.parquet(
                self.folder.path_of(f"{name}/{version}"), partitionBy=partition_by
            )
        folders = [version]
        if partition_by:
            children = self.folder.names(f"{name}/{version}")
            folders = [f"{version}/{child}" for child in children if "=" in child]
        new_entry = TableEntry(
            schema=df.schema.toNullable().jsonValue(), folders=folders
        )
        self.tables[name] = {**new_entry, "folders": kept + folders}
        return self._load(name, new_entry)


def publish_table(
    df: DataFrame, output_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Publish `df` as a table in `output_dir`, replacing any existing one, and read it back."""
    warehouse = Warehouse(df.sparkSession, output_dir)
    stored_df = warehouse.replace(name, df, partition_by)
    warehouse.publish()
    return stored_df


def _release_file_path(release: int) -> str:
    return f"{_RELEASES_DIR}/{release:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
