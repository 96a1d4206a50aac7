"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import get_parquet_compression_options, splitting_hot_keys
from tillroll.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_temp_dirs: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_temp_dir: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path under `spark.checkpoint.dir`.

    Data written there is deleted when the enclosing `scratch_scope` or the application exits.
    """
    return _get_current_temp_dir(spark).path_of(f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write `rows` to shared storage and read them back to truncate lineage.

    `compact` enables stronger compression, which pays off for data as large as the transactions.
    """
    options = get_parquet_compression_options(rows.sparkSession) if compact else {}
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, "rows"), **options
    )


class IterativeCheckpoint:
    """Checkpoint for an iteratively updated DataFrame, keeping at most two versions on disk."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint, which must not be read again."""
        spark = rows.sparkSession
        previous_dir = self._folder
        temp_dir = TemporaryFolder(spark, _get_current_temp_dir(spark).path, "loop")
        checkpointed_df = _write_and_read_back(rows, temp_dir.path_of("rows"))
        self._folder = temp_dir
        if previous_dir:
            previous_dir.remove()
        return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's intermediate results on exit. Required for long-running applications."""
    temp_dir = TemporaryFolder(spark, _get_checkpoint_dir(spark), "tillroll")
    token = _scoped_temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _scoped_temp_dir.reset(token)
        temp_dir.remove()


def _write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    with splitting_hot_keys(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_current_temp_dir(spark: SparkSession) -> TemporaryFolder:
    return _scoped_temp_dir.get() or _get_application_temp_dir(spark)


def _get_application_temp_dir(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = _get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_temp_dirs:
        _application_temp_dirs[key] = TemporaryFolder(spark, checkpoint_dir, "tillroll")
    return _application_temp_dirs[key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
