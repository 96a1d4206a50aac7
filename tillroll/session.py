"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")

# A single walk-in account or best-selling product can make up a large share of all transactions,
# so adaptive query execution (AQE) must split the resulting skewed join partitions.
SKEW_SETTINGS = {
    # By default, AQE skips skew join optimization if it would add a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows sharing a key compress several times better.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Tuning for sessions created by this package. These settings do not affect results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Use a shuffled hash join when parent table partitions are small, to avoid sorting transactions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loops and micro-batches rerun the same stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows plan construction by a third.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_parquet_compression_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for large tables: the session's codec if set, else fast Zstandard."""
    codec = spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    return {"compression": codec, "parquet.compression.codec.zstd.level": "1"}


def apply_skew_settings(spark: SparkSession) -> SparkSession:
    """Apply `SKEW_SETTINGS` to a session without overriding explicitly configured values."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def splitting_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Call `apply_skew_settings` on entry and revert its changes on exit."""
    unset_keys = [key for key in SKEW_SETTINGS if spark.conf.get(key, None) is None]
    try:
        apply_skew_settings(spark)
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(app_name: str = "tillroll") -> SparkSession:
    """Build the CLI session. Master, resources and partitions are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return apply_skew_settings(builder.getOrCreate())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run `job` concurrently for a small set of names to improve cluster utilization."""
    with splitting_hot_keys(spark), ThreadPoolExecutor() as pool:
        futures = {name: pool.submit(copy_context().run, job, name) for name in names}
        return {name: future.result() for name, future in futures.items()}
