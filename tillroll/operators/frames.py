"""Generic DataFrame utilities shared by the retail operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames into one row. Their column names must not overlap."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in `columns`. Unlike `dropna`, supports Parquet predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating costly expressions in later filters.

    The optimizer inlines a projected expression into every filter that references it, so a value
    would be parsed again for each condition. Columns produced by a generator are not inlined.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_values", F.explode(F.array(values)))
        .withColumns({name: F.col(f"_values.{name}") for name in columns})
        .drop("_values")
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join the lookup `table` to `df`, whose join keys may be heavily skewed.

    Spark broadcasts `table` if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle, and a table
    that was just aggregated by `join_keys` is not reshuffled for a plain equi-join. Null-safe
    equality uses a different partitioning, which forces the required shuffle of `table`.
    """
    if not nulls_match:
        table = drop_nulls(table, join_keys)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Keep rows of `df` that match `keys_df`, with rare false positives from hash collisions.

    Keys are reduced to 64-bit hashes and broadcast, so a small batch can find its matches in a
    large table without shuffling that table. `key_count` is an upper bound on the number of keys;
    above `MAX_BROADCAST_KEYS`, this falls back to a shuffle join.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    hashed_keys = keys_df.select(key_hash.alias("_digest")).distinct()
    if key_count <= MAX_BROADCAST_KEYS:
        hashed_keys = F.broadcast(hashed_keys)
    hashed_df = df.withColumn("_digest", key_hash)
    return lookup_join(hashed_df, hashed_keys, ["_digest"], "left_semi").drop("_digest")
