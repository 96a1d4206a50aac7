"""Helpers for adding result columns to a DataFrame with an arbitrary schema."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20


def temp_column_name() -> str:
    """Return a random temporary column name to avoid collisions with existing columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    name = temp_column_name()
    df = df.withColumn(name, struct_col)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def left_join_as_struct(
    df: DataFrame,
    table: DataFrame,
    join_keys: Mapping[str, Column],
    name: str,
    row_bytes: Column,
) -> DataFrame:
    """Left join `table` on `join_keys`, adding the matching row (or null) as struct column `name`.

    Use this to join results back to a wide DataFrame. `table` should be materialized, since it is
    scanned first to estimate its size by summing `row_bytes`. Up to `MAX_BROADCAST_BYTES` it is
    broadcast to avoid shuffling `df`. Above that, both sides are shuffled and adaptive query
    execution can split skewed keys. The join is null-safe.
    """
    estimated_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    lookup_df = table.select(F.struct("*").alias(name))
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        lookup_df = F.broadcast(lookup_df)
    conditions = [
        value.eqNullSafe(F.col(name)[key]) for key, value in join_keys.items()
    ]
    return df.join(lookup_df, conditions, "left")
