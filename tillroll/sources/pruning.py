"""Pushdown predicates that let a Parquet scan skip row groups and pages irrelevant to a batch.

The predicates may match extra rows, so the caller must still join on its keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

MAX_LISTED_VALUES = 128
# Pushed-down dates are rebased through the hybrid Julian calendar, which skips ten days in 1582.
# Dates before this cutoff are therefore matched with a range predicate.
FIRST_SAFE_DATE = "1583-01-01"


def build_pruning_predicate(keys: DataFrame, name: str) -> Column:
    """Build a predicate on column `name` that matches at least its non-null values in `keys`.

    Supports numeric, date and string columns. Uses equality checks for up to `MAX_LISTED_VALUES`
    distinct values, and a min/max range beyond that.
    """
    column = F.col(name)
    data_type = keys.schema[name].dataType
    values = keys.select(name).filter(column.isNotNull())

    def collect_literals(df: DataFrame) -> list[Column]:
        # Collect as strings because Spark supports a wider date range than Python.
        rows = df.select(column.cast("string")).collect()
        return [F.lit(text).cast(data_type) for (text,) in rows]

    literals = collect_literals(values.distinct().limit(MAX_LISTED_VALUES + 1))
    if len(literals) <= MAX_LISTED_VALUES:
        condition = _balanced_or([column == value for value in literals])
    else:
        bounds = values.select(F.explode(F.array(F.min(name), F.max(name))).alias(name))
        condition = column.between(*collect_literals(bounds))
    if data_type == DateType():
        return condition | (column < F.lit(FIRST_SAFE_DATE).cast("date"))
    return condition


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Build a balanced `OR` tree. With a long `IN` list, Parquet prunes pages only by its min/max."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
