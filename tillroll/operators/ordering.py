"""Running totals and lag values over groups of any size.

A window sends each group to a single task, which fails for a global customer ranking or a skewed
key such as a walk-in account. Instead, rows are range-partitioned into evenly sized slices. Windows
run within each slice, and a group that spans several gets carryover values from its earlier slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import lookup_join
from tillroll.scratch import materialize


def with_running_columns(
    df: DataFrame,
    *,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running-total and lag columns within each group.

    Args:
        order_by: Ascending sort keys, unique within a group. Negate one to sort descending.
        group_by: Grouping columns. If empty, all rows form one group.
        running: Maps each new column to the expression to sum through the current row.
        previous: Maps each new column to the expression to lag by one row; null in the first row.
    """
    running, previous = running or {}, previous or {}
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    window_keys = ["_slice", *group_by]
    slice_carryover = _compute_slice_carryover(
        partitioned, group_by, order_by, running, previous
    )
    # Only a slice's first group can continue from an earlier one: at most one row per slice.
    joined = lookup_join(
        partitioned, F.broadcast(slice_carryover), window_keys, "left", nulls_match=True
    )

    slice_window = Window.partitionBy(*window_keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carryover = F.col("_carry")
    running_sums = {
        name: F.zeroifnull(F.sum(value).over(running_window))
        + F.zeroifnull(carryover[name])
        for name, value in running.items()
    }
    lag_values = {
        name: F.when(F.row_number().over(slice_window) == 1, carryover[name]).otherwise(
            F.lag(value).over(slice_window)
        )
        for name, value in previous.items()
    }
    return joined.withColumns(running_sums | lag_values).drop("_slice", "_carry")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in ascending order of `order_by`, which must have no ties."""
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(sorted_df.withColumns(position_columns))
    last_row_number = F.sum("size").over(Window.orderBy("_slice"))
    # Safe to broadcast: one row per slice.
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("size"), F.max("_row").alias("last_row"))
        .select("_slice", (last_row_number - F.col("last_row")).alias("_shift"))
    )
    numbered = partitioned.join(F.broadcast(offsets), "_slice").withColumn(
        output_column, F.expr("_row + _shift")
    )
    return numbered.drop(*position_columns, "_shift")


def _compute_slice_carryover(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    running: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute the preceding slices' sums and last values for each slice that continues a group."""
    slice_aggregates = partitioned.groupBy("_slice", *group_by).agg(
        *(F.sum(value).alias(name) for name, value in running.items()),
        *(
            F.max_by(value, F.struct(*order_by)).alias(name)
            for name, value in previous.items()
        ),
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in running),
        *(F.last(name).over(preceding_window).alias(name) for name in previous),
    )
    has_prior_slice = F.count("*").over(preceding_window) > 0
    return slice_aggregates.select(
        "_slice", *group_by, F.when(has_prior_slice, carryover).alias("_carry")
    ).filter("_carry IS NOT NULL")
