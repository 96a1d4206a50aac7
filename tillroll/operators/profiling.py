"""Column profiling for raw exports and drift detection for transaction amounts."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import null_if_missing
from tillroll.functions.months import month_number, month_number_label
from tillroll.operators.frames import lookup_join, union_all
from tillroll.operators.ordering import with_running_columns
from tillroll.schemas import INPUT_COLUMNS, RawInputs
from tillroll.scratch import materialize


def value_counts(raw: RawInputs) -> DataFrame:
    """Return the frequency (`cells`) of each `value` per input column; missing values are null."""
    return union_all(
        counts.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column, counts in _iter_column_value_counts(raw)
    )


def column_profile(raw: RawInputs) -> DataFrame:
    """Compute the missing count, distinct count, length range and mode of each input column."""
    value, frequency = F.col("value"), F.col("cells")
    mode = F.min(F.when(value.isNotNull(), F.struct((-frequency).alias("rank"), value)))
    # Grouping by column instead would sort all distinct values to find the mode.
    return union_all(
        counts.agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.zeroifnull(F.sum(frequency)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(value.isNull(), frequency))).alias(
                "missing_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            F.zeroifnull(-mode["rank"]).alias("top_count"),
        )
        for table, column, counts in _iter_column_value_counts(raw)
    )


def amount_drift(facts: DataFrame) -> DataFrame:
    """Compute the exact month-over-month Kolmogorov-Smirnov distance of amounts per category."""
    histogram = materialize(
        facts.groupBy(
            "category", month_number("transaction_date").alias("month"), "amount"
        ).count()
    )
    # Each count is used in two comparisons: its own month's and the following month's.
    paired_counts = histogram.selectExpr(
        "category",
        "amount",
        "stack(2, month, count, 0L, month + 1, 0L, count) AS (month, current, previous)",
    )
    group_keys = ["category", "month"]
    sample_sizes = (
        paired_counts.groupBy(*group_keys)
        .agg(
            F.sum("current").alias("row_count"),
            F.sum("previous").alias("previous_row_count"),
        )
        .filter("row_count > 0 AND previous_row_count > 0")
    )
    cumulative_counts = with_running_columns(
        paired_counts.groupBy(*group_keys, "amount").agg(
            F.sum("current").alias("current"), F.sum("previous").alias("previous")
        ),
        group_by=group_keys,
        order_by=["amount"],
        running={
            "current_up_to": F.col("current"),
            "previous_up_to": F.col("previous"),
        },
    )
    cdf_difference = F.expr(
        "abs(current_up_to / row_count - previous_up_to / previous_row_count)"
    )
    return (
        lookup_join(cumulative_counts, sample_sizes, group_keys)
        .groupBy(*group_keys, "row_count", "previous_row_count")
        .agg(F.max(cdf_difference).alias("distance"))
        .withColumn("month", month_number_label("month"))
    )


def _iter_column_value_counts(raw: RawInputs) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield the table name, column name and (`value`, `cells`) counts for each input column.

    Each task holds values from only one column, and ids are cast to string only after aggregation.
    """
    for table, columns in INPUT_COLUMNS.items():
        df = getattr(raw, table)
        for column in columns:
            is_id = dict(df.dtypes).get(column) == "bigint"
            value = F.col(column) if is_id else null_if_missing(f"string({column})")
            counts = df.groupBy(value.alias("value")).count()
            yield table, column, counts.selectExpr(
                "string(value) AS value", "count AS cells"
            )
