"""Calendar month expressions: labels for reports and integer indexes for arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date_col: str) -> Column:
    """Format a date column as `YYYY-MM`, independent of the session time zone."""
    return F.expr(f"substring(string({date_col}), 1, 7)")


def month_number(date_col: str) -> Column:
    """Convert a date column to months since year 0, so consecutive months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_number_label(month_col: str) -> Column:
    """Format a column of `month_number` values as `YYYY-MM`."""
    return F.expr(
        f"format_string('%04d-%02d', {month_col} DIV 12, {month_col} % 12 + 1)"
    )
