"""Exact decimal arithmetic for monetary amounts, and revenue-based customer value segments."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

HIGH_VALUE = "High Value"
MEDIUM_VALUE = "Medium Value"
LOW_VALUE = "Low Value"


class SegmentThresholds(NamedTuple):
    """Minimum customer revenue (inclusive) for the medium and high value segments."""

    medium: Decimal = Decimal(100)
    high: Decimal = Decimal(200)


DEFAULT_THRESHOLDS = SegmentThresholds()


def cast_to_total(value: Column) -> Column:
    """Cast a monetary value to `TOTAL_TYPE`, treating null as zero."""
    return F.coalesce(value, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or zero if there are none."""
    return cast_to_total(F.sum(amount))


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def mean_half_up(total_amount: Column, count: Column) -> Column:
    """Return the mean amount, rounded half away from zero to the cent; null if `count` is zero."""
    return F.round(_safe_divide(total_amount, count), 2).cast(AMOUNT_TYPE)


def mean_half_even(total_amount: Column, count: Column) -> Column:
    """Return the mean of totals, rounded half-even to the cent; null if `count` is zero."""
    return F.bround(_safe_divide(total_amount, count), 2).cast(TOTAL_TYPE)


def value_segment(
    revenue: Column, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return the value segment for a customer's revenue, or null if the revenue is null."""
    return (
        F.when(revenue >= thresholds.high, HIGH_VALUE)
        .when(revenue >= thresholds.medium, MEDIUM_VALUE)
        .when(revenue.isNotNull(), LOW_VALUE)
    )


def _safe_divide(total_amount: Column, count: Column) -> Column:
    # Keep 20 decimal places. `avg` keeps only 6, which rounds near-ties to ties in large groups.
    return F.try_divide(total_amount.cast(TOTAL_TYPE), count.cast("decimal(20,0)"))
