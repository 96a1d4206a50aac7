"""Daily revenue forecasts for each category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.scratch import materialize

_WEEKDAY_HISTORY_DAYS = 52 * 7
_LEVEL_HISTORY_DAYS = 8 * 7


def category_revenue_forecast(
    facts: DataFrame, first_day: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual revenue per category for `days` days starting at `first_day`.

    The forecast is a baseline level times a weekday factor, both estimated from data before
    `first_day`. Factors use a year of data pooled across categories, since a single category is too
    noisy. The level is the category's median deseasonalized revenue over the last eight weeks,
    which is robust to outliers such as mistyped amounts.
    """
    offset = F.col("offset")
    daily_totals = materialize(
        facts.groupBy(
            "category", F.datediff("transaction_date", F.lit(first_day)).alias("offset")
        )
        .agg(F.sum("amount").alias("revenue"), F.count("*").alias("purchases"))
        .filter(offset < days)
    )
    date_spine = (
        daily_totals.filter(offset < 0)
        .groupBy("category")
        .agg(F.greatest(F.min(offset), F.lit(-_LEVEL_HISTORY_DAYS)).alias("since"))
        .select(
            "category", F.explode(F.sequence("since", F.lit(days - 1))).alias("offset")
        )
    )
    weekday = F.pmod(offset, F.lit(7)).alias("weekday")
    weekday_factors = (
        daily_totals.filter(offset.between(-_WEEKDAY_HISTORY_DAYS, -1))
        .groupBy(weekday)
        .agg(F.sum("purchases").cast("double").alias("factor"))
    )
    actual_revenue = money.cast_to_total(F.col("revenue"))
    deseasonalized = F.when(offset < 0, actual_revenue / F.col("factor"))
    level = F.median(deseasonalized).over(Window.partitionBy("category"))
    return (
        date_spine.join(daily_totals, ["category", "offset"], "left")
        .select("*", weekday)
        .join(weekday_factors, "weekday", "left")
        .select(
            "category",
            F.date_add(F.lit(first_day), offset).alias("forecast_date"),
            actual_revenue.alias("actual_revenue"),
            F.zeroifnull(level * F.col("factor")).alias("forecast_revenue"),
        )
        .filter(F.col("forecast_date") >= first_day)
    )
