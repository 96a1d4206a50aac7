"""Revenue over time and across dimensions.

Transactions are always aggregated before window functions run. Windows therefore process one row
per month, or per month and category, however many transactions a customer or category has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.money import DEFAULT_THRESHOLDS, SegmentThresholds
from tillroll.functions.months import month_number, month_number_label

SUBTOTAL_LABEL = "ALL"

_WEEK, _FOUR_WEEKS = 7, 28


def revenue_cube(
    facts: DataFrame, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Cube revenue, transaction count and exact customer count by month, category and segment."""
    dimensions = ["month", "category", "customer_segment"]
    lifetime_revenue = F.sum("spent").over(Window.partitionBy("customer_id"))
    return (
        facts.groupBy("customer_id", "month", "category")
        .agg(F.sum("amount").alias("spent"), F.count("*").alias("purchases"))
        .withColumn(
            "customer_segment", money.value_segment(lifetime_revenue, thresholds)
        )
        .cube(*dimensions)
        .agg(
            money.total("spent").alias("revenue"),
            F.sum("purchases").alias("transaction_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .fillna(SUBTOTAL_LABEL, dimensions)
    )


def category_revenue_growth(facts: DataFrame) -> DataFrame:
    """Compute monthly category revenue with MoM and YoY growth, YTD total and monthly share."""
    by_month = Window.partitionBy("category").orderBy("month")
    by_month_of_year = Window.partitionBy("category", F.expr("month DIV 12")).orderBy(
        "month"
    )
    revenue = F.col("revenue")

    def compute_growth_rate(months_back: int) -> Column:
        prior_revenue = F.max(revenue).over(
            by_month.rangeBetween(-months_back, -months_back)
        )
        return (revenue - prior_revenue).cast("double") / prior_revenue

    month_total = F.sum(revenue).over(Window.partitionBy("month"))
    return (
        facts.groupBy("category", month_number("transaction_date").alias("month"))
        .agg(money.total("amount").alias("revenue"))
        .withColumns(
            {
                "month_growth": compute_growth_rate(1),
                "year_growth": compute_growth_rate(12),
                "year_to_date": money.cast_to_total(
                    F.sum(revenue).over(by_month_of_year)
                ),
                "month_share": revenue.cast("double") / month_total,
            }
        )
        .withColumn("month", month_number_label("month"))
    )


def rolling_daily_revenue(transactions: DataFrame) -> DataFrame:
    """Compute daily revenue, trailing 7- and 28-day revenue, and 28-day active customers.

    Only days with transactions are returned. A customer is active from one purchase date until the
    next, for at most 28 days. A customer's intervals never overlap, so counting the intervals that
    cover a day gives its distinct customer count.
    """
    next_purchase_date = F.lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    intervals = (
        transactions.groupBy("customer_id", F.col("transaction_date").alias("day"))
        .agg(F.sum("amount").alias("spent"))
        .withColumn(
            "span", F.least(F.datediff(next_purchase_date, "day"), F.lit(_FOUR_WEEKS))
        )
        .groupBy("day", "span")
        .agg(F.sum("spent").alias("spent"), F.count("*").alias("visits"))
    )
    age_days = F.col("age")

    def sum_trailing_revenue(days: int) -> Column:
        return money.total(F.when(age_days < days, F.col("spent")))

    return (
        intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(_FOUR_WEEKS - 1)))
        )
        .groupBy(F.date_add("day", age_days).alias("transaction_date"))
        .agg(
            sum_trailing_revenue(1).alias("revenue"),
            sum_trailing_revenue(_WEEK).alias("revenue_7d"),
            sum_trailing_revenue(_FOUR_WEEKS).alias("revenue_28d"),
            F.sum(F.when(age_days < F.col("span"), F.col("visits"))).alias(
                "active_customers_28d"
            ),
            F.bool_or(age_days == 0).alias("traded"),
        )
        .filter("traded")
        .drop("traded")
    )


def monthly_customer_movement(transactions: DataFrame) -> DataFrame:
    """Break down monthly customer counts and revenue into new, retained, returned and lapsed."""
    by_month = Window.partitionBy("customer_id").orderBy("month")
    month = F.col("month")
    prev_active = F.lag(month).over(by_month)
    next_active = F.lead(month).over(by_month)
    is_retained = prev_active == month - 1
    monthly_activity = (
        transactions.groupBy(
            "customer_id", month_number("transaction_date").alias("month")
        )
        .agg(F.sum("amount").alias("spent"))
        .withColumns(
            {
                "movement": F.when(prev_active.isNull(), "new")
                .when(is_retained, "retained")
                .otherwise("returned"),
                "spent_before": F.when(is_retained, F.lag("spent").over(by_month)),
                "lapses_in": F.when(~next_active.eqNullSafe(month + 1), month + 1),
            }
        )
    )
    movements = monthly_activity.selectExpr(
        """stack(2, month, movement, spent, spent_before, lapses_in, 'lapsed', NULL, spent)
           AS (month, movement, spent, spent_before)"""
    )
    last_trading_month = F.max(F.when(F.col("movement") != "lapsed", month))
    return (
        movements.filter("month IS NOT NULL")
        .groupBy("month", "movement")
        .agg(
            F.count("*").alias("customers"),
            money.total("spent").alias("revenue"),
            money.total("spent_before").alias("previous_revenue"),
        )
        .withColumn("has_begun", month <= last_trading_month.over(Window.partitionBy()))
        .filter("has_begun")
        .drop("has_begun")
        .withColumn("month", month_number_label("month"))
    )
