"""Customer analytics: running revenue, RFM scores, cohorts and revenue concentration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.money import DEFAULT_THRESHOLDS, SegmentThresholds
from tillroll.functions.months import month_label, month_number, month_number_label
from tillroll.operators.facts import customer_dimension
from tillroll.operators.ordering import with_running_columns
from tillroll.scratch import materialize

_SCORE_LEVELS = 5

# A customer is in a class if higher-ranked customers hold less than this percentage of revenue.
_REVENUE_CLASS_LIMITS = {"A": 80, "B": 95}


def customer_running_revenue(
    transactions: DataFrame, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each purchase's sequence number with the customer's running revenue and segment."""
    running_totals = with_running_columns(
        transactions.select("line_no", "customer_id", "transaction_date", "amount"),
        group_by=["customer_id"],
        order_by=["transaction_date", "line_no"],
        running={"purchase_no": F.lit(1), "running_total": F.col("amount")},
        previous={"previous_date": F.col("transaction_date")},
    )
    return running_totals.select(
        "line_no",
        "customer_id",
        "purchase_no",
        money.cast_to_total(F.col("running_total")).alias("running_total"),
        money.value_segment(F.col("running_total"), thresholds).alias(
            "customer_segment"
        ),
        F.datediff("transaction_date", "previous_date").alias("days_since_previous"),
    )


def recency_frequency_revenue(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, distinct purchase days and revenue before `as_of`."""
    return (
        transactions.filter(F.col("transaction_date") < as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("transaction_date")).alias("recency_days"),
            F.count_distinct("transaction_date").alias("purchase_days"),
            money.total("amount").alias("total_amount"),
        )
    )


def rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Score `recency_frequency_revenue` from 1 to 5 by the fraction of strictly worse customers.

    Only the four exact quintile boundaries of each metric are needed, so no customer is ranked.
    """
    rfm_df = materialize(rfm_df)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("purchase_days"),
        "m_score": F.col("total_amount"),
    }
    boundaries = _compute_quintile_boundaries(rfm_df, metrics)
    return rfm_df.withColumns(
        {
            name: sum(
                ((expr > bound).cast("int") for bound in boundaries.get(name, ())),
                F.lit(1),
            )
            for name, expr in metrics.items()
        }
    )


def registration_cohort_retention(
    customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute retention and revenue per monthly registration cohort and month with purchases."""
    cohorts = customer_dimension(customers).select(
        "customer_id", month_number("registration_date").alias("cohort")
    )
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return (
        transactions.groupBy(
            "customer_id", month_number("transaction_date").alias("month")
        )
        .agg(F.sum("amount").alias("spent"))
        .join(cohorts, "customer_id")
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            money.total("spent").alias("revenue"),
        )
        .join(sizes, "cohort")
        .select(
            month_number_label("cohort").alias("cohort_month"),
            F.expr("month - cohort AS months_since"),
            "cohort_size",
            "active_customers",
            "revenue",
            F.expr("active_customers / cohort_size AS retention"),
        )
    )


def registration_conversion(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute buyers, repeat buyers and median days to conversion per registration month.

    The medians are exact. `median` keeps a count per distinct value, and values are numbers of
    days, so its state stays small for a cohort of any size.
    """
    by_date = Window.partitionBy("customer_id").orderBy("first_visit")
    visits = (
        transactions.selectExpr("customer_id", "transaction_date AS first_visit")
        .distinct()
        .withColumn("second_visit", F.lead("first_visit").over(by_date))
        .groupBy("customer_id")
        .agg(
            F.min("first_visit").alias("first_visit"),
            F.min("second_visit").alias("second_visit"),
        )
    )
    return (
        customer_dimension(customers)
        .join(visits, "customer_id", "left")
        .groupBy(month_label("registration_date").alias("cohort_month"))
        .agg(
            F.count("*").alias("customers"),
            F.count("first_visit").alias("buyers"),
            F.count("second_visit").alias("repeat_buyers"),
            F.median(F.datediff("first_visit", "registration_date")).alias(
                "median_days_to_first"
            ),
            F.median(F.datediff("second_visit", "first_visit")).alias(
                "median_days_to_second"
            ),
        )
    )


def revenue_concentration(revenue: DataFrame) -> DataFrame:
    """Compute cumulative revenue and ABC class for customers ranked by descending revenue."""
    totals = materialize(revenue.select("customer_id", "total_amount"))
    grand_total = F.lit(totals.agg(money.total("total_amount")).first()[0])
    amount = F.col("total_amount")
    cumulative = F.col("cumulative_amount")
    classes = [
        F.when((cumulative - amount) * 100 < grand_total * percentage, name)
        for name, percentage in _REVENUE_CLASS_LIMITS.items()
    ]
    return (
        with_running_columns(
            totals,
            order_by=[-amount, "customer_id"],
            running={"cumulative_amount": amount},
        )
        .withColumn("cumulative_amount", money.cast_to_total(cumulative))
        .withColumn("cumulative_share", cumulative.cast("double") / grand_total)
        .withColumn("revenue_class", F.coalesce(*classes, F.lit("C")))
    )


def _compute_quintile_boundaries(
    df: DataFrame, metrics: dict[str, Column]
) -> dict[str, list]:
    """Return the exact 20th, 40th, 60th and 80th nearest-rank percentiles of each metric."""
    histogram = (
        df.select(
            *(expr.cast(money.TOTAL_TYPE).alias(name) for name, expr in metrics.items())
        )
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    cumulative = with_running_columns(
        histogram,
        group_by=["name"],
        order_by=["merit"],
        running={"up_to": F.col("count")},
    )
    row_count = df.count()
    boundaries = [
        F.min(
            F.when(
                F.col("up_to") * _SCORE_LEVELS >= quintile * row_count, F.col("merit")
            )
        )
        for quintile in range(1, _SCORE_LEVELS)
    ]
    return dict(cumulative.groupBy("name").agg(F.array(*boundaries)).collect())
