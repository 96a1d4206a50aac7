"""Next-quarter repeat purchase and revenue predictions per customer, with actual outcomes.

Models are trained on a customer snapshot taken one quarter earlier, with labels from the quarter
that followed it. To prevent leakage, training uses no data dated on or after the start of the
predicted quarter. Features are rates rather than totals, so they stay comparable as history grows.
The input is the `customer_visits` of the valid transactions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.learning.linear import Features, fit_least_squares, fit_logistic
from tillroll.scratch import materialize

_QUARTER_MONTHS = 3
_QUARTER_DAYS = 91
_LONGEST_HISTORY_DAYS = 2 * 365


def predict_repeat_purchases(visits: DataFrame, quarter_start: date) -> DataFrame:
    """Return each existing customer's purchase `probability` and actual outcome for the quarter."""
    train_df, scoring_df = _build_train_and_scoring_snapshots(
        _materialize_visits(visits), quarter_start
    )
    return scoring_df.select(
        "customer_id",
        "bought_again",
        _fit_repeat_probability(train_df).alias("probability"),
    )


def predict_customer_value(visits: DataFrame, quarter_start: date) -> DataFrame:
    """Return each existing customer's predicted and actual revenue for the quarter.

    The prediction is the repeat purchase probability times a revenue estimate based on the
    customer's spending and purchase rates. It is linear in those rates, so it extrapolates to very
    large accounts. The result is scaled by last year's seasonal factor.
    """
    visits = _materialize_visits(visits)
    train_df, scoring_df = _build_train_and_scoring_snapshots(visits, quarter_start)
    probability = _fit_repeat_probability(train_df)
    features = {
        name: probability * F.col(name) for name in ("spending_pace", "purchase_pace")
    }
    # Downweight frequent buyers because revenue variance grows with the number of purchases.
    weight = 1 / (1 + F.col("purchase_pace"))
    model = fit_least_squares(train_df, features, F.col("next_spent"), weight)
    prediction = F.greatest(model.margin(features), F.lit(0.0))
    return scoring_df.select(
        "customer_id",
        F.col("next_spent").alias("actual_revenue"),
        (prediction * _compute_seasonal_factor(visits, quarter_start)).alias(
            "predicted_revenue"
        ),
    )


def _materialize_visits(visits: DataFrame) -> DataFrame:
    return materialize(
        visits.withColumnsRenamed({"transaction_date": "day", "amount": "spent"})
    )


def _build_train_and_scoring_snapshots(
    visits: DataFrame, quarter_start: date
) -> tuple[DataFrame, DataFrame]:
    """Build customer snapshots for training (a quarter earlier) and scoring (`quarter_start`)."""
    cutoff = F.lit(quarter_start)
    return _build_customer_snapshot(
        visits, F.add_months(cutoff, -_QUARTER_MONTHS)
    ), _build_customer_snapshot(visits, cutoff)


def _build_customer_snapshot(visits: DataFrame, cutoff: Column) -> DataFrame:
    """Compute customer features before `cutoff` and labels for the quarter starting at `cutoff`."""
    age, spent = F.col("age"), F.col("spent")
    is_past = age > 0
    past_age = F.when(is_past, age)
    # Exponential decay with a one-quarter half-life makes visits with a mistyped year negligible.
    # Use decimals so that the result does not depend on summation order.
    decay = F.pow(0.5, past_age / _QUARTER_DAYS).cast("decimal(7,6)")
    # Pad each customer's history by a quarter so that rates are defined even for a single visit.
    history_days = F.max(past_age) + _QUARTER_DAYS
    history_weight = 1 - F.pow(0.5, history_days / _QUARTER_DAYS)
    return (
        visits.filter(F.col("day") < F.add_months(cutoff, _QUARTER_MONTHS))
        .withColumn("age", F.datediff(cutoff, "day"))
        .groupBy("customer_id")
        .agg(
            F.count_if(past_age <= _LONGEST_HISTORY_DAYS).alias("visits"),
            F.sum(decay).alias("recent_visits"),
            (F.sum(decay * F.col("purchases")) / history_weight).alias("purchase_pace"),
            (F.sum(decay * spent) / history_weight).alias("spending_pace"),
            F.min(past_age).alias("idle_days"),
            (history_days - F.min(past_age)).alias("active_days"),
            F.bool_or(~is_past).alias("bought_again"),
            money.total(F.when(~is_past, spent)).alias("next_spent"),
        )
        .filter("idle_days IS NOT NULL")
    )


def _fit_repeat_probability(train_df: DataFrame) -> Column:
    """Fit a repeat purchase model and return a probability expression over snapshot columns."""
    avg_gap_days = F.expr(
        f"least(active_days, {_LONGEST_HISTORY_DAYS}) / greatest(visits, 1)"
    )
    features: Features = {
        "log_usual_gap": F.ln(avg_gap_days),
        # Churn signal: the number of visits missed, given the customer's usual visit frequency.
        "log_missed_visits": F.log1p(F.col("idle_days") / avg_gap_days),
        "log_recent_visits": F.log1p("recent_visits"),
    }
    return fit_logistic(train_df, features, F.col("bought_again")).probability(features)


def _compute_seasonal_factor(visits: DataFrame, quarter_start: date) -> float:
    """Return the quarter-over-quarter ratio of purchases per trading day, one year earlier."""

    def average_daily_purchases(months_back: int) -> Column:
        day = F.col("day")
        start = F.add_months(F.lit(quarter_start), -months_back)
        in_quarter = (day >= start) & (day < F.add_months(start, _QUARTER_MONTHS))
        return F.avg(F.when(in_quarter, F.col("purchases")))

    daily_totals = visits.groupBy("day").agg(F.sum("purchases").alias("purchases"))
    return (
        daily_totals.agg(
            average_daily_purchases(12) / average_daily_purchases(12 + _QUARTER_MONTHS)
        ).first()[0]
        or 1.0
    )
