"""Rule-based outlier detection for transactions that pass cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.facts import expected_amount, has_plausible_amount
from tillroll.operators.frames import lookup_join
from tillroll.scratch import IterativeCheckpoint, materialize


def implausible_transactions(facts: DataFrame) -> DataFrame:
    """Return facts dated before registration or after `received_at`, or far from the list price."""
    return facts.select(
        "line_no",
        "amount",
        expected_amount().alias("expected_amount"),
        F.expr("transaction_date < registration_date AS before_registration"),
        F.expr("transaction_date > date(received_at) AS after_arrival"),
        (~has_plausible_amount()).alias("price_mismatch"),
    ).filter("before_registration OR after_arrival OR price_mismatch")


def clipped_amount_outliers(
    facts: DataFrame, num_stddevs: int = 3, max_passes: int = 5
) -> DataFrame:
    """Return the facts removed by per-category sigma clipping, with the pass that removed each.

    Each pass removes amounts more than `num_stddevs` standard deviations from the mean of the
    remaining rows, so extreme outliers stop masking smaller ones. Passes operate on a histogram of
    distinct amounts rather than on individual transactions.
    """
    amounts = materialize(facts.select("line_no", "category", "amount"))
    histogram = amounts.groupBy("category", "amount").agg(
        F.count("*").alias("weight"), F.lit(None).cast("int").alias("removed_in_round")
    )
    checkpoint = IterativeCheckpoint()
    for pass_no in range(1, max_passes + 1):
        histogram = checkpoint.advance(
            _apply_sigma_clip_pass(histogram, num_stddevs, pass_no)
        )
    outliers = histogram.filter("removed_in_round IS NOT NULL").drop("weight")
    return lookup_join(amounts, outliers, ["category", "amount"])


def _apply_sigma_clip_pass(
    histogram: DataFrame, num_stddevs: int, pass_no: int
) -> DataFrame:
    """Mark the amounts removed by one sigma-clipping pass.

    Integer arithmetic ensures that an amount exactly on the threshold is kept. Let y be cents above
    the floor of the mean, r the sum and q the sum of squares of y over n rows, and k `num_stddevs`.
    Then |y - r/n| > k * sd is equivalent to n*y*y - 2*r*y > k*k*q - ceil((k*k + 1) * r*r / n).
    """
    with_cents = histogram.withColumn(
        "cents", F.expr("cast(amount * 100 AS decimal(11,0))")
    )
    thresholds = (
        with_cents.filter("removed_in_round IS NULL")
        .groupBy("category")
        .agg(
            F.expr("sum(weight) AS n"),
            F.expr("sum(cents * weight) AS total"),
            F.expr("sum(cents * cents * weight) AS squares"),
        )
        .selectExpr("*", "total DIV n AS centre", "total % n AS r")
        .selectExpr("*", "squares - centre * (total + r) AS q")
        .selectExpr(
            "category",
            "n",
            "centre",
            "r",
            f"{num_stddevs**2} * q - ({num_stddevs**2 + 1} * r * r + n - 1) DIV n AS allowed",
        )
    )
    is_outlier = F.expr("(cents - centre) * (n * (cents - centre) - 2 * r) > allowed")
    return lookup_join(with_cents, thresholds, ["category"]).select(
        "category",
        "amount",
        "weight",
        F.coalesce("removed_in_round", F.when(is_outlier, pass_no)).alias(
            "removed_in_round"
        ),
    )
