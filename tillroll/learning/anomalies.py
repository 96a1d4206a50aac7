"""Transaction anomaly scoring, both supervised (using auditor labels) and unsupervised."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.learning.linear import Features, LinearModel, fit_logistic
from tillroll.operators.frames import lookup_join
from tillroll.operators.ordering import with_row_number
from tillroll.scratch import materialize
from tillroll.sources.warehouse import publish_table

MODEL_TABLE = "anomaly_model"

# Log values are quantized to this many steps per unit. Integer steps sum exactly in any order, and
# their low cardinality keeps the exact median's aggregation state small even for a best seller.
_STEPS_PER_UNIT = 50

# Number of sales at which a product's median has the same weight as the global median.
_SHRINKAGE_PRIOR_COUNT = 5

# Lower bound on the spread, in steps, so that near-constant data does not inflate scores.
_MIN_SPREAD = 1.0


def label_facts(
    facts: DataFrame, reviews: DataFrame, test_start_date: date
) -> DataFrame:
    """Add the auditors' `label` and a `role`: `unlabelled`, or `train` or `test` by arrival date.

    A row is labelled anomalous if any of its reviews marks it as an anomaly.
    """
    labels_df = reviews.groupBy("line_no").agg(F.bool_or("is_anomaly").alias("label"))
    role = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("received_at").cast("date") < test_start_date, "train")
        .otherwise("test")
    )
    return facts.join(labels_df, "line_no", "left").withColumn("role", role)


def classify_anomalies(labelled_df: DataFrame, model_dir: str) -> DataFrame:
    """Fit a classifier on the `train` rows, save it and score all rows with the saved model."""
    numeric_cols = ("quantity", "amount", "price")
    date_cols = ("transaction_date", "registration_date", "received_at")
    df = materialize(
        labelled_df.select("line_no", "role", "label", *numeric_cols, *date_cols)
    )
    model = fit_logistic(df.filter("role = 'train'"), _build_features(), F.col("label"))
    model_table = publish_table(model.to_table(df.sparkSession), model_dir, MODEL_TABLE)
    return score_facts(df, model_table).select("line_no", "role", "label", "score")


def score_facts(facts: DataFrame, model_table: DataFrame) -> DataFrame:
    """Add `score`, the anomaly probability predicted by a saved classifier."""
    return facts.withColumn(
        "score", LinearModel.from_table(model_table).probability(_build_features())
    )


def compute_unsupervised_anomaly_scores(
    facts: DataFrame, flagged_fraction: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Score how far each fact's unit price and quantity deviate from its product's baseline.

    The baseline is the product median, shrunk towards the global median when it has few sales.
    The top `flagged_fraction` of facts by score is flagged, breaking ties by lowest line number.
    """
    measures = {"paid": _log_price_ratio(), "units": F.ln("quantity")}
    scaled_df = materialize(
        facts.select(
            "line_no",
            "product_id",
            *(
                (value * _STEPS_PER_UNIT).alias(name)
                for name, value in measures.items()
            ),
        )
    )
    quantized = {name: F.rint(name).cast("int") for name in measures}
    medians = [
        F.median(value).alias(f"{name}_median") for name, value in quantized.items()
    ]
    global_stats = scaled_df.agg(F.count("*").alias("sales"), *medians).first()
    global_medians = {name: global_stats[f"{name}_median"] or 0.0 for name in measures}
    spreads = scaled_df.agg(
        *(
            F.avg(F.abs(value - global_medians[name])).alias(name)
            for name, value in quantized.items()
        )
    ).first()

    weight = F.col("sales") / (F.col("sales") + _SHRINKAGE_PRIOR_COUNT)
    deviations = [
        (
            F.col(name)
            - weight * F.col(f"{name}_median")
            - (1 - weight) * global_medians[name]
        )
        / max(spreads[name] or 0.0, _MIN_SPREAD)
        for name in measures
    ]
    product_stats_df = scaled_df.groupBy("product_id").agg(
        F.count("*").alias("sales"), *medians
    )
    scores_df = materialize(
        lookup_join(scaled_df, product_stats_df, ["product_id"]).select(
            "line_no", F.hypot(*deviations).alias("score")
        )
    )
    return scores_df.withColumn(
        "flagged",
        _is_in_top_fraction(scores_df, global_stats["sales"], flagged_fraction),
    )


def _log_price_ratio() -> Column:
    return F.ln(F.col("amount").cast("double") / F.col("quantity") / F.col("price"))


def _build_features() -> Features:
    """Build features for data entry errors, bulk purchases and bad dates. Discounts reach 30%."""
    log_price_ratio = _log_price_ratio()
    log_quantity = F.ln("quantity")
    delay_days = F.datediff(F.col("received_at").cast("date"), "transaction_date")

    def bounded_excess(value: Column, threshold: float) -> Column:
        return F.tanh(F.greatest(value - threshold, F.lit(0.0)))

    return {
        "overpaid": bounded_excess(log_price_ratio, math.log(1.5)),
        "underpaid": bounded_excess(-log_price_ratio, math.log(1.5)),
        "log_quantity": log_quantity,
        "bulk": bounded_excess(log_quantity, math.log(8)),
        "log_delay": F.log1p(F.abs(delay_days)),
        "dated_after_arrival": (delay_days < 0).cast("int"),
        "dated_before_registration": F.expr(
            "int(transaction_date < registration_date)"
        ),
    }


def _is_in_top_fraction(
    scores_df: DataFrame, row_count: int, fraction: Fraction
) -> Column:
    """Return an exact predicate for the top `fraction` of scores.

    Only rows at or above a conservative approximate quantile are ranked.
    """
    top_n = math.ceil(row_count * fraction)
    if not top_n:
        return F.lit(False)
    relative_error = 0.001
    [lower_bound] = scores_df.approxQuantile(
        "score", [max(1 - float(fraction) - 2 * relative_error, 0.0)], relative_error
    )
    sort_keys = [-F.col("score"), F.col("line_no")]
    ranked_df = with_row_number(
        scores_df.filter(F.col("score") >= lower_bound), sort_keys, "position"
    )
    cutoff = ranked_df.filter(F.col("position") == top_n).first()
    score = F.col("score")
    return (score > cutoff.score) | (
        (score == cutoff.score) & (F.col("line_no") <= cutoff.line_no)
    )
