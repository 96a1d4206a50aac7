"""Toxicity scoring with a pair of language models trained on toxic and non-toxic texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.kneser_ney import ClassModels, Smoothing, fit_class_models
from tillroll.llm.texts import (
    broadcast_model,
    sliced_udf,
    hash_to_unit_interval,
    sanitize_text,
)
from tillroll.scratch import materialize

_CALIBRATION_FRACTION = 0.2
# The log-likelihood ratio is scaled to this many words before asinh compresses extreme values.
_EVIDENCE_WORDS = 100
_L2_PENALTY = 0.01
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the Platt scaling parameters that calibrate their output."""

    classes: ClassModels
    slope: float
    intercept: float


def fit_toxicity(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    label: str = "toxic",
    bytes_per_class: int = 20_000_000,
    smoothing: Smoothing = Smoothing(),
) -> ToxicityModel:
    """Fit a toxicity model on whole texts labelled 1 (toxic) or 0 (non-toxic).

    Each class is sampled by text hash to at most about `bytes_per_class`, which also bounds the
    model size. Texts are deduplicated. Scores are calibrated on a 20% holdout using models trained
    on the rest, then the models are refitted on the full sample. Rows with any other label are
    ignored and null texts are treated as empty. If either class is missing, all texts get the same
    score.
    """
    examples = labelled_df.select(
        sanitize_text(text).alias("text"), F.col(label).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sizes = dict(
        examples.groupBy("label").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    sample_rates = [
        min(1.0, bytes_per_class / sizes.get(class_id, 1)) for class_id in (0, 1)
    ]
    sample_rate = F.get(F.lit(sample_rates), F.col("label"))
    sample = materialize(
        examples.filter(
            hash_to_unit_interval("text", "toxicity sample") < sample_rate
        ).distinct()
    )

    is_holdout = hash_to_unit_interval("text", "calibration") < _CALIBRATION_FRACTION
    classes = fit_class_models(sample.filter(~is_holdout), smoothing)
    evidence = _evidence(
        classes, _log_ratio(labelled_df.sparkSession, classes, F.col("text"))
    )
    histogram = (
        sample.filter(is_holdout)
        .select(F.round(evidence, 2).alias("evidence"), "label")
        .groupBy("evidence", "label")
        .count()
    )
    bins = np.array(sorted(histogram.collect()), float).reshape(-1, 3)
    platt_params = _fit_platt_scaling(*bins.T, np.array(sample_rates))
    return ToxicityModel(fit_class_models(sample, smoothing), *platt_params)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add or replace the `log_ratio`, `score` and `predicted` columns.

    `log_ratio` is the toxic minus the non-toxic log-likelihood per word over the whole text.
    `score` is the probability of being toxic, and `predicted` is 1 if `score >= threshold`, else 0.
    Null texts and texts without words score the same as out-of-vocabulary text. Rows are scored
    independently, so duplicates get the same score and no shuffle is needed.
    """
    log_odds = (
        model.slope * _evidence(model.classes, F.col("log_ratio")) + model.intercept
    )
    return (
        docs.withColumn(
            "log_ratio",
            _log_ratio(docs.sparkSession, model.classes, sanitize_text(text)),
        )
        .withColumn("score", 1 / (1 + F.exp(-log_odds)))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def _log_ratio(spark: SparkSession, classes: ClassModels, text: Column) -> Column:
    get_models = broadcast_model(spark, classes)

    def compute_log_ratios(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(get_models().log_ratios(batch)) for batch in batches)

    return sliced_udf(compute_log_ratios, "double")(text)


def _evidence(classes: ClassModels, log_ratio: Column) -> Column:
    """Return the asinh-scaled log-likelihood ratio relative to the out-of-vocabulary baseline."""
    return F.asinh(_EVIDENCE_WORDS * (log_ratio - classes.unseen_log_ratio()))


def _fit_platt_scaling(
    evidence: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    sample_rates: np.ndarray,
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, weighting classes by inverse sampling rate."""
    toxic = labels == 1
    targets = np.where(
        toxic, 1 - 1 / (counts[toxic].sum() + 2), 1 / (counts[~toxic].sum() + 2)
    )
    weights = counts * sample_rates.max() / sample_rates[toxic.astype(int)]
    features = np.column_stack([evidence, np.ones(len(evidence))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = (
            features.T @ (weights * (predicted - targets)) + _L2_PENALTY * coefficients
        )
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(2), gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    slope, intercept = coefficients.tolist()
    if slope < 1:
        # Too few texts for a reliable fit. Clamp the slope so more evidence never lowers a score.
        mean_evidence = np.average(evidence, weights=weights) if len(evidence) else 0.0
        return 1.0, intercept + (slope - 1) * float(mean_evidence)
    return slope, intercept
