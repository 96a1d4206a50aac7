"""Generalized linear models that are fitted by MLlib and applied as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.scratch import cached

Features = Mapping[str, Column]

_INTERCEPT = "(intercept)"

# Task completion order adds floating-point noise to the weights, so round them for reproducibility.
_WEIGHT_DECIMALS = 5

# A small L2 (ridge) penalty keeps weights finite when the classes are perfectly separable.
_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def margin(self, features: Features) -> Column:
        terms = (
            features[name] * weight for name, weight in sorted(self.weights.items())
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: Features) -> Column:
        return 1 / (1 + F.exp(-self.margin(features)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as (`feature`, `weight`) rows for storage."""
        coefficients = {_INTERCEPT: self.intercept, **self.weights}
        weights = F.map_from_arrays(
            F.lit(list(coefficients)), F.lit(list(coefficients.values()))
        )
        return spark.range(1, numPartitions=1).select(
            F.explode(weights).alias("feature", "weight")
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> LinearModel:
        coefficients = dict(df.select("feature", "weight").collect())
        return cls(coefficients.pop(_INTERCEPT), coefficients)


def fit_logistic(df: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit a logistic regression that predicts the probability of `label`.

    If either class is missing, return an intercept-only model of the smoothed positive rate.
    """
    with cached(_assemble_training_data(df, features, label, F.lit(1))) as train_df:
        num_rows, num_positive = train_df.agg(
            F.count("*"), F.count_if(F.col("label") > 0)
        ).first()
        if num_positive in (0, num_rows):
            return LinearModel(
                math.log((num_positive + 1) / (num_rows - num_positive + 1)), {}
            )
        return _fit(train_df, features, "binomial")


def fit_least_squares(
    df: DataFrame, features: Features, label: Column, weight: Column
) -> LinearModel:
    """Fit a weighted linear regression whose margin predicts `label`, or zero if `df` is empty."""
    with cached(_assemble_training_data(df, features, label, weight)) as train_df:
        return (
            _fit(train_df, features, "gaussian")
            if train_df.count()
            else LinearModel(0.0, {})
        )


def _assemble_training_data(
    df: DataFrame, features: Features, label: Column, weight: Column
) -> DataFrame:
    columns = {**features, "label": label, "weight": weight}
    numeric_df = df.select(
        [col.cast("double").alias(name) for name, col in columns.items()]
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(numeric_df).select("features", "label", "weight")


def _fit(train_df: DataFrame, features: Features, family: str) -> LinearModel:
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_PENALTY
    )
    model = estimator.fit(train_df)
    weights = (round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients)
    return LinearModel(
        round(model.intercept, _WEIGHT_DECIMALS),
        dict(zip(features, weights, strict=True)),
    )
