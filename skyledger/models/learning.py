"""Fitting MLlib's linear models and turning them into plain expressions.

A fitted model is a handful of numbers. As an expression it is applied inside generated code, and
needs no feature vector per row.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough of a ridge penalty to keep collinear or constant features solvable.
L2_PENALTY = 1e-3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of named feature columns."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """The model as an expression."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the `features` vector that MLlib's estimators take."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def warn_untrained() -> None:
    """Say that a model falls back to a constant, which its output alone would not show."""
    log.warning(
        "Nothing to learn from, so the model predicts a constant. Is train_before too early?"
    )


def _fit(
    estimator: Estimator, train: DataFrame, features: Sequence[str]
) -> LinearModel:
    fitted = estimator.fit(
        with_feature_vector(train, features).select("features", "label")
    )
    return LinearModel(
        fitted.intercept, dict(zip(features, map(float, fitted.coefficients)))
    )


def fit_least_squares(
    train: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit by the normal equations, in one pass. Without training rows the model predicts zero."""
    if train.isEmpty():
        warn_untrained()
        return LinearModel(0.0, {})
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=L2_PENALTY)
    return _fit(estimator, train.withColumn("label", label), features)


def fit_probability(train: DataFrame, features: Sequence[str], label: Column) -> Column:
    """The chance that `label` is 1 rather than 0, by logistic regression in a few Newton passes.

    Where the training rows do not show both outcomes, it is the share of ones among them.
    """
    share = train.agg(F.avg(label)).first()[0] or 0.0
    if share in (0, 1):
        warn_untrained()
        return F.lit(share)
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=L2_PENALTY, maxIter=12, tol=1e-2
    )
    log_odds = _fit(estimator, train.withColumn("label", label), features).predict()
    return 1 / (1 + F.exp(-log_odds))
