"""Linear models whose predictions are plain column expressions.

Fitting takes one or a few passes, each of which aggregates a small matrix across the cluster.
Scoring needs no model object on the executors and stays within whole-stage codegen.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.scratch import reused

Features = Mapping[str, Column]

# Just enough L2 regularization to handle constant or collinear features and separable labels.
_RIDGE_PENALTY = 1e-4
# Weights are rounded to this many significant digits; further digits depend on summation order.
_ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature name, in log-odds or currency units."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, features: Features) -> Column:
        """Return the predicted probability for a model from :func:`fit_logistic_regression`."""
        return 1 / (1 + F.exp(-self._score(features)))

    def amount(self, features: Features) -> Column:
        """Return the non-negative prediction for a model from :func:`fit_linear_regression`."""
        return F.greatest(self._score(features), F.lit(0.0))

    def _score(self, features: Features) -> Column:
        terms = (
            _to_double_or_zero(features[name]) * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))


def fit_logistic_regression(
    examples: DataFrame, features: Features, label: Column
) -> LinearModel:
    """Fit a logistic regression, falling back to the smoothed base rate if a class is missing."""
    with reused(_build_training_data(examples, features, label)) as train_df:
        row_count, positives = train_df.agg(
            F.count("*"), F.count_if(F.col("label") > 0)
        ).first()
        if positives in (0, row_count):
            return LinearModel(
                math.log((positives + 1) / (row_count - positives + 1)), {}
            )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
        )
        return _to_linear_model(estimator.fit(train_df), features)


def fit_linear_regression(
    examples: DataFrame,
    features: Features,
    label: Column,
    variance: Column | None = None,
) -> LinearModel:
    """Fit a least-squares regression to a non-negative amount.

    ``variance`` is proportional to the noise in each example. Inverse-variance weighting keeps
    a few very large amounts from dominating the fit.
    """
    weight = F.lit(1.0) if variance is None else 1 / variance
    with reused(
        _build_training_data(examples, features, label, weight.alias("weight"))
    ) as train_df:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return LinearModel(max_label or 0.0, {})
        estimator = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
        )
        return _to_linear_model(estimator.fit(train_df), features)


def _to_double_or_zero(value: Column) -> Column:
    return F.coalesce(value.cast("double"), F.lit(0.0))


def _build_training_data(
    examples: DataFrame, features: Features, label: Column, *extra_cols: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*map(_to_double_or_zero, features.values())))
    return examples.select(
        vector.alias("features"), _to_double_or_zero(label).alias("label"), *extra_cols
    )


def _to_linear_model(mllib_model, features: Features) -> LinearModel:
    coefficients = [mllib_model.intercept, *mllib_model.coefficients.toArray()]
    intercept, *weights = (
        float(f"{coef:.{_ROUNDING_DIGITS}g}") for coef in coefficients
    )
    return LinearModel(intercept, dict(zip(features, weights, strict=True)))
