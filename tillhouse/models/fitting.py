"""Linear models fitted with MLlib and returned as column expressions, so scoring uses whole-stage codegen."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, exp, lit, stddev_pop

Features = Mapping[str, Column]

RIDGE_PENALTY = 0.001
CONVERGENCE_TOLERANCE = 1e-4


def fit_logistic_regression(
    examples: DataFrame, features: Features, label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability.

    Fall back to the Laplace-smoothed positive rate if the examples have fewer than two classes.
    """
    training_set = _build_training_set(examples, features, label)
    num_examples, num_positives = training_set.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=CONVERGENCE_TOLERANCE).fit(
        training_set
    )
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def fit_ridge_regression(
    examples: DataFrame, features: Features, target: Column
) -> Column:
    """Fit a ridge regression and return the prediction, or the mean if the target has zero variance."""
    training_set = _build_training_set(examples, features, target)
    mean, std = training_set.agg(avg("label"), stddev_pop("label")).first()
    if not std:
        return lit(mean or 0.0)
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(training_set)
    return _linear_predictor(features, model.coefficients, model.intercept)


def to_feature_vector(features: Features) -> Column:
    return array_to_vector(
        array(*(feature.cast("double") for feature in features.values()))
    )


def _build_training_set(
    examples: DataFrame, features: Features, label: Column
) -> DataFrame:
    return examples.select(
        to_feature_vector(features).alias("features"),
        label.cast("double").alias("label"),
    )


def _linear_predictor(features: Features, weights: Vector, intercept: float) -> Column:
    terms = (
        feature * weight
        for feature, weight in zip(features.values(), weights.toArray().tolist())
    )
    return sum(terms, lit(intercept))
