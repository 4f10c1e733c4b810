"""Linear and logistic models, fitted with MLlib, stored as plain weights and scored as SQL expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerpitch.functions.sql import aliased_columns, literal, literal_list
from peerpitch.staging import materialize_with_metrics

# One in this many matches or players is held out of training for evaluation.
HOLDOUT_MODULUS = 5

_INTERCEPT = "(intercept)"
_MIN_PROBABILITY = 1e-6
# Round weights so that scores do not depend on task completion order.
_DECIMALS = 8


def is_holdout(key: str) -> str:
    return f"{key} % {HOLDOUT_MODULUS} = 0"


def binary_feature(condition: str) -> str:
    """Return a feature expression that is 1 when the condition is true and 0 when it is false or null."""
    return f"if({condition}, 1D, 0D)"


def feature_array(features: Mapping[str, str]) -> str:
    return f"CAST(array({', '.join(features.values())}) AS array<double>)"


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]

    def value(self, features: Mapping[str, str]) -> str:
        """Return a SQL expression for the linear prediction, given each feature's expression."""
        terms = (
            f"{literal(weight)} * ({features[name]})"
            for name, weight in sorted(self.weights.items())
        )
        return f"({' + '.join([literal(self.intercept), *terms])})"

    def probability(self, features: Mapping[str, str]) -> str:
        """Return a SQL expression for the logistic prediction, clipped to lie strictly between 0 and 1."""
        low = literal(_MIN_PROBABILITY)
        high = literal(1 - _MIN_PROBABILITY)
        return f"least(greatest(1 / (1 + exp(-{self.value(features)})), {low}), {high})"

    def to_rows(self, spark: SparkSession) -> DataFrame:
        terms = ", ".join(
            f"({literal_list(term)})"
            for term in {_INTERCEPT: self.intercept, **self.weights}.items()
        )
        return spark.sql(
            f"SELECT * FROM VALUES {terms} AS model(term, weight)"
        ).coalesce(1)

    @classmethod
    def from_rows(cls, df: DataFrame) -> "LinearModel":
        weights = dict(df.select("term", "weight").collect())
        return cls(weights.pop(_INTERCEPT), weights)


def _prepare_training_data(
    df: DataFrame, label: str, features: Mapping[str, str]
) -> tuple[DataFrame, dict]:
    labelled = df.selectExpr(
        f"double({label}) AS label", f"{feature_array(features)} AS features"
    )
    staged, label_stats = materialize_with_metrics(
        labelled, n="count(1)", total="sum(label)", low="min(label)", high="max(label)"
    )
    return (
        staged.withColumn("features", array_to_vector(F.col("features"))),
        label_stats,
    )


def _fit_glm(
    training_df: DataFrame, features: Mapping[str, str], family: str, reg_param: float
) -> LinearModel:
    fitted = GeneralizedLinearRegression(
        family=family, regParam=reg_param, tol=1e-4
    ).fit(training_df)
    weights = (round(float(weight), _DECIMALS) for weight in fitted.coefficients)
    return LinearModel(
        round(fitted.intercept, _DECIMALS), dict(zip(features, weights, strict=True))
    )


def fit_logistic(df: DataFrame, label: str, features: Mapping[str, str]) -> LinearModel:
    """Fit a weakly L2-regularised logistic regression. Fall back to the smoothed base rate if a class is missing."""
    training_df, label_stats = _prepare_training_data(df, label, features)
    if label_stats["low"] == label_stats["high"]:
        n_positive = label_stats["total"] or 0
        return LinearModel(
            math.log((n_positive + 1) / (label_stats["n"] - n_positive + 1)), {}
        )
    return _fit_glm(training_df, features, "binomial", 1 / label_stats["n"])


def fit_ridge(
    df: DataFrame, label: str, features: Mapping[str, str], strength: float = 1.0
) -> LinearModel | None:
    """Fit a ridge regression with a penalty inversely proportional to the row count. Return None for empty input."""
    training_df, label_stats = _prepare_training_data(df, label, features)
    if label_stats["low"] == label_stats["high"]:
        return LinearModel(label_stats["low"], {}) if label_stats["n"] else None
    return _fit_glm(training_df, features, "gaussian", strength / label_stats["n"])


def compute_holdout_log_loss(
    scored: DataFrame, label: str, probability: str
) -> DataFrame:
    """Return one row comparing the ``holdout`` log loss with a baseline that always predicts the training base rate."""
    aggregates = aliased_columns(
        n_training="count_if(NOT holdout)",
        n_holdout="count_if(holdout)",
        training_rate=f"avg(if(holdout, NULL, double({label})))",
        holdout_rate=f"avg(if(holdout, double({label}), NULL))",
        mean_probability=f"avg(if(holdout, {probability}, NULL))",
        log_loss=f"avg(if(holdout, -ln(if({label}, {probability}, 1 - {probability})), NULL))",
    )
    baseline = (
        "-holdout_rate * ln(training_rate) - (1 - holdout_rate) * ln(1 - training_rate)"
    )
    return scored.agg(*aggregates).selectExpr("*", f"{baseline} AS baseline_log_loss")
