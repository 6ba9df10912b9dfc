"""Linear and logistic models over numeric features and high-cardinality categorical features, such as sellers.

Spark ML fits the weights in a few passes. Categorical features use smoothed target encoding, and the
encodings stay in DataFrames, so the model's driver-side state does not grow with the data. Scoring
takes a few lookup joins and one arithmetic expression.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.errors import MissingInputError
from marketloom.functions.numbers import nan_as_null
from marketloom.operators.combine import lookup_join
from marketloom.runtime import run_concurrently, stage
from marketloom.sources import files
from marketloom.sources.parquet import replace_tables

Family = Literal["gaussian", "binomial"]

_NUM_FOLDS = 5
_WEIGHTS_FILE = "weights.json"


@dataclass(frozen=True)
class ModelSpec:
    """The label, family and feature columns of a model.

    Examples with the same ``unit`` share a fold. The categorical ``groups`` are target-encoded on ``rated_by``
    (the label by default) and smoothed towards the global mean with a pseudo-count of ``prior_examples``.
    """

    label: str
    family: Family
    unit: str
    numbers: Sequence[str]
    groups: Sequence[str] = ()
    rated_by: str | None = None
    prior_examples: float = 10


class FeatureStats(NamedTuple):
    """Minimum, mean and maximum of a numeric feature in the training data."""

    lowest: float
    mean: float
    highest: float

    def confine(self, name: str) -> Column:
        """Impute nulls and NaNs with the mean and clip the column to the training range."""
        imputed = F.nanvl(
            F.coalesce(F.col(name).cast("double"), F.lit(self.mean)), F.lit(self.mean)
        )
        return F.least(F.greatest(imputed, F.lit(self.lowest)), F.lit(self.highest))


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. ``effects`` has one table per categorical feature; callers add ``margin`` to predictions."""

    family: Family
    intercept: float
    weights: Mapping[str, float]
    spans: Mapping[str, FeatureStats]
    effects: Mapping[str, DataFrame]
    margin: float = 0.0

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add a non-null prediction column ``name``. Missing and unseen feature values are treated as average."""
        score = F.lit(self.intercept)
        for feature, weight in self.weights.items():
            score += weight * self.spans[feature].confine(feature)
        for group, effects in self.effects.items():
            df = lookup_join(df, effects.toDF(group, f"_{group}"), group, "left")
            score += F.zeroifnull(f"_{group}")
        prediction = 1 / (1 + F.exp(-score)) if self.family == "binomial" else score
        return df.withColumn(name, prediction).drop(
            *(f"_{group}" for group in self.effects)
        )

    def calibrated(self, examples: DataFrame, margin: Column) -> LinearModel:
        """Return a copy whose margin is an aggregate over the examples and their prediction column, ``expected``."""
        return replace(
            self,
            margin=self.predict(examples, "expected").agg(margin).first()[0] or 0.0,
        )

    def save(self, spark: SparkSession, path: str) -> LinearModel:
        """Overwrite the model at ``path`` and return the stored copy. It cannot be loaded until the write completes."""
        files.write_control_file(spark, f"{path}/{_WEIGHTS_FILE}", "")
        stored = replace_tables(spark, self.effects, path)
        files.write_control_file(
            spark,
            f"{path}/{_WEIGHTS_FILE}",
            json.dumps({**vars(self), "effects": list(stored)}),
        )
        return replace(self, effects=stored)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a saved model from ``path``."""
        if not (
            weights_json := files.read_control_file(spark, f"{path}/{_WEIGHTS_FILE}")
        ):
            raise MissingInputError(f"There is no complete model in {path}")
        params = json.loads(weights_json)
        feature_stats = {
            name: FeatureStats(*stats) for name, stats in params["spans"].items()
        }
        effects = run_concurrently(
            spark,
            lambda group: spark.read.parquet(f"{path}/{group}"),
            params["effects"],
        )
        return cls(**{**params, "spans": feature_stats, "effects": effects})


def fit(examples: DataFrame, recipe: ModelSpec) -> LinearModel:
    """Fit a model on labelled examples, which are read several times. Empty input gives a raw score of always 0."""
    target = F.col(recipe.rated_by or recipe.label).cast("double")
    num_examples, target_mean, *raw_stats = examples.agg(
        F.count("*"), F.avg(target), *map(_feature_stats_expr, recipe.numbers)
    ).first()
    if not num_examples:
        return LinearModel(recipe.family, 0.0, {}, {}, {})
    feature_stats = {
        name: FeatureStats(*(value or 0.0 for value in stats))
        for name, stats in zip(recipe.numbers, raw_stats, strict=True)
    }

    centred_target = target - (target_mean or 0.0)
    with_folds = encoded = examples.withColumn(
        "_fold", F.pmod(F.xxhash64(recipe.unit), F.lit(_NUM_FOLDS))
    )
    encodings = run_concurrently(
        examples.sparkSession,
        partial(_compute_target_encodings, with_folds, centred_target, recipe),
        recipe.groups,
    )
    for group, encoding in encodings.items():
        encoded = lookup_join(
            encoded, encoding.drop("rating"), [group, "_fold"], "left"
        )
    features = [stats.confine(name) for name, stats in feature_stats.items()] + [
        F.zeroifnull(f"_{group}") for group in encodings
    ]
    intercept, weights = _fit_regression(encoded, features, recipe, num_examples)

    effects = {
        group: encodings[group]
        .groupBy(group)
        .agg((weight * F.max("rating")).alias("effect"))
        for group, weight in zip(encodings, weights[len(feature_stats) :], strict=True)
    }
    return LinearModel(
        recipe.family,
        intercept,
        dict(zip(feature_stats, weights, strict=False)),
        feature_stats,
        effects,
    )


def _feature_stats_expr(name: str) -> Column:
    value = nan_as_null(F.col(name).cast("double"))
    return F.array(F.min(value), F.avg(value), F.max(value))


def _compute_target_encodings(
    examples: DataFrame, excess: Column, recipe: ModelSpec, group: str
) -> DataFrame:
    """Compute the full (``rating``) and out-of-fold (``_<group>``) target encodings per group value and fold.

    Training uses the out-of-fold encoding to prevent target leakage.
    """
    # Each window partition has only one row per fold.
    group_window = Window.partitionBy(group)
    fold_sum = F.zeroifnull(F.sum(excess))
    fold_count = F.count(excess)
    total_sum = F.sum(fold_sum).over(group_window)
    smoothed_count = F.sum(fold_count).over(group_window) + recipe.prior_examples
    out_of_fold = (total_sum - fold_sum) / (smoothed_count - fold_count)
    return stage(
        examples.groupBy(group, "_fold").agg(
            (total_sum / smoothed_count).alias("rating"), out_of_fold.alias(f"_{group}")
        )
    )


def _fit_regression(
    examples: DataFrame,
    features: Sequence[Column],
    recipe: ModelSpec,
    num_examples: int,
) -> tuple[float, list[float]]:
    training_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(recipe.label).cast("double").alias("label"),
    ).persist()
    try:
        # Regularization keeps the weights finite on small samples and weakens as the sample grows.
        model = GeneralizedLinearRegression(
            family=recipe.family, regParam=1 / num_examples, tol=1e-4
        ).fit(training_df)
    finally:
        training_df.unpersist()
    return model.intercept, model.coefficients.toArray().tolist()
