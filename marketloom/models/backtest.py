"""Backtest output: predictions with their ground truth, and a single row of evaluation metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import ratio
from marketloom.sources.parquet import replace_table

_PROBABILITY_DIGITS = 5


def publish_backtest(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    """Write the ``predictions`` and ``quality`` tables to ``output_dir`` and return the stored predictions."""
    stored_predictions = replace_table(predictions, f"{output_dir}/predictions")
    replace_table(evaluate(stored_predictions), f"{output_dir}/quality")
    return stored_predictions


def probability_quality(
    predictions: DataFrame, truth: str, probability: str
) -> DataFrame:
    """Return one row with the case count, actual and expected positives, ROC AUC and Brier score.

    Probabilities are rounded to five decimals for ranking, with equal values treated as ties, so the
    unpartitioned window processes at most 100,001 rows.
    """
    label = F.col(truth).cast("int")
    positives = F.col("positives")
    negatives = F.col("cases") - F.col("positives")
    bins = predictions.groupBy(
        F.round(probability, _PROBABILITY_DIGITS).alias("step")
    ).agg(
        F.count("*").alias("cases"),
        F.sum(label).alias("positives"),
        F.sum(probability).alias("expected"),
        F.sum((F.col(probability) - label) ** 2).alias("squared_error"),
    )
    ranked = bins.withColumn(
        "outranked", F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    )
    return ranked.agg(
        F.zeroifnull(F.sum("cases")).alias("cases"),
        F.zeroifnull(F.sum(positives)).alias("positives"),
        F.sum("expected").alias("expected_positives"),
        ratio(
            ratio(F.sum(positives * F.col("outranked")), F.sum(positives)),
            F.sum(negatives),
        ).alias("roc_auc"),
        ratio(F.sum("squared_error"), F.sum("cases")).alias("brier_score"),
    )
