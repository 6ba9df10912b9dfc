"""Detect and redact personally identifiable information (PII).

High-recall regexes generate candidate spans. Candidates that pass a fixed rule are accepted directly. Boosted trees
score the rest on format and context features, and a per-kind threshold, calibrated on held-out candidates, selects
among them. The trees are evaluated as a SQL expression, so executors run no Python.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.boosting import CalibratedTrees, fit_calibrated
from marketloom.llm.frames import select_id_and_text
from marketloom.llm.pii_candidates import KINDS, TEXT_KEY, find_candidates, features
from marketloom.llm.spans import mask_spans, with_text
from marketloom.operators.combine import lookup_join
from marketloom.runtime import stage

MAX_TRAINING_ROWS = 50_000
PRECISION = 0.95

_N_FOLDS = 3


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees that score PII candidates, with a minimum probability threshold per kind."""

    trees: CalibratedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        precision: float = PRECISION,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> PiiModel:
        """Train on ``doc_id``, ``text`` and ground-truth ``spans``, which have ``kind``, ``start`` and ``end``.

        At most ``max_rows`` candidates are sampled by hash. Each kind gets the lowest threshold, starting at 0.5, at
        which its held-out candidates reach ``precision``. If there is none, only the fixed rule detects that kind.
        """
        examples = stage(
            annotated.select(F.col("doc_id").cast("long"), "text", "spans")
        )
        ground_truth = examples.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), "spans"
        )
        candidates = stage(find_candidates(select_id_and_text(examples))).filter(
            F.col("value").isNotNull() & ~F.col("sure")
        )
        kind = F.col("kind")
        start = F.col("start")
        end = F.col("end")
        matches_annotation = F.exists(
            "spans",
            lambda span: (span.kind == kind)
            & (span.start == start)
            & (span.end == end),
        )
        feature_columns = features()
        labelled = lookup_join(
            candidates, ground_truth, TEXT_KEY, match_nulls=True
        ).select(
            F.xxhash64(*TEXT_KEY, "generator", "start").alias("lot"),
            "kind",
            F.coalesce(matches_annotation, F.lit(False)).alias("label"),
            F.pmod("text_hash", F.lit(_N_FOLDS)).alias("fold"),
            F.array(*feature_columns.values()).alias("features"),
        )
        rows = labelled.orderBy("lot", "label").limit(max_rows).collect()
        kinds, labels, folds, feature_matrix = (
            np.array([row[name] for row in rows], dtype)
            for name, dtype in (
                ("kind", str),
                ("label", float),
                ("fold", int),
                ("features", float),
            )
        )
        trees, held_out_probs = fit_calibrated(
            feature_matrix.reshape(-1, len(feature_columns)),
            labels,
            folds,
            n_trees=30,
            depth=5,
        )
        thresholds = {
            name: _threshold_for_precision(
                held_out_probs[kinds == name], labels[kinds == name], precision
            )
            for name in KINDS
        }
        return cls(trees, thresholds)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the detected PII ``spans`` for each distinct pair of id and text.

    Each span has ``kind``, ``start``, ``end``, ``sure`` (whether a fixed rule confirmed it) and ``probability``
    (1 if ``sure``). Spans are sorted in ``KINDS`` order, then by start. Rule-confirmed spans are always included;
    any other span is dropped if a selected span contains it. Null or empty texts have no spans, and a null id is
    treated like any other id.
    """
    feature_columns = features()
    probability = F.when(F.col("sure"), 1.0).when(
        F.col("value").isNotNull(), model.trees.probability(list(feature_columns))
    )
    scored = (
        find_candidates(select_id_and_text(docs))
        .withColumns(feature_columns)
        .withColumn("probability", probability)
    )

    threshold = F.coalesce(
        *(
            F.when(F.col("kind") == kind, min_prob)
            for kind, min_prob in model.thresholds.items()
        )
    )
    is_selected = F.col("sure") | (F.col("probability") >= threshold)
    outermost_first = [
        "start",
        F.desc("end"),
        F.desc("sure"),
        F.desc("probability"),
        "generator",
    ]
    preceding_window = (
        Window.partitionBy(*TEXT_KEY)
        .orderBy(*outermost_first)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = scored.withColumn(
        "covered_to",
        F.zeroifnull(F.max(F.when(is_selected, F.col("end"))).over(preceding_window)),
    )

    should_keep = F.col("sure") | (is_selected & (F.col("end") > F.col("covered_to")))
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.when(
                should_keep,
                F.struct(rank, "kind", "start", "end", "sure", "probability"),
            )
        )
    )
    return with_coverage.groupBy(*TEXT_KEY).agg(
        F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    )


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span with a mask such as ``[EMAIL]``, preserving all rows and columns. Null text stays null."""
    findings = stage(find_personal_data(docs, model).filter(F.size("spans") > 0))
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    redacted_text = mask_spans(
        F.col("row.text"),
        F.col("spans"),
        lambda span: F.format_string("[%s]", F.upper(span.kind)),
    )
    joined = lookup_join(keyed_docs, findings, TEXT_KEY, "left", match_nulls=True)
    return with_text(
        joined.select(
            F.col("row").withField("text", redacted_text).alias("row")
        ).select("row.*"),
        F.col("text"),
    )


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= precision:
            return float(threshold)
    return float("inf")
