"""Weighted lexicons: vectorized term lookup and training from labelled texts.

A term is either a lowercase word or a stem: the first six bytes of a word followed by ``*``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketloom.llm.arrays import mix64
from marketloom.llm.frames import make_sliced_udf
from marketloom.llm.words import TokenizedTexts
from marketloom.runtime import stage

STEM_BYTES = 6

# Z-scores: a term must be strongly predictive overall, and weakly predictive on texts not covered by better terms.
_CLEARLY, _SOMEWHAT = 3.0, 1.0
_MIN_COVERING_TERMS = 3
_FILTER_BITS = 16


class Lexicon:
    """UTF-8 encoded terms with positive weights."""

    def __init__(self, weights: Mapping[bytes, float]) -> None:
        self.weights = dict(weights)
        stripped_terms = TokenizedTexts.split(
            pa.array([term.removesuffix(b"*") for term in weights], pa.binary())
        )
        keys = np.where(
            [term.endswith(b"*") for term in weights],
            *reversed(term_keys(stripped_terms)),
        )
        self._keys = np.sort(keys)
        self._values = np.array(list(weights.values()), float)[keys.argsort()]
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[keys >> (64 - _FILTER_BITS)] = True

    @classmethod
    def of(cls, words: str) -> Lexicon:
        """Build a lexicon from whitespace-separated words, each with weight 1."""
        return cls(dict.fromkeys(words.lower().encode().split(), 1.0))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the weight for each key from :func:`term_keys`, or 0 if it is not in the lexicon."""
        weights = np.zeros(len(keys))
        candidates = np.flatnonzero(
            self._may_hold[(keys >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        indices = np.searchsorted(self._keys, keys[candidates], "right") - 1
        weights[candidates] = np.where(
            self._keys[indices] == keys[candidates], self._values[indices], 0
        )
        return weights


def term_keys(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of the whole words and of their stems."""
    return words.hashes(), mix64(words.heads(STEM_BYTES))


def learn_lexicons(sample: DataFrame, n_folds: int) -> list[Lexicon]:
    """Learn terms that predict label 1. Return one lexicon per held-out fold, followed by one trained on all rows.

    ``sample`` is a size-bounded DataFrame with a unique ``doc_id``, ``text``, ``label`` and ``fold``. Texts are
    deduplicated. Spark counts and ranks all terms, and the predictive ones are streamed to the driver one partition
    at a time. A term's weight is a lower confidence bound on its precision: the fraction of its texts with label 1.
    """
    sample = _deduplicate_texts(sample)
    is_positive = F.col("label") == 1
    folds = range(n_folds + 1)
    count_exprs = [
        F.array(
            *(F.count_if((F.col("fold") != fold) & is_positive) for fold in folds)
        ).alias("marked"),
        F.array(*(F.count_if(F.col("fold") != fold) for fold in folds)).alias("all"),
    ]
    totals = sample.agg(*count_exprs).first()
    # A term's precision must close at least 20% of the gap between the base rate and 1.
    min_precision = 0.2 + 0.8 * totals["marked"][-1] / max(totals["all"][-1], 1)

    terms_udf = make_sliced_udf(_distinct_terms, "array<binary>")
    doc_terms = sample.select(
        "doc_id", "label", "fold", F.explode(terms_udf("text")).alias("term")
    )

    def estimate_precision(held_out_fold: Column | int) -> Column:
        return _wilson_lower_bound(
            F.col("marked")[held_out_fold], F.col("all")[held_out_fold], _CLEARLY
        )

    predictive = stage(
        doc_terms.groupBy("term")
        .agg(*count_exprs)
        .filter(estimate_precision(n_folds) >= min_precision)
    )
    positive_docs = F.collect_list(F.struct("doc_id", "fold")).alias("texts")
    postings = (
        doc_terms.filter(is_positive)
        .join(predictive, "term", "left_semi")
        .groupBy("term")
        .agg(positive_docs)
    )
    held_out_fold = F.col("left_out")
    per_fold = predictive.join(postings, "term").withColumn(
        "left_out", F.explode(F.lit(list(folds)))
    )
    candidates = per_fold.select(
        "left_out",
        "term",
        estimate_precision(held_out_fold).alias("share"),
        (F.col("all")[held_out_fold] - F.col("marked")[held_out_fold]).alias(
            "n_unmarked"
        ),
        F.filter("texts", lambda doc: doc.fold != held_out_fold).doc_id.alias("texts"),
    )
    ranked = stage(candidates.filter(F.col("share") >= min_precision)).orderBy(
        "left_out", F.desc("share"), "term"
    )
    rows_by_fold = groupby(
        ranked.toLocalIterator(prefetchPartitions=True), lambda row: row.left_out
    )
    weights = {
        fold: _select_covering_terms(rows, min_precision) for fold, rows in rows_by_fold
    }
    return [Lexicon(weights.get(fold, {})) for fold in folds]


def _deduplicate_texts(sample: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` for each text and assign the majority label. Ties resolve to 1."""
    majority_label = (F.avg("label") >= 0.5).cast("int").alias("label")
    deduped = sample.groupBy(F.sha2("text", 256)).agg(
        F.min("doc_id").alias("doc_id"), majority_label
    )
    return sample.drop("label").join(
        F.broadcast(stage(deduped.select("doc_id", "label"))), "doc_id"
    )


def _distinct_terms(texts: pa.Array) -> list[list[bytes]]:
    tokenized = TokenizedTexts.plain(texts)
    word_sets = (
        set(text.tobytes().split())
        for text in np.split(tokenized.data, tokenized.byte_bounds[1:-1])
    )
    return [
        [
            *words,
            *{word[:STEM_BYTES] + b"*" for word in words if len(word) >= STEM_BYTES},
        ]
        for words in word_sets
    ]


def _wilson_lower_bound(
    hits: Column | np.ndarray, trials: Column | np.ndarray, z: float
) -> Column | np.ndarray:
    """Return the lower bound of the Wilson score interval at ``z`` standard errors."""
    return (
        hits
        + z * z / 2
        - z * (hits * (trials - hits) / (trials + 1e-9) + z * z / 4) ** 0.5
    ) / (trials + z * z)


def _select_covering_terms(
    ranked_terms: Iterable[Row], min_precision: float
) -> dict[bytes, float]:
    """Greedily select terms in rank order, keeping those that are predictive on texts not yet covered.

    This excludes neutral words that only rank highly because a positive text has many near-duplicates.
    """
    weights = {}
    stems = set()
    cover_counts = Counter()
    covered = set()
    for row in ranked_terms:
        term = bytes(row.term)
        stem = term[:STEM_BYTES]
        # A word and its stem match the same occurrences, so they count only once towards a text's coverage.
        is_counted = stem + b"*" in weights or (term.endswith(b"*") and stem in stems)
        if not is_counted:
            uncovered = set(row.texts) - covered
            if (
                _wilson_lower_bound(
                    len(uncovered), len(uncovered) + row.n_unmarked, _SOMEWHAT
                )
                < min_precision
            ):
                continue
            cover_counts.update(uncovered)
            covered.update(
                doc_id
                for doc_id in uncovered
                if cover_counts[doc_id] >= _MIN_COVERING_TERMS
            )
        weights[term] = row.share
        stems.add(stem)
    return weights
