"""Toxicity scoring with boosted trees over a small set of dense features.

Insults vary by corpus and language, so the insult lexicon is learned from the labels.
Scoring takes a single pass over the texts and requires no shuffle.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import parent_indices
from marketloom.llm.boosting import CalibratedTrees, fit_calibrated
from marketloom.llm.frames import select_id_and_text, make_sliced_udf
from marketloom.llm.guess_cost import LEET_SUBSTITUTIONS
from marketloom.llm.lexicon import Lexicon, learn_lexicons, term_keys
from marketloom.llm.words import TokenizedTexts, encode_utf8
from marketloom.runtime import stage

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
FEATURES = (
    "insults",
    "insult_density",
    "weighted_insult_density",
    "strongest_insult",
    "densest_insults",
    "profanity_density",
    "threat_density",
    "second_person_density",
    "aimed_density",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "disguise_rate",
    "stretch_rate",
)

# Profanity, threat terms and second-person words in English, German, French and Spanish.
_PROFANITY = Lexicon.of(
    """fuck fucked fucker fucking shit shitty bullshit asshole bitch bastard cunt dick prick piss damn crap
    scheiße arschloch wichser merde putain connard salope mierda puta cabrón joder"""
)
_THREATS = Lexicon.of(
    "kill murder stab strangle shoot punch hurt rape töten umbringen tuer crever matar muérete"
)
_SECOND_PERSON = Lexicon.of(
    "you your yours yourself yourselves u ur du dich dir dein deine tu toi vous tú usted eres"
)

# Matches leetspeak ("id1ot") and letters split by separators ("i.d.i.o.t").
_OBFUSCATION_PATTERN = (
    r"[A-Za-z](?:[013457@$!*]+[A-Za-z])+|[A-Za-z](?:[._-][A-Za-z]){3,}"
)
_DEOBFUSCATION_TABLE = LEET_SUBSTITUTIONS | str.maketrans("", "", "._-")
_PROXIMITY_WINDOW_WORDS = 4
_PASSAGE_WORDS = 100
_NUM_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A learned insult lexicon and the calibrated trees that combine it with the other features."""

    insults: Lexicon
    trees: CalibratedTrees

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
    ) -> ToxicityModel:
        """Train on the full text of up to ``max_rows`` labelled documents, sampled by a hash of their id.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored. Duplicate ids
        resolve to the maximum label and the minimum text. With no toxic examples, all scores are close to 0.
        """
        texts = select_id_and_text(docs)
        valid_labels = labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
        ).dropna()
        matched_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .join(texts, "doc_id", "left_semi")
        )
        sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_rows
        )
        labelled = (
            texts.join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )
        # Assign duplicate texts to the same fold to prevent leakage between training and validation.
        sample = stage(
            labelled.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
        )
        *out_of_fold_lexicons, insults = learn_lexicons(sample, _NUM_FOLDS)

        def extract_out_of_fold_features(
            batch: pa.Array, folds: pa.Array
        ) -> list[np.ndarray]:
            rows = np.zeros((len(batch), len(FEATURES)))
            for fold, lexicon in enumerate(out_of_fold_lexicons):
                fold_mask = folds.to_numpy() == fold
                rows[fold_mask] = extract_text_features(
                    batch.filter(fold_mask), lexicon
                )
            return list(rows)

        features = make_sliced_udf(extract_out_of_fold_features, "array<double>")(
            "text", "fold"
        ).alias("features")
        table = (
            sample.select("doc_id", "label", "fold", features)
            .toArrow()
            .sort_by("doc_id")
        )
        feature_matrix = (
            pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
        )
        trees, _ = fit_calibrated(
            feature_matrix, table["label"].to_numpy(), table["fold"].to_numpy()
        )
        return cls(insults, trees)

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text, with all features 0."""
        trees, insults = self.trees, self.insults
        score_udf = make_sliced_udf(
            lambda texts: trees.probabilities(extract_text_features(texts, insults)),
            "double",
        )
        return score_udf(text.cast("string"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Each row is scored on its text only."""
    return docs.filter(model.score(F.col("text")) < threshold)


def extract_text_features(texts: pa.Array, insults: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Densities are per word and character rates are per byte."""
    n_obfuscated = (
        pc.count_substring_regex(texts, _OBFUSCATION_PATTERN).fill_null(0).to_numpy()
    )
    words = TokenizedTexts.plain(_deobfuscate(texts, n_obfuscated > 0))
    word_keys, stem_keys = term_keys(words)
    text_indices = parent_indices(words.bounds)
    n_words = np.maximum(words.counts, 1)

    def count_per_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[positions], values, len(texts))

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_indices[positions], values)
        return maxima

    def count_in_window(
        positions: np.ndarray, target_positions: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        window_starts = np.maximum(
            positions - before, words.bounds[text_indices[positions]]
        )
        window_ends = np.minimum(
            positions + after + 1, words.bounds[text_indices[positions] + 1]
        )
        return np.searchsorted(target_positions, window_ends) - np.searchsorted(
            target_positions, window_starts
        )

    weights = np.maximum(insults.look_up(word_keys), insults.look_up(stem_keys))
    insult_idx = np.flatnonzero(weights)
    profanity_idx, threat_idx, second_person_idx = (
        np.flatnonzero(lexicon.look_up(word_keys))
        for lexicon in (_PROFANITY, _THREATS, _SECOND_PERSON)
    )
    hostile_idx = np.unique(np.concatenate([insult_idx, profanity_idx, threat_idx]))
    columns = {
        "insults": count_per_text(insult_idx),
        "insult_density": count_per_text(insult_idx) / n_words,
        "weighted_insult_density": count_per_text(insult_idx, weights[insult_idx])
        / n_words,
        "strongest_insult": max_per_text(insult_idx, weights[insult_idx]),
        "densest_insults": max_per_text(
            insult_idx, count_in_window(insult_idx, insult_idx, 0, _PASSAGE_WORDS)
        ),
        "profanity_density": count_per_text(profanity_idx) / n_words,
        "threat_density": count_per_text(threat_idx) / n_words,
        "second_person_density": count_per_text(second_person_idx) / n_words,
        "aimed_density": count_per_text(
            hostile_idx[
                count_in_window(
                    hostile_idx,
                    second_person_idx,
                    _PROXIMITY_WINDOW_WORDS,
                    _PROXIMITY_WINDOW_WORDS,
                )
                > 0
            ]
        )
        / n_words,
        "disguise_rate": n_obfuscated / n_words,
        "stretch_rate": _count_repeated_letters(words) / n_words,
        **_compute_character_rates(texts),
    }
    return np.column_stack([columns[name] for name in FEATURES])


def _deobfuscate(texts: pa.Array, is_obfuscated: np.ndarray) -> pa.Array:
    deobfuscated = [
        re.sub(
            _OBFUSCATION_PATTERN,
            lambda match: match[0].translate(_DEOBFUSCATION_TABLE),
            text,
        )
        for text in texts.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(
        texts, is_obfuscated, pa.array(deobfuscated, texts.type)
    )


def _count_repeated_letters(words: TokenizedTexts) -> np.ndarray:
    """Count occurrences of three consecutive identical letters in each text."""
    data = words.data
    positions = np.flatnonzero(
        (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & (data[2:] >= ord("a"))
    )
    return np.diff(np.searchsorted(positions, words.byte_bounds))


def _compute_character_rates(texts: pa.Array) -> dict[str, list[float]]:
    encoded = encode_utf8(texts)
    char_classes = {
        "capital_rate": string.ascii_uppercase,
        "exclamation_rate": "!?",
        "punctuation_rate": string.punctuation,
    }
    return {
        name: [
            (len(text) - len(text.translate(None, chars.encode()))) / max(len(text), 1)
            for text in encoded
        ]
        for name, chars in char_classes.items()
    }
