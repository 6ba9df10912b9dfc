"""Tests for toxicity features, training and held-out evaluation. The insults here are invented words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketloom.llm import queries
from marketloom.llm.lexicon import Lexicon
from marketloom.llm.toxicity import (
    FEATURES,
    ToxicityModel,
    drop_toxic,
    extract_text_features,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, records
from tests.tables import make_df

INSULTS = ["snork", "blerg", "grubnik", "fnarp"]


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU sn0rk! a b c d e grubniks, nooo damn", "snork", "you", None])
    features = extract_text_features(texts, Lexicon({b"snork": 0.5, b"grubni*": 1.0}))
    assert dict(zip(FEATURES, features[0], strict=True)) == pytest.approx(
        {
            "insults": 2,
            "insult_density": 0.2,
            "weighted_insult_density": 0.15,
            "strongest_insult": 1,
            "densest_insults": 2,
            "profanity_density": 0.1,
            "threat_density": 0,
            "second_person_density": 0.1,
            "aimed_density": 0.1,
            "capital_rate": 3 / 40,
            "exclamation_rate": 1 / 40,
            "punctuation_rate": 2 / 40,
            "disguise_rate": 0.1,
            "stretch_rate": 0.1,
        }
    )
    assert features[1, FEATURES.index("aimed_density")] == 0
    assert not features[3].any()


def test_model_learns_insults_and_ignores_neutral_words_in_duplicated_text(spark):
    rng = Random(1)

    def make_text(n_insults: int) -> str:
        return " ".join(
            rng.sample(
                random_words(rng, 40, 3000) + rng.sample(INSULTS, n_insults),
                40 + n_insults,
            )
        )

    is_toxic = [i % 5 == 0 for i in range(400)] + [True] * 15
    texts = [make_text(2 * label) for label in is_toxic[:400]] + [make_text(3)] * 15
    labels_df = make_df(
        spark,
        doc_id=[*range(415), 0, None, 415],
        toxic=[*map(int, is_toxic), 1, 1, None],
    )
    model = ToxicityModel.fit(documents(spark, texts + EDGE_CASE_TEXTS), labels_df)
    assert {term.decode() for term in model.insults.weights} == {*INSULTS, "grubni*"}

    held_out_df = documents(
        spark,
        [
            make_text(2),
            make_text(0) + " SN0RK b.l.e.r.g",
            make_text(0),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert records(drop_toxic(held_out_df, model)) == records(held_out_df)[2:]


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_lexicon_retains_insults_despite_heavily_duplicated_long_texts(spark, ending):
    rng = Random(2)
    short_texts = [
        " ".join(random_words(rng, 40, 3000) + [INSULTS[n % 4]] * (n < 160))
        for n in range(1600)
    ]
    long_texts = [
        " ".join([f"{letter}{n}" for n in range(3000)] + INSULTS[:3]) for letter in "xy"
    ]
    texts = short_texts + [
        text + ending.format(n) for text in long_texts for n in range(200)
    ]
    labels_df = make_df(
        spark,
        doc_id=[*range(2000)],
        toxic=[int(not 160 <= n < 1600) for n in range(2000)],
    )
    weights = ToxicityModel.fit(documents(spark, texts), labels_df).insults.weights
    assert {term.decode() for term in weights} == {*INSULTS, "grubni*"}
    n_distinct = 40 + (400 if ending else 2)
    assert weights[b"snork"] == pytest.approx(n_distinct / (n_distinct + 9))


def test_model_fit_without_labeled_documents_scores_near_zero(spark):
    model = ToxicityModel.fit(
        documents(spark, []), make_df(spark, doc_id=[1], toxic=[1])
    )
    scored_df = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    assert all(0 <= row["score"] < 0.01 for row in records(scored_df))
    assert records(drop_toxic(documents(spark, []), model)) == []


def test_precision_recall_and_brier_score_on_held_out_documents(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels")
    scored_df = queries.run_toxicity_scores(spark, large_dir).join(labels_df, "doc_id")
    held_out = scored_df.where("held_out").toArrow().to_pandas()
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.97
    # Recall is limited because about 5% of texts labeled toxic are junk with no remaining insults.
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert np.mean((held_out.score - held_out.toxic) ** 2) < 0.01
