"""Tests for the shared tokenization, DataFrame, span masking and boosted tree helpers."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketloom.llm import frames
from marketloom.llm.boosting import fit_calibrated, fit_isotonic_knots
from marketloom.llm.spans import mask_spans
from marketloom.llm.words import TokenizedTexts
from tests.comparison import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, records, shingle_set
from tests.tables import make_df


def test_shingle_hashing_preserves_intersection_sizes():
    rng = Random(1)
    vocabulary = [
        "a",
        "A",
        "a\0",
        "É",
        "é",
        "eightchr",
        "eightchrs",
        "x" * 16,
        "x" * 17,
        "x" * 8 + "y" * 8 + "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, k=size % 40)) for size in range(120)),
        None,
    ]
    hashes, offsets = TokenizedTexts.split(pa.array(texts)).shingle_sets(3)
    actual = [
        set(doc_hashes.tolist()) for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    expected = [shingle_set(text, 3) for text in texts]
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_plain_tokenization_ignores_case_punctuation_and_emoji():
    noisy, clean = (
        TokenizedTexts.plain(pa.array([text]))
        for text in ("«ÉTÉ», Мир—x2😀it’s", "été мир x2 it s")
    )
    assert noisy.hashes().tolist() == clean.hashes().tolist()


def test_slices_cover_all_rows_and_have_bounded_size():
    texts = pa.array(["x" * 200_000, None] * 9 + ["y" * 2_000_000, ""])
    batches = [texts[row_slice].to_pylist() for row_slice in frames.iter_slices(texts)]
    assert sum(batches, []) == texts.to_pylist()
    assert (
        max(len("".join(filter(None, batch[1:]))) for batch in batches)
        <= frames.SLICE_BYTES
    )


def test_python_udfs_receive_small_batches(spark):
    def get_batch_bytes(texts: pa.Array) -> list[int]:
        return [texts.get_total_buffer_size()] * len(texts)

    df = spark.range(200, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 100_000, "x").alias("text")
    )
    mapped_df = frames.map_slices(
        df, lambda batch: {"size": get_batch_bytes(batch["text"])}, "size long"
    )
    for sizes_df in (
        mapped_df,
        df.select(frames.make_sliced_udf(get_batch_bytes, "long")("text")),
    ):
        assert max(rows_of(sizes_df))[0] < 3_000_000


@pytest.mark.usefixtures("like_a_cluster")
def test_drop_by_ids_skips_broadcast_above_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 1)
    remaining_df = frames.drop_by_ids(
        documents(spark, list("abcd"), [0, 1, 2, None]),
        make_df(spark, doc_id=[0, 2, 2, None]),
    )
    remaining_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [row["text"] for row in records(remaining_df)] == ["b", "d"]


def test_mask_spans_handles_nested_adjacent_and_unsorted_spans(spark):
    spans = [[(7, 8), (1, 5), (2, 3), (5, 6)], [], None, [(0, 2)]]
    df = make_df(
        spark,
        text=["😀abcde\ufeffgé", "same", None, "ab"],
        spans=[
            row_spans and [{"start": start, "end": end} for start, end in row_spans]
            for row_spans in spans
        ],
    )
    masked_df = df.select(
        mask_spans(
            F.col("text"),
            F.col("spans"),
            lambda span: F.format_string("<%d>", span.start),
        )
    )
    assert rows_of(masked_df) == [("😀<1><5>\ufeff<7>é",), ("same",), (None,), ("<0>",)]


def test_isotonic_regression_matches_max_min_formula():
    labels = np.random.default_rng(2).random(40) < np.linspace(0.1, 0.9, 40)
    fitted = np.interp(
        range(40), *zip(*fit_isotonic_knots(np.arange(40.0), labels), strict=True)
    )
    expected = [
        max(min(labels[a : b + 1].mean() for b in range(i, 40)) for a in range(i + 1))
        for i in range(40)
    ]
    assert fitted == pytest.approx(expected)


def test_boosted_trees_learn_interaction_and_match_sql_predictions(spark):
    rng = np.random.default_rng(3)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] < 0.6), 0.8, 0.1)
    model, _ = fit_calibrated(
        features[200:], (rng.random(6000) < true_probs)[200:], np.arange(5800) % 3
    )
    predicted = model.probabilities(features[:200])
    assert np.abs(predicted - true_probs[:200]).mean() < 0.04
    df = make_df(
        spark, **{name: features[:200, i].copy() for i, name in enumerate("abc")}
    )
    assert [
        row[0] for row in rows_of(df.select(model.probability(list("abc"))))
    ] == pytest.approx(predicted)
