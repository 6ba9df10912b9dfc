"""Test that sequence packing emits each token exactly once, respects all three limits and keeps padding low."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketloom.llm import queries
from marketloom.llm.encoding import ID_TYPE, Encoder
from marketloom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_chunk,
    pack_sequences,
    place,
)
from marketloom.llm.token_counts import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, records
from tests.tables import make_df


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(vocabulary_path(queries.PACKING_VOCABULARY))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.PACKING_VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    rng = Random(1)
    fragments = [
        *" \n\t\r\v\f\x1c\x85\u00a0\u0301\a\0",
        "It",
        "'s",
        "ΟΔΟΣ",
        "e",
        "12",
        "!?",
        "😀",
        "<|endoftext|>",
        "İ",
    ]
    fragments += ["É", "ß", "Жй", ".", ",", " ", " "]
    texts = ["".join(rng.choices(fragments, k=size % 30)) for size in range(400)] + [
        "plain words, twice plain"
    ]
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    encoder = Encoder(vocabulary_path(name))
    for text in texts:
        (encoded,) = encoder.encode([text.encode()])
        assert (
            np.frombuffer(encoded, ID_TYPE).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packing_pairs_high_and_low_loss_token_counts():
    sequence_ids, _ = place(
        np.array([5, 5, 5, 5]), np.array([5, 5, 1, 1]), SequenceLimits(10, 4, 6)
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1]


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(512, 64, 512),
        SequenceLimits(512, 3, 512),
        SequenceLimits(512, 64, 200),
    ],
)
def test_binding_constraint_has_high_utilization(limits):
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 200, 2000)
    demands = {
        "tokens": lengths,
        "segments": np.ones(2000),
        "loss_tokens": rng.integers(0, lengths + 1),
    }
    sequence_ids, _ = place(lengths, demands["loss_tokens"], limits)
    utilization = [
        np.bincount(sequence_ids, demand) / getattr(limits, name)
        for name, demand in demands.items()
    ]
    assert np.max(utilization) <= 1
    assert np.mean(utilization, axis=1).max() > 0.95


def test_oversized_example_raises_value_error():
    with pytest.raises(ValueError, match="exceeds"):
        place(np.array([5]), np.array([5]), SequenceLimits(10, 4, 4))


def test_instruction_examples_round_trip_through_packing(spark, encoder, ids_of):
    # Synthetic prompts and responses; the last row is heavily duplicated.
    rng, limits = Random(3), SequenceLimits(64, 5, 30)
    rows = [
        (n, *(" ".join(random_words(rng, rng.randrange(22))) for _ in "pa"))
        for n in range(120)
    ]
    rows += [(None, None, None)] + [(120, "again", "and again")] * 150
    doc_ids, prompts, texts = zip(*rows, strict=True)
    chunks_df = tokenize_and_chunk(
        make_df(spark, doc_id=doc_ids, question=prompts, text=texts),
        encoder,
        1,
        limits,
        "question",
    )
    packed_df = pack_sequences(chunks_df, limits, group_size=60)
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(packed_df), "sequence_id")
    }
    for row in sequences.values():
        assert (
            len(row["ids"]) // 4
            == sum(segment["length"] for segment in row["segments"])
            <= 64
        )
        assert len(row["segments"]) <= 5
        assert sum(segment["loss_tokens"] for segment in row["segments"]) <= 30

    actual, expected = Counter(), Counter()
    for chunk in records(packed_df):
        ids = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], ID_TYPE)[
            chunk["offset"] :
        ][: chunk["length"]]
        loss_start = chunk["length"] - chunk["loss_tokens"]
        actual.update(
            (chunk["doc_id"], chunk["start"] + n, token, n >= loss_start)
            for n, token in enumerate(ids)
        )
    for doc_id, prompt, text in rows:
        prompt_ids = ids_of(prompt)
        expected.update(
            (doc_id, n, token, n >= len(prompt_ids))
            for n, token in enumerate([*prompt_ids, *ids_of(text), 1])
        )
    assert actual == expected


def test_packing_plan_covers_sample_and_edge_case_documents_with_low_padding(
    spark, small_dir, ids_of
):
    texts = [
        row["text"]
        for row in records(queries.read_table(spark, small_dir, "documents"))
    ] + EDGE_CASE_TEXTS
    plan = queries.build_packing_plan(documents(spark, texts)).toArrow().to_pandas()
    for doc_id, text in enumerate(texts):
        ids, chunks = np.array([*ids_of(text), 1], ID_TYPE), plan[
            plan.doc_id == doc_id
        ].sort_values("start")
        assert [*chunks.start, len(ids)] == [0, *chunks.length.cumsum()]
        assert set(chunks.doc_tokens) == {len(ids)}
        assert chunks.ids_crc32.tolist() == [
            zlib.crc32(token_ids) for token_ids in np.split(ids, chunks.start[1:])
        ]
    for _, chunks in plan.sort_values("offset").groupby("sequence_id"):
        assert (
            chunks.offset.tolist() == (chunks.length.cumsum() - chunks.length).tolist()
        )
        assert chunks.length.sum() <= 2048
    assert plan.length.sum() > 0.98 * 2048 * plan.sequence_id.nunique()


def test_packing_plan_handles_empty_input(spark):
    assert records(queries.build_packing_plan(documents(spark, []))) == []
