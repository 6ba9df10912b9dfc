"""Test repeat detection with the sparse suffix array against a brute-force sliding window index."""

import re
from collections import defaultdict
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest

from marketloom.llm.repeats import find_minimisers, remove_repeats
from marketloom.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    records,
    apply_random_edits,
)


def find_repeats_brute_force(rows: list[tuple], length: int) -> list[dict]:
    word_matches = [list(re.finditer(r"[^ \t-\r]+", text or "")) for _, text in rows]
    windows = [
        [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
            if doc_id is not None
        ]
        for (doc_id, _), words in zip(
            rows,
            ([match[0] for match in matches] for matches in word_matches),
            strict=True,
        )
    ]
    doc_ids_by_window = defaultdict(set)
    for (doc_id, _), doc_windows in zip(rows, windows, strict=True):
        for window in doc_windows:
            doc_ids_by_window[window].add(doc_id)

    results = []
    for (doc_id, text), words, doc_windows in zip(
        rows, word_matches, windows, strict=True
    ):
        repeated, removed = set(), set()
        for start, window in enumerate(doc_windows):
            repeated.update(
                range(start, start + length)
                if len(doc_ids_by_window[window]) > 1
                else ()
            )
            removed.update(
                range(start, start + length)
                if min(doc_ids_by_window[window]) < doc_id
                else ()
            )
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        spans = [
            {"start": words[run[0]].start(), "end": words[run[-1]].end()}
            for run in runs
        ]
        for span in reversed(spans):
            text = text[: span["start"]] + text[span["end"] :]
        counts = {
            "n_words": len(words),
            "repeated_words": len(repeated),
            "removed_words": len(removed),
        }
        results.append(
            {"doc_id": doc_id, **counts, "removed_spans": spans, "text": text}
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> list[dict]:
    ids, texts = zip(*rows, strict=True)
    actual = records(remove_repeats(documents(spark, texts, ids), length, **options))
    assert sorted(actual, key=str) == sorted(
        find_repeats_brute_force(rows, length), key=str
    )
    return actual


def test_minimisers_sample_about_one_in_thirteen_suffixes():
    rows, *_ = find_minimisers(
        TokenizedTexts.split(pa.array([" ".join(random_words(Random(1), 20_000))])), 50
    )
    assert len(rows) == pytest.approx(20_000 * 2 / 27, rel=0.1)


@pytest.mark.parametrize(("length", "suffixes_per_key"), [(12, 1000), (11, 3)])
def test_overlapping_repeats_match_brute_force_on_two_word_vocabulary(
    spark, length, suffixes_per_key
):
    rng = Random(length)
    rows = [
        (doc_id, " ".join(rng.choices(["é", "😀"], k=rng.randrange(60))))
        for doc_id in range(70)
    ]
    actual = assert_matches_brute_force(
        spark, rows, length, suffixes_per_key=suffixes_per_key
    )
    assert any(
        0 < row["removed_words"] < row["repeated_words"] < row["n_words"]
        for row in actual
    )


def test_handles_frequent_passage_partial_copies_and_edge_case_rows(spark):
    rng = Random(2)
    passage, rare, short = (random_words(rng, count) for count in (120, 50, 49))
    excerpts = [
        apply_random_edits(rng, passage, n % 2)[
            rng.randrange(50) : rng.randrange(70, 121)
        ]
        for n in range(60)
    ]
    word_lists = [
        random_words(rng, 9) + words + random_words(rng, 9)
        for words in (rare, rare, short, short, *excerpts)
    ]
    rows = list(enumerate([*map(" \n".join, word_lists), *EDGE_CASE_TEXTS, "la " * 70]))
    rows += [rows[1], (1, " ".join(passage)), (None, " ".join(passage))]
    actual = assert_matches_brute_force(spark, rows, 50, suffixes_per_key=20)
    repeated_counts = {row["doc_id"]: row["repeated_words"] for row in actual}
    assert (repeated_counts[0], repeated_counts[3]) == (50, 0)


def test_remove_repeats_handles_empty_input(spark):
    assert records(remove_repeats(documents(spark, []))) == []
