"""Test prefix hashes against direct string comparison."""

from os.path import commonprefix
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from marketloom.llm.fingerprints import (
    BASES,
    MODULUS,
    PrefixHashes,
    compare_spans,
    compare_texts,
    fingerprint,
)
from tests.comparison import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.tables import make_df


def test_fingerprint_encodes_length_and_polynomial_hashes_at_any_offset():
    texts = ["a" * 2047, "", "b\U0010ffff" * 3000, "\0", "é"]
    for text, actual in zip(
        texts, PrefixHashes(pa.array(texts)).fingerprints(), strict=True
    ):
        hashes = [
            sum(ord(c) * pow(base, i, MODULUS) for i, c in enumerate(text, 1)) % MODULUS
            for base in BASES
        ]
        assert actual == "".join(f"{value:08x}" for value in (len(text), *hashes))


def test_thue_morse_strings_do_not_collide():
    texts = [
        "".join(letters[i.bit_count() % 2] for i in range(4096))
        for letters in ("ab", "ba")
    ]
    assert len(set(PrefixHashes(pa.array(texts)).fingerprints())) == 2


def test_span_equality_and_extension_match_string_comparison(spark):
    rng = Random(1)
    text, other = (
        "".join(rng.choices("a😀", [60, 1], k=size)) for size in (5000, 4200)
    )
    valid_spans = [
        (rng.randrange(4000), rng.randrange(4000), rng.randrange(60))
        for _ in range(300)
    ]
    valid_spans += [(5000, 4200, 0), (0, 0, 0)]
    invalid_spans = [(0, 4200, 1), (-1, 0, 1), (None, 0, 0)]
    span_queries = [
        dict(zip(("start", "other_start", "length"), span, strict=True))
        for span in valid_spans + invalid_spans
    ]
    df = make_df(
        spark,
        text=[None, text],
        other=["x", other],
        questions=[None, [*span_queries, None]],
    )
    (null_input_results,), (results,) = rows_of(
        df.select(compare_spans(*map(F.col, df.columns)))
    )
    assert null_input_results == []
    assert results[len(valid_spans) :] == [None] * 4
    assert results[: len(valid_spans)] == [
        {
            "equal": text[a : a + length] == other[b : b + length],
            "left": len(commonprefix([text[:a][::-1], other[:b][::-1]])),
            "right": len(commonprefix([text[a:], other[b:]])),
        }
        for a, b, length in valid_spans
    ]


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    cases = [
        ("abcXef", "abcYYef", 5 / 7),
        ("aaa", "aaaa", 0.75),
        ("ab", "cd", 0),
        (None, "", 1),
        ("", "a", 0),
    ]
    texts, others, expected_scores = zip(
        *cases, *((text, text, 1) for text in EDGE_CASE_TEXTS), strict=True
    )
    result_df = make_df(spark, text=texts, other=others).select(
        compare_texts(F.col("text"), text_b=F.col("other"))
    )
    for (actual,), expected in zip(rows_of(result_df), expected_scores, strict=True):
        assert actual["text_b"]["likeness"] == expected
        assert (actual["fingerprint"] == actual["text_b"]["fingerprint"]) == (
            expected == 1
        )


def test_empty_table_has_no_fingerprints(spark):
    assert rows_of(documents(spark, []).select(fingerprint(F.col("text")))) == []
