"""Tests for password guess cost estimation and secret scanning. All credentials here are synthetic."""

import hashlib
import re
from functools import cache
from random import Random

import pytest
from pyspark.sql import functions as F

from marketloom.llm.guess_cost import (
    SEGMENT_BOUNDARY_COST,
    GuessEstimator,
    character_cost,
    total_cost,
)
from marketloom.llm.queries import run_secret_scan
from marketloom.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, records

GUESSER = GuessEstimator()
ACCESS_KEY = "AKIA" + "MADEUP23" * 2


@pytest.mark.parametrize(
    ("password", "patterns"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("Summer1987", ["word", "date"]),
        ("24.12.1975monkey", ["date", "word"]),
        ("k7fk7fk7fk7f", ["repeat"]),
        ("zxcvbnmjuy", ["keyboard_walk"]),
        ("mnopqrs", ["sequence"]),
        ("dragonXq9zLv", ["word", "brute_force"]),
    ],
)
def test_password_is_segmented_into_expected_patterns(password, patterns):
    assert [segment.pattern for segment in GUESSER.cheapest(password)] == patterns


def compute_cost_brute_force(password: str) -> float:
    matches = list(GUESSER.matches(password))

    @cache
    def compute_suffix_cost(start: int) -> float:
        candidates = [
            (end, sum(map(character_cost, password[start:end])))
            for end in range(start + 1, len(password) + 1)
        ]
        candidates += [
            (match.end, match.cost) for match in matches if match.start == start
        ]
        return min(
            (
                cost + SEGMENT_BOUNDARY_COST + compute_suffix_cost(end)
                for end, cost in candidates
            ),
            default=-SEGMENT_BOUNDARY_COST,
        )

    return compute_suffix_cost(0)


def test_segmentation_has_minimum_cost():
    rng = Random(1)
    for _ in range(300):
        password = "".join(
            rng.choices(
                ["pass", "word", "1999", "asd", "fg", "aa", "Z", "7", "!", "é", "123"],
                k=6,
            )
        )
        segments = GUESSER.cheapest(password)
        assert (
            "".join(password[segment.start : segment.end] for segment in segments)
            == password
        )
        assert total_cost(segments) == pytest.approx(compute_cost_brute_force(password))


def scan(spark, texts) -> list[list[dict]]:
    spans_df = documents(spark, texts).select(
        "doc_id", find_secrets(F.col("text")).alias("spans")
    )
    return [row["spans"] for row in records(spans_df)]


def test_rule_based_spans_match_reference_regexes(spark):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rng = Random(2)
    fragments = [
        "Token",
        "to\N{KELVIN SIGN}en",
        "api_key",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "abc",
        "0123456789ab",
    ]
    fragments += [ACCESS_KEY[:-1]]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=" + "a1" * 20_000,
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    for text, spans in zip(texts, scan(spark, texts), strict=True):
        expected = [
            (kind, *match.span(group))
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] != "credential"
        ]
        assert actual == sorted(expected, key=lambda span: span[1])


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    cases = {
        "😀 Token = 'abc123' secret=short": "assign:2:17",
        f"passwd:{ACCESS_KEY}": "assign:0:27,access:7:27",
        f"{'0' * 23}api_key={'f' * 24}": "hex:0:24,assign:23:55,hex:31:55",
        None: "",
    }
    documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    report = records(run_secret_scan(spark, str(tmp_path)))
    for expected, row in zip(cases.values(), report, strict=True):
        assert (row["spans"], row["base_sha256"]) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == expected.count(kind)
            for kind in ("assign", "access", "hex")
        )
    assert [(span["start"], span["end"]) for span in report[0]["secrets"]] == [(11, 17)]


def test_credential_candidates_are_flagged_only_if_hard_to_guess(spark):
    cases = {
        "The password is Vq7#mLx2pT.": ["Vq7#mLx2pT"],
        "db://app:r8Kz-wq3Nd@host/x": ["r8Kz-wq3Nd"],
        "pwd => 'tin owl 4 oaks'": ["tin owl 4 oaks"],
        "Authorization: Bearer h4Jd92.kQz81": ["h4Jd92.kQz81"],
        "Set password=Vq7mLx2pT.": ["Vq7mLx2pT."],
        "The password is unquestionably required.": [],
        "db://user:password@host": [],
        "pwd = 'changeme'": [],
        "pwd = 'xxxxxxxxxxxxxxxx'": [],
        "pwd: ${DATABASE_PWD}": [],
        "--password qwerty123": [],
    }
    for (text, expected), spans in zip(
        cases.items(), scan(spark, list(cases)), strict=True
    ):
        assert [text[span["start"] : span["end"]] for span in spans] == expected, text


def test_redaction_preserves_rows_and_columns(spark):
    raw_text = f"é token='{'ab12' * 8}' and {ACCESS_KEY}."
    docs_df = documents(
        spark,
        [raw_text, raw_text, *EDGE_CASE_TEXTS],
        [0, 0, *range(1, len(EDGE_CASE_TEXTS)), None],
    )
    expected = records(docs_df)
    redacted_text = "é token='[SECRET]' and [SECRET]."
    for row in expected[:2]:
        row.update(text=redacted_text, n_chars=len(redacted_text))
    assert records(redact_secrets(docs_df)) == expected
    assert records(redact_secrets(documents(spark, []))) == []
