"""Detect and redact passwords, tokens and keys.

Three fixed rules detect the obvious cases. Broader context patterns find candidate credentials, which are reported
only if they are hard to guess. This excludes values such as ``changeme`` and ``xxxxxxxx``.
No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.frames import make_sliced_udf
from marketloom.llm.guess_cost import GuessEstimator, total_cost
from marketloom.llm.spans import mask_spans, with_text

MIN_LOG10_GUESSES = 6.0

_REGEX_FLAGS = re.IGNORECASE | re.ASCII
# Maps each kind to (pattern, capture group of the secret, minimum secret length).
FIXED_RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            _REGEX_FLAGS,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = (*FIXED_RULES, "credential")

_PASSWORD_KEYWORDS = "pass(?:word|wd|phrase|wort)|pwd|contraseña|mot de passe"
_SECRET_KEYWORDS = f"{_PASSWORD_KEYWORDS}|secret|token|credentials?|(?:api|access|auth|private|secret)[_-]?key"
# Outside assignments, require a digit or symbol so that rare words are not mistaken for passwords.
_SECRET_VALUE_PATTERN = (
    r"""["']?(?=[^\s"']{0,64}[0-9@#$%^&*_+=])([^\s"']*[^\s"'.,;)])"""
)
# Contexts where credentials can appear: assignments, prose, CLI options, headers and URLs.
_CONTEXT_PATTERNS = [
    re.compile(pattern, _REGEX_FLAGS)
    for pattern in (
        rf"""(?:{_SECRET_KEYWORDS})["']?[ \t]*(?::=|=>|[:=])[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|{_SECRET_VALUE_PATTERN})""",
        rf"(?:(?:{_PASSWORD_KEYWORDS}) (?:is|was|ist|es|est)|--(?:{_SECRET_KEYWORDS})|bearer|authorization: basic) +{_SECRET_VALUE_PATTERN}",
        r"://[^\s:/@]+:([^\s/@]+)@",
    )
]
# Matches variable references, template placeholders and function calls, which are not literal values.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$\{.*|\$[A-Z_]+|\{\{.*|<[^<>]*>|%\w+%|[A-Za-z_.]+[(\[].*"
)
# Texts that fail this prefilter cannot match any rule or context pattern.
_PREFILTER_PATTERN = r"(?i)pass|pwd|contrase|secret|token|key|credential|bearer|authorization|://|AKIA|[0-9a-f]{24}"

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, log10_guesses: double, patterns: array<string>,"
    " match_start: int>>"
)


def find_secrets(
    text: Column,
    min_log10_guesses: float = MIN_LOG10_GUESSES,
    estimator: GuessEstimator | None = None,
) -> Column:
    """Return the spans of detected secrets, sorted by start and then ``KINDS`` order. Null or empty text has none.

    Fixed-rule matches are always reported. Any other value in a credential context is reported as ``credential`` if
    it takes at least ``10 ** min_log10_guesses`` guesses. ``assign`` and ``credential`` spans include
    ``log10_guesses`` and the ``patterns`` of their minimum-cost segmentation; both are null for other kinds.
    A span covers only the secret. ``match_start`` is the start of the key name for ``assign``, otherwise ``start``.
    Time and memory are linear in the text length.
    """
    guess_estimator = estimator or GuessEstimator()

    def scan_batch(texts: pa.Array) -> list[list[dict]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
        ):
            spans = _scan_text(texts[row].as_py(), guess_estimator, min_log10_guesses)
            spans_by_row[row] = sorted(
                spans,
                key=lambda span: (
                    span["start"],
                    KINDS.index(span["kind"]),
                    span["end"],
                ),
            )
        return spans_by_row

    return make_sliced_udf(scan_batch, _SPANS_SCHEMA)(text.cast("string"))


def expand_to_full_matches(secrets: Column) -> Column:
    """Expand each ``assign`` span from :func:`find_secrets` to include its key name, then re-sort the spans."""

    def expand_span(span: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), span.kind)
        return F.struct(
            span.match_start.alias("start"),
            rank.alias("rank"),
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    return F.sort_array(F.transform(secrets, expand_span))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    min_log10_guesses: float = MIN_LOG10_GUESSES,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, keeping all rows and columns. Null text stays null."""
    text = F.col("text")
    return with_text(
        docs,
        mask_spans(text, find_secrets(text, min_log10_guesses), lambda _: F.lit(mask)),
    )


def _scan_text(
    text: str, estimator: GuessEstimator, min_log10_guesses: float
) -> Iterator[dict]:
    def score_span(kind: str, start: int, end: int) -> dict:
        span = {"kind": kind, "start": start, "end": end, "match_start": start}
        if kind in ("access", "hex"):
            return span
        segments = estimator.cheapest(text[start:end])
        return span | {
            "log10_guesses": total_cost(segments),
            "patterns": [segment.pattern for segment in segments],
        }

    reported_ends = {}
    for kind, (pattern, group, min_length) in FIXED_RULES.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                reported_ends.setdefault(*match.span(group))
                yield score_span(kind, *match.span(group)) | {
                    "match_start": match.start()
                }

    candidate_spans = {
        match.span(match.lastindex)
        for context in _CONTEXT_PATTERNS
        for match in context.finditer(text)
    }
    for start, end in candidate_spans:
        if end > reported_ends.get(start, 0) and not _PLACEHOLDER_PATTERN.fullmatch(
            text, start, end
        ):
            span = score_span("credential", start, end)
            if span["log10_guesses"] >= min_log10_guesses:
                yield span
