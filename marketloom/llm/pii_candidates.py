"""Spans that might be personal data, with features of their form and context. Only built-in functions are used.

Every pattern takes time linear in the text and no stack: repeats are possessive or bounded, and a pattern that
opens with a run of characters is tried only where that run begins.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
TEXT_KEY = ("doc_id", "text_hash")

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 16
# Words that announce each kind, and words that announce or follow numbers that are not personal.
_CONTEXT_PATTERNS = {
    "email": "mail|write|reach|contact|courriel|correo",
    "ip": r"\bip|host|server|client|address|connect",
    "card": "card|visa|amex|paid|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|\bcell|fax|dial|reach|contact",
    "national_id": r"\bssn|social security|taxpayer|national id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
}
_NEGATIVE_CONTEXT_PATTERN = r"order|invoice|serial|version|build|isbn|tracking|ticket|\bref|item|total|price|date|page|\bmac\b"
_UNIT_PATTERN = r"^ ?(?:%|€|\$|usd|eur|bytes|k[gm]|ms|people|views|units)"
_DATE_PATTERN = r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:19|20)\d\d-(?:19|20)\d\d)(?!\d)"


def extract_digits(value: Column) -> Column:
    """The digits of a text."""
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a text are as many as a card has, 13 to 19, and have a right check digit."""

    def weighted(digit: Column, index: Column) -> Column:
        doubled = digit.cast("int") * (1 + index % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    terms = F.transform(F.split(F.reverse(extract_digits(value)), ""), weighted)
    total = F.aggregate(terms, F.lit(0), lambda so_far, term: so_far + term)
    return F.when(
        F.length(extract_digits(value)).between(13, 19), total % 10 == 0
    ).otherwise(False)


def passes_mod97(value: Column) -> Column:
    """Whether a text has the form and the check digits of an international bank account number."""

    def extend(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    compact = F.replace(value, F.lit(" "))
    rotated = F.split(F.regexp_replace(compact, "^(.{4})(.*)$", "$2$1"), "")
    has_form = compact.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{8,31}$")
    return F.when(has_form, F.aggregate(rotated, F.lit(0), extend) == 1).otherwise(
        False
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


class CandidateGenerator(NamedTuple):
    """A pattern that proposes spans of one kind, in texts with the ``sign``. A ``sure`` match needs no model."""

    kind: str
    sign: str
    pattern: str
    sure: Callable[[Column], Column] | None = None


_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
# Quick tests that spare most texts most patterns.
_PREFILTER_PATTERNS = {
    "at": "@",
    "spelt": r"\[at\]|\(at\)| dot ",
    "colon": ":",
    "digit": "[0-9]",
}
GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9]){15,}+", passes_luhn),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(8, 15),
    ),
    CandidateGenerator(
        "email",
        "spelt",
        rf"(?<![\w.+-])[\w.+-]++(?:{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++| at [\w-]++(?:{_DOT}[\w-]++)++)",
    ),
    CandidateGenerator(
        "ip", "colon", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "card", "digit", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]){9,12}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<!\w)(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]){5,9}(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", "digit", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
)
_FIXED_RULE_INDICES = [
    number for number, generator in enumerate(GENERATORS) if generator.sure
]


def find_candidates(texts: DataFrame) -> DataFrame:
    """The spans that the generators propose in ``doc_id`` and ``text``; those of different generators may overlap.

    Columns: the ``TEXT_KEY``, ``generator``, ``kind``, ``start``, ``end``, ``value``, the text ``before`` and
    ``after`` it, and whether it is ``sure``. Every different text has at least one row, with a null value if need be.
    The texts themselves are not shuffled.
    """
    text, value = F.col("text"), F.col("value")
    signed = texts.select(
        "*",
        F.xxhash64(text).alias("text_hash"),
        *(text.rlike(sign).alias(name) for name, sign in _PREFILTER_PATTERNS.items()),
    )
    searches = [
        F.when(
            F.col(generator.sign),
            F.struct(
                F.lit(number).alias("generator"),
                F.regexp_extract_all(text, F.lit(generator.pattern), 0).alias("values"),
                F.split(text, generator.pattern).alias("gaps"),
            ),
        )
        for number, generator in enumerate(GENERATORS)
    ]

    def in_context(match: Column, index: Column) -> Column:
        gap = F.get("gaps", index)
        return F.struct(
            index.alias("index"),
            match.alias("value"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.right(gap, F.lit(_CONTEXT_BEFORE)).alias("before"),
            F.left(F.get("gaps", index + 1), F.lit(_CONTEXT_AFTER)).alias("after"),
        )

    searched = signed.select(
        *TEXT_KEY, F.inline_outer(F.array_compact(F.array(*searches)))
    )
    found = searched.select(
        *TEXT_KEY, "generator", F.inline_outer(F.transform("values", in_context))
    )
    # No built-in function tells where matches lie, but the lengths of the gaps and matches so far add up to that.
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*TEXT_KEY, "generator").orderBy("index"))
        .cast("int")
    )
    checks = [
        F.when(F.col("generator") == number, GENERATORS[number].sure(value))
        for number in _FIXED_RULE_INDICES
    ]
    return (
        found.distinct()
        .repartition(*TEXT_KEY)
        .withColumn("end", end)
        .withColumns(
            {
                "start": F.col("end") - F.length(value),
                "kind": F.get(
                    F.lit([generator.kind for generator in GENERATORS]), "generator"
                ),
                "sure": value.isNotNull() & F.coalesce(*checks, F.lit(False)),
            }
        )
    )


def features() -> dict[str, Column]:
    """The features of the :func:`candidates` by name, as doubles."""
    value = F.col("value")
    kind = F.col("kind")
    before = F.lower("before")
    after = F.lower("after")
    signs = {
        "spaces": " ",
        "dots": r"\.",
        "dashes": "-",
        "slashes": "/",
        "colons": ":",
        "letters": "[A-Za-z]",
    }
    columns = {
        **{f"is_{name}": kind == name for name in KINDS},
        **{
            f"n_{name}": F.regexp_count(value, F.lit(sign))
            for name, sign in signs.items()
        },
        "failed_rule": F.col("generator").isin(_FIXED_RULE_INDICES),
        "n_digits": F.length(extract_digits(value)),
        "first_character": F.ascii(value),
        "last_group": F.length(
            F.regexp_extract(F.right(value, F.lit(20)), r"[A-Za-z0-9]*$", 0)
        ),
        "checksum": ((kind == "card") & passes_luhn(value))
        | ((kind == "iban") & passes_mod97(value)),
        "shortened": value.contains("::"),
        "known_domain": value.rlike(r"\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$"),
        "like_a_date": value.rlike(_DATE_PATTERN),
        "glued_before": before.rlike(
            r"(?:[\w+#$€]|[0-9][ .,:/-]|[0-9]\) ?|\+[0-9]+ ?\(|\w-)\z"
        ),
        "glued_after": after.rlike(r"^(?:\w|[.,:/-][0-9])"),
        "number_after": after.rlike(r"^ [0-9]"),
        "cue": F.coalesce(
            *(
                F.when(kind == name, before.rlike(cue))
                for name, cue in _CONTEXT_PATTERNS.items()
            )
        ),
        "counter_cue": before.rlike(_NEGATIVE_CONTEXT_PATTERN),
        "unit_after": after.rlike(_UNIT_PATTERN),
    }
    return {name: column.cast("double") for name, column in columns.items()}
