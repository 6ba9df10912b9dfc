"""Tests for PII candidate detection, classification and redaction. All personal data here is synthetic."""

import re
from random import Random

import pytest

from marketloom.llm.pii import PiiModel, find_personal_data, redact_personal_data
from marketloom.llm.pii_examples import N_EXAMPLES, generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, records


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return PiiModel.fit(generate_synthetic_examples(spark))


def by_plain_rules(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_reference_and_handle_pathological_input(
    spark, model, capsys
):
    rng = Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        ".",
        " ",
        "-",
        "+",
        "😀",
        "\n",
        "1.2.3",
        "0000000000255",
        "256",
        "4242 4242",
        "(7)",
    ]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    pathological_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "x@" + "a." * 100_000,
    ]
    pii_df = find_personal_data(documents(spark, texts + pathological_texts), model)
    pii_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    rule_spans = [
        [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["sure"]]
        for row in records(pii_df)
    ]
    assert rule_spans == [
        *map(by_plain_rules, texts),
        [],
        [],
        [],
        [("email", 0, 200_001)],
    ]
    assert {span[0] for spans in rule_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out = records(
        generate_synthetic_examples(spark, N_EXAMPLES + 1500).where(
            f"doc_id >= {N_EXAMPLES}"
        )
    )
    predictions = records(
        find_personal_data(documents(spark, [row["text"] for row in held_out]), model)
    )
    true_spans, predicted_spans = (
        {
            (i, span["kind"], span["start"], span["end"])
            for i, row in enumerate(rows)
            for span in row["spans"]
        }
        for rows in (held_out, predictions)
    )
    assert len(true_spans & predicted_spans) > 0.92 * max(
        len(true_spans), len(predicted_spans)
    )


def test_redaction_uses_format_and_context_and_preserves_rows(spark, model):
    cases = {
        "😀 ann@example.org, +1 (202) 555-0143 or 192.0.2.7.": "😀 [EMAIL], [PHONE] or [IP].",
        "Please call 2025550143 after noon.": "Please call [PHONE] after noon.",
        "Your order 2025550143 has shipped.": None,
        "The office has (202) 555-0143.": "The office has [PHONE].",
        "I am ann [at] example [dot] org": "I am [EMAIL]",
        "Paid with 3782 822463 10005 at 12:30:45.": "Paid with [CARD] at 12:30:45.",
        "From 2001:db8::8a2e:370 on 2018-03-25.": "From [IP] on 2018-03-25.",
        "Send it to GB82WEST12345698765432.": "Send it to [IBAN].",
        "SSN 987-65-4320": "SSN [NATIONAL_ID]",
        "Version 2.0 sold 1250000 units in 1999-2004.": None,
    }
    texts = [*cases, *EDGE_CASE_TEXTS, *list(cases)[:2]]
    expected = [cases.get(text) or text for text in texts]
    ids = [*range(len(texts) - 2), 0, None]
    assert records(
        redact_personal_data(documents(spark, texts, ids), model)
    ) == records(documents(spark, expected, ids))


def test_model_fit_on_empty_input_detects_no_pii(spark):
    empty_model = PiiModel.fit(generate_synthetic_examples(spark, 0))
    assert min(empty_model.thresholds.values()) > 1
    assert records(find_personal_data(documents(spark, []), empty_model)) == []
