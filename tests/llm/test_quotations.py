"""Tests for reconstructing reply threads from quoted text. All messages here are synthetic."""

import re
import textwrap
from random import Random

import pyarrow as pa

from marketloom.llm.quotations import link_quotations
from tests.llm.corpus import random_words, records

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def messages(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "'theirs' AS digest", "'theirs' AS message_no"
    )


def test_links_example_thread_and_handles_edge_case_rows(spark, capsys):
    question = "Shall we meet on Friday? The room upstairs is free."
    nested_reply = "> > Shall we meet on Friday?\n> Friday suits me very well.\nGood."
    rows = [
        (1, 0, "ann", question),
        (1, 0, "ann", question),
        (
            1,
            1,
            "bo",
            "On Monday, Ann wrote:\r\n\r\n> SHALL we meet\r\n> on friday?\r\n\r\nFriday suits me very well.",
        ),
        (
            1,
            2,
            "cy",
            "> The room upstairs is free.\nIt is not.\n> Nobody here said this.\n    a > b",
        ),
        (1, 3, "ann", nested_reply),
        (1, None, None, None),
        (2, 0, "di", "> Shall we meet on Friday?"),
        (None, 0, "ed", "long words. " * 20_000),
        (None, 0, "ed", ""),
    ]
    linked_df = link_quotations(messages(spark, rows))
    linked_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    actual = records(linked_df, "conv_id", "thread_no", "position")
    columns = (
        "message_no",
        "parent_no",
        "depth",
        "linked_by",
        "quote_depth",
        "n_quoted",
        "n_linked",
        "text",
    )
    assert [tuple(row[name] for name in columns) for row in actual[:6]] == [
        (1, None, 0, None, 0, 0, 0, question),
        (2, 1, 1, "quote", 1, 1, 1, "Friday suits me very well."),
        (4, 2, 2, "quote", 2, 2, 2, "Good."),
        (5, 4, 3, "turn", 0, 0, 0, ""),
        (3, 1, 1, "quote", 1, 2, 1, "It is not.\n    a > b"),
        (1, None, 0, None, 1, 1, 0, ""),
    ]
    assert [row["formatted"] for row in actual[2:4]] == [
        "<|ann|>\nGood.<|end|>\n",
        "<|unknown|>\n<|end|>\n",
    ]
    assert [(row["conv_id"], row["position"]) for row in actual[6:]] == [
        (None, 0),
        (None, 1),
    ]


def test_reconstructs_wide_and_deep_threads_from_archive(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    parents = [None] + [
        rng.choice([None, 0, 0, n - 1, n - 1, rng.randrange(n)]) for n in range(1, 90)
    ]
    bodies = [" ".join(random_words(rng, 12)) + "." for _ in parents]
    raw_texts = []
    for parent, text in zip(parents, bodies, strict=True):
        quote = (
            "" if parent is None else textwrap.indent(raw_texts[parent], "> ") + "\n"
        )
        raw_texts.append(
            quote.replace(
                bodies[parent or 0],
                textwrap.fill(bodies[parent or 0], 40, subsequent_indent="> "),
            )
            + text
        )

    def traverse(node: int, depth: int) -> list[tuple]:
        subtrees = (
            traverse(child, depth + 1)
            for child, parent in enumerate(parents)
            if parent == node
        )
        return sum(subtrees, [(node, depth, bodies[node])])

    roots = [node for node, parent in enumerate(parents) if parent is None]
    expected = [
        (root + 1, position, *entry)
        for root in roots
        for position, entry in enumerate(traverse(root, 0))
    ]
    archive_df = messages(
        spark, [(None, turn, "user", text) for turn, text in enumerate(raw_texts)]
    )
    linked_df = link_quotations(archive_df, follow_turns=False).select(
        "thread_no", "position", "turn", "depth", "text"
    )
    assert [
        tuple(row.values()) for row in records(linked_df, "thread_no", "position")
    ] == expected


def test_short_quotes_link_only_to_unique_earlier_match(spark):
    thread = [
        ("Yes. At noon.", None, None, 0, 0),
        ("No. Too soon.", 1, "turn", 0, 0),
        ("> At noon.\nNo. At noon.", 1, "quote", 1, 1),
        ("> Too soon.\nYes. Yes. Fine. Fine.", 2, "quote", 1, 1),
        # "Yes." and "At noon." each appear in two earlier messages, but only one message contains both.
        ("> At noon.\nThen we shall have to hurry.", 4, "turn", 1, 0),
        ("> YES. At\n> noon.\n👍", 1, "quote", 2, 2),
        ("> > Then we shall have to hurry.\n> Fine.\nGood.", 4, "quote", 2, 2),
        ("> 👍\nThanks.", 6, "quote", 1, 1),
        ("> Later.\nWho?", 8, "turn", 1, 0),
        ("> No. Too soon.\nLater.", 2, "quote", 2, 2),
    ]
    rows = [
        (conv_id, turn, "user", row[0])
        for conv_id in (1, None)
        for turn, row in enumerate(thread)
    ]
    actual = records(link_quotations(messages(spark, rows)), "conv_id", "message_no")
    columns = ("parent_no", "linked_by", "n_quoted", "n_linked")
    assert [tuple(row[name] for name in columns) for row in actual] == [
        row[1:] for row in thread
    ] * 2


def test_link_quotations_handles_empty_input(spark):
    assert link_quotations(messages(spark, [])).isEmpty()
