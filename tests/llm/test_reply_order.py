"""Test reply ordering against a reference depth-first traversal."""

from random import Random

import pytest

from marketloom.llm import reply_order
from marketloom.llm.reply_order import with_reply_order
from tests.comparison import sorted_rows
from tests.tables import make_df

POSITION_COLUMNS = ("conv_id", "message_no", "thread_no", "position", "depth")


def make_conversations_df(spark, conversations: list[list[int | None]]):
    rows = [
        (conv_id, *edge)
        for conv_id, parents in enumerate(conversations)
        for edge in enumerate(parents, 1)
    ]
    conv_ids, message_numbers, parents = zip(*rows, strict=True)
    return make_df(
        spark, conv_id=conv_ids, message_no=message_numbers, parent_no=parents
    )


def traverse_threads(conv_id: int, parents: list[int | None]) -> list[tuple]:
    def traverse(node: int, depth: int) -> list[tuple]:
        subtrees = (
            traverse(child, depth + 1)
            for child, parent in enumerate(parents, 1)
            if parent == node
        )
        return sum(subtrees, [(node, depth)])

    threads = {
        root: traverse(root, 0)
        for root, parent in enumerate(parents, 1)
        if parent is None
    }
    return [
        (conv_id, node, root, position, depth)
        for root, thread in threads.items()
        for position, (node, depth) in enumerate(thread)
    ]


def test_split_and_branching_chains_match_depth_first_order(spark):
    rng = Random(1)
    random_forests = [
        [
            None,
            *(
                rng.choice([None, n, n, n, n, rng.randint(1, n), rng.randint(1, n)])
                for n in range(1, size)
            ),
        ]
        for size in range(1, 30)
    ]
    conversations = [*random_forests, [None, *range(1, 40)], [None, *[1] * 12]]
    actual_df = with_reply_order(
        make_conversations_df(spark, conversations), longest_run=5
    ).select(*POSITION_COLUMNS)
    assert sorted_rows(actual_df) == sorted(
        row
        for indexed_conv in enumerate(conversations)
        for row in traverse_threads(*indexed_conv)
    )


def test_long_and_short_chains_take_same_number_of_passes(spark, monkeypatch):
    stage_calls = []
    original_stage = reply_order.stage
    monkeypatch.setattr(
        reply_order,
        "stage",
        lambda df: stage_calls.append(length) or original_stage(df),
    )
    for length in (2, 3000):
        actual_df = with_reply_order(
            make_conversations_df(spark, [[None, *range(1, length)]])
        ).select(*POSITION_COLUMNS)
        assert sorted_rows(actual_df) == [
            (0, position + 1, 1, position, position) for position in range(length)
        ]
    assert stage_calls.count(3000) == stage_calls.count(2)
