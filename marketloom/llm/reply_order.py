"""Compute the depth-first order of a reply forest, for threads of any depth and fan-out.

Most messages reply to the immediately preceding one. Such a *run* of messages is contiguous in the final order, so
only whole runs need positioning, and a conversation without branches needs no iterations.

An Euler tour of a tree enters and exits each run once. Each step points to its predecessor, and pointer jumping
computes the prefix sums in O(log n) iterations, where n is the number of runs in the largest thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.combine import lookup_join, union_by_name
from marketloom.operators.ordered import OrderedGroups
from marketloom.runtime import stage

MAX_RUN_LENGTH = 4096

_RUN_KEY = ["conv_id", "run"]


def with_reply_order(
    messages: DataFrame, longest_run: int = MAX_RUN_LENGTH
) -> DataFrame:
    """Add each message's ``thread_no``, 0-based depth-first ``position`` in the thread, and ``depth``.

    ``message_no`` must be consecutive from 1 within each ``conv_id``, which may be null. ``parent_no`` must be less
    than ``message_no``, or null for a thread root. Chains longer than ``longest_run`` are split into multiple runs,
    which bounds the window partition size and affects only performance.
    """
    message_no = F.col("message_no")
    chunk_window = Window.partitionBy(
        "conv_id", F.floor(message_no / longest_run)
    ).orderBy(message_no)
    is_run_start = ~F.col("parent_no").eqNullSafe(message_no - 1) | (
        message_no % longest_run == 0
    )
    # A run is identified by the number of its first message.
    with_runs = stage(
        messages.withColumn(
            "run", F.max(F.when(is_run_start, message_no)).over(chunk_window)
        )
    )

    entry_steps = _with_prefix_sums(_steps(stage(_summarize_runs(with_runs)))).filter(
        F.col("step") > 0
    )
    run_positions = entry_steps.select(
        "conv_id", F.col("step").alias("run"), "thread_no", "position", "depth"
    )
    message_columns = {
        name: F.col(name) + message_no - F.col("run") for name in ("position", "depth")
    }
    return (
        lookup_join(with_runs, run_positions, _RUN_KEY, match_nulls=True)
        .withColumns(message_columns)
        .drop("run")
    )


def _summarize_runs(messages: DataFrame) -> DataFrame:
    """Return each run's ``size``, its ``parent`` run, and its depth offset from the parent's start (``deeper``)."""
    runs = messages.groupBy(*_RUN_KEY).agg(
        F.count("*").alias("size"), F.min_by("parent_no", "message_no").alias("answers")
    )
    parents = messages.select(
        "conv_id", F.col("message_no").alias("answers"), F.col("run").alias("parent")
    )
    replies = lookup_join(
        runs.filter("answers IS NOT NULL"),
        parents,
        ["conv_id", "answers"],
        match_nulls=True,
    )
    depth_offset = F.zeroifnull(F.col("answers") - F.col("parent") + 1)
    return union_by_name([replies, runs.filter("answers IS NULL")]).select(
        *_RUN_KEY, "size", "parent", depth_offset.alias("deeper")
    )


def _steps(runs: DataFrame) -> DataFrame:
    """Build the Euler tour steps, numbered ``run`` for entering a run and ``-run`` for exiting it.

    ``position`` and ``depth`` are deltas from the predecessor step, ``earlier``. ``size`` is subtracted after the
    prefix sum, since a run's own messages do not count towards its start position.
    """
    # The traversal backtracks from the end of a run, so it visits replies to later messages first.
    replies = runs.filter("parent IS NOT NULL").withColumn(
        "precedence", -F.col("deeper")
    )
    siblings = OrderedGroups.of(replies, ["conv_id", "parent"], ["precedence", "run"])
    last_replies = replies.groupBy("conv_id", "parent").agg(
        F.max_by("run", F.struct("precedence", "run"))
    )
    ordered = union_by_name(
        [
            siblings.with_previous("sibling", F.col("run")).rows,
            runs.filter("parent IS NULL"),
        ]
    )
    linked_runs = lookup_join(
        ordered,
        last_replies.toDF(*_RUN_KEY, "last_reply"),
        _RUN_KEY,
        "left",
        match_nulls=True,
    )

    def make_step(
        step_id: Column, predecessor: Column, position: Column, depth: Column
    ) -> Column:
        fields = {
            "step": step_id,
            "earlier": predecessor,
            "position": position,
            "depth": depth,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    run, depth_offset = F.col("run"), F.col("deeper")
    entry_step = make_step(
        run, F.coalesce(-F.col("sibling"), "parent"), F.col("size"), depth_offset
    )
    exit_step = make_step(
        -run,
        F.coalesce(-F.col("last_reply"), run),
        F.lit(0).cast("long"),
        -depth_offset,
    )
    return linked_runs.select(
        "conv_id",
        "size",
        run.alias("thread_no"),
        F.inline(F.array(entry_step, exit_step)),
    )


def _with_prefix_sums(steps: DataFrame) -> DataFrame:
    """Compute each step's prefix sums and root run by pointer jumping. Exit steps may remain unresolved."""
    steps = stage(steps)
    is_pending = F.col("earlier").isNotNull()
    resolved = []
    while not steps.filter(is_pending & (F.col("step") > 0)).isEmpty():
        predecessor_state = F.struct("earlier", "position", "depth", "thread_no").alias(
            "behind"
        )
        predecessors = union_by_name([steps, *resolved]).select(
            "conv_id", F.col("step").alias("earlier"), predecessor_state
        )
        resolved.append(steps.filter(~is_pending))
        joined = lookup_join(
            steps.filter(is_pending),
            predecessors,
            ["conv_id", "earlier"],
            match_nulls=True,
        )
        sums = [
            (F.col(name) + F.col(f"behind.{name}")).alias(name)
            for name in ("position", "depth")
        ]
        steps = stage(
            joined.select(
                "conv_id", "size", "step", "behind.earlier", *sums, "behind.thread_no"
            )
        )
    return union_by_name([steps, *resolved]).withColumn(
        "position", F.col("position") - F.col("size")
    )
