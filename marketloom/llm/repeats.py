"""Deduplicate long passages across documents using a sparse suffix array.

The minimiser of a window of ``min_words`` words is its half-length shingle with the smallest hash. It depends only
on content, so identical windows have it at the same offset. Only suffixes that start at a minimiser are retained:
about one word in thirteen.

1. Drop suffixes whose minimiser occurs in only one document.
2. Sort the rest and compute the longest common prefix (LCP) of adjacent suffixes to extend matches to the right.
   Repeat with the preceding words reversed to extend them to the left.
3. Suffixes share a window if their left and right extensions together span it. Merge overlapping shared windows
   into passages.

Every repeated window is found, regardless of how many documents match it only partially. Skewed minimisers are
salted across several tasks, and the first occurrences found by each task are reconciled afterwards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.arrays import (
    sizes_to_offsets,
    odd_constants,
    parent_indices,
    concat_ranges,
    run_starts,
)
from marketloom.llm.frames import (
    Columns,
    from_list_array,
    select_id_and_text,
    map_slices,
    get_shuffle_partitions,
)
from marketloom.llm.words import CASE_PRESERVING_TABLE, TokenizedTexts, encode_utf8
from marketloom.operators.combine import lookup_join
from marketloom.runtime import stage

MIN_WORDS = 50
SUFFIXES_PER_KEY = 1_000

_SUFFIXES_PER_GROUP = 30_000
# Window states: occurs in no other document, only in later documents, or in an earlier document.
_UNIQUE, _FIRST, _LATER = 0, 1, 2
_POSITION_MASK = np.uint64(0xFFFFFFFF)

_SUFFIX_SCHEMA = "key long, n_splits long, doc_id long, version int, place int, left array<int>, right array<int>"
_MARK_SCHEMA = (
    "doc_id long, version int, first int, last int, state int, key long, window long"
)
_RESULT_SCHEMA = """doc_id long, n_words long, repeated_words long, removed_words long,
    removed_spans array<struct<start: int, end: int>>, text string"""


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_key: int = SUFFIXES_PER_KEY,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``repeated_words`` (in sequences shared with any other
    document), ``removed_words``, ``removed_spans`` (code point offsets into the original) and the deduplicated
    ``text``. Words are split on ASCII whitespace and compared by case-sensitive hash. Repeats within a single
    document are kept.

    Null texts, short texts and rows with a null id are returned unchanged. Rows sharing an id count as one document.
    ``suffixes_per_key`` is the threshold for salting a minimiser across tasks, and affects only performance.
    """
    if min_words < 2:
        raise ValueError(f"A passage has at least two words, not {min_words}")
    texts = select_id_and_text(docs).withColumn("version", F.hash("text"))
    minimisers = stage(
        _minimiser_keys(texts.filter(F.col("doc_id").isNotNull()), min_words)
    )
    key_stats = minimisers.groupBy("key").agg(
        F.count("*").alias("count"), (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    shared_keys = stage(key_stats.filter("shared").select("key", "count"))
    n_suffixes = shared_keys.agg(F.sum("count")).first()[0] or 0
    n_groups = max(
        4 * get_shuffle_partitions(docs), math.ceil(n_suffixes / _SUFFIXES_PER_GROUP)
    )

    candidate = F.struct(
        "key", F.ceil(F.col("count") / suffixes_per_key).alias("n_splits")
    )
    candidates_by_doc = (
        lookup_join(minimisers, shared_keys, "key")
        .groupBy("doc_id")
        .agg(F.collect_set(candidate).alias("wanted"))
    )
    # Both joins on texts have the same shape, so Spark shuffles the texts only once.
    suffixes = _extract_suffixes(
        lookup_join(texts, candidates_by_doc, "doc_id", "left"), min_words
    )
    salt = F.pmod(F.xxhash64("doc_id", "place"), F.col("n_splits"))
    grouped = suffixes.withColumn(
        "group", F.pmod(F.xxhash64("key", salt), F.lit(n_groups))
    ).groupBy("group")
    marks = _resolve_split_minimisers(
        grouped.applyInArrow(
            lambda group: _find_repeated_windows(group, min_words), _MARK_SCHEMA
        )
    )
    marks_by_doc = marks.groupBy("doc_id").agg(
        F.collect_set(F.struct("version", "first", "last", "state")).alias("marks")
    )
    return map_slices(
        lookup_join(texts, marks_by_doc, "doc_id", "left"),
        lambda batch: _remove_repeated_spans(batch, min_words),
        _RESULT_SCHEMA,
    )


def find_minimisers(words: TokenizedTexts, min_words: int) -> tuple[np.ndarray, ...]:
    """Return each minimiser's row index, hash, word offset, and the first and last windows that select it."""
    max_extension = min_words // 2
    hashes, bounds = words.shingles(min_words - max_extension)
    # Pack the position into the low bits so that a window's minimum also gives its argmin. Ties go to the leftmost.
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width <= max_extension:
        step = min(width, max_extension + 1 - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    windows = concat_ranges(bounds[:-1], np.maximum(words.counts - min_words + 1, 0))
    argmins = (minima[windows] & _POSITION_MASK).view(np.int64)
    runs = np.append(np.flatnonzero(run_starts(argmins)), len(argmins))
    positions = argmins[runs[:-1]]
    rows = np.searchsorted(bounds, positions, "right") - 1
    row_offsets = bounds[rows]
    keys = hashes[positions].view(np.int64)
    return (
        rows,
        keys,
        positions - row_offsets,
        windows[runs[:-1]] - row_offsets,
        windows[runs[1:] - 1] - row_offsets,
    )


def _minimiser_keys(texts: DataFrame, min_words: int) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Columns:
        rows, keys, *_ = find_minimisers(
            TokenizedTexts.split(batch["text"], CASE_PRESERVING_TABLE), min_words
        )
        return {"key": keys, "doc_id": batch["doc_id"].take(rows)}

    return map_slices(
        texts.select("doc_id", "text"), process_batch, "key long, doc_id long"
    )


def _extract_suffixes(texts: DataFrame, min_words: int) -> DataFrame:
    """Extract candidate suffixes with the word hashes on both sides of the minimiser, up to its windows' bounds."""
    max_extension = min_words // 2

    def process_batch(batch: pa.RecordBatch) -> Columns:
        batch = batch.filter(batch["wanted"].is_valid())
        words = TokenizedTexts.split(batch["text"], CASE_PRESERVING_TABLE)
        candidates = batch["wanted"].flatten()
        candidate_keys, first_indices = np.unique(
            candidates.field("key").to_numpy(), return_index=True
        )
        minimisers = find_minimisers(words, min_words)
        is_candidate = np.isin(minimisers[1], candidate_keys)
        rows, keys, positions, first_windows, last_windows = (
            column[is_candidate] for column in minimisers
        )
        word_hashes = words.hashes().astype(np.int32)
        word_offsets = words.bounds[rows] + positions
        n_left = positions - first_windows
        n_right = max_extension - (positions - last_windows)
        left_indices = -concat_ranges(1 - word_offsets, n_left)
        right_indices = concat_ranges(word_offsets + min_words - max_extension, n_right)
        return {
            "key": keys,
            "n_splits": candidates.field("n_splits").take(
                first_indices[np.searchsorted(candidate_keys, keys)]
            ),
            "doc_id": batch["doc_id"].take(rows),
            "version": batch["version"].take(rows),
            "place": positions,
            "left": pa.ListArray.from_arrays(
                sizes_to_offsets(n_left), word_hashes[left_indices]
            ),
            "right": pa.ListArray.from_arrays(
                sizes_to_offsets(n_right), word_hashes[right_indices]
            ),
        }

    return map_slices(texts, process_batch, _SUFFIX_SCHEMA)


class _SuffixArray:
    """Suffixes sorted by minimiser and the words on one side of it, with an LCP array for adjacent suffixes."""

    def __init__(
        self, keys: np.ndarray, extensions: pa.ChunkedArray, max_extension: int
    ) -> None:
        symbols, bounds = from_list_array(extensions.combine_chunks())
        self.lengths = np.diff(bounds)
        self.symbols = np.zeros((len(keys), max_extension), np.int32)
        self.symbols[parent_indices(bounds), concat_ranges(0, self.lengths)] = (
            symbols.to_numpy()
        )
        rows = np.hstack([keys.view(np.int32).reshape(-1, 2), self.symbols])
        order = rows.view(f"S{rows[0].nbytes}").ravel().argsort()
        self._ranks = order.argsort()
        matches_previous = rows[order[1:]] == rows[order[:-1]]
        # The LCP is negative where the minimisers themselves differ.
        self._common = np.append(
            -1, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1) - 2
        )

    def intervals(self, depth: int) -> np.ndarray:
        """Return each suffix's LCP interval id, shared by exactly the suffixes that match it for ``depth`` words."""
        return np.cumsum(self._common < depth)[self._ranks]


def _find_repeated_windows(suffixes: pa.Table, min_words: int) -> pa.Table:
    """Find runs of repeated windows by start offset. Windows needing cross-task resolution are emitted individually."""
    max_extension = min_words // 2
    suffixes = suffixes.sort_by("doc_id")
    keys, doc_ids, positions = (
        suffixes[name].to_numpy() for name in ("key", "doc_id", "place")
    )
    left, right = (
        _SuffixArray(keys, suffixes[side], max_extension) for side in ("left", "right")
    )
    is_split = suffixes["n_splits"].to_numpy() > 1
    hash_multipliers = odd_constants(max_extension).view(np.int64)

    def build_marks(
        rows: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        state: np.ndarray,
        window_hashes: np.ndarray | None = None,
    ) -> pa.Table:
        int_columns = {
            "first": positions[rows] - max_extension + first,
            "last": positions[rows] - max_extension + last,
            "state": state,
        }
        return pa.table(
            {name: suffixes[name].take(rows) for name in ("doc_id", "version")}
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
            | {
                "key": (
                    pa.nulls(len(rows), pa.int64())
                    if window_hashes is None
                    else keys[rows]
                ),
                "window": (
                    pa.nulls(len(rows), pa.int64())
                    if window_hashes is None
                    else window_hashes
                ),
            }
        )

    # One column per window, indexed by its word count to the right of the minimiser, plus an empty sentinel column.
    states = np.zeros((len(keys), max_extension + 2), np.int8)
    unresolved_marks = []
    for n_right in range(max_extension + 1):
        n_left = max_extension - n_right
        rows = np.flatnonzero((left.lengths >= n_left) & (right.lengths >= n_right))
        group_keys = (
            right.intervals(n_right)[rows] * (len(keys) + 1)
            + left.intervals(n_left)[rows]
        )
        _, first_indices, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        is_later = doc_ids[rows] > doc_ids[rows[first_indices[group_ids]]]
        has_later = np.bincount(group_ids, is_later)[group_ids] > 0
        states[rows, n_right] = np.select(
            [is_later, has_later], [_LATER, _FIRST], _UNIQUE
        )

        unresolved_rows = rows[is_split[rows] & ~is_later]
        word_hashes = np.hstack(
            [
                left.symbols[unresolved_rows, :n_left],
                right.symbols[unresolved_rows, :n_right],
            ]
        )
        unresolved_marks.append(
            build_marks(
                unresolved_rows,
                n_right,
                n_right,
                states[unresolved_rows, n_right],
                word_hashes @ hash_multipliers + n_right,
            )
        )

    flat_states = states.ravel()
    runs = np.flatnonzero(run_starts(flat_states))
    repeated = np.flatnonzero(flat_states[runs] != _UNIQUE)
    rows, first_indices = np.divmod(runs[repeated], max_extension + 2)
    last_indices = first_indices + np.diff(runs)[repeated] - 1
    return pa.concat_tables(
        [
            build_marks(rows, first_indices, last_indices, flat_states[runs[repeated]]),
            *unresolved_marks,
        ]
    ).combine_chunks()


def _resolve_split_minimisers(marks: DataFrame) -> DataFrame:
    """Reconcile window states of salted minimisers across tasks. Each task emits only its first document per window."""
    fallback_key = F.when(F.col("window").isNull(), F.xxhash64("doc_id", "first"))
    window_spec = Window.partitionBy("key", F.coalesce("window", fallback_key))
    state = (
        F.when(F.col("doc_id") > F.min("doc_id").over(window_spec), _LATER)
        .when(F.col("doc_id") < F.max("doc_id").over(window_spec), _FIRST)
        .otherwise(F.col("state"))
    )
    return marks.withColumn("state", state).filter(F.col("state") != _UNIQUE)


def _remove_repeated_spans(batch: pa.RecordBatch, min_words: int) -> Columns:
    words = TokenizedTexts.split(batch["text"], CASE_PRESERVING_TABLE)
    marks, bounds = from_list_array(batch["marks"])
    rows = parent_indices(bounds)
    versions, first_windows, last_windows, states = (
        field.to_numpy() for field in marks.flatten()
    )

    def merge_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the selected marks into maximal word spans and return their row indices, starts and ends."""
        mask = mask & (versions == batch["version"].to_numpy()[rows])
        span_rows = rows[mask]
        starts = np.sort(words.bounds[span_rows] + first_windows[mask])
        ends = np.sort(words.bounds[span_rows] + last_windows[mask] + min_words)
        is_span_start = run_starts(span_rows) | (starts > np.roll(ends, 1))
        return (
            span_rows[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )

    def count_covered_words(
        span_rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return np.bincount(span_rows, ends - starts, len(batch)).astype(np.int64)

    span_rows, starts, ends = removed = merge_spans(states == _LATER)
    byte_spans = (
        np.column_stack([words.starts[starts], words.ends[ends - 1]])
        - words.byte_bounds[span_rows, None]
    )
    deduped_texts = batch["text"].to_pylist()
    spans = [[] for _ in range(len(batch))]
    encoded = encode_utf8(batch["text"])
    for row in np.unique(span_rows):
        offsets = byte_spans[span_rows == row].ravel().tolist()
        segments = [
            encoded[row][start:end].decode()
            for start, end in zip([0, *offsets], [*offsets, None], strict=True)
        ]
        deduped_texts[row] = "".join(segments[::2])
        spans[row] = list(
            map(
                tuple,
                np.cumsum([len(segment) for segment in segments[:-1]])
                .reshape(-1, 2)
                .tolist(),
            )
        )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "repeated_words": count_covered_words(*merge_spans(states != _UNIQUE)),
        "removed_words": count_covered_words(*removed),
        "removed_spans": spans,
        "text": deduped_texts,
    }
