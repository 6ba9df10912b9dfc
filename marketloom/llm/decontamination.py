"""Detect benchmark items in training documents using size-partitioned MinHash (based on Zhu et al., 2016).

A short item has a very low Jaccard similarity to a long document that contains it. Items are therefore partitioned
by size, and for the partition of up to ``n`` shingles, documents are scanned in sliding windows of ``2n`` with 50%
overlap. A contained item then fits entirely in one window, which gives a lower bound on the similarity and determines
the partition's number of hash functions. Item-document pairs that share a MinHash value are verified exactly.

Items with fewer words than a shingle are partitioned by word count. Each is treated as a single shingle and matched
against all document shingles of that width in the same pass.

To support large benchmarks, items are joined rather than broadcast. Only a Bloom filter of at most 16 MB is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import (
    sizes_to_offsets,
    odd_constants,
    parent_indices,
    concat_ranges,
)
from marketloom.llm.frames import (
    Columns,
    to_list_array,
    from_list_array,
    select_id_and_text,
    map_slices,
    make_sliced_udf,
    keep_by_ids,
    drop_by_ids,
)
from marketloom.llm.words import SHINGLE_WORDS, TokenizedTexts
from marketloom.operators.combine import lookup_join
from marketloom.runtime import stage

THRESHOLD = 0.8
MISS_RATE = 1e-6

# MinHashes are first computed over blocks of at most 2^4 shingles, then merged pairwise.
_MIN_LEVEL = 4
_MAX_FILTER_SLOTS = 1 << 21
# A key's low bits select its Bloom filter slot. The six bits at each of these offsets select a bit in that slot.
_FILTER_SHIFTS = (24, 30, 36, 42)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Find documents that contain at least a ``threshold`` fraction of a benchmark item's distinct shingles.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per match, with ``doc_id``, ``item_id`` and the exact
    ``containment``. Case and punctuation are ignored. For a contiguous match exactly at the threshold, the false
    negative rate is at most ``miss_rate``. Items shorter than a shingle match where all their words appear in sequence.

    Null texts, blank texts and documents with a null id never match. For duplicate ids, the highest containment is
    returned.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    shingle_udf = make_sliced_udf(
        lambda batch: to_list_array(
            *TokenizedTexts.plain(batch).shingle_sets(shingle_words)
        ),
        "array<long>",
    )
    n_words = make_sliced_udf(lambda batch: TokenizedTexts.plain(batch).counts, "long")(
        "text"
    ).alias("n_words")
    deduped = benchmark.select("item_id", F.col("text").cast("string")).distinct()
    items = stage(
        deduped.select(
            "*",
            F.sha2("text", 256).alias("item"),
            shingle_udf("text").alias("item_set"),
            n_words,
        )
    )
    short_items = items.filter(F.col("n_words").between(1, shingle_words - 1))
    short_widths = [
        width for (width,) in short_items.select("n_words").distinct().collect()
    ]
    items = items.filter(F.col("n_words") >= shingle_words)
    items = items.withColumn("level", F.length(F.bin(2 * F.size("item_set") - 1)) - 1)
    min_sizes = items.groupBy("level").agg(F.min(F.size("item_set"))).collect()
    n_hashes = {
        level: required_hash_count(size, 2 << level, threshold, miss_rate)
        for level, size in min_sizes
    }

    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    short_keys = short_items.select(
        F.explode("item_set").alias("key"), "item", F.lit(True).alias("is_whole")
    )
    item_keys = stage(
        _item_keys(items, n_hashes)
        .withColumn("is_whole", F.lit(False))
        .unionByName(short_keys)
    )
    doc_keys = _document_keys(
        texts, shingle_words, n_hashes, short_widths, _build_bloom_filter(item_keys)
    )
    candidates = stage(
        lookup_join(doc_keys, item_keys, "key")
        .select("doc_id", "item", "is_whole")
        .distinct()
    )

    to_verify = candidates.filter(~F.col("is_whole"))
    doc_sets = keep_by_ids(texts, to_verify).select(
        "doc_id", shingle_udf("text").alias("set")
    )
    pairs = lookup_join(
        lookup_join(to_verify, items.select("item", "item_id", "item_set"), "item"),
        doc_sets,
        "doc_id",
    )
    containment = F.size(F.array_intersect("set", "item_set")) / F.size("item_set")
    scores = pairs.select("doc_id", "item_id", containment.alias("containment"))
    exact_matches = lookup_join(
        candidates.filter("is_whole"), short_items.select("item", "item_id"), "item"
    )
    scores = scores.unionByName(
        exact_matches.select("doc_id", "item_id", F.lit(1.0).alias("containment"))
    )
    matches = scores.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )
    return matches.filter(F.col("containment") >= threshold)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows whose id is reported by :func:`find_contamination`, preserving all columns."""
    return drop_by_ids(docs, find_contamination(docs, benchmark, threshold))


def required_hash_count(
    item_size: int, window_size: int, threshold: float, miss_rate: float
) -> int:
    """Return the number of hashes needed for an item to miss a matching window with probability <= ``miss_rate``."""
    similarity = threshold * item_size / (window_size + (1 - threshold) * item_size)
    return math.ceil(math.log(miss_rate) / math.log1p(-similarity))


def _item_keys(items: DataFrame, n_hashes: Mapping[int, int]) -> DataFrame:
    """Compute each item's MinHash join keys, offset by level so they only match windows of the same size partition."""
    multipliers = {
        level: odd_constants(count)[:, None] for level, count in n_hashes.items()
    }

    def compute_keys(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = from_list_array(batch["item_set"])
        sets = np.split(shingles.to_numpy().view(np.uint64), offsets[1:-1])
        levels = batch["level"].to_pylist()
        keys = [
            (hashes * multipliers[level]).min(axis=1) + level
            for hashes, level in zip(sets, levels, strict=True)
        ]
        rows = np.repeat(np.arange(len(batch)), [len(item_keys) for item_keys in keys])
        return {
            "key": np.concatenate(keys).view(np.int64),
            "item": batch["item"].take(rows),
        }

    return map_slices(
        items.dropDuplicates(["item"]), compute_keys, "key long, item string"
    )


def _build_bloom_filter(keys: DataFrame) -> np.ndarray:
    """Build a Bloom filter and return its slots. Past the size cap, more keys only raise the false positive rate."""
    slots = np.zeros(min(2 << keys.count().bit_length(), _MAX_FILTER_SLOTS), np.int64)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
    )
    slot_masks = (
        keys.groupBy(F.col("key").bitwiseAND(len(slots) - 1))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return slots


def _probe_bloom_filter(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""

    def is_bit_set(probe_keys: np.ndarray, shift: int) -> np.ndarray:
        return (
            (slots[probe_keys & (len(slots) - 1)] >> ((probe_keys >> shift) & 63)) & 1
        ).astype(bool)

    indices = np.flatnonzero(is_bit_set(keys, _FILTER_SHIFTS[0]))
    for shift in _FILTER_SHIFTS[1:]:
        indices = indices[is_bit_set(keys[indices], shift)]
    return indices


def _document_keys(
    texts: DataFrame,
    shingle_words: int,
    n_hashes: Mapping[int, int],
    short_widths: Sequence[int],
    slots: np.ndarray,
) -> DataFrame:
    """Compute each document's join keys: the window MinHashes and short shingles that pass the Bloom filter."""
    broadcast_slots = texts.sparkSession.sparkContext.broadcast(slots)

    def compute_keys(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.plain(batch["text"])
        hits = [np.zeros((0, 2), np.int64)]
        for width in short_widths:
            shingles, offsets = words.shingles(width)
            keys = shingles.view(np.int64)
            indices = _probe_bloom_filter(keys, broadcast_slots.value)
            hits.append(
                np.column_stack([parent_indices(offsets)[indices], keys[indices]])
            )
        for level, rows, minhashes in window_minhashes(
            *words.shingles(shingle_words), n_hashes
        ):
            keys = (minhashes + level).view(np.int64).ravel()
            indices = _probe_bloom_filter(keys, broadcast_slots.value)
            hits.append(
                np.column_stack([rows[indices // minhashes.shape[1]], keys[indices]])
            )
        rows, keys = np.unique(np.concatenate(hits), axis=0).T
        return {"doc_id": batch["doc_id"].take(rows), "key": keys}

    return map_slices(texts, compute_keys, "doc_id long, key long")


def window_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: Mapping[int, int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(level, rows, minhashes)`` for all windows of two 2^level-shingle blocks, per level in ``n_hashes``."""
    if not n_hashes:
        return
    first_level = min(*n_hashes, _MIN_LEVEL)
    block_size = 1 << first_level
    n_blocks = -(-np.diff(offsets) // block_size)
    rows = parent_indices(sizes_to_offsets(n_blocks))
    # Pad each text's last block by repeating its last shingle.
    indices = np.minimum(
        offsets[rows]
        + block_size * concat_ranges(0, n_blocks)
        + np.arange(block_size)[:, None],
        offsets[rows + 1] - 1,
    )
    blocks = shingles[indices]
    multipliers = odd_constants(max(n_hashes.values()))
    # Batch the hash functions in proportion to block size, so small blocks use no more memory than large ones.
    for start in range(0, len(multipliers), 4 * block_size):
        minhashes = np.column_stack(
            [
                (blocks * m).min(axis=0)
                for m in multipliers[start : start + 4 * block_size]
            ]
        )
        remaining_hashes = {
            level: count - start for level, count in n_hashes.items() if count > start
        }
        yield from _merge_minhashes_by_level(
            minhashes, n_blocks, first_level, remaining_hashes
        )


def _merge_minhashes_by_level(
    minhashes: np.ndarray,
    n_blocks: np.ndarray,
    first_level: int,
    n_hashes: Mapping[int, int],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    rows = parent_indices(sizes_to_offsets(n_blocks))
    for level in range(first_level, max(n_hashes) + 1):
        block_ids = concat_ranges(0, n_blocks)
        minhashes = np.minimum(
            minhashes,
            minhashes[np.arange(len(rows)) + (block_ids < n_blocks[rows] - 1)],
        )
        if level in n_hashes:
            yield level, rows, minhashes[:, : n_hashes[level]]
        # Every second window becomes a block at the next level.
        rows = rows[block_ids % 2 == 0]
        minhashes = minhashes[block_ids % 2 == 0]
        n_blocks = (n_blocks + 1) // 2
