"""Near-duplicate document clustering with HyperMinHash and locality-sensitive hashing (LSH).

1. Sketch every document and deduplicate documents with identical shingle sets.
2. Bucket documents by LSH band. Small buckets generate all candidate pairs; large buckets only pair each member
   with the bucket's leader (its smallest id).
3. Prefilter the candidate pairs by estimated Jaccard similarity, then verify them on their full shingle sets.
4. Skip large buckets whose members are already in one connected component. The members of the remaining large
   buckets go through the exact similarity join in :mod:`marketloom.llm.crowds`.

The result connects at least the documents that an all-pairs comparison per bucket would, and every edge is verified.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm import hyperminhash
from marketloom.llm.arrays import mix64, totals
from marketloom.llm.crowds import is_similar, find_component_edges
from marketloom.llm.frames import (
    Columns,
    to_list_array,
    select_id_and_text,
    map_slices,
    make_sliced_udf,
    keep_by_ids,
    drop_by_ids,
)
from marketloom.llm.words import SHINGLE_WORDS, TokenizedTexts
from marketloom.operators.combine import lookup_join
from marketloom.operators.components import connected_components
from marketloom.runtime import stage

THRESHOLD = 0.8
MISS_RATE = 1e-7
MAX_SMALL_BUCKET_SIZE = 12

# Maximum number of large-bucket leaders that a document is compared with.
_MAX_LEADERS_PER_DOC = 3
# A pair is pruned if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 7


def duplicate_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
    small_bucket: int = MAX_SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Documents are linked if the Jaccard similarity of their
    shingle sets is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. The false negative rate is about ``miss_rate`` for pairs exactly at the threshold
    and far lower for more similar pairs. ``small_bucket`` affects only performance.

    Null or blank texts have no shingles and are never linked. Rows with a null id are never linked and always kept.
    Rows that share an id are treated as versions of one document, which gets the union of their links.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_id_and_text(docs)
    sketches = stage(_build_sketches(texts, shingle_words))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_sketches = stage(
        valid_sketches.groupBy("digest").agg(
            *(F.min(name).alias(name) for name in ("doc_id", "n_shingles", "registers"))
        )
    )

    members = stage(
        _bucket_members(unique_sketches, hyperminhash.band_width(threshold, miss_rate))
    )
    in_large_bucket = F.col("size") > small_bucket
    candidate_pairs = _pairs_within_buckets(members.filter(~in_large_bucket)).union(
        _pairs_with_leaders(members.filter(in_large_bucket))
    )
    member_texts = stage(keep_by_ids(texts, members).distinct())
    # Materialize the pairs so that no task needs two Python workers at once.
    likely_pairs = stage(
        _filter_by_estimated_jaccard(
            candidate_pairs.distinct(), keep_by_ids(unique_sketches, members), threshold
        )
    )
    components = connected_components(
        _filter_by_exact_jaccard(
            likely_pairs, member_texts, min_similarity, shingle_words
        ),
        "doc_id",
        "other_id",
    )

    exact_matches = lookup_join(
        valid_sketches,
        unique_sketches.select("digest", F.col("doc_id").alias("other_id")),
        "digest",
    )
    edges = components.union(exact_matches.select("doc_id", "other_id"))
    unresolved_docs = stage(
        _find_docs_in_mixed_buckets(
            _with_component_id(members.filter(in_large_bucket), components)
        )
    )
    if not unresolved_docs.isEmpty():
        shingles_udf = make_sliced_udf(
            lambda batch: to_list_array(
                *TokenizedTexts.split(batch).shingle_sets(shingle_words)
            ),
            "array<long>",
        )
        shingle_sets = member_texts.join(unresolved_docs, "doc_id").select(
            "doc_id", "component_id", shingles_udf("text").alias("set")
        )
        edges = edges.union(find_component_edges(shingle_sets, min_similarity))

    clustered = _with_component_id(
        sketches.select("doc_id", "n_shingles"),
        connected_components(edges, "node", "root"),
    )
    return clustered.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return the documents that :func:`duplicate_classes` marks as ``kept``, with all their columns.

    If several rows share a kept id, only the row whose JSON serialization sorts first is retained.
    """
    clusters = duplicate_classes(docs, threshold).filter(F.col("doc_id").isNotNull())
    id_counts = clusters.groupBy("doc_id", "kept").count()
    affected_ids = stage(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unaffected_docs = drop_by_ids(docs, affected_ids)
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    repeated_rows = keep_by_ids(docs, repeated_ids).select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _build_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's HyperMinHash registers and a 128-bit digest of its full shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = TokenizedTexts.split(batch["text"]).shingle_sets(
            shingle_words
        )
        digests = np.column_stack(
            [totals(shingles, offsets), totals(mix64(shingles), offsets)]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [row.tobytes() for row in digests],
            "registers": [
                row.tobytes() for row in hyperminhash.sketch(shingles, offsets)
            ],
        }

    return map_slices(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, registers binary",
    )


def _to_register_matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(
        -1, hyperminhash.N_REGISTERS
    )


def _bucket_members(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with each bucket's ``size`` and smallest id (``leader``)."""

    def compute_band_keys(batch: pa.RecordBatch) -> Columns:
        keys = hyperminhash.band_keys(
            _to_register_matrix(batch["registers"]), band_width
        )
        return {
            "bucket": keys.ravel().view(np.int64),
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), keys.shape[1]),
        }

    registers = sketches.select("doc_id", "registers")
    bands = stage(
        map_slices(
            registers, compute_band_keys, "bucket long, doc_id long", ["registers"]
        )
    )
    buckets = bands.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    return lookup_join(bands, buckets.filter(F.col("size") > 1), "bucket")


def _pairs_within_buckets(small_buckets: DataFrame) -> DataFrame:
    """Generate all pairs within each bucket. Bucket size is bounded, so the output is linear in the bucket count."""
    groups = small_buckets.groupBy("bucket").agg(
        F.sort_array(F.collect_set("doc_id")).alias("ids")
    )
    exploded = (
        groups.select("ids").distinct().select(F.explode("ids").alias("doc_id"), "ids")
    )
    return exploded.select(
        "doc_id",
        F.explode(F.filter("ids", lambda other_id: other_id < F.col("doc_id"))).alias(
            "other_id"
        ),
    )


def _pairs_with_leaders(large_buckets: DataFrame) -> DataFrame:
    pair_counts = (
        large_buckets.filter(F.col("doc_id") != F.col("leader"))
        .groupBy("doc_id", "leader")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "leader")
    )
    return (
        pair_counts.withColumn("rank", rank)
        .filter(F.col("rank") <= _MAX_LEADERS_PER_DOC)
        .select("doc_id", "leader")
    )


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to both sides of each pair, prefixing the columns for ``other_id`` with ``other_``."""
    other_columns = [
        "other_id" if name == "doc_id" else f"other_{name}" for name in details.columns
    ]
    return lookup_join(
        lookup_join(pairs, details.toDF(*other_columns), "other_id"), details, "doc_id"
    )


def _filter_by_estimated_jaccard(
    pairs: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    def filter_batch(batch: pa.RecordBatch) -> Columns:
        estimates, n_buckets = hyperminhash.estimate_jaccard(
            _to_register_matrix(batch["registers"]),
            _to_register_matrix(batch["other_registers"]),
            batch["n_shingles"].to_numpy(),
            batch["other_n_shingles"].to_numpy(),
        )
        # The 2 / n_buckets term covers thresholds near 1, where the errors are far from normally distributed.
        margin = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_buckets)
            + 2 / n_buckets
        )
        return {
            name: batch[name].filter(estimates >= threshold - margin)
            for name in ("doc_id", "other_id")
        }

    pair_sketches = _join_pair_details(
        pairs, sketches.select("doc_id", "n_shingles", "registers")
    )
    return map_slices(
        pair_sketches, filter_batch, "doc_id long, other_id long", ["registers"]
    )


def _filter_by_exact_jaccard(
    pairs: DataFrame, texts: DataFrame, min_similarity: Fraction, shingle_words: int
) -> DataFrame:
    def to_shingle_sets(column: pa.Array) -> list[np.ndarray]:
        shingles, offsets = TokenizedTexts.split(column).shingle_sets(shingle_words)
        return np.split(shingles, offsets[1:-1])

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        meets_threshold = [
            is_similar(
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left),
                len(right),
                min_similarity,
            )
            for left, right in zip(
                to_shingle_sets(batch["text"]),
                to_shingle_sets(batch["other_text"]),
                strict=True,
            )
        ]
        return {
            name: batch[name].filter(meets_threshold) for name in ("doc_id", "other_id")
        }

    return map_slices(
        _join_pair_details(pairs, texts),
        filter_batch,
        "doc_id long, other_id long",
        ["text", "other_text"],
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")


def _find_docs_in_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the documents in buckets that span more than one connected component."""
    buckets = members.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    )
    return (
        lookup_join(members, buckets.filter("is_mixed"), "bucket")
        .select("doc_id", "component_id")
        .distinct()
    )
