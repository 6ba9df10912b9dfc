"""Exact similarity search for documents that share oversized buckets but are not all near-duplicates.

Such buckets come from boilerplate and from clusters of copies that have diverged. Two similar sets must share
one of their rarest elements (the prefix filter of Chaudhuri et al., 2006), which prunes documents that share
only boilerplate. The remaining candidates are split into blocks of bounded size, and each pair of blocks (a tile)
is compared by matrix multiplication in its own task. A task returns fewer edges than it has documents, and the
largest component in a candidate group is never compared with itself.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.arrays import parent_indices
from marketloom.llm.frames import from_list_array, repartition_by_keys
from marketloom.operators.combine import lookup_join
from marketloom.operators.components import connected_components
from marketloom.runtime import stage

BLOCK_ELEMENTS = 400_000
# Smaller sets are weighted as this many elements, which caps a block at roughly 1,000 sets.
_MIN_SET_WEIGHT = 400
_COLUMN_BATCH_SIZE = 2048

Counts = np.ndarray | int


def is_similar(
    overlap: Counts, size: Counts, other_size: Counts, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether Jaccard similarity is at least ``threshold``, using integer arithmetic to avoid rounding."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def find_component_edges(
    sets: DataFrame, threshold: Fraction, block_elements: int = BLOCK_ELEMENTS
) -> DataFrame:
    """Return edges (``component_id``, ``other_id``) that connect all components containing similar sets.

    ``sets`` has ``doc_id``, the document's current component as ``component_id``, and its distinct elements as ``set``.
    """
    staged_sets = stage(sets.withColumn("version", F.xxhash64("set")))
    candidates = stage(_build_candidate_groups(staged_sets, threshold))
    assigned_df = _assign_tiles(candidates, block_elements).join(
        staged_sets, ["doc_id", "version"]
    )
    tiles = assigned_df.select(
        "crowd", "block", "component_id", "set", F.inline("tiles")
    )
    grouped = repartition_by_keys(tiles, "crowd", "row_block", "column_block").groupBy(
        "crowd", "row_block", "column_block"
    )
    return grouped.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold),
        "component_id long, other_id long",
    )


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return sets that may match a set in another component. Potential matches share a group ID, ``crowd``."""
    keys = ["doc_id", "version", "component_id", "size"]
    elements = sets.withColumn("size", F.size("set").cast("long")).select(
        *keys, F.explode("set").alias("element")
    )
    shared_elements = elements.groupBy("element").count().filter(F.col("count") > 1)
    # Prefix filter: a similar set shares at least ``size * threshold`` of this set's elements, so one
    # shared element must have at least that rank when they are sorted by descending frequency.
    rank = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(F.desc("count"), "element"))
        .cast("long")
    )
    ranked_df = lookup_join(elements, shared_elements, "element").withColumn(
        "rank", rank
    )
    in_prefix = (
        F.col("rank") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    prefixes = stage(ranked_df.filter(in_prefix).select(*keys, "element"))

    component_ranges = prefixes.groupBy("element").agg(
        F.min("component_id").alias("first"), F.max("component_id").alias("last")
    )
    prefix_matches = lookup_join(
        prefixes, component_ranges.filter(F.col("first") < F.col("last")), "element"
    )
    edges = stage(prefix_matches.select(*keys, "first").distinct())
    groups = connected_components(
        edges.select("component_id", "first").distinct(), "component_id", "first"
    )
    candidates = lookup_join(
        edges.select(*keys).distinct(),
        groups.toDF("component_id", "root"),
        "component_id",
        "left",
    )
    return candidates.select(*keys, F.coalesce("root", "component_id").alias("crowd"))


def _assign_tiles(candidates: DataFrame, block_elements: int) -> DataFrame:
    """Assign each candidate a ``block`` and its block pairs (``tiles``). The largest component gets the last blocks."""
    weight = F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT))).alias("weight")
    group_stats = (
        candidates.groupBy("crowd", "component_id")
        .agg(weight)
        .groupBy("crowd")
        .agg(
            F.max(F.struct("weight", "component_id")).component_id.alias("core"),
            F.ceil(F.max("weight") / block_elements).alias("core_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_elements).alias(
                "other_blocks"
            ),
        )
    )
    in_core = F.col("component_id") == F.col("core")
    doc_hash = F.xxhash64("doc_id", "version")
    block = F.col("block")
    n_core = F.col("core_blocks")
    n_other = F.col("other_blocks")
    assigned_df = lookup_join(candidates, group_stats, "crowd").withColumn(
        "block",
        F.when(in_core, n_other + F.pmod(doc_hash, n_core)).otherwise(
            F.pmod(doc_hash, n_other)
        ),
    )
    tiles = F.transform(
        F.sequence(F.lit(0), F.when(in_core, n_other).otherwise(n_other + n_core) - 1),
        lambda other: F.struct(
            F.least(block, other).alias("row_block"),
            F.greatest(block, other).alias("column_block"),
        ),
    )
    return assigned_df.select(
        "doc_id", "version", "crowd", "block", tiles.alias("tiles")
    )


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    elements, offsets = from_list_array(tile["set"].combine_chunks())
    component_ids = tile["component_id"].to_numpy()
    sizes = np.diff(offsets)
    blocks = tile["block"].to_numpy()
    in_rows = blocks == tile["row_block"][0].as_py()
    in_columns = blocks == tile["column_block"][0].as_py()
    overlaps = _intersection_sizes(
        elements.to_numpy(), parent_indices(offsets), in_rows, in_columns
    )
    adjacency = is_similar(overlaps, sizes[in_rows, None], sizes[in_columns], threshold)

    unique_ids, labels = np.unique(component_ids, return_inverse=True)
    for row, is_match in zip(np.flatnonzero(in_rows), adjacency, strict=True):
        labels_to_merge = np.append(labels[in_columns][is_match], labels[row])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    edges = np.unique(np.column_stack([component_ids, unique_ids[labels]]), axis=0)
    return pa.table(
        list(edges[edges[:, 0] != edges[:, 1]].T), ["component_id", "other_id"]
    )


def _intersection_sizes(
    elements: np.ndarray,
    set_indices: np.ndarray,
    in_rows: np.ndarray,
    in_columns: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of each set in the row block with every other set in the column block."""
    _, element_ids, counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    in_both_blocks = (
        np.bincount(element_ids, in_rows[set_indices])
        * np.bincount(element_ids, in_columns[set_indices])
        > 0
    )
    is_shared = in_both_blocks & (counts > 1)
    columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    set_indices = set_indices[is_shared[element_ids]]

    overlaps = np.zeros((in_rows.sum(), in_columns.sum()), np.int64)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((len(in_rows), _COLUMN_BATCH_SIZE), np.float32)
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[in_rows] @ incidence[in_columns].T).astype(np.int64)
    return overlaps
