"""Exact co-occurrence counts for item pairs that share at least two baskets, for baskets of any size.

Enumerating every basket's pairs is quadratic in the largest basket, and nearly all pairs occur only
once. A pair in two baskets is a four-cycle of the basket-item graph, and four-cycles can be found by
expanding each edge at its lower-degree endpoint (Chiba and Nishizeki, 1985):

* an item is *common* in a basket if its frequency (number of baskets) is at least that basket's size.
  It is paired with the basket's less frequent items;
* otherwise it is *rare* in that basket, and is joined to its few other baskets instead.

The cost of an edge is therefore the smaller of its two degrees. A huge basket has few common items, and
an item in every basket is never joined to its other baskets. No basket emits more pairs than it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.combine import lookup_join
from marketloom.operators.salting import salted_lookup_join
from marketloom.runtime import stage

_PAIR_CHUNK_SIZE = 16


def find_frequent_pairs(basket_items: DataFrame) -> DataFrame:
    """Return the pairs ``item_a``, ``item_b`` that share two or more baskets, with the count in ``together``.

    ``basket_items`` has distinct ``basket``, ``item`` rows and is read more than once. ``item_a`` is the smaller item.
    """
    edges = stage(_with_degrees(basket_items))
    is_common = F.col("frequency") >= F.col("size")
    rare_edges = edges.filter(~is_common)

    common_pairs = _generate_common_item_pairs(
        edges.filter(is_common), edges
    ).withColumn("together", F.lit(1))
    rare_pairs = generate_candidate_pairs(rare_edges).withColumn("together", F.lit(0))
    candidates = (
        common_pairs.unionByName(rare_pairs)
        .groupBy("item_a", "item_b")
        .agg(F.sum("together").alias("together"))
    )
    return _add_rare_basket_counts(candidates, rare_edges).filter(
        F.col("together") >= 2
    )


def _with_degrees(basket_items: DataFrame) -> DataFrame:
    """Add item ``frequency`` and basket ``size``, dropping edges that cannot be part of a repeated pair."""
    frequencies = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") >= 2)
    )
    frequent_items = salted_lookup_join(basket_items, frequencies, "item")
    sizes = (
        frequent_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= 2)
    )
    return salted_lookup_join(frequent_items, sizes, "basket", origin=basket_items)


def _to_canonical_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.least("item", "partner").alias("item_a"),
        F.greatest("item", "partner").alias("item_b"),
    )


def _generate_common_item_pairs(common_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per pair and basket in which the pair's more frequent item is common."""
    partners = edges.select(
        "basket",
        F.col("item").alias("partner"),
        F.col("frequency").alias("partner_frequency"),
    )
    frequency = F.col("frequency")
    partner_frequency = F.col("partner_frequency")
    outranks_partner = (frequency > partner_frequency) | (
        (frequency == partner_frequency) & (F.col("item") > F.col("partner"))
    )
    return _to_canonical_pairs(
        salted_lookup_join(partners, common_edges, "basket").filter(outranks_partner)
    )


def generate_candidate_pairs(basket_items: DataFrame) -> DataFrame:
    """Return a superset of the item pairs that occur in two or more baskets, possibly with duplicates.

    Each basket emits either the pairs within its overlaps with later baskets or all of its own pairs, whichever
    is fewer. The former is cheap for a huge basket, and the latter for highly similar baskets.
    """
    other_baskets = basket_items.select("item", F.col("basket").alias("other_basket"))
    basket_pairs = salted_lookup_join(basket_items, other_baskets, "item").filter(
        F.col("basket") < F.col("other_basket")
    )
    overlaps = stage(
        basket_pairs.groupBy("basket", "other_basket")
        .count()
        .filter(F.col("count") >= 2)
    )

    num_pairs = F.col("count").cast("double") * (F.col("count") - 1)
    overlap_costs = overlaps.groupBy("basket").agg(
        F.sum(num_pairs).alias("in_overlaps")
    )
    high_overlap = overlap_costs.join(
        basket_items.groupBy("basket").count(), "basket"
    ).filter(F.col("in_overlaps") > num_pairs)
    high_overlap_keys = stage(high_overlap.select("basket"))

    sorted_items = F.array_sort(F.collect_list("item")).alias("shared")
    full_itemsets = (
        lookup_join(basket_items, high_overlap_keys, "basket", "semi")
        .groupBy("basket")
        .agg(sorted_items)
    )
    joined = salted_lookup_join(
        lookup_join(basket_items, high_overlap_keys, "basket", "anti"),
        other_baskets,
        "item",
        origin=basket_items,
    )
    overlap_itemsets = (
        joined.filter(F.col("basket") < F.col("other_basket"))
        .groupBy("basket", "other_basket")
        .agg(sorted_items)
    )
    return _explode_pairs(
        full_itemsets.select("shared")
        .union(overlap_itemsets.select("shared"))
        .filter(F.size("shared") >= 2)
    )


def _explode_pairs(itemsets: DataFrame) -> DataFrame:
    """Explode each item array into pairs, in chunks so that a long array is spread across many tasks."""
    size = F.size("shared")
    chunk_starts = F.explode(F.sequence(F.lit(1), size - 1, F.lit(_PAIR_CHUNK_SIZE)))
    suffixes = (
        itemsets.withColumn("start", chunk_starts)
        .select(F.slice("shared", "start", size).alias("shared"))
        .distinct()
    )
    chunk_items = suffixes.select(
        "shared",
        F.posexplode(F.slice("shared", 1, _PAIR_CHUNK_SIZE)).alias("index", "item"),
    )
    return _to_canonical_pairs(
        chunk_items.select(
            "item",
            F.explode(F.slice("shared", F.col("index") + 2, size)).alias("partner"),
        )
    )


def _add_rare_basket_counts(candidates: DataFrame, rare_edges: DataFrame) -> DataFrame:
    """Add the number of baskets in which both items are rare to each pair's count.

    If an item is rare in r baskets, each of them has more than r items, so the item's basket list is
    shorter than the square root of the number of edges.
    """
    baskets_by_item = rare_edges.groupBy("item").agg(
        F.collect_list("basket").alias("baskets")
    )
    for side in ("a", "b"):
        candidates = lookup_join(
            candidates,
            baskets_by_item.toDF(f"item_{side}", f"baskets_{side}"),
            f"item_{side}",
            "left",
        )
    shared_count = F.zeroifnull(
        F.array_size(F.array_intersect("baskets_a", "baskets_b"))
    )
    return candidates.select(
        "item_a", "item_b", (F.col("together") + shared_count).alias("together")
    )
