"""Test sketch estimates against exact Jaccard similarity and duplicate classes against brute-force clustering."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from marketloom.llm import hyperminhash, queries
from marketloom.llm.arrays import sizes_to_offsets
from marketloom.llm.crowds import find_component_edges
from marketloom.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from tests.comparison import assert_same_table, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_sql_definition,
    documents,
    random_words,
    records,
    shingle_set,
    apply_random_edits,
)
from tests.tables import make_df


def build_sketches(hash_sets: np.ndarray) -> np.ndarray:
    return hyperminhash.sketch(
        np.sort(hash_sets).ravel(),
        sizes_to_offsets([hash_sets.shape[1]] * len(hash_sets)),
    )


def build_sketch_pairs(
    n_pairs: int, size: int, n_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (n_pairs, 2 * size - n_shared), np.uint64
    )
    return build_sketches(hashes[:, :size]), build_sketches(hashes[:, -size:])


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 3 << 56 | 0b0001_0110000001 << 42
    registers = build_sketches(np.array([[min_hash, min_hash + (1 << 54)]], np.uint64))[
        0
    ]
    assert (np.flatnonzero(registers).tolist(), registers[3]) == (
        [3],
        4 << 10 | 0b0110000001,
    )


def test_disjoint_sets_match_expected_collision_rate():
    left, right = build_sketch_pairs(4000, 1000, 0)
    expected = hyperminhash.expected_collisions(np.array([1000]), np.array([1000]))[0]
    assert ((left == right) & (left > 0)).sum() / 4000 == pytest.approx(
        expected, rel=0.15
    )


@pytest.mark.parametrize("size", [9, 90, 1800])
def test_pairs_at_threshold_have_unbiased_estimates_and_share_lsh_band(size):
    left, right = build_sketch_pairs(1000, size, size * 8 // 9)
    estimates, _ = hyperminhash.estimate_jaccard(
        left, right, np.full(1000, size), np.full(1000, size)
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    left_keys, right_keys = (
        hyperminhash.band_keys(side, hyperminhash.band_width(0.8, 1e-7))
        for side in (left, right)
    )
    assert (left_keys == right_keys).any(axis=1).all()
    assert not (left_keys[1:] == right_keys[:-1]).any()


def find_connected_components(edges, n_nodes: int) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def cluster_brute_force(sets: list[set], threshold: Fraction) -> list[int]:
    pairs = combinations(enumerate(sets), 2)
    return find_connected_components(
        (
            (a, b)
            for (a, x), (b, y) in pairs
            if x and len(x & y) >= threshold * len(x | y)
        ),
        len(sets),
    )


def generate_near_duplicates(rng: Random, count: int) -> list[list[str]]:
    variants = [random_words(rng, 90)]
    while len(variants) < count:
        variants.append(apply_random_edits(rng, rng.choice(variants), rng.randrange(4)))
    return variants


@pytest.mark.parametrize(("threshold", "small_bucket"), [("0.85", 12), ("0.8", 2)])
def test_duplicate_classes_match_brute_force(spark, threshold, small_bucket):
    rng = Random(threshold)
    boilerplate = random_words(rng, 60)
    boundary_words = random_words(rng, 24)
    word_lists = generate_near_duplicates(rng, 150) + [
        boilerplate + random_words(rng, 4 + n % 20) for n in range(80)
    ]
    # The two shorter texts share 17 and 13 of the full text's 20 shingles.
    word_lists += [boundary_words, boundary_words[:21], boundary_words[7:]]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Été a",
        "été a",
        "a\tb",
        "A  B",
        "b a",
    ]
    rng.shuffle(texts)
    actual = records(
        duplicate_classes(
            documents(spark, texts), float(threshold), small_bucket=small_bucket
        )
    )
    shingle_sets = [shingle_set(text) for text in texts]
    assert [tuple(row.values()) for row in actual] == [
        (doc_id, len(shingle_sets[doc_id]), class_id, doc_id == class_id)
        for doc_id, class_id in enumerate(
            cluster_brute_force(shingle_sets, Fraction(threshold))
        )
    ]


def test_component_edges_preserve_connectivity_across_blocks(spark):
    hash_sets = [
        {hash(shingle) for shingle in shingle_set(" ".join(words))}
        for words in generate_near_duplicates(Random(5), 90)
    ]
    df = make_df(
        spark,
        doc_id=range(90),
        component_id=range(90),
        set=[list(hashes) for hashes in hash_sets],
    )
    edges = rows_of(find_component_edges(df, Fraction(4, 5), block_elements=6000))
    assert find_connected_components(edges, 90) == cluster_brute_force(
        hash_sets, Fraction(4, 5)
    )


def test_deduplication_keeps_one_row_per_class_with_duplicate_rows(spark):
    docs_df = documents(
        spark, ["a b", "a b", "A b", "c", None, None, "a b"], [1, 1, 2, 3, 4, 5, None]
    )
    rows = records(docs_df)
    assert records(drop_near_duplicates(docs_df)) == [rows[0], *rows[3:]]


def test_deduplication_handles_empty_input(spark):
    assert records(drop_near_duplicates(documents(spark, []))) == []


def test_duplicate_classes_match_sql_definition_on_sample_data(spark, medium_dir):
    assert_same_table(
        queries.run_duplicate_classes(spark, medium_dir),
        run_sql_definition("duplicate_classes", medium_dir),
    )
