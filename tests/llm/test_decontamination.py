"""Test the containment search against a brute-force comparison of all benchmark items and documents."""

from random import Random

import pyarrow.parquet as pq

from marketloom.llm import queries
from marketloom.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_same_table, sorted_rows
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


def test_matches_brute_force_for_exact_edited_and_truncated_items(spark):
    rng = Random(1)
    items = [
        random_words(rng, size) for size in (2, 5, 6, 9, 14, 20, 21, 37, 60, 150, 400)
    ]
    variants = [
        variant
        for item in items
        for variant in (item, item[1:], item[:-3], apply_random_edits(rng, item, 1))
    ]
    padded = [
        random_words(rng, 19 * n) + variant + random_words(rng, n % 3)
        for n, variant in enumerate(variants)
    ]
    texts = [*map(" ".join, padded + items), *EDGE_CASE_TEXTS]
    item_texts = [*map(" ".join, items), None, "", "la " * 40]
    benchmark = make_df(
        spark, item_id=[*range(len(item_texts))] * 2, text=item_texts * 2
    )
    widths = [min(len((text or "").split()), 5) for text in item_texts]
    scores = (
        (
            doc_id,
            item_id,
            len(shingle_set(text, widths[item_id]) & item_shingles)
            / len(item_shingles),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item_shingles in enumerate(map(shingle_set, item_texts))
        if item_shingles
    )
    assert sorted_rows(find_contamination(documents(spark, texts), benchmark)) == [
        s for s in scores if s[2] >= 0.8
    ]


def test_finds_items_shorter_than_a_shingle_in_longer_documents(spark, tmp_path):
    benchmark = make_df(
        spark, item_id=[1, 2, 3, 4], text=["Z", "a b", "b, c d", "d e f g"]
    )
    docs = documents(
        spark, ["A b c d e f g", "p q r z s t u", "b a zz c d e f x g a", "b", "a b"]
    )
    pq.write_table(benchmark.toArrow(), tmp_path / "benchmark.parquet")
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    expected = [(0, 2, 1.0), (0, 3, 1.0), (0, 4, 1.0), (1, 1, 1.0), (4, 2, 1.0)]
    actual = find_contamination(docs, benchmark)
    assert sorted_rows(actual) == expected
    assert_same_table(actual, run_sql_definition("contamination", str(tmp_path)))


def test_drops_only_contaminated_rows_ignoring_case_and_punctuation(spark):
    benchmark = make_df(
        spark,
        item_id=[None, 2],
        text=["What is the capital of the made-up land?", None],
        set=[1, 2],
    )
    leaked_text = "Q:“what IS the capital of the made up land”—nobody knows"
    docs = documents(
        spark,
        [leaked_text, leaked_text, "What is the capital of France?", None, leaked_text],
        [1, 1, 2, 3, None],
    )
    assert records(drop_contaminated(docs, benchmark)) == records(docs)[2:]


def test_returns_no_matches_if_either_table_is_empty(spark):
    benchmark = make_df(spark, item_id=[1], text=["a b c d e"])
    assert records(find_contamination(documents(spark, []), benchmark)) == []
    assert (
        records(find_contamination(documents(spark, ["a b c d e"]), benchmark.limit(0)))
        == []
    )


def test_matches_sql_definition_on_sample_documents(spark, medium_dir):
    assert_same_table(
        queries.run_contamination(spark, medium_dir),
        run_sql_definition("contamination", medium_dir),
    )
