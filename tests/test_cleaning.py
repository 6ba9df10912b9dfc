"""Test cleaning and profiling against hand-calculated results."""

import json
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from marketloom.operators import copies
from marketloom.plans import audits, cleaning, profiling
from tests.comparison import rows_of, sorted_rows
from tests.event_log import measure_shuffle_bytes
from tests.tables import make_df, item, make_marketplace, order, make_raw_df, review


@pytest.mark.parametrize(
    ("table", "row"),
    [
        ("orders", order("A", purchased="2018-02-30")),
        ("order_items", {**item("A", 1), "shipping_limit_date": "2018-02-30"}),
        ("reviews", review("A", 5, review_creation_date="2018-02-30")),
    ],
)
def test_invalid_timestamp_raises_with_column_and_value(spark, table, row):
    # The invalid date is synthetic test data.
    with pytest.raises(
        SparkRuntimeException, match=r"Invalid time text in \w+: 2018-02-30"
    ):
        getattr(make_marketplace(spark, **{table: [row]}), table).collect()


def test_clean_orders_preserves_extra_columns(spark):
    orders = make_raw_df(
        spark,
        "orders",
        [order("A", "2018-01-01 23:00:00", "2018-01-04 01:00:00", "2018-01-05")],
    )
    cleaned = cleaning.clean_orders(orders.withColumn("channel", F.lit("app")))
    assert rows_of(cleaned.select("channel", "delivery_days", "delay_days")) == [
        ("app", 2, -1)
    ]


def test_review_deduplication_keeps_latest_and_treats_unanswered_as_latest(spark):
    reviews = [
        review("A", 1, "2018-01-02", "r1"),
        review("A", 2, "2018-01-01", "r2"),
        review("B", 3, None, "r1"),
        review("B", 4, "2018-01-05", "r2"),
        review("C", 5, "2018-01-05 00:00:00", "r1"),
        review("C", None, "2018-01-05", "r2"),
        review("C", None, "2018-01-05", "r2"),
    ]
    deduplicated = make_marketplace(spark, reviews=reviews).reviews.select(
        "order_id", "review_id", "review_score"
    )
    assert sorted_rows(deduplicated) == [
        ("A", "r1", 1),
        ("B", "r1", 3),
        ("C", "r2", None),
    ]


def test_category_falls_back_to_source_name_then_unknown(spark):
    products = [
        {"product_id": str(n), "product_category_name": name}
        for n, name in enumerate(["a", "A", "b", None])
    ]
    translation = [
        {"product_category_name": "a", "product_category_name_english": "alpha"},
        {"product_category_name": "b", "product_category_name_english": None},
    ]
    cleaned = make_marketplace(
        spark, products=products, category_translation=translation
    ).products
    assert [row[-1] for row in sorted_rows(cleaned)] == ["alpha", "A", "b", "unknown"]


def test_geolocation_mean_includes_duplicates_and_ignores_nan(spark):
    points = make_df(
        spark,
        geolocation_zip_code_prefix=[1, 1, 1, 1, None],
        geolocation_lat=[10.0, 10.0, 40.0, float("nan"), 5.0],
        geolocation_lng=[None, float("nan"), None, None, 5.0],
    )
    assert rows_of(cleaning.clean_geolocation(points)) == [(1, 20.0, None)]


def test_finds_case_accent_and_whitespace_variants(spark):
    # Synthetic city names with intentional misspellings.
    cities = (
        ["São Brás"] * 3
        + ["sao bras"] * 2
        + [" SÃO\u00a0 BRÁS", "Sa\u0303o Brás", "São Brán", "Vila", None]
    )
    variants = audits.find_spelling_variants(
        {"shops": make_df(spark, city=cities)}, {"shops": ["city"]}
    )
    assert sorted_rows(variants) == [
        ("shops", "city", spelling, n_rows, "São Brás", 3)
        for spelling, n_rows in [
            (" SÃO\u00a0 BRÁS", 1),
            ("Sa\u0303o Brás", 1),
            ("sao bras", 2),
        ]
    ]


def test_duplicate_count_includes_rows_with_nulls(spark):
    df = make_df(spark, a=[1, 1, 2], b=[None, None, 3])
    assert rows_of(profiling.count_duplicate_rows({"t": df})) == [("t", 3, 1)]


def test_duplicate_count_does_not_shuffle_unique_rows(spark, tmp_path):
    texts = [Random(seed).randbytes(500).hex() for seed in range(1000)]
    tables = {"t": make_df(spark, text=texts + texts[:3])}
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path / "log",
        lambda: actual.extend(rows_of(profiling.count_duplicate_rows(tables))),
    )
    assert actual == [("t", 1003, 3)]
    assert shuffle_bytes < sum(map(len, texts)) / 10


@pytest.mark.parametrize("most_hashes", [0, copies.MAX_BROADCAST_HASHES])
def test_duplicate_detection_is_exact_with_and_without_hash_broadcast(
    spark, monkeypatch, most_hashes
):
    monkeypatch.setattr(copies, "MAX_BROADCAST_HASHES", most_hashes)
    # Hashing skips nulls, so the first two rows produce a hash collision.
    df = make_df(spark, a=[1.0, None, 0.0, -0.0, 5.0], b=[None, 1.0, 2.0, 2.0, 2.0])
    assert rows_of(profiling.count_duplicate_rows({"t": df})) == [("t", 5, 1)]
    order_ids = ["A", "A", "B", None, None]
    reviews = make_raw_df(
        spark,
        "reviews",
        [{"order_id": key, "review_id": str(n)} for n, key in enumerate(order_ids)],
    )
    assert sorted_rows(cleaning.clean_stored_reviews(reviews).select("review_id")) == [
        ("1",),
        ("2",),
        ("4",),
    ]


def test_missing_value_profile_includes_tables_without_nulls(spark):
    tables = {
        "gaps": make_df(spark, a=[1, None], b=[1, 2]),
        "whole": make_df(spark, a=[1]),
    }
    assert sorted_rows(profiling.profile_missing_values(tables)) == [
        ("gaps", "a", 2, 2, 1),
        ("whole", None, 1, 1, 0),
    ]


def test_deterministic_preview_returns_first_sorted_rows_and_preserves_nulls(spark):
    previews = profiling.preview_tables(
        {"t": make_df(spark, a=[3, 1, 2], b=["x", None, "y"])}, repeatable=True
    )
    assert [json.loads(record) for _, record in rows_of(previews)] == [
        {"a": 1, "b": None},
        {"a": 2, "b": "y"},
    ]
