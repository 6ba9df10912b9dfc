"""Transform the nine raw tables into the eight cleaned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import nan_as_null
from marketloom.functions.times import parse_time, whole_days_between
from marketloom.operators.combine import lookup_join
from marketloom.operators.copies import split_duplicate_candidates
from marketloom.operators.leaders import first_per_key
from marketloom.schemas import (
    ITEM_TIMESTAMP_COLS,
    ORDER_TIMESTAMP_COLS,
    PRODUCT_RENAMES,
    REVIEW_TIMESTAMP_COLS,
)
from marketloom.sources.parquet import read_raw

UNKNOWN_CATEGORY = "unknown"


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as timestamps without time zone. Nulls are preserved; invalid strings fail the job."""
    return df.withColumns({name: parse_time(name) for name in columns})


def run_parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five timestamp columns of the orders table."""
    return parse_timestamps(read_raw(spark, data_dir, "orders"), ORDER_TIMESTAMP_COLS)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse timestamps and add ``delivery_days`` (since purchase) and ``delay_days`` (since the estimated date).

    Both are floored to whole days, so an order that is less than 24 hours late has a delay of 0.
    Undelivered orders are kept with null durations, and extra columns pass through.
    """
    delivered_at = F.col("order_delivered_customer_date")
    return parse_timestamps(orders, ORDER_TIMESTAMP_COLS).withColumns(
        {
            "delivery_days": whole_days_between(
                F.col("order_purchase_timestamp"), delivered_at
            ),
            "delay_days": whole_days_between(
                F.col("order_estimated_delivery_date"), delivered_at
            ),
        }
    )


def run_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order timestamps and add delivery duration and delay in days."""
    return clean_orders(read_raw(spark, data_dir, "orders", further_columns=True))


def clean_order_items(items: DataFrame) -> DataFrame:
    """Parse the shipping deadline as a timestamp. All rows are kept, including duplicates."""
    return parse_timestamps(items, ITEM_TIMESTAMP_COLS)


def run_clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the shipping deadline of every order item."""
    return clean_order_items(
        read_raw(spark, data_dir, "order_items", further_columns=True)
    )


def review_recency_key() -> Column:
    """Return a sort key that is highest for an order's latest review.

    A review with a null answer timestamp counts as the latest, and ties are broken by the highest ``review_id``.
    """
    answered_at = F.col("review_answer_timestamp")
    return F.struct(
        answered_at.isNull().alias("unanswered"), answered_at, F.col("review_id")
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Parse timestamps and deduplicate to the latest review per order to prevent join fan-out."""
    return first_per_key(
        parse_timestamps(reviews, REVIEW_TIMESTAMP_COLS),
        ["order_id"],
        [review_recency_key().desc()],
    )


def clean_stored_reviews(reviews: DataFrame) -> DataFrame:
    """Like :func:`clean_reviews`, for a table that is cheap to rescan. Single-review orders skip the shuffle."""
    unique_reviews, duplicate_candidates = split_duplicate_candidates(
        reviews, ["order_id"]
    )
    return parse_timestamps(unique_reviews, REVIEW_TIMESTAMP_COLS).unionByName(
        clean_reviews(duplicate_candidates)
    )


def run_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest review of each order."""
    return clean_reviews(read_raw(spark, data_dir, "reviews", further_columns=True))


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Fix misspelt column names and add the English category, falling back to the source name, then 'unknown'."""
    translated = lookup_join(
        products.withColumnsRenamed(PRODUCT_RENAMES),
        translation,
        "product_category_name",
        "left",
    )
    category = F.coalesce(
        "product_category_name_english",
        "product_category_name",
        F.lit(UNKNOWN_CATEGORY),
    )
    return translated.withColumn("product_category_name_english", category)


def run_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an English category name to every product."""
    products = read_raw(spark, data_dir, "products", further_columns=True)
    return clean_products(products, read_raw(spark, data_dir, "category_translation"))


def clean_geolocation(points: DataFrame) -> DataFrame:
    """Average the coordinates per zip prefix. Duplicate points are included in the average."""
    return (
        points.filter(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy("geolocation_zip_code_prefix")
        .agg(
            *(
                F.avg(nan_as_null(F.col(name))).alias(name)
                for name in ("geolocation_lat", "geolocation_lng")
            )
        )
    )


def run_clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geolocation points to one centroid per zip prefix."""
    return clean_geolocation(read_raw(spark, data_dir, "geolocation"))


def clean_table(table: str, raw: Callable[[str], DataFrame]) -> DataFrame:
    """Build one cleaned table. ``raw`` loads a raw table by name and is called only for the required inputs."""
    match table:
        case "orders":
            return clean_orders(raw(table))
        case "order_items":
            return clean_order_items(raw(table))
        case "reviews":
            return clean_reviews(raw(table))
        case "products":
            return clean_products(raw(table), raw("category_translation"))
        case "geolocation":
            return clean_geolocation(raw(table))
        case "customers" | "sellers" | "payments":
            return raw(table)
    raise ValueError(f"There is no cleaned table named {table!r}")
