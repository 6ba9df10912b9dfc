"""Incrementally upsert orders and reviews from their feeds, without a full reload.

Both jobs work the same way. New feed rows are assigned batch IDs and appended to a staging table
(``inbox``). Each pending batch is then validated and merged, with the target table committed last.
Because staging fixes the contents of each batch, an interrupted run resumes from the first unfinished
batch without losing a row or quarantining one twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.combine import lookup_join
from marketloom.operators.ordered import OrderedGroups
from marketloom.plans.cleaning import clean_orders, clean_reviews, review_recency_key
from marketloom.runtime import new_scratch_path
from marketloom.sources.batched_table import (
    AppendTable,
    KeyedTable,
    keep_latest_version,
)
from marketloom.sources.feeds import (
    REJECTED_RECORDS_SCHEMA,
    UPDATE_SORT_COLUMNS,
    ValidationResult,
    validate_order_updates,
    validate_review_files,
)
from marketloom.sources.parquet import read_raw, replace_table

EXTRACT_BATCH = 0

# Final tie-breakers for two otherwise identical versions of a review.
_REVIEW_DETAIL_COLUMNS = (
    "review_creation_date",
    "review_comment_title",
    "review_comment_message",
)


class UpsertResult(NamedTuple):
    """The target table after all batches are merged, and the rejected records from all runs."""

    table: DataFrame
    quarantine: DataFrame


def upsert_orders(
    cleaned_df: DataFrame, updates: DataFrame, base_dir: str, n_batches: int = 3
) -> UpsertResult:
    """Merge the change feed, in export order, into the orders table in ``base_dir``, initialized from ``cleaned_df``.

    Each order takes all values from its latest valid update, so a late-arriving older update has no effect.
    """
    spark = updates.sparkSession
    initial_df = cleaned_df.withColumns(
        {
            name: F.lit(None).cast(updates.schema[name].dataType)
            for name in UPDATE_SORT_COLUMNS
        }
    )
    # Rows from the extract have null version columns, so any update supersedes them.
    version = F.struct(*UPDATE_SORT_COLUMNS)
    target = KeyedTable(
        spark,
        f"{base_dir}/orders",
        dict(initial_df.dtypes),
        ["order_id"],
        keep_latest_version(version),
    )
    target.replace(EXTRACT_BATCH, initial_df)

    def validate_batch(batch_df: DataFrame) -> ValidationResult:
        accepted, rejected = validate_order_updates(batch_df)
        return ValidationResult(clean_orders(accepted), rejected.distinct())

    quarantine = AppendTable(
        spark, f"{base_dir}/quarantine", {**dict(updates.dtypes), "reason": "string"}
    )
    _merge_feed(
        updates,
        ["exported_at", "update_id"],
        n_batches,
        validate_batch,
        f"{base_dir}/inbox",
        target,
        quarantine,
    )
    return UpsertResult(target.read(), quarantine.read())


def upsert_reviews(
    cleaned_df: DataFrame, review_files: DataFrame, base_dir: str, n_batches: int = 2
) -> UpsertResult:
    """Merge review files into the reviews table in ``base_dir``, initialized from ``cleaned_df``.

    Keeps the latest review per order. Ties prefer the higher score, then a file over the extract,
    so the result does not depend on file order.
    """
    spark = review_files.sparkSession
    initial_df = cleaned_df.withColumn("origin", F.lit("extract"))
    version = F.struct(
        review_recency_key(),
        "review_score",
        F.col("origin") == "file",
        *_REVIEW_DETAIL_COLUMNS,
    )
    target = KeyedTable(
        spark,
        f"{base_dir}/reviews",
        dict(initial_df.dtypes),
        ["order_id"],
        keep_latest_version(version),
    )
    target.replace(EXTRACT_BATCH, initial_df)

    def validate_batch(batch_df: DataFrame) -> ValidationResult:
        accepted, rejected = validate_review_files(batch_df)
        return ValidationResult(accepted.withColumn("origin", F.lit("file")), rejected)

    quarantine = AppendTable(spark, f"{base_dir}/quarantine", REJECTED_RECORDS_SCHEMA)
    _merge_feed(
        review_files,
        ["file_name"],
        n_batches,
        validate_batch,
        f"{base_dir}/inbox",
        target,
        quarantine,
    )
    return UpsertResult(target.read(), quarantine.read())


def _merge_feed(
    feed: DataFrame,
    sort_columns: Sequence[str],
    n_batches: int,
    validate_batch: Callable[[DataFrame], ValidationResult],
    staging_path: str,
    target: KeyedTable,
    quarantine: AppendTable,
) -> None:
    """Stage feed rows with new keys, then merge the pending batches. The key is the last of ``sort_columns``."""
    key = sort_columns[-1]
    staging = AppendTable(
        feed.sparkSession, staging_path, {**dict(feed.dtypes), "batch": "bigint"}
    )
    new_df, last_batch_id = feed, EXTRACT_BATCH
    if staging.last_batch() >= 0:
        new_df = lookup_join(feed, staging.read().select(key).distinct(), key, "anti")
        last_batch_id = staging.read().agg(F.max("batch")).first()[0] or EXTRACT_BATCH
    staging.commit(
        staging.last_batch() + 1,
        _assign_batches(new_df, sort_columns, n_batches, last_batch_id),
    )

    pending_df = staging.read().filter(F.col("batch") > target.last_batch())
    for batch_id in sorted(pending_df.agg(F.collect_set("batch")).first()[0]):
        accepted, rejected = validate_batch(
            pending_df.filter(F.col("batch") == batch_id).drop("batch")
        )
        quarantine.commit(batch_id, rejected)
        target.commit(batch_id, accepted)


def _assign_batches(
    df: DataFrame, sort_columns: Sequence[str], n_batches: int, last_batch_id: int
) -> DataFrame:
    """Split the sorted keys evenly into ``n_batches`` (fewer if there are too few keys), with IDs after ``last_batch_id``."""
    keys = OrderedGroups.of(df.select(*sort_columns).distinct(), [], sort_columns)
    batch_id = last_batch_id + F.ceil(
        F.col("position") * n_batches / max(keys.rows.count(), 1)
    )
    return lookup_join(
        df,
        keys.with_position("position").rows.select(
            sort_columns[-1], batch_id.alias("batch")
        ),
        sort_columns[-1],
    )


def run_order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the orders table and return each order with the ID of its latest applied update."""
    cleaned_df = clean_orders(read_raw(spark, data_dir, "orders"))
    updates = read_raw(spark, data_dir, "order_updates")
    return upsert_orders(
        cleaned_df, updates, output_dir or new_scratch_path(spark, "orders")
    ).table.drop("updated_at")


def run_review_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the review files without merging them: quarantine invalid records and return the valid ones."""
    accepted, rejected = validate_review_files(
        read_raw(spark, data_dir, "review_files")
    )
    replace_table(
        rejected,
        f"{output_dir or new_scratch_path(spark, 'review-scan')}/rejected_records",
    )
    return accepted


def run_review_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the review files into the reviews table and return each order's score with its origin."""
    cleaned_df = clean_reviews(read_raw(spark, data_dir, "reviews"))
    review_files = read_raw(spark, data_dir, "review_files")
    reviews = upsert_reviews(
        cleaned_df, review_files, output_dir or new_scratch_path(spark, "reviews")
    ).table
    return reviews.select(
        "order_id", "review_id", "review_score", "review_answer_timestamp", "origin"
    )
