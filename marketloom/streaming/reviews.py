"""Streaming review jobs: file ingestion, the latest review per order, and scores by delivery delay."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.labels import delivery_bucket
from marketloom.functions.numbers import ratio
from marketloom.functions.times import month_label
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import union_by_name
from marketloom.plans import sales
from marketloom.plans.cleaning import parse_timestamps, review_recency_key
from marketloom.runtime import new_scratch_path
from marketloom.schemas import REVIEW_TIMESTAMP_COLS, TIMESTAMP_TYPE
from marketloom.sources.batched_table import AppendTable, KeyedTable
from marketloom.sources.feeds import (
    ACCEPTED_RECORDS_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    validate_review_files,
)
from marketloom.sources.parquet import stream_raw
from marketloom.streaming.job import StreamJob
from marketloom.streaming.state import (
    IncrementalTotals,
    deduplicate_stream,
    totals_table,
)

_LATEST_REVIEW_COLUMNS = ("review_id", "review_score", "review_answer_timestamp")


class ReviewIngestionTables(NamedTuple):
    """Output tables of :func:`review_files_job`."""

    reviews: AppendTable
    quarantine: AppendTable
    audit: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str) -> ReviewIngestionTables:
        """Return the tables under a job's output directory."""
        audit_schema = {
            "file_name": "string",
            "accepted": "bigint",
            "rejected": "bigint",
            "latest_answer": TIMESTAMP_TYPE,
        }
        return cls(
            AppendTable(spark, f"{output_dir}/reviews", ACCEPTED_RECORDS_SCHEMA),
            AppendTable(spark, f"{output_dir}/quarantine", REJECTED_RECORDS_SCHEMA),
            AppendTable(spark, f"{output_dir}/audit", audit_schema),
        )


def review_files_job(files: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that stores valid CSV records, quarantines invalid ones, and audits every file, even if empty."""
    tables = ReviewIngestionTables.at(files.sparkSession, output_dir)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        accepted, rejected = validate_review_files(batch_df)
        tables.reviews.commit(batch_id, accepted)
        tables.quarantine.commit(batch_id, rejected)
        audit = (
            union_by_name([batch_df.select("file_name"), accepted, rejected])
            .groupBy("file_name")
            .agg(
                F.count("review_id").alias("accepted"),
                F.count("reason").alias("rejected"),
                F.max("review_answer_timestamp").alias("latest_answer"),
            )
        )
        tables.audit.commit(batch_id, audit)

    return StreamJob(
        files, process_batch, tables.audit.read, output_dir, keeps_state=False
    )


def run_stream_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all available review files and return the audit records of every file ingested so far."""
    files = stream_raw(spark, data_dir, "review_files")
    return review_files_job(
        files, output_dir or new_scratch_path(spark, "review-files")
    ).catch_up()


def _merge_latest_reviews(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = F.max_by(F.struct(*_LATEST_REVIEW_COLUMNS), review_recency_key())
    merged = rows.groupBy(*keys).agg(
        latest.alias("latest"), F.sum("n_reviews").alias("n_reviews")
    )
    return merged.select(*keys, "latest.*", "n_reviews")


def latest_review_job(reviews: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that tracks each order's latest review and distinct review count; raw reviews may arrive out of order."""
    deduplicated = deduplicate_stream(
        parse_timestamps(reviews, REVIEW_TIMESTAMP_COLS).select(
            "order_id", *_LATEST_REVIEW_COLUMNS
        )
    )
    with_counts = deduplicated.withColumn("n_reviews", F.lit(1).cast("bigint"))
    path = f"{output_dir}/latest_reviews"
    latest_reviews = KeyedTable(
        reviews.sparkSession,
        path,
        dict(with_counts.dtypes),
        ["order_id"],
        _merge_latest_reviews,
    )
    return StreamJob(
        with_counts, latest_reviews.commit, latest_reviews.read, output_dir
    )


def run_stream_latest_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available reviews and return the latest review for each order."""
    reviews = stream_raw(spark, data_dir, "reviews")
    return latest_review_job(
        reviews, output_dir or new_scratch_path(spark, "latest-review")
    ).catch_up()


def delay_vs_review_job(
    orders: DataFrame, reviews: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that counts reviewed deliveries and averages their scores per delivery month and delay bucket.

    A stream-stream join would keep every review in state indefinitely. Instead, the raw order and review streams are
    unioned and aggregated to one row per order, holding its delivery and latest review. Either may arrive first.
    """
    spark = orders.sparkSession
    delivery = F.struct(
        month_label(F.col(sales.DELIVERED_AT)).alias("month"),
        delivery_bucket(F.col("delay_days")).alias("delivery_bucket"),
    )
    delivered = sales.get_delivered_orders(
        Marketplace.from_raw({"orders": orders}), sales.DELAY_TIMESTAMP_COLS
    )
    scores = parse_timestamps(reviews, REVIEW_TIMESTAMP_COLS).select(
        "order_id", F.struct(review_recency_key(), "review_score").alias("review")
    )
    reviewed = (
        union_by_name(
            [delivered.select("order_id", delivery.alias("delivery")), scores]
        )
        .groupBy("order_id")
        .agg(F.max("delivery").alias("delivery"), F.max("review").alias("review"))
        .dropna()
        .select("order_id", "delivery.*", "review.review_score")
    )

    def compute_deltas(signed_df: DataFrame) -> DataFrame:
        sign, score = F.col("sign"), F.col("review_score")
        return signed_df.withColumns(
            {
                "orders": sign,
                "score_sum": sign * score,
                "scores": F.when(score.isNotNull(), sign),
            }
        )

    keys = {"month": "string", "delivery_bucket": "string"}
    measures = {"orders": "bigint", "score_sum": "bigint", "scores": "bigint"}
    summary = totals_table(spark, f"{output_dir}/scores_by_delay", keys, measures)
    deliveries = KeyedTable(
        spark, f"{output_dir}/reviewed_deliveries", dict(reviewed.dtypes), ["order_id"]
    )

    def read_result() -> DataFrame:
        mean_score = ratio(F.col("score_sum"), F.col("scores"))
        return (
            summary.read()
            .filter(F.col("orders") > 0)
            .select(*keys, "orders", mean_score.alias("avg_review_score"))
        )

    return StreamJob(
        reviewed,
        IncrementalTotals(deliveries, summary, compute_deltas).store,
        read_result,
        output_dir,
    )


def run_stream_delay_vs_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available orders and reviews and return review scores by month and delay bucket."""
    orders = stream_raw(spark, data_dir, "orders")
    reviews = stream_raw(spark, data_dir, "reviews")
    return delay_vs_review_job(
        orders, reviews, output_dir or new_scratch_path(spark, "delay-vs-review")
    ).catch_up()
