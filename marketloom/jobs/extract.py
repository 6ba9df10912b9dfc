"""Profiling and cleaning, the first two jobs to run on a new extract of nine CSV files."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.labels import first_match
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import union_by_name
from marketloom.plans import cleaning, profiling
from marketloom.runtime import run_concurrently, new_scratch_path, stage
from marketloom.schemas import EXTRACT_SCHEMAS
from marketloom.sources import csv_files, csv_types
from marketloom.sources.parquet import get_raw_file_name, replace_table, replace_tables


class ExtractProfile(NamedTuple):
    """Reports written by :func:`profile_extract`."""

    missing_values: DataFrame
    previews: DataFrame


class CleaningReport(NamedTuple):
    """Reports written by :func:`clean_extract`."""

    row_counts: DataFrame
    order_statuses: DataFrame
    product_nulls: DataFrame


def profile_extract(
    spark: SparkSession,
    manifest: Mapping[str, str],
    output_dir: str,
    single_line: Collection[str] = (),
) -> ExtractProfile:
    """Write each raw table's shape, missing-value profile and first two rows to ``output_dir``."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        return stage(
            union_by_name(
                [
                    profiling.profile_missing_values({table: df}),
                    profiling.preview_tables({table: df}),
                ]
            )
        )

    combined_df = union_by_name(
        csv_files.map_manifest(
            spark, manifest, profile_table, EXTRACT_SCHEMAS, single_line
        ).values()
    )
    is_preview = F.col("record").isNotNull()
    reports = ExtractProfile(
        combined_df.filter(~is_preview).drop("record"),
        combined_df.filter(is_preview)["table_name", "record"],
    )
    return ExtractProfile(**replace_tables(spark, reports._asdict(), output_dir))


def clean_extract(
    spark: SparkSession,
    manifest: Mapping[str, str],
    output_dir: str,
    single_line: Collection[str] = (),
    compressed: bool = False,
) -> CleaningReport:
    """Write the eight cleaned tables as ``<table>_clean`` CSV, with audit reports under ``audit``.

    Duplicate rows are counted but not removed. ``rows_after`` is counted during the write, and is null for
    the category translation table, which is joined into products. ``compressed`` gzips the CSV part files.
    """
    raw_tables = csv_files.parsed_once(spark, manifest, EXTRACT_SCHEMAS, single_line)
    market = Marketplace.from_raw(raw_tables)
    clean_tables = market.tables() | {
        "reviews": cleaning.clean_stored_reviews(raw_tables["reviews"])
    }
    written_counts = csv_files.write_clean_tables(
        spark, clean_tables, output_dir, compressed
    )
    rows_after = first_match(
        (F.col("table_name") == table, n_rows)
        for table, n_rows in written_counts.items()
    )
    row_counts = profiling.count_duplicate_rows(raw_tables).withColumnRenamed(
        "n_rows", "rows_before"
    )
    reports = CleaningReport(
        row_counts.withColumn("rows_after", rows_after.cast("bigint")),
        profiling.value_counts(market.orders, "order_status"),
        profiling.count_nulls({"products": market.products}),
    )
    return CleaningReport(
        **replace_tables(spark, reports._asdict(), f"{output_dir}/audit")
    )


def convert_extract(
    spark: SparkSession,
    manifest: Mapping[str, str],
    data_dir: str,
    single_line: Collection[str] = (),
) -> None:
    """Convert the raw CSV files, without cleaning, to the Parquet tables that every ``run_<name>`` job reads."""
    raw_tables = csv_files.read_manifest(spark, manifest, single_line=single_line)
    replace_tables(
        spark,
        {get_raw_file_name(table): df for table, df in raw_tables.items()},
        data_dir,
    )


def infer_types(
    spark: SparkSession, manifest: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Infer column types for CSV tables with no declared schema, and return the column profile.

    In ``output_dir``, the profile is written to ``columns`` and each table, with numeric columns cast, under ``tables``.
    """
    raw_tables = csv_files.parsed_once(spark, manifest, dict.fromkeys(manifest, {}))
    types_df = profiling.union_table_results(
        {table: csv_types.infer_column_types(df) for table, df in raw_tables.items()}
    )
    profile_df = replace_table(types_df, f"{output_dir}/columns")

    def write_typed_table(table: str) -> None:
        typed_df = csv_types.cast_numeric_columns(
            raw_tables[table], profile_df.filter(F.col("table_name") == table)
        )
        replace_table(typed_df, f"{output_dir}/tables/{table}")

    run_concurrently(spark, write_typed_table, raw_tables)
    return profile_df


def round_trip_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write cleaned tables to CSV and read them back as a downstream consumer would."""
    csv_files.write_clean_tables(spark, tables, output_dir)
    return csv_files.read_clean_tables(spark, output_dir, tables)


def run_clean_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all raw tables, write them to Parquet and report the shape of each."""
    clean_tables = Marketplace.from_parquet(spark, data_dir).tables()
    return profiling.table_shapes(
        replace_tables(
            spark, clean_tables, output_dir or new_scratch_path(spark, "clean")
        )
    )


def run_csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all raw tables, write them to CSV and report the shape of each."""
    clean_tables = Marketplace.from_parquet(spark, data_dir).tables()
    return profiling.table_shapes(
        round_trip_csv(
            spark, clean_tables, output_dir or new_scratch_path(spark, "clean")
        )
    )


def run_clean_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip cleaned orders and reviews through CSV, then left join orders to reviews."""
    clean_tables = Marketplace.from_parquet(spark, data_dir).tables(
        ("orders", "reviews")
    )
    reloaded_tables = round_trip_csv(
        spark, clean_tables, output_dir or new_scratch_path(spark, "clean")
    )
    return (
        reloaded_tables["orders"]
        .join(reloaded_tables["reviews"], "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "order_purchase_timestamp",
            "order_estimated_delivery_date",
            "delay_days",
            "review_score",
            "review_comment_title",
            "review_comment_message",
            "review_answer_timestamp",
        )
    )
