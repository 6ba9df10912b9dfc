"""Load cleaned tables into a warehouse and reconcile row counts."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketloom.errors import IntegrityError
from marketloom.marketplace import Marketplace
from marketloom.plans import profiling
from marketloom.runtime import run_concurrently
from marketloom.schemas import CLEAN_SCHEMAS
from marketloom.sources import csv_files
from marketloom.sources.warehouse import CatalogWarehouse, Warehouse

_VERIFICATION_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "rows_sent": pa.int64(),
        "rows_stored": pa.int64(),
        "matches": pa.bool_(),
        "n_time_columns": pa.int32(),
    }
)


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    """Overwrite each table independently. There is no transaction across tables."""
    run_concurrently(spark, lambda name: warehouse.replace(name, tables[name]), tables)


def verify_load(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each table's source and target row counts, whether they match, and its stored timestamp column count.

    Counts are computed eagerly so the result reflects this load and not a later one. Pass ``counts``
    to reuse row counts already computed for ``tables``.
    """

    def verify_table(name: str) -> dict:
        n_source = counts[name] if counts else tables[name].count()
        n_target = warehouse.count(spark, name).first().rows_stored
        n_ts_cols = sum(
            dtype.startswith("timestamp")
            for _, dtype in warehouse.read(spark, name).dtypes
        )
        return dict(
            zip(
                _VERIFICATION_SCHEMA.names,
                (name, n_source, n_target, n_source == n_target, n_ts_cols),
                strict=True,
            )
        )

    results = run_concurrently(spark, verify_table, tables)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(results.values()), _VERIFICATION_SCHEMA)
    )


def require_matching_counts(verification_df: DataFrame) -> None:
    """Raise ``IntegrityError`` if :func:`verify_load` found a row count mismatch."""
    if mismatches := verification_df.filter(~F.col("matches")).collect():
        details = ", ".join(
            f"{row.table_name} ({row.rows_sent} sent, {row.rows_stored} stored)"
            for row in mismatches
        )
        raise IntegrityError(f"Stored row counts differ from those sent: {details}")


def load_warehouse(
    spark: SparkSession, clean_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the warehouse tables with typed data from the eight cleaned CSV outputs, and return the verification.

    All files are first parsed in a dry run, so a malformed file leaves every existing table unchanged.
    """
    tables = csv_files.read_clean_tables(spark, clean_dir)
    counts = run_concurrently(spark, lambda name: _count_parsed(tables[name]), tables)
    publish_tables(spark, tables, warehouse)
    return verify_load(spark, tables, warehouse, counts)


def _count_parsed(df: DataFrame) -> int:
    """Count rows while evaluating every column, so type errors that ``count()`` would skip fail the job."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("records")).write.format("noop").mode(
        "overwrite"
    ).save()
    return observation.get["records"]


def store_cleaned_tables(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = tuple(CLEAN_SCHEMAS),
    warehouse: Warehouse | None = None,
) -> Warehouse:
    """Clean raw Parquet tables and load them into a warehouse (a new one by default), skipping the intermediate CSV."""
    warehouse = warehouse or CatalogWarehouse.scratch(spark)
    publish_tables(
        spark, Marketplace.from_parquet(spark, data_dir).tables(tables), warehouse
    )
    return warehouse


def run_table_sink(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the cleaned tables into a warehouse and report the shape of each stored table."""
    warehouse = store_cleaned_tables(spark, data_dir, warehouse=warehouse)
    return profiling.table_shapes(Marketplace.from_warehouse(spark, warehouse).tables())


def run_load_verification(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the cleaned tables into a warehouse and compare source and target row counts."""
    warehouse = store_cleaned_tables(spark, data_dir, warehouse=warehouse)
    return verify_load(
        spark, Marketplace.from_parquet(spark, data_dir).tables(), warehouse
    )
