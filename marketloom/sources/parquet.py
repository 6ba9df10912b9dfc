"""Parquet I/O for raw tables and results. Each raw table is a ``raw_<table>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.sql_text import quoted
from marketloom.runtime import run_concurrently
from marketloom.schemas import EXTRACT_SCHEMAS, RAW_SCHEMAS, to_ddl
from marketloom.sources import files

DEFAULT_BYTES_PER_BATCH = 64 * 1024**3


def get_raw_file_name(table: str) -> str:
    """Return the file name of a raw table or feed within the data directory."""
    return f"raw_{table}.parquet"


def read_raw(
    spark: SparkSession, data_dir: str, table: str, further_columns: bool = False
) -> DataFrame:
    """Read a raw table or feed with its declared schema, or with the file schema if ``further_columns`` is set."""
    reader = (
        spark.read if further_columns else spark.read.schema(to_ddl(RAW_SCHEMAS[table]))
    )
    return reader.parquet(f"{data_dir}/{get_raw_file_name(table)}")


def read_extract(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the nine raw tables, keyed by table name."""
    return {table: read_raw(spark, data_dir, table) for table in EXTRACT_SCHEMAS}


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a raw table or feed as a file stream with size-limited micro-batches."""
    # A file stream requires a directory or glob; the braces form a glob that also matches a single file.
    path_glob = f"{data_dir}/{{{get_raw_file_name(table)}}}"
    return (
        spark.readStream.schema(to_ddl(RAW_SCHEMAS[table]))
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path_glob)
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    files.require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )


def replace_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Concurrently overwrite each table at ``<folder>/<name>`` and return the stored tables."""
    return run_concurrently(
        spark, lambda name: replace_table(tables[name], f"{folder}/{name}"), tables
    )
