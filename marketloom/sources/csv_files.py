"""Read and write CSV files with headers, preserving free text, timestamps and numbers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketloom.errors import MissingColumnsError, MissingInputError
from marketloom.functions.csv_text import (
    is_incomplete_record,
    missing_as_null,
    parse_number,
)
from marketloom.functions.times import parse_time
from marketloom.runtime import TABLE_COMPRESSION, run_concurrently, stage
from marketloom.schemas import CLEAN_SCHEMAS, EXTRACT_SCHEMAS, TIMESTAMP_TYPE
from marketloom.sources import files
from marketloom.sources.csv_records import parse_lines, read_lines
from marketloom.sources.csv_types import infer_column_types, cast_numeric_columns

# Quotes inside a field are escaped by doubling. Backslashes and surrounding whitespace are preserved.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Without charToEscapeQuoteEscaping, the reader treats NUL as an escape character and drops it from the text.
_READ_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}
# Gzip is not splittable, so each compressed part file is read by a single task.
RECORDS_PER_COMPRESSED_PART = 250_000

Schemas = Mapping[str, Mapping[str, str]]


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> int:
    """Overwrite ``path`` with CSV part files, each with a header, and return the record count.

    Sort order is preserved in part file name order. ``compressed`` enables gzip, which all readers here support.
    """
    files.require_replaceable(rows.sparkSession, path)
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("records")).write.mode(
        "overwrite"
    )
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=RECORDS_PER_COMPRESSED_PART
        )
    writer.options(**_DIALECT_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(
        path
    )
    return observation.get["records"]


def read_csv_text(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV file or directory as string columns, converting empty fields and missing-value markers to null.

    LF and CRLF line endings may be mixed. A record that does not match the header fails the job. Large files are read
    in parallel unless gzipped. An initial scan checks for multiline fields; if there are any, records are reassembled
    from lines and quotes are allowed only in quoted fields. Set ``line_breaks=False`` to skip that scan.
    """
    raw_df = spark.read.options(**_DIALECT_OPTIONS, **_READ_OPTIONS).csv(path)
    if (
        line_breaks
        and not (lines_df := read_lines(spark, path))
        .filter(is_incomplete_record(F.col("line")))
        .isEmpty()
    ):
        raw_df = parse_lines(lines_df, raw_df.columns)
    return raw_df.withColumns({name: missing_as_null(name) for name in raw_df.columns})


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or directory and cast ``columns`` to their declared types, matching by header name.

    Extra columns pass through as strings, and a value that cannot be cast fails the job. If ``columns`` is
    omitted, numeric types are inferred for columns that contain only numbers.
    """
    raw_df = read_csv_text(spark, path, line_breaks)
    if columns is None:
        raw_df = stage(raw_df)
        return cast_numeric_columns(raw_df, infer_column_types(raw_df))
    if missing_columns := [name for name in columns if name not in raw_df.columns]:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    conversions = {
        name: parse_time(name) if dtype == TIMESTAMP_TYPE else parse_number(name, dtype)
        for name, dtype in columns.items()
        if dtype != "string"
    }
    return raw_df.withColumns(conversions)


def map_manifest(
    spark: SparkSession,
    manifest: Mapping[str, str],
    action: Callable[[str, DataFrame], DataFrame],
    schemas: Schemas = EXTRACT_SCHEMAS,
    single_line: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Read the tables in a manifest concurrently and call ``action`` with each table's name and DataFrame.

    A manifest maps table names to paths; all missing paths are reported at once. ``single_line`` lists the tables
    known to have no multiline fields. Column types are inferred for tables not in ``schemas``.
    """
    if missing_inputs := [
        f"{table} ({path})"
        for table, path in manifest.items()
        if not files.exists(spark, path)
    ]:
        raise MissingInputError(f"Missing CSV input: {', '.join(missing_inputs)}")

    def process_table(table: str) -> DataFrame:
        return action(
            table,
            read_csv(
                spark, manifest[table], schemas.get(table), table not in single_line
            ),
        )

    return run_concurrently(spark, process_table, manifest)


def read_manifest(
    spark: SparkSession,
    manifest: Mapping[str, str],
    schemas: Schemas = EXTRACT_SCHEMAS,
    single_line: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Read tables via :func:`map_manifest` without transforming them. Each Spark action parses the CSV again."""
    return map_manifest(spark, manifest, lambda _, rows: rows, schemas, single_line)


def parsed_once(
    spark: SparkSession,
    manifest: Mapping[str, str],
    schemas: Schemas = EXTRACT_SCHEMAS,
    single_line: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Stage a manifest's tables as Parquet for the application's lifetime, so repeated reads skip CSV parsing."""
    return map_manifest(
        spark,
        manifest,
        lambda _, rows: stage(rows, TABLE_COMPRESSION),
        schemas,
        single_line,
    )


def build_extract_manifest(
    folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map each of the nine raw tables to ``<table>.csv`` in ``folder``, unless ``file_names`` overrides the name."""
    return {
        table: f"{folder}/{(file_names or {}).get(table, f'{table}.csv')}"
        for table in EXTRACT_SCHEMAS
    }


def build_clean_manifest(
    folder: str, tables: Collection[str] = tuple(CLEAN_SCHEMAS)
) -> dict[str, str]:
    """Map each cleaned table to ``<table>_clean`` in ``folder``."""
    return {table: f"{folder}/{table}_clean" for table in tables}


def write_clean_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    compressed: bool = False,
) -> dict[str, int]:
    """Export cleaned tables as CSV, overwriting existing output, and return the record count per table."""
    paths = build_clean_manifest(folder, tables)
    return run_concurrently(
        spark, lambda table: write_csv(tables[table], paths[table], compressed), tables
    )


def read_clean_tables(
    spark: SparkSession, folder: str, tables: Collection[str] = tuple(CLEAN_SCHEMAS)
) -> dict[str, DataFrame]:
    """Read the output of :func:`write_clean_tables`, restoring timestamp and numeric types."""
    return read_manifest(spark, build_clean_manifest(folder, tables), CLEAN_SCHEMAS)
