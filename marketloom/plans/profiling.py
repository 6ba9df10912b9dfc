"""Data profiling for any set of tables: shapes, null counts, duplicates and cardinality.

Tables are passed as a mapping from name to DataFrame. Every profile except the duplicate count scans each table once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.marketplace import Marketplace
from marketloom.operators.combine import union_by_name
from marketloom.operators.copies import split_duplicate_candidates
from marketloom.runtime import run_concurrently
from marketloom.sources.parquet import read_extract, read_raw

Tables = Mapping[str, DataFrame]

PREVIEW_ROWS = 2
# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14


def union_table_results(results: Tables) -> DataFrame:
    """Union per-table results, adding a leading ``table_name`` column."""
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )


def profile_tables(
    tables: Tables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to every table and union the results."""
    return union_table_results({name: profile_fn(df) for name, df in tables.items()})


def _column_metrics_expr(
    df: DataFrame, metrics_fn: Callable[[Column, str], Sequence[Column]]
) -> Column:
    """Build an array with one struct per column: its name and the aggregates from ``metrics_fn(column, dtype)``."""
    return F.array(
        *(
            F.struct(F.lit(name).alias("column_name"), *metrics_fn(df[index], dtype))
            for index, (name, dtype) in enumerate(df.dtypes)
        )
    )


def _shape_exprs(df: DataFrame) -> list[Column]:
    return [F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")]


def row_counts(tables: Tables, count_col: str = "n_rows") -> DataFrame:
    """Return each table's row count in a column named ``count_col``."""
    return profile_tables(tables, lambda df: df.agg(F.count("*").alias(count_col)))


def table_shapes(tables: Tables) -> DataFrame:
    """Return the row and column counts of each table."""
    return profile_tables(tables, lambda df: df.agg(*_shape_exprs(df)))


def run_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the raw tables."""
    return table_shapes(read_extract(spark, data_dir))


def profile_missing_values(tables: Tables) -> DataFrame:
    """Return null count and table shape per column with nulls. Tables without nulls get one row with a null ``column_name``."""

    def profile_nulls(df: DataFrame) -> DataFrame:
        null_counts = _column_metrics_expr(
            df, lambda column, _: [(F.count("*") - F.count(column)).alias("n_nulls")]
        )
        columns_with_nulls = F.filter("nulls", lambda metrics: metrics.n_nulls > 0)
        return df.agg(*_shape_exprs(df), null_counts.alias("nulls")).select(
            "n_rows", "n_columns", F.inline_outer(columns_with_nulls)
        )

    return profile_tables(tables, profile_nulls).select(
        "table_name",
        "column_name",
        "n_rows",
        "n_columns",
        F.zeroifnull("n_nulls").alias("n_nulls"),
    )


def count_nulls(tables: Tables) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    return (
        profile_missing_values(tables)
        .filter(F.col("n_nulls") > 0)
        .select("table_name", "column_name", "n_nulls")
    )


def run_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the raw tables and in the cleaned products."""
    raw = read_extract(spark, data_dir)
    return count_nulls({**raw, "products_clean": Marketplace.from_raw(raw).products})


def preview_tables(
    tables: Tables, n: int = PREVIEW_ROWS, repeatable: bool = False
) -> DataFrame:
    """Return ``n`` rows of each table as JSON in a ``record`` column.

    By default this takes the first rows Spark reads, which is cheap. ``repeatable`` sorts by all
    columns first for a deterministic result, at the cost of a full scan.
    """

    def preview(df: DataFrame) -> DataFrame:
        row_struct = F.struct("*")
        preview_df = (df.orderBy(*df.columns) if repeatable else df).limit(n)
        return preview_df.select(
            F.to_json(row_struct, {"ignoreNullFields": "false"}).alias("record")
        )

    return profile_tables(tables, preview)


def run_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first two rows of each raw table, sorted by all columns."""
    return preview_tables(read_extract(spark, data_dir), repeatable=True)


def count_duplicate_rows(tables: Tables) -> DataFrame:
    """Return ``n_rows`` and ``n_duplicates`` (occurrences after the first) per table, treating nulls as equal.

    Rows are compared exactly, but full rows are shuffled only when their hash matches another row's.
    """

    def count_duplicates(name: str) -> DataFrame:
        df = tables[name]
        columns = [df[index] for index in range(len(df.columns))]
        _, duplicate_candidates = split_duplicate_candidates(df, columns)
        duplicate_counts = (
            duplicate_candidates.groupBy(*columns)
            .agg((F.count("*") - 1).alias("_copies"))
            .select("_copies")
        )
        counts = union_by_name([df.agg(F.count("*").alias("n_rows")), duplicate_counts])
        return counts.agg(
            *(F.zeroifnull(F.sum(count_col)) for count_col in counts.columns)
        ).toDF("n_rows", "n_duplicates")

    return union_table_results(
        run_concurrently(
            next(iter(tables.values())).sparkSession, count_duplicates, tables
        )
    )


def run_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the raw tables."""
    return count_duplicate_rows(read_extract(spark, data_dir)).drop("n_rows")


def cleaning_audit(raw: Tables, cleaned: Tables) -> DataFrame:
    """Return each cleaned table's row count before and after cleaning."""
    raw_counts = row_counts({name: raw[name] for name in cleaned}, "rows_before")
    return raw_counts.join(row_counts(cleaned, "rows_after"), "table_name")


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many rows cleaning removes."""
    raw = read_extract(spark, data_dir)
    return cleaning_audit(raw, Marketplace.from_raw(raw).tables())


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count occurrences of each non-null value, most frequent first."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
    )


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per status."""
    return value_counts(read_raw(spark, data_dir, "orders"), "order_status")


def approx_column_profile(tables: Tables) -> DataFrame:
    """Return each column's non-null count, approximate distinct count and, for strings, maximum length.

    Map tasks emit only fixed-size sketches, so this costs one scan and a negligible shuffle.
    """

    def build_metrics(column: Column, dtype: str) -> list[Column]:
        # Hash the values first: HLL sketches do not support decimals or doubles, and they skip empty strings.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
        )
        max_length = (
            F.max(F.length(column)) if dtype == "string" else F.lit(None).cast("int")
        )
        return [
            F.count(column).alias("n_values"),
            F.least(F.hll_sketch_estimate(sketch), F.count(column)).alias(
                "approx_distinct"
            ),
            max_length.alias("max_length"),
        ]

    profiles = profile_tables(
        tables,
        lambda df: df.agg(_column_metrics_expr(df, build_metrics).alias("columns")),
    )
    return profiles.select("table_name", F.inline("columns"))


def run_approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column to identify candidate keys and data quality issues."""
    return approx_column_profile(read_extract(spark, data_dir))
