"""Compare Spark results with DuckDB's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.entry_points import with_cleaned_views, load_sql_definitions

Result = DataFrame | pa.Table


def query_duckdb(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def query_cleaned_views(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL statement that may use the cleaned views and return a pandas DataFrame."""
    return query_duckdb(with_cleaned_views(statement), data_dir).to_pandas()


def run_sql_definition(job: str, data_dir: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB to get its expected result."""
    return query_duckdb(load_sql_definitions()[job], data_dir)


def as_arrow(result: Result) -> pa.Table:
    """Collect a result as an Arrow table, which avoids converting timestamps to Python's local time zone."""
    return result if isinstance(result, pa.Table) else result.toArrow()


def rows_of(result: Result) -> list[tuple]:
    """Return the rows as tuples, preserving their order."""
    return list(
        zip(*(column.to_pylist() for column in as_arrow(result).columns), strict=True)
    )


def sorted_rows(result: Result) -> list[tuple]:
    """Return the rows sorted by non-float columns, then by float columns, with nulls last."""
    table = as_arrow(result)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return rows_of(table.sort_by([(field.name, "ascending") for field in sort_fields]))


def assert_same_table(actual: Result, expected: Result) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual_table = as_arrow(actual)
    expected_table = as_arrow(expected)
    assert _columns(actual_table) == _columns(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(actual_table), sorted_rows(expected_table), strict=True
    ):
        assert all(
            map(_is_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _is_same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
