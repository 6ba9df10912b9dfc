"""Working out the types of CSV columns that nobody has declared, from all their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.sql_text import literal, quoted

# A column is of the first kind that fits all its values.
KINDS = ("empty", "whole", "number", "text")
TYPES = {"whole": "bigint", "number": "double"}

_WHOLE = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def column_kinds(text: DataFrame) -> DataFrame:
    """Each text column's ``position`` from 1, its ``kind``, its values and nulls, and its extremes if it is numeric.

    A whole number fits 64 bits, and spaces around a number are ignored. Times are text. It takes one pass.
    """

    def profile(position: int, name: str) -> str:
        value = quoted(name)
        rank = f"""coalesce(max(CASE
            WHEN {value} IS NULL THEN 0
            WHEN {value} RLIKE r'{_WHOLE}' AND try_cast({value} AS bigint) IS NOT NULL THEN 1
            WHEN {value} RLIKE r'{_NUMBER}' THEN 2
            ELSE 3 END), 0)"""
        number = f"if({value} RLIKE r'{_NUMBER}', double({value}), NULL)"
        return f"""struct(
            {literal(name)} AS column_name, {position} AS position,
            array({", ".join(map(literal, KINDS))})[{rank}] AS kind,
            count({value}) AS n_values, count(*) - count({value}) AS n_nulls,
            if({rank} < 3, min({number}), NULL) AS min_value, if({rank} < 3, max({number}), NULL) AS max_value)"""

    profiles = ", ".join(
        profile(position, name) for position, name in enumerate(text.columns, 1)
    )
    return text.agg(F.expr(f"array({profiles})").alias("profiles")).select(
        F.inline("profiles")
    )


def with_kinds(text: DataFrame, kinds: DataFrame) -> DataFrame:
    """The table with numbers in the columns that its :func:`column_kinds` found to be numeric."""
    numeric = (
        kinds.filter(F.col("kind").isin(*TYPES)).select("column_name", "kind").collect()
    )
    return text.withColumns(
        {name: F.col(quoted(name)).cast(TYPES[kind]) for name, kind in numeric}
    )
