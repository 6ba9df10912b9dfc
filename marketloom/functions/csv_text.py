"""Expressions for parsing CSV records, fields and missing-value markers in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.functions.sql_text import raise_error_sql, literal, quoted

# Missing-value markers written by spreadsheets and data tools. A field must match exactly.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_RECORD_PATTERN = rf"\G({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def missing_as_null(col_name: str) -> Column:
    """Replace empty fields and missing-value markers with null."""
    return F.expr(
        f"if({quoted(col_name)} IN ({', '.join(map(literal, MISSING_MARKERS))}), NULL, {quoted(col_name)})"
    )


def parse_number(col_name: str, dtype: str) -> Column:
    """Cast a string column to the numeric type ``dtype``, failing the job on invalid values.

    Integers may be formatted like '8.0', as many tools write them in columns with missing values.
    """
    text_sql = quoted(col_name)
    if dtype in ("int", "bigint"):
        text_sql = rf"if(contains({text_sql}, '.'), regexp_replace({text_sql}, r'(?<=\d)\.0*\z', ''), {text_sql})"
    cast_sql = f"coalesce(try_cast({text_sql} AS {dtype}), {raise_error_sql(col_name, 'number')})"
    return F.expr(f"if({quoted(col_name)} IS NULL, NULL, {cast_sql})")


def split_records(csv_text: Column) -> Column:
    """Split CSV text into records, header first, skipping blank lines and preserving quoted line breaks."""
    return F.array_remove(F.regexp_extract_all(csv_text, F.lit(_RECORD_PATTERN), 1), "")


def is_incomplete_record(line: Column) -> Column:
    """Check whether a record's first line has an unclosed quoted field or a non-trailing carriage return."""
    unclosed_pattern = rf'\A(?:(?:{_QUOTED_PATTERN}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
    return (line.contains('"') & line.rlike(unclosed_pattern)) | (
        line.contains("\r") & line.rlike(r"\r(?!\z)")
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
