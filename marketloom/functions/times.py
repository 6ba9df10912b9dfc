"""Timezone-naive timestamp expressions. Days are always 24 hours, and the session time zone has no effect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.sql_text import raise_error_sql, quoted
from marketloom.schemas import TIMESTAMP_TYPE

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Accepted formats: '2018-03-25 14:05:09' and '2018-03-25' (parsed as midnight).
_TIME_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def _try_parse_time_sql(col_name: str) -> str:
    return f"if({quoted(col_name)} RLIKE r'{_TIME_TEXT}', try_cast({quoted(col_name)} AS {TIMESTAMP_TYPE}), NULL)"


def try_parse_time(col_name: str) -> Column:
    """Parse a string column as a timestamp, returning null for invalid values or unsupported formats."""
    return F.expr(_try_parse_time_sql(col_name))


def is_invalid_time(col_name: str) -> Column:
    """Check whether a string value is non-null and cannot be parsed as a timestamp."""
    return F.expr(
        f"{quoted(col_name)} IS NOT NULL AND {_try_parse_time_sql(col_name)} IS NULL"
    )


def parse_time(col_name: str) -> Column:
    """Parse a string column as a timestamp, preserving nulls and failing the job on invalid values."""
    # The fallback literal is unreachable. It tells Catalyst that non-null input never yields null, so an
    # IS NOT NULL filter on the timestamp is evaluated on the source string and pushed down to the scan.
    ts_sql = f"coalesce({_try_parse_time_sql(col_name)}, {raise_error_sql(col_name, 'time text')}, TIMESTAMP_NTZ '1970-01-01')"
    return F.expr(f"if({quoted(col_name)} IS NULL, NULL, {ts_sql})")


def midnight(day: date) -> Column:
    """Return the start of a calendar day as a timezone-naive timestamp."""
    return F.lit(day.isoformat()).cast(TIMESTAMP_TYPE)


def latest_time(df: DataFrame, col_name: str) -> Column:
    """Eagerly compute the maximum timestamp in a column and return it as a literal."""
    return F.lit(df.agg(F.max(col_name).cast("string")).first()[0]).cast(TIMESTAMP_TYPE)


def days(n_days: int) -> Column:
    """Return an interval of ``n_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(n_days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds with microsecond precision, negative if ``end`` is before ``start``."""
    return (end - start).cast("decimal(18,6)")


def _microseconds_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def hours_between(start: Column, end: Column) -> Column:
    """Return elapsed time in fractional hours."""
    return _microseconds_between(start, end) / (SECONDS_PER_HOUR * 1e6)


def whole_days_between(start: Column, end: Column) -> Column:
    """Return elapsed time floored to days: 23 hours gives 0, and -1 hour gives -1."""
    return F.floor(_microseconds_between(start, end) / (SECONDS_PER_DAY * 1e6))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format the calendar month as a string such as '2018-03'."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)
