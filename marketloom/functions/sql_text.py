"""SQL string helpers for expressions that jobs apply to every column of many tables.

A SQL string needs one JVM call, whereas the same expression built from ``Column`` methods needs dozens.
"""

from __future__ import annotations


def quoted(name: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raise_error_sql(name: str, expected: str) -> str:
    """Build a SQL expression that fails the job, reporting the column name and its invalid value."""
    return (
        f"raise_error({literal(f'Invalid {expected} in {name}: ')} || {quoted(name)})"
    )
