"""Parse and run multi-statement SQL scripts, such as those maintained by analysts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_COMMENT_PATTERN = r"--[^\n]*+|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
_STATEMENT_PATTERN = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])++", re.DOTALL
)
_PREAMBLE_PATTERN = re.compile(rf"(?:{_COMMENT_PATTERN}|\s)*+", re.DOTALL)
_HEADING_PATTERN = re.compile(rf"--[ \t]*(\w+):[^\n]*+|{_COMMENT_PATTERN}", re.DOTALL)


def parse_named_statements(script: str) -> dict[str, str]:
    """Split a script into named statements on semicolons outside quotes and comments.

    Each statement is named after the last preceding comment like ``-- Q1: ...``, falling back to its position.
    """
    statements: dict[str, str] = {}
    for segment in _STATEMENT_PATTERN.findall(script):
        start = _PREAMBLE_PATTERN.match(segment).end()
        if statement := segment[start:].strip():
            headings = [
                heading
                for heading in _HEADING_PATTERN.findall(segment[:start])
                if heading
            ]
            name = headings[-1] if headings else f"statement_{len(statements) + 1}"
            if name in statements:
                raise ValueError(f"Two statements are named {name}")
            statements[name] = statement
    return statements


def run_script(spark: SparkSession, script: str) -> dict[str, DataFrame]:
    """Run statements in order and return results by name, omitting those with no result set (e.g. ``CREATE VIEW``)."""
    results = {
        name: spark.sql(statement)
        for name, statement in parse_named_statements(script).items()
    }
    return {name: df for name, df in results.items() if df.columns}
