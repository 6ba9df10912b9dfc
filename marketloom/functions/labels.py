"""Labels and bins from ordered rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the label of the first matching ``(condition, label)`` rule. Null conditions count as false."""
    (condition, label), *remaining_rules = rules
    case_expr = F.when(condition, label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def bin_number(value: Column, edges: Sequence[Decimal | float]) -> Column:
    """Return 1 plus the number of edges strictly below the value, so ties share a bin. Nulls are preserved.

    A decimal value needs enough spare precision for the edges: at precision 38, Spark rounds them.
    """
    edges_below = sum(((value > F.lit(edge)).cast("int") for edge in edges), F.lit(0))
    return F.when(value.isNotNull(), 1 + edges_below)


def delivery_bucket(delay_days: Column, late_days: int = 7) -> Column:
    """Bucket a delay as on time, up to ``late_days`` late, or later. Labels sort in that order."""
    return first_match(
        [
            (delay_days <= 0, "1. On time / early"),
            (delay_days <= late_days, f"2. Late 1-{late_days} days"),
            (delay_days > late_days, f"3. Late {late_days + 1}+ days"),
        ]
    )
