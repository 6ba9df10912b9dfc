"""Top-N selection over a whole table or per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based rank in ``position``.

    Spark applies the window group limit in each map task before the shuffle, so even a heavily
    skewed key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(F.col("position") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first full row per key. As in :func:`top_n_per_key`, the limit is applied before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def build_ranking_order(measure: str, tiebreaker: str) -> list[Column]:
    """Build the ranking sort order: ``measure`` descending with nulls first, then ``tiebreaker`` with nulls last."""
    return [F.col(measure).desc_nulls_first(), F.col(tiebreaker).asc_nulls_last()]


def top_n_with_total(totals: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    """Return the top ``n`` keys by ``measure``, with the measure's sum over all keys in ``grand_total``.

    ``totals`` must have one row per key, and its other columns must be numeric. The grand total passes
    through the top-N selection as an extra rollup row, so the input is computed once and only the
    selected ``n + 1`` rows end up in a single partition.
    """
    order_by = build_ranking_order(measure, key)
    sums = [F.sum(name).alias(name) for name in totals.columns if name != key]
    is_total = F.col("_is_total")
    return (
        totals.rollup(key)
        .agg((F.grouping(key) == 1).alias("_is_total"), *sums)
        .orderBy(is_total.desc(), *order_by)
        .limit(n + 1)
        .withColumn(
            "grand_total",
            F.max(F.when(is_total, F.col(measure))).over(Window.partitionBy()),
        )
        .filter(~is_total)
        .drop("_is_total")
        .orderBy(*order_by)
    )
