"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in a single task. This module counts each value,
sums the counts per fixed-width band of the value range, and sorts only the few bands that contain a target
rank. A task processes either one row per band or the distinct values of one band.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.combine import lookup_join

QUINTILE_SHARES = (0.2, 0.4, 0.6, 0.8)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    band_width: int,
    interpolate: bool = True,
) -> DataFrame:
    """Return the keys and a ``quantiles`` array, ordered like ``probabilities``, for each group with non-null values.

    ``value_col`` must be an integer or decimal column, and nulls are ignored. The quantiles are exact decimals,
    linearly interpolated between adjacent values. If ``interpolate`` is false, each is the smallest value
    whose cumulative proportion is at least the requested probability. ``band_width`` does not affect the
    result; choose it so that a band can hold about 100,000 distinct values.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
        .withColumn("_band", F.floor(F.col(value_col).cast("double") / band_width))
    )
    ranks = [
        _quantile_rank(probability, F.col("_size"), interpolate)
        for probability in probabilities
    ]
    bands = _find_bands_for_ranks(counts, keys, ranks)

    band_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = lookup_join(counts, bands, [*keys, "_band"], match_nulls=True).withColumn(
        "_reached", F.col("_below_band") + F.sum("_count").over(band_window)
    )

    def compute_quantile(rank: Column) -> Column:
        lower = F.min(F.when(F.col("_reached") >= F.floor(rank), F.col(value_col)))
        upper = F.min(F.when(F.col("_reached") >= F.ceil(rank), F.col(value_col)))
        # Cast explicitly, or Spark's type coercion for the array would round off the digits that interpolation adds.
        return (lower + (upper - lower) * (rank % 1)).cast("decimal(38,12)")

    quantiles = F.array(*(compute_quantile(rank) for rank in ranks))
    return (
        ranked.groupBy(*keys, "_size").agg(quantiles.alias("quantiles")).drop("_size")
    )


def _quantile_rank(probability: float, size: Column, interpolate: bool) -> Column:
    """Return the 1-based rank of a quantile among ``size`` sorted values, using exact decimal arithmetic."""
    exact_probability = F.lit(Decimal(str(probability)))
    if interpolate:
        return 1 + exact_probability * (size - 1)
    return F.greatest(F.ceil(exact_probability * size), F.lit(1))


def _find_bands_for_ranks(
    counts: DataFrame, keys: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Return the bands with a value at or adjacent to a target rank, with the group size and count in lower bands."""
    group_window = Window.partitionBy(*keys)
    lower_bands = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bands = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_in_band"))
        .withColumn("_below_band", F.zeroifnull(F.sum("_in_band").over(lower_bands)))
        .withColumn("_size", F.sum("_in_band").over(group_window))
    )
    offset = F.col("_below_band")
    band_count = F.col("_in_band")
    return bands.filter(
        F.exists(
            F.array(*ranks),
            lambda rank: (rank > offset) & (rank < offset + band_count + 1),
        )
    )
