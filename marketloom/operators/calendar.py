"""Gap filling for daily or monthly time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    end_period: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Fill each series from its first period through ``end_period``, setting measures to 0 for missing periods.

    ``df`` must have at most one row per key and period. ``period_col`` holds a date or an integer period
    index, so the calendar bounds the length of a series. Periods after ``end_period`` are dropped.
    """
    period = F.col(period_col)
    gap_end = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col)) - 1
    ranges = df.withColumn("_last", end_period).withColumn(
        "_until", F.least(gap_end, F.col("_last"))
    )
    filled = ranges.filter(period <= F.col("_until")).withColumn(
        "_step", F.explode(F.sequence(period_col, "_until"))
    )
    return filled.select(
        *keys,
        F.col("_step").alias(period_col),
        *(
            F.when(F.col("_step") == period, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
