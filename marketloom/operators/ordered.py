"""Running totals, row numbers and ranks for groups of any size.

A window function sorts each group in a single task. This module range-partitions the rows into slices first.
Windows run within each slice, and a table with one row per group and slice supplies the totals of
preceding slices as offsets, so no task ever holds more than one slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketloom.operators.combine import lookup_join
from marketloom.runtime import materialize

_SLICE_COL = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within their groups and range-partitioned into consecutive slices.

    ``order`` must break ties between rows whose results would differ. If ``keys`` is empty, the
    whole table is one group. Null is treated as a regular key value.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Range-partition the rows into slices of roughly equal size.

        Spark samples the data to choose range boundaries, so the slices are checkpointed: every later read,
        including a retry after executor loss, must see the same boundaries.
        """
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COL, F.spark_partition_id()
        )
        return cls(materialize(sliced), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop(_SLICE_COL)

    def with_running_totals(self, **amounts: Column) -> OrderedGroups:
        """Add an inclusive running total per group for each amount, named by its keyword. Amounts must be non-null."""
        preceding_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = self._per_slice(
            *(
                F.sum(F.sum(amount)).over(preceding_slices).alias(f"_carried_{name}")
                for name, amount in amounts.items()
            )
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.zeroifnull(f"_carried_{name}") + F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        }
        return self._extended(offsets, totals)

    def with_position(self, output_col: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self.with_running_totals(**{output_col: F.lit(1)})

    def with_previous(self, output_col: str, value: Column) -> OrderedGroups:
        """Add ``value`` lagged by one row, or null for a group's first row. ``order`` must be column names."""
        last_value = F.max_by(value, F.struct(*self.order))
        carryover = self._per_slice(
            F.lag(last_value).over(self._across_slices).alias("_carried")
        )
        is_first_in_slice = F.row_number().over(self._within_slice) == 1
        previous = F.when(is_first_in_slice, F.col("_carried")).otherwise(
            F.lag(value).over(self._within_slice)
        )
        return self._extended(carryover, {output_col: previous})

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COL).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COL)

    def _per_slice(self, *agg_exprs: Column) -> DataFrame:
        """Return aggregates for groups that continue from an earlier slice. Only a slice's first group can do so."""
        is_continuation = F.row_number().over(self._across_slices) > 1
        aggregated = self.sliced.groupBy(*self.keys, _SLICE_COL).agg(
            is_continuation.alias("_continues"), *agg_exprs
        )
        return aggregated.filter("_continues").drop("_continues")

    def _extended(
        self, carryover: DataFrame, columns: dict[str, Column]
    ) -> OrderedGroups:
        join_keys = [*self.keys, _SLICE_COL]
        temp_cols = [name for name in carryover.columns if name not in join_keys]
        # Safe to broadcast at any data size: there are fewer carryover rows than shuffle partitions.
        joined = lookup_join(
            self.sliced, F.broadcast(carryover), join_keys, "left", match_nulls=True
        )
        return replace(self, sliced=joined.withColumns(columns).drop(*temp_cols))


def with_rank(
    df: DataFrame, keys: Sequence[str], measure_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its group, with gaps after ties. ``df`` is read twice."""
    value_counts = df.groupBy(*keys, measure_col).agg(F.count("*").alias("_tied"))
    cumulative = OrderedGroups.of(
        value_counts, keys, [F.col(measure_col).desc()]
    ).with_running_totals(_reached=F.col("_tied"))
    ranks = cumulative.rows.select(
        *keys, measure_col, (F.col("_reached") - F.col("_tied") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, [*keys, measure_col], match_nulls=True)
