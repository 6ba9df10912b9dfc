"""State management shared by the streaming jobs: deduplication and incremental aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.combine import filter_by_batch_keys
from marketloom.sources.batched_table import BATCH_COL, KeyedTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. ``current_timestamp`` is the batch timestamp, which is unchanged when a batch is replayed,
    so a row is new if and only if its first-seen and last-seen timestamps are equal.
    """
    grouped = stream.withColumn("_seen_at", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def totals_table(
    spark: SparkSession, path: str, keys: Mapping[str, str], measures: Mapping[str, str]
) -> KeyedTable:
    """Return a small table of running totals that is written as a full snapshot on every batch."""

    def sum_measures(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *(
                F.sum(name).alias(name)
                for name in df.columns
                if name not in (*key_cols, BATCH_COL)
            )
        )

    return KeyedTable(
        spark, path, {**keys, **measures}, list(keys), sum_measures, snapshot_every=1
    )


def materialize_static_side(df: DataFrame, path: str, key: str) -> DataFrame:
    """Materialize a job's static side, sorted by its unique key. It is computed only on the job's first start."""
    table = KeyedTable(df.sparkSession, path, dict(df.dtypes), [key])
    table.replace(0, df)
    return table.read()


@dataclass(frozen=True)
class IncrementalTotals:
    """Incrementally maintained totals over mutable entities, such as orders per status.

    Spark cannot re-aggregate a stream of updates, because an update does not include the row it replaces.
    The entities are therefore stored, and each batch retracts its entities' previous contribution from the
    totals and adds the new one. ``contribution`` maps entities to unaggregated rows of ``totals``, with every
    measure multiplied by their ``sign``. It also receives the columns of ``static``, a table from
    :func:`materialize_static_side`, which are null for unmatched entities. Only the batch's keys are read from
    ``entities`` and ``static``.
    """

    entities: KeyedTable
    totals: KeyedTable
    contribution: Callable[[DataFrame], DataFrame]
    static: DataFrame | None = None

    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        """Upsert a batch of new or changed entities and update the totals."""
        self.entities.commit(batch_id, batch_df)
        current = self.entities.rows_of(batch_id)
        previous = self.entities.rows_before(batch_id, current)
        signed_df = current.withColumn("sign", F.lit(1)).unionByName(
            previous.withColumn("sign", F.lit(-1))
        )
        if self.static is not None:
            (join_key,) = self.entities.keys
            signed_df = signed_df.join(
                filter_by_batch_keys(self.static, current, join_key), join_key, "left"
            )
        self.totals.commit(batch_id, self.contribution(signed_df))
