"""Parquet tables with exactly-once commits, keyed by batch ID.

Each batch is written to its own directory and is committed only once Spark writes the success marker.
A failed write therefore leaves the last committed state readable, and a batch replayed after a restart
is detected by its ID. Files that a reader may be using are never overwritten.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.sql_text import quoted
from marketloom.operators.combine import lookup_join, filter_by_batch_keys
from marketloom.operators.leaders import first_per_key
from marketloom.schemas import to_ddl
from marketloom.sources import files

# Tracks each row's source batch ID during a merge.
BATCH_COL = "_batch"

_CHANGES, _SNAPSHOT = "batch", "snapshot"
_BATCH_DIR_PATTERN = re.compile(rf"(\d+)-({_CHANGES}|{_SNAPSHOT})")

MergeStrategy = Callable[[DataFrame, Sequence[str]], DataFrame]


def keep_latest_version(version: Column) -> MergeStrategy:
    """Return a merge strategy that keeps the row with the highest ``version`` per key, regardless of batch."""
    return lambda df, keys: first_per_key(df, keys, [version.desc()])


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Assumes a single writer that commits batches in ascending ID order."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return next((batch_id for batch_id, _ in self._complete_folders()), -1)

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch idempotently. An earlier failed batch that was not retried is committed as empty."""
        last_committed_id = self.last_batch()
        if batch_id <= last_committed_id:
            return
        last_started_id = next(
            (started_id for started_id, _ in self._folders()), last_committed_id
        )
        if last_committed_id < last_started_id < batch_id:
            self._write(last_started_id, _CHANGES, df.limit(0))
        self._write(batch_id, _CHANGES, df)

    def read(self) -> DataFrame:
        """Read all committed batches. Only the latest batch can be incomplete, so the others are not checked."""
        return self._scan(list(self._folders(before=self.last_batch() + 1))).drop(
            BATCH_COL
        )

    def _folders(self, before: float = math.inf) -> Iterator[tuple[int, str]]:
        """Yield the ID and type of each batch directory, newest first."""
        for name in files.list_names_descending(self.spark, self.path):
            match = _BATCH_DIR_PATTERN.fullmatch(name)
            if match and int(match[1]) < before:
                yield int(match[1]), match[2]

    def _complete_folders(self, before: float = math.inf) -> Iterator[tuple[int, str]]:
        return (
            entry
            for entry in self._folders(before)
            if files.is_complete(self.spark, self._folder(*entry))
        )

    def _folder(self, batch_id: int, batch_type: str) -> str:
        return f"{self.path}/{batch_id:012d}-{batch_type}"

    def _conformed(self, df: DataFrame) -> DataFrame:
        columns = self.columns.items()
        return df.selectExpr(
            *(
                f"cast({quoted(name)} AS {dtype}) {quoted(name)}"
                for name, dtype in columns
            )
        )

    def _stamped(self, batch_id: int, df: DataFrame) -> DataFrame:
        return self._conformed(df).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))

    def _write(self, batch_id: int, batch_type: str, df: DataFrame) -> None:
        self._arranged(self._stamped(batch_id, df), batch_type).write.mode(
            "overwrite"
        ).parquet(self._folder(batch_id, batch_type))

    def _arranged(self, df: DataFrame, batch_type: str) -> DataFrame:
        return df

    def _scan(self, batch_dirs: Sequence[tuple[int, str]]) -> DataFrame:
        schema = to_ddl({**self.columns, BATCH_COL: "bigint"})
        return self.spark.read.schema(schema).parquet(
            *(self._folder(*entry) for entry in batch_dirs)
        )


@dataclass(frozen=True)
class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, updated by batch upserts.

    Write cost scales with the batch, not the table: each batch is stored as a delta, and readers merge
    recent deltas into the latest snapshot. The first batch, and then every ``snapshot_every``-th, writes a
    new snapshot instead. Files are never deleted here; :meth:`obsolete_folders` lists what is safe to remove.

    ``merge`` reduces rows to at most one per key, and its result must not depend on batch boundaries.
    Without it, keys must be unique within a batch, and the latest batch wins. A row that fails the SQL
    predicate ``keep`` acts as a tombstone for its key. Files are sorted by key, so selective lookups
    avoid a full scan.
    """

    keys: Sequence[str]
    merge: MergeStrategy | None = None
    snapshot_every: int = 16
    keep: str = "true"

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch, unless it has already been committed."""
        batch_dirs = self._current_folders()
        if batch_dirs and batch_id <= batch_dirs[0][0]:
            return
        incoming_df = self._stamped(batch_id, df)
        if len(batch_dirs) >= self.snapshot_every:
            self._write(
                batch_id,
                _SNAPSHOT,
                self._merged(self._scan(batch_dirs).unionByName(incoming_df)),
            )
        else:
            self._write(
                batch_id,
                _CHANGES if batch_dirs else _SNAPSHOT,
                self._merged(incoming_df) if self.merge else incoming_df,
            )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Replace the table contents with ``df``, unless the batch is already committed. Keys must be unique."""
        if batch_id > self.last_batch():
            self._write(batch_id, _SNAPSHOT, df)

    def read(self) -> DataFrame:
        """Read the current table state, merging only the keys that changed since the latest snapshot."""
        batch_dirs = self._current_folders()
        snapshot_df = self._scan(batch_dirs[-1:])
        if len(batch_dirs) <= 1:
            return snapshot_df.drop(BATCH_COL)
        changes_df = self._scan(batch_dirs[:-1])
        changed_keys_df = changes_df.select(*self.keys).distinct()
        unchanged_df = lookup_join(
            snapshot_df, changed_keys_df, self.keys, "anti", match_nulls=True
        )
        matched_df = lookup_join(
            snapshot_df, changed_keys_df, self.keys, "semi", match_nulls=True
        )
        return unchanged_df.drop(BATCH_COL).unionByName(
            self._merged(matched_df.unionByName(changes_df)).filter(self.keep)
        )

    def rows_of(self, batch_id: int) -> DataFrame:
        """Return the rows written by a committed batch: its delta, or the full table if it wrote a snapshot."""
        return (
            self._scan(self._current_folders(before=batch_id + 1)[:1])
            .filter(F.col(BATCH_COL) == batch_id)
            .drop(BATCH_COL)
        )

    def rows_before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Look up the keys in ``keys_df`` as of just before ``batch_id``, even if that batch is already committed.

        The table must have a single, non-null key column.
        """
        (key,) = self.keys
        return self._merged(
            filter_by_batch_keys(
                self._scan(self._current_folders(before=batch_id)), keys_df, key
            )
        )

    def obsolete_folders(self) -> list[str]:
        """List the directories no longer needed for reads or for a replay of the last batch."""
        retained_dirs = self._current_folders(before=self.last_batch())
        return (
            [
                self._folder(*entry)
                for entry in self._complete_folders(before=retained_dirs[-1][0])
            ]
            if retained_dirs
            else []
        )

    def _arranged(self, df: DataFrame, batch_type: str) -> DataFrame:
        return (
            df.filter(self.keep) if batch_type == _SNAPSHOT else df
        ).sortWithinPartitions(*self.keys)

    def _merged(self, df: DataFrame) -> DataFrame:
        merged_df = (
            self.merge(df, self.keys)
            if self.merge
            else first_per_key(df, self.keys, [F.desc(BATCH_COL)])
        )
        return self._conformed(merged_df)

    def _current_folders(self, before: float = math.inf) -> list[tuple[int, str]]:
        """List committed batch directories, newest first, back to and including the latest snapshot."""
        batch_dirs = []
        for batch_id, batch_type in self._complete_folders(before):
            batch_dirs.append((batch_id, batch_type))
            if batch_type == _SNAPSHOT:
                break
        return batch_dirs
