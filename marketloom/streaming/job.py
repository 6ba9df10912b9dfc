"""Run checkpointed streaming jobs that commit each micro-batch to their tables exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketloom.runtime import materialize

# State grows with the number of keys, so keep it on disk in RocksDB. Explicit session config takes precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream of new or changed rows, with callbacks to write each micro-batch and read the result.

    Batch IDs start at 1; 0 is reserved for a table's initial load. After a restart, Spark replays
    the uncommitted batch with the same ID, so ``store`` must be idempotent.
    ``folder`` holds the checkpoint and the tables, on shared storage. ``keeps_state`` is false for a
    stream without an aggregation.
    """

    changes: DataFrame
    store: Callable[[int, DataFrame], None]
    result: Callable[[], DataFrame]
    folder: str
    keeps_state: bool = True

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. By default, process available data and stop."""
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._take)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _start_lock, _temporary_defaults(
            self.changes.sparkSession, STATE_SETTINGS
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _take(self, batch_df: DataFrame, epoch_id: int) -> None:
        # Evaluating the batch commits Spark's state, so it must be evaluated exactly once, however often it is read.
        self.store(
            epoch_id + 1, materialize(batch_df) if self.keeps_state else batch_df
        )


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
