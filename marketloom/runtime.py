"""Runtime utilities for shared scratch storage, checkpointing and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marketloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 9
# Parquet codec for full tables. They consist mostly of IDs, which Spark's default codec fails to compress.
TABLE_COMPRESSION = "zstd"

Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="marketloom-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for jobs that have no output directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage, so it is cheap to reuse and survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but write a temporary Parquet table that is deleted when the application exits.

    A table has accurate size statistics, whereas a checkpoint inherits its plan's estimate. This lets Spark
    broadcast a small result without first shuffling the other side of the join, and prevents size estimates
    from compounding across loop iterations until query planning stalls.
    """
    spark = frame.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    writer = frame.write.mode("errorifexists")
    (writer.option("compression", compression) if compression else writer).parquet(
        staging_dir
    )
    file_system, hadoop_path = files.get_filesystem_and_path(spark, staging_dir)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(staging_dir)


def with_fixed_splits(frame: DataFrame) -> DataFrame:
    """Pin a scan's input splits, which Spark otherwise recomputes when executors are added or removed."""
    spark = frame.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(frame._jdf.rdd(), frame._jdf.schema()),
        spark,
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one independent Spark action per item concurrently, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
