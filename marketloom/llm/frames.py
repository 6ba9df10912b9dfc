"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from marketloom.llm.arrays import sizes_to_offsets
from marketloom.runtime import stage

# Small enough to keep a slice's arrays in the CPU cache and worker memory usage low.
SLICE_BYTES = 1 << 19
# The JVM and Python each retain several times the memory of their largest Arrow batch. Spark's default limit is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "2m"
# 32 MB of ids.
MAX_BROADCAST_IDS = 4_000_000

Values = Sequence | np.ndarray | pa.Array
Columns = Mapping[str, Values]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with columns the operators add."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def iter_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield row slices with at most ``SLICE_BYTES`` of string or binary data, excluding each slice's first row."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 1
        for column in columns
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if start < end
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``func`` to small slices of each Arrow batch. It returns columns keyed by name, with any number of rows."""
    _set_default_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(*(batch[name] for name in size_cols)):
                yield pa.RecordBatch.from_pydict(func(batch[rows]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def make_sliced_udf(
    func: Callable[..., Values], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of bounded text size. ``func`` returns one value per row."""
    _set_default_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        texts = [
            column
            for column in columns
            if column.type in (pa.string(), pa.large_string())
        ]
        chunks = [
            pa.array(func(*(column[rows] for column in columns)), arrow_type)
            for rows in iter_slices(*texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return process_batch


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless the session already configures it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array of 64-bit hashes, reinterpreted as Spark's signed longs."""
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))


def from_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, for work that is expensive relative to the data size."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def keep_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``."""
    return _filter_by_ids(docs, ids, "left_semi")


def drop_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``ids``."""
    return _filter_by_ids(docs, ids, "left_anti")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Count the distinct ids, then use a broadcast join if there are few enough and a shuffle join otherwise."""
    distinct_ids = stage(ids.select("doc_id").distinct())
    if distinct_ids.count() <= MAX_BROADCAST_IDS:
        distinct_ids = F.broadcast(distinct_ids)
    return docs.join(distinct_ids, docs["doc_id"] == distinct_ids["doc_id"], how)
