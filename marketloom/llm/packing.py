"""Pack examples into training sequences subject to three limits: tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): of the examples that still fit, a
sequence repeatedly takes the one whose demand vector has the largest weighted dot product with its remaining
capacity. Examples are hash-partitioned into groups of a few thousand, each a representative sample of the size
distribution, and the groups are packed in parallel.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketloom.llm.encoding import ID_TYPE, Encoder
from marketloom.llm.frames import Columns, map_slices, repartition_by_keys
from marketloom.llm.words import encode_utf8
from marketloom.runtime import stage

GROUP_SIZE = 4096

_PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "loss_tokens")


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: Encoder,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each row and split its token ids into chunks that fit a sequence. Rows that fit are not split.

    A row's ids are the tokens of ``prompt_col`` (if given), the tokens of ``text``, then ``eos_token_id``. All but
    the prompt tokens count toward the loss. Null is treated as empty text, so every row yields at least one chunk,
    including duplicate rows and rows with a null id. Output columns: ``doc_id``, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``loss_tokens`` (always the trailing tokens of a chunk) and, with ``keep_ids``,
    the ``ids`` as little-endian unsigned 32-bit integers.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        chunks = []
        eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
        prompts, texts = (
            encoder.encode(encode_utf8(batch[name])) for name in ("prompt", "text")
        )
        for doc_id, encoded_prompt, encoded_text in zip(
            batch["doc_id"].to_pylist(), prompts, texts, strict=True
        ):
            ids = np.frombuffer(encoded_prompt + encoded_text + eos_bytes, ID_TYPE)
            for start, length, loss_tokens in _iter_chunk_spans(
                len(ids), len(encoded_prompt) // ID_TYPE.itemsize, limits
            ):
                chunk_bytes = ids[start : start + length].tobytes()
                chunks.append(
                    (
                        doc_id,
                        start,
                        length,
                        zlib.crc32(chunk_bytes),
                        len(ids),
                        loss_tokens,
                        chunk_bytes,
                    )
                )
        return dict(
            zip([*_PIECE_COLUMNS, "ids"], zip(*chunks, strict=True), strict=True)
        )

    inputs = docs.select(
        F.col("doc_id").cast("long"),
        (F.col(prompt_col) if prompt_col else F.lit(None))
        .cast("string")
        .alias("prompt"),
        F.col("text").cast("string"),
    )
    return map_slices(
        inputs,
        chunk_batch,
        ", ".join(
            [f"{name} long" for name in _PIECE_COLUMNS] + ["ids binary"] * keep_ids
        ),
    )


def pack_sequences(
    chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Assign each chunk from :func:`tokenize_and_chunk` a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Sequence ids are unique but not consecutive. The result is independent of input partitioning: ties between
    chunks of equal demand go to the smaller ``doc_id``. A chunk that exceeds a limit on its own raises an error.
    """
    columns = [*_PIECE_COLUMNS, *{"ids"}.intersection(chunks.columns)]
    # Count identical chunks and salt them with a copy index, so that heavy duplication does not skew one group.
    chunk_counts = stage(chunks.groupBy(*columns).count())
    n_groups = max(
        1, math.ceil((chunk_counts.agg(F.sum("count")).first()[0] or 0) / group_size)
    )
    group = F.pmod(F.xxhash64(*_PIECE_COLUMNS, "copy"), F.lit(n_groups))
    grouped_chunks = _replicate_rows(chunk_counts, group_size).select(
        *columns, group.alias("group")
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in _PIECE_COLUMNS])
        sequences, offsets = place(
            table["length"].to_numpy(), table["loss_tokens"].to_numpy(), limits
        )
        sequence_ids = sequences * n_groups + table["group"].to_numpy()
        return (
            table.select(columns)
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    schema = StructType([*grouped_chunks.select(*columns).schema, *placement_fields])
    return (
        repartition_by_keys(grouped_chunks, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and ``segments`` (offset, ``doc_id``, length, loss tokens)."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "loss_tokens", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.aggregate(chunks.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform(chunks, lambda chunk: chunk.dropFields("ids")).alias("segments"),
    )


def place(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one group and return each example's zero-based sequence index and offset."""
    capacity = np.array(astuple(limits))
    demands = np.array([lengths, np.ones(len(lengths)), loss_tokens], float)
    if not (demands <= capacity[:, None]).all():
        raise ValueError(f"An example exceeds {limits} by itself")
    # Weight each dimension by the number of sequences its total demand alone would fill.
    weights = demands.sum(axis=1) / capacity.astype(float) ** 3

    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence, remaining = 0, capacity.astype(float)
    for _ in range(len(lengths)):
        fits = (demands <= remaining[:, None]).all(axis=0)
        if not fits.any():
            sequence = sequence + 1
            remaining = capacity.astype(float)
            fits = demands[1] == 1
        best = np.where(fits, (weights * remaining) @ demands, -1).argmax()
        sequences[best], offsets[best] = sequence, limits.tokens - remaining[0]
        remaining -= demands[:, best]
        # Mark the example as placed by setting its segment demand above the limit, so it never fits again.
        demands[1, best] = limits.segments + 1
    return sequences, offsets


def _replicate_rows(row_counts: DataFrame, batch_size: int) -> DataFrame:
    """Repeat each row ``count`` times, in batches. Batches after the first are repartitioned to spread the work."""
    batch_start = F.col("first")
    count = F.col("count")
    batches = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), count, F.lit(batch_size)))
    )
    distributed = batches.filter(batch_start == 1).union(
        repartition_by_keys(
            batches.filter((count > batch_size) & (batch_start > 1)), "first"
        )
    )
    return distributed.withColumn(
        "copy",
        F.explode(
            F.sequence(batch_start, F.least(batch_start + batch_size - 1, count))
        ),
    )


def _iter_chunk_spans(
    n_tokens: int, n_prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    start = 0
    while start < n_tokens:
        loss_start = max(start, n_prompt_tokens)
        end = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end - start, max(end - loss_start, 0)
        start = end
