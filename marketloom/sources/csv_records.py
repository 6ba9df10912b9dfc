"""Splittable reader for CSV files with multiline fields.

Tasks read blocks of lines. A block starts inside a quoted field if an odd number of quotes precedes it; its lines
up to the closing quote are then reassigned to the block where the record started. Only those lines are shuffled, at
most one record's worth per block. All other lines are reassembled into records by the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.csv_text import split_fields, unquote
from marketloom.runtime import stage, with_fixed_splits

_BLOCK_KEYS = ["file", "block"]
_BLANK_LINES = ("", "\r")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-delimited ``line`` with its ``file``, ``block`` offset and a ``number`` increasing within the block."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("line"),
    )


def parse_lines(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse the output of :func:`read_lines` into string columns. A malformed header or record fails the job."""
    fields, record = F.col("fields"), F.col("record")
    records_df = _split_records(with_fixed_splits(lines_df)).withColumn(
        "fields", F.explode(F.array(split_fields(record)))
    )
    is_well_formed = (F.size(fields) == len(column_names)) & (
        F.array_join(fields, ",") == record
    )
    # Match by prefix: Spark generates names for empty header fields and appends an index to duplicates.
    header_matches = F.forall(
        F.zip_with(
            F.lit(list(column_names)), F.transform(fields, unquote), F.startswith
        ),
        lambda x: x,
    )
    error_message = F.format_string(
        "MALFORMED_CSV_RECORD in %s: %.200s", "file", record
    )
    is_header = F.col("is_header")
    is_data = F.when(
        is_well_formed & (~is_header | header_matches), ~is_header
    ).otherwise(F.raise_error(error_message))
    return records_df.filter(is_data).select(
        *(unquote(fields[index]).alias(name) for index, name in enumerate(column_names))
    )


def _split_records(lines_df: DataFrame) -> DataFrame:
    line = F.col("line")
    line_number = F.col("number")
    quote_parity = F.col("flips")
    parity_df = lines_df.withColumn(
        "flips",
        (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2,
    )
    blocks_df = stage(_find_block_boundaries(parity_df))
    joined_df = parity_df.join(F.broadcast(blocks_df), _BLOCK_KEYS)
    is_last_line = line_number == F.col("last_number")

    if not blocks_df.filter("starts_inside").isEmpty():
        is_continuation = F.col("starts_inside") & (
            F.col("first_flip").isNull() | (line_number <= F.col("first_flip"))
        )
        tail = F.array_join(
            F.sort_array(F.collect_list(F.struct("block", "number", "line"))).line, "\n"
        )
        tails_df = stage(
            joined_df.filter(is_continuation)
            .groupBy("file", "earlier_home")
            .agg(tail)
            .toDF(*_BLOCK_KEYS, "rest")
        )
        joined_df = joined_df.filter(~is_continuation).join(
            F.broadcast(tails_df), _BLOCK_KEYS, "left"
        )
        line = F.when(is_last_line, F.concat_ws("\n", line, "rest")).otherwise(line)

    # A block's last line now terminates its record, even if the file is truncated inside a quoted field.
    parity_before_last = (
        F.col("starts_inside").cast("int") + F.col("n_flips") - quote_parity
    ) % 2
    aligned_df = joined_df.select(
        "file",
        ((F.col("block") == 0) & line_number.eqNullSafe(F.col("first_filled"))).alias(
            "is_header"
        ),
        line.alias("line"),
        F.when(is_last_line, parity_before_last).otherwise(quote_parity).alias("flips"),
    )
    non_blank_df = _merge_multiline_records(aligned_df).filter(
        ~F.col("record").isin(*_BLANK_LINES)
    )
    return non_blank_df.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate each partition's lines in order, emitting a ``record`` whenever the quotes are balanced."""

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            buffer = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
            offsets = np.flatnonzero(
                np.r_[0, np.cumsum(buffer["flips"].to_numpy())] % 2 == 0
            )
            records = pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, buffer["line"].chunk(0).cast(pa.string())
                ),
                "\n",
            )
            record_metadata = buffer.select(["file", "is_header"]).take(offsets[:-1])
            yield from record_metadata.append_column(
                "record", records.cast(buffer["line"].type)
            ).to_batches()
            pending_batches = buffer.slice(offsets[-1]).to_batches()

    return lines_df.mapInArrow(
        assemble_records, "file string, is_header boolean, record string"
    )


def _find_block_boundaries(lines_df: DataFrame) -> DataFrame:
    """Find whether each block ``starts_inside`` a quoted field, which line closes it, and where that record started."""
    blocks_df = lines_df.groupBy(*_BLOCK_KEYS).agg(
        F.sum("flips").alias("n_flips"),
        F.min(F.when(F.col("flips") == 1, F.col("number"))).alias("first_flip"),
        F.min(F.when(~F.col("line").isin(*_BLANK_LINES), F.col("number"))).alias(
            "first_filled"
        ),
        F.max("number").alias("last_number"),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_record_start = ~F.col("starts_inside") | (
        F.col("first_flip") < F.col("last_number")
    )
    blocks_df = blocks_df.withColumn(
        "starts_inside", F.zeroifnull(F.sum("n_flips").over(preceding_window)) % 2 == 1
    )
    return blocks_df.withColumn(
        "earlier_home",
        F.max(F.when(has_record_start, F.col("block"))).over(preceding_window),
    )
