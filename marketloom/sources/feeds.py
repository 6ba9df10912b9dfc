"""The two incremental feeds that follow the extract. Unlike the extract, they contain invalid rows to quarantine."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.csv_text import (
    missing_as_null,
    split_fields,
    split_records,
    unquote,
)
from marketloom.functions.labels import first_match
from marketloom.functions.times import is_invalid_time, try_parse_time
from marketloom.runtime import materialize
from marketloom.schemas import (
    CLEAN_SCHEMAS,
    EXTRACT_SCHEMAS,
    ORDER_TIMESTAMP_COLS,
    REVIEW_TIMESTAMP_COLS,
)

# Updates to an order are sorted by these columns, regardless of arrival order.
UPDATE_SORT_COLUMNS = ("updated_at", "update_id")

REVIEW_COLUMNS = tuple(EXTRACT_SCHEMAS["reviews"])
ACCEPTED_RECORDS_SCHEMA = {"file_name": "string", **CLEAN_SCHEMAS["reviews"]}
REJECTED_RECORDS_SCHEMA = {
    "file_name": "string",
    "record_number": "int",
    "record": "string",
    "reason": "string",
}

# An integer from 1 to 5, including decimal forms such as '4.0'.
_SCORE_PATTERN = r"\A\+?0*[1-5](?:\.0*)?\z"


class ValidationResult(NamedTuple):
    """A feed split into two disjoint DataFrames. Rejected rows keep their raw values and include a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def validate_order_updates(updates_df: DataFrame) -> ValidationResult:
    """Reject updates with an invalid value in any of the five timestamp columns. Supports streaming DataFrames."""
    reason = first_match(
        (is_invalid_time(name), f"invalid {name}") for name in ORDER_TIMESTAMP_COLS
    )
    return ValidationResult(
        updates_df.filter(reason.isNull()),
        updates_df.withColumn("reason", reason).dropna(subset="reason"),
    )


def read_review_folder(
    spark: SparkSession, directory: str, as_stream: bool = False
) -> DataFrame:
    """Read each review CSV file in a directory as one row of ``file_name`` and ``csv_text``."""
    files_df = (spark.readStream if as_stream else spark.read).text(
        directory, wholetext=True
    )
    return files_df.select("_metadata.file_name", F.col("value").alias("csv_text"))


def validate_review_files(files_df: DataFrame) -> ValidationResult:
    """Split a feed of whole CSV files into typed reviews and rejected records, both with their ``file_name``.

    The files are parsed once with built-in Spark string functions, and both DataFrames read the checkpointed result.
    """
    records_df = files_df.select(
        "file_name",
        F.posexplode(split_records(F.col("csv_text"))).alias("record_number", "record"),
    )
    # File sizes are skewed, so rebalance the records before the expensive parsing step.
    rebalanced_df = records_df.filter(F.col("record_number") > 0).hint("rebalance")
    fields_df = rebalanced_df.withColumn("fields", split_fields(F.col("record")))
    raw_df = fields_df.withColumns(
        {
            name: unquote(F.get("fields", index))
            for index, name in enumerate(REVIEW_COLUMNS)
        }
    )
    normalized_df = raw_df.withColumns(
        {name: missing_as_null(name) for name in REVIEW_COLUMNS}
    )
    reason = first_match(
        [
            (F.size("fields") != len(REVIEW_COLUMNS), "wrong number of fields"),
            *(
                (F.col(name).isNull(), f"missing {name}")
                for name in ("review_id", "order_id")
            ),
            (~F.col("review_score").rlike(_SCORE_PATTERN), "invalid review_score"),
            *(
                (is_invalid_time(name), f"invalid {name}")
                for name in REVIEW_TIMESTAMP_COLS
            ),
        ]
    )
    is_valid = F.col("reason").isNull()
    typed_df = normalized_df.withColumn("reason", reason).withColumns(
        {
            "record": F.when(~is_valid, F.col("record")),
            "review_score": F.col("review_score").try_cast("double").try_cast("int"),
            **{name: try_parse_time(name) for name in REVIEW_TIMESTAMP_COLS},
        }
    )
    validated_df = materialize(typed_df.drop("fields"))
    return ValidationResult(
        validated_df.filter(is_valid).select(*ACCEPTED_RECORDS_SCHEMA),
        validated_df.filter(~is_valid).select(*REJECTED_RECORDS_SCHEMA),
    )
