"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The data directory also contains ``labels``, used to train the
toxicity model, and ``benchmark``, whose items must be excluded from training. All stages except the last preserve
their input columns. Null texts pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm.decontamination import drop_contaminated
from marketloom.llm.near_duplicates import drop_near_duplicates
from marketloom.llm.queries import fit_toxicity, build_packing_plan, read_table
from marketloom.llm.secret_scan import redact_secrets
from marketloom.llm.toxicity import drop_toxic
from marketloom.runtime import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.7 or more."""
    return drop_toxic(docs, fit_toxicity(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with a five-word shingle similarity of 0.8 or more, keeping the first of each group."""
    return drop_near_duplicates(docs)


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% or more of a benchmark item's five-word shingles."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences of at most 2,048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_test_items),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
