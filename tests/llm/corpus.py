"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketloom.llm.queries import load_sql_definition

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ünï 😀 \0 \ufeff\u00a0x",
    "x" * 200_000,
    "la " * 30_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "key",
    "set",
    "version",
    "row",
    "kept",
    "spans",
    "start",
    "value",
    "score",
    "digit",
    "prompt",
)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns to catch name collisions. IDs start at 0 unless given."""
    columns = {
        "source": pa.nulls(len(texts), pa.string()),
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.array(["theirs"] * len(texts), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns))


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Return the rows as dictionaries, sorted by ``sort_cols`` (``doc_id`` by default) with nulls last."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )


def random_words(rng: Random, count: int, vocab_size: int = 10**6) -> list[str]:
    digits_to_letters = str.maketrans("0123456789", "bdfghklmnp")
    return [
        "w" + str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(count)
    ]


def apply_random_edits(rng: Random, words: list[str], count: int) -> list[str]:
    edited = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), count), random_words(rng, count), strict=True
    ):
        edited[index] = word
    return edited


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def run_sql_definition(job: str, data_dir: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB to get its expected result."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(load_sql_definition(job)).to_arrow_table()
