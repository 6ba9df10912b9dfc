"""Jobs that run the operators on a directory of Parquet tables: documents, labels, benchmark and conversations."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm import packing, secret_scan, toxicity
from marketloom.llm.decontamination import find_contamination
from marketloom.llm.encoding import Encoder
from marketloom.llm.frames import select_id_and_text
from marketloom.llm.near_duplicates import duplicate_classes
from marketloom.llm.pii import PiiModel, find_personal_data
from marketloom.llm.pii_candidates import GENERATORS
from marketloom.llm.pii_examples import generate_synthetic_examples
from marketloom.llm.quotations import link_quotations
from marketloom.llm.repeats import remove_repeats
from marketloom.llm.spans import count_kind, format_spans
from marketloom.llm.token_counts import PieceAutomaton, count_tokens, vocabulary_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, adding counts and a digest of the fixed rules' full matches."""
    texts = select_id_and_text(read_table(spark, data_dir, "documents"))
    secrets = F.col("secrets")
    matches = secret_scan.expand_to_full_matches(secrets)
    rule_matches = F.filter(
        matches, lambda span: span.kind.isin(*secret_scan.FIXED_RULES)
    )
    return texts.withColumn("secrets", secret_scan.find_secrets(F.col("text"))).select(
        "doc_id",
        *_span_report_columns(matches, rule_matches, list(secret_scan.FIXED_RULES)),
        secrets,
    )


def run_linked_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages in reply order, formatted for training and with quoted text removed."""
    return link_quotations(read_table(spark, data_dir, "conversations"))


def run_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return duplicate_classes(read_table(spark, data_dir, "documents"), threshold)


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels table, excluding labels for the held-out third of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    score = fit_toxicity(spark, data_dir).score(F.col("text"))
    texts = select_id_and_text(read_table(spark, data_dir, "documents"))
    scored = texts.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def run_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    automaton = PieceAutomaton.from_file(
        vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), automaton)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, adding counts and a digest of the fixed rules' matches."""
    findings = find_personal_data(
        read_table(spark, data_dir, "documents"),
        PiiModel.fit(generate_synthetic_examples(spark)),
    )
    spans = F.col("spans")
    kinds = [generator.kind for generator in GENERATORS if generator.sure]
    report_columns = _span_report_columns(
        spans, F.filter(spans, lambda span: span.sure), kinds
    )
    return findings.select("doc_id", *report_columns, spans.alias("findings"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's sequence id and offset."""
    encoder = Encoder(vocabulary_path(PACKING_VOCABULARY, tokenizer_dir))
    packed = packing.pack_sequences(
        packing.tokenize_and_chunk(docs, encoder, END_OF_DOCUMENT, keep_ids=False)
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def run_packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`build_packing_plan` on the documents table."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that already appear in an earlier document."""
    return remove_repeats(read_table(spark, data_dir, "documents"))


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, returning one row per document and item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def load_sql_definition(name: str) -> str:
    """Load the brute-force DuckDB reference query for ``run_<name>``."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _span_report_columns(
    spans: Column, rule_matches: Column, kinds: list[str]
) -> list[Column]:
    counts = [count_kind(rule_matches, kind).alias(f"n_{kind}") for kind in kinds]
    return [
        *counts,
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
