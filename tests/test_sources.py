"""Tests that readers and writers do not lose, corrupt or accidentally overwrite data."""

import csv
import io
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketloom.errors import (
    MissingColumnsError,
    MissingInputError,
    OutputConflictError,
)
from marketloom.functions.csv_text import MISSING_MARKERS
from marketloom.jobs import extract
from marketloom.schemas import EXTRACT_SCHEMAS, MONEY_TYPE, TIMESTAMP_TYPE
from marketloom.sources import csv_files, feeds
from marketloom.sources.batched_table import (
    AppendTable,
    KeyedTable,
    keep_latest_version,
)
from marketloom.sources.parquet import replace_table
from marketloom.sources.sql_script import parse_named_statements
from tests.awkward import COMMENTS
from tests.comparison import rows_of, sorted_rows
from tests.event_log import measure_max_stage_rows
from tests.faults import crash_while_writing
from tests.tables import make_df

SPARK_FAILURES = (PySparkException, Py4JJavaError)


def generate_edge_case_texts() -> list[str]:
    """Generate synthetic strings containing characters that CSV readers treat specially."""
    rng = Random(1)
    return [
        *COMMENTS,
        "x" * 50_000,
        *("".join(rng.choices('a ,"\n\r\\#\0\t', k=n % 7)) for n in range(600)),
    ]


def build_expected_rows(texts: list[str]) -> list[tuple]:
    values = [None if text in MISSING_MARKERS else text for text in texts]
    return [(value, index, value) for index, value in enumerate(values)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = generate_edge_case_texts()
    csv_files.write_csv(
        make_df(spark, first=texts, number=range(len(texts)), last=texts),
        f"{tmp_path}/t",
    )
    assert rows_of(
        csv_files.read_csv(spark, f"{tmp_path}/t", {"number": "int"}).orderBy("number")
    ) == build_expected_rows(texts)


def write_with_line_endings(
    path: Path, texts: list[str], line_endings: list[str]
) -> str:
    content = ""
    for index, fields in enumerate(
        [
            ("first", "number", "last"),
            *((text, n, text) for n, text in enumerate(texts)),
        ]
    ):
        csv.writer(buffer := io.StringIO()).writerow(fields)
        content += (
            buffer.getvalue().removesuffix("\r\n")
            + line_endings[index % len(line_endings)]
        )
    path.write_bytes(content.encode())
    return str(path)


@pytest.mark.parametrize(
    "record_ends",
    [
        ["\n"],
        ["\n", "\n\n"],
        ["\r\n"],
        ["\r\n", "\r\n\r\n"],
        ["\r\n", "\n\n", "\r\n\r\n"],
        ["\n", "\r\n"],
    ],
    ids=repr,
)
def test_reads_external_csv_regardless_of_line_endings(spark, tmp_path, record_ends):
    path = write_with_line_endings(
        tmp_path / "t.csv", generate_edge_case_texts(), record_ends
    )
    assert rows_of(
        csv_files.read_csv(spark, path, {"number": "int"})
    ) == build_expected_rows(generate_edge_case_texts())


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("has_line_breaks", [True, False])
def test_single_file_is_split_across_partitions(
    spark, tmp_path, configure, has_line_breaks
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    texts = [*generate_edge_case_texts(), 'a "field" over many blocks\n' * 2000, "last"]
    texts = [
        text for text in texts if has_line_breaks or not {"\n", "\r"} & set(text or "")
    ]
    path = write_with_line_endings(tmp_path / "t.csv", texts, ["\r\n", "\n"])
    df = csv_files.read_csv(spark, path, {"number": "int"})
    actual = df.withColumn("task", F.spark_partition_id()).toArrow().sort_by("number")
    assert rows_of(actual.drop_columns("task")) == build_expected_rows(texts)
    assert len(actual["task"].unique()) > 1


def test_multiline_records_are_reassembled_within_input_partitions(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    texts = [f'{i}\n\n"quoted"\nend' for i in range(1000)]
    actual = []
    path = write_with_line_endings(tmp_path / "t.csv", texts, ["\n"])

    def read_and_collect() -> None:
        df = csv_files.read_csv(spark, path, {"number": "int"})
        configure({"spark.sql.files.maxPartitionBytes": "5k"})
        actual.extend(map(tuple, df.collect()))

    assert measure_max_stage_rows(spark, tmp_path / "log", read_and_collect) < 20
    assert sorted(actual, key=lambda row: row[1]) == build_expected_rows(texts)


def test_compressed_part_files_respect_record_limit_and_preserve_text(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_COMPRESSED_PART", 250)
    texts = generate_edge_case_texts()
    df = make_df(spark, first=texts, number=range(len(texts)), last=texts).coalesce(1)
    csv_files.write_csv(df, f"{tmp_path}/t", compressed=True)
    assert len(list((tmp_path / "t").glob("part-*.csv.gz"))) == 3
    assert rows_of(
        csv_files.read_csv(spark, f"{tmp_path}/t", {"number": "int"}).orderBy("number")
    ) == build_expected_rows(texts)


def test_part_file_with_mismatched_header_fails_job(spark, tmp_path):
    (tmp_path / "one.csv").write_text('id,note\n1,"two\nlines"\n')
    (tmp_path / "two.csv").write_text("note,id\nx,2\n")
    with pytest.raises(SPARK_FAILURES, match="MALFORMED.*two.csv"):
        csv_files.read_csv_text(spark, str(tmp_path)).collect()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    records = [
        "id,a.b,huge,odd,none",
        "007,1.5e3,1,1,",
        '" +8 ",-.5,9223372036854775808,Infinity,NA',
        ",2,,3d,",
    ]
    (tmp_path / "t.csv").write_text("\n".join(records))
    manifest = {"extra": f"{tmp_path}/t.csv"}
    assert rows_of(
        extract.infer_types(spark, manifest, f"{tmp_path}/out").orderBy("position")
    ) == [
        ("extra", "id", 1, "whole", 2, 1, 7, 8),
        ("extra", "a.b", 2, "number", 3, 0, -0.5, 1500),
        ("extra", "huge", 3, "number", 2, 1, 1, 2.0**63),
        ("extra", "odd", 4, "text", 3, 0, None, None),
        ("extra", "none", 5, "empty", 0, 3, None, None),
    ]
    typed_df = csv_files.read_manifest(spark, manifest)["extra"]
    assert rows_of(typed_df)[1] == (8, -0.5, 2.0**63, "Infinity", None)
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/tables/extra")) == rows_of(
        typed_df
    )


@pytest.mark.parametrize("city", ["Town", '"Two\r\nLines"'])
def test_profile_counts_nulls_regardless_of_line_endings(spark, tmp_path, city):
    records = [
        ",".join(EXTRACT_SCHEMAS["sellers"]),
        f"a,1,{city},SP",
        "b,,Town,NA",
        "c,3,Town,",
    ]
    endings_by_file = {
        "crlf": ["\r\n"] * 4,
        "lf_first": ["\n", *["\r\n"] * 3],
        "crlf_first": ["\r\n", *["\n"] * 3],
    }
    (tmp_path / "sellers").mkdir()
    for name, endings in endings_by_file.items():
        (tmp_path / "sellers" / f"{name}.csv").write_bytes(
            "".join(map(str.__add__, records, endings)).encode()
        )
    nulls_df = extract.profile_extract(
        spark, {"sellers": f"{tmp_path}/sellers"}, f"{tmp_path}/out"
    ).missing_values
    assert sorted_rows(nulls_df.drop("table_name")) == [
        ("seller_state", 9, 4, 6),
        ("seller_zip_code_prefix", 9, 4, 3),
    ]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_schema_is_applied_by_header_name(spark, tmp_path, line_breaks):
    text = "at,extra,count,id,price\n2017-10-15,01,8.0,007,1.5\nNA,x,,1e5,null\n"
    (tmp_path / "t.csv").write_text(text, encoding="utf-8-sig")
    schema = {"id": "string", "price": MONEY_TYPE, "count": "int", "at": TIMESTAMP_TYPE}
    assert rows_of(
        csv_files.read_csv(spark, f"{tmp_path}/t.csv", schema, line_breaks)
    ) == [
        (datetime(2017, 10, 15), "01", 8, "007", Decimal("1.50")),
        (None, "x", None, "1e5", None),
    ]


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("a,8.5", "Invalid number in count: 8.5"),
        *((row, "MALFORMED") for row in ("a,1,2", '"a\nb",1,2', '"a,1\nb,2')),
    ],
)
def test_malformed_record_fails_job(spark, tmp_path, record, complaint):
    # The records are synthetic and deliberately malformed.
    (tmp_path / "t.csv").write_text(f"id,count\n{record}\n")
    with pytest.raises(SPARK_FAILURES, match=complaint):
        csv_files.read_csv(spark, f"{tmp_path}/t.csv", {"count": "int"}).collect()


def test_errors_list_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="orders.*category_translation"):
        csv_files.read_manifest(spark, csv_files.build_extract_manifest(str(tmp_path)))
    (tmp_path / "sellers.csv").write_text("seller_id,seller_city\n")
    with pytest.raises(
        MissingColumnsError, match="seller_zip_code_prefix, seller_state"
    ):
        csv_files.read_manifest(spark, {"sellers": f"{tmp_path}/sellers.csv"})


@pytest.mark.parametrize("write", [replace_table, csv_files.write_csv])
def test_writers_only_overwrite_spark_output(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(OutputConflictError):
            write(make_df(spark, a=[1]), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_replace_table_overwrites_all_partitions(spark, tmp_path):
    replace_table(make_df(spark, a=[1, 2], part=["x", "y"]), f"{tmp_path}/t", ["part"])
    assert rows_of(
        replace_table(make_df(spark, a=[3], part=["x"]), f"{tmp_path}/t", ["part"])
    ) == [(3, "x")]


def test_review_records_are_accepted_or_rejected_with_reason(spark, tmp_path):
    # Synthetic records; all but the first are deliberately invalid.
    records = {
        'r,o,4.0,NA,"a, ""b""\nc",2018-01-01,': None,
        "r,o,4,,,": "wrong number of fields",
        "r,o,4,,,,,": "wrong number of fields",
        'r,"NULL",4,,,,': "missing order_id",
        "r,o,4.5,,,,": "invalid review_score",
        "r,o,4,,,,2018-02-30": "invalid review_answer_timestamp",
    }
    (tmp_path / "day.csv").write_text(
        "\n\n".join([",".join(EXTRACT_SCHEMAS["reviews"]), *records])
    )
    accepted_df, rejected_df = feeds.validate_review_files(
        feeds.read_review_folder(spark, str(tmp_path))
    )
    assert rows_of(accepted_df) == [
        ("day.csv", "r", "o", 4, None, 'a, "b"\nc', datetime(2018, 1, 1), None)
    ]
    assert (
        sorted_rows(rejected_df)
        == [("day.csv", n, *record) for n, record in enumerate(records.items(), 1)][1:]
    )


def test_sql_script_parser_ignores_semicolons_in_quotes_and_comments():
    script = "/* a; b */ -- first: why; not\nSELECT ';', `a;b` -- c; d\nFROM t;; SELECT 'it\\'s;' ; -- the end;"
    assert parse_named_statements(script) == {
        "first": "SELECT ';', `a;b` -- c; d\nFROM t",
        "statement_2": "SELECT 'it\\'s;'",
    }


def test_append_table_commit_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"a": "bigint"})
    assert (table.last_batch(), rows_of(table.read())) == (-1, [])
    for batch_id in (0, 1, 1, 0):
        table.commit(batch_id, make_df(spark, a=[batch_id]))
    assert sorted_rows(table.read()) == [(0,), (1,)]


def test_failed_batch_is_never_visible_without_retry(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/log", {"a": "bigint"})
    table.commit(0, make_df(spark, a=[0]))
    with crash_while_writing("log"):
        table.commit(1, make_df(spark, a=[1]))
    assert rows_of(table.read()) == [(0,)]
    table.commit(2, make_df(spark, a=[2]))
    assert sorted_rows(table.read()) == [(0,), (2,)]


def test_keyed_table_returns_latest_versions_before_and_after_snapshots(
    spark, tmp_path
):
    schema = {"key": "string", "version": "bigint"}
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        keep_latest_version(F.col("version")),
        snapshot_every=3,
    )
    rng, expected = Random(2), {}
    for batch_id in range(5):
        keys = rng.choices([None, *"abcd"], k=4)
        versions = rng.choices(range(100), k=4)
        table.commit(batch_id, make_df(spark, key=keys, version=versions))
        for key, version in zip(keys, versions, strict=True):
            expected[key] = max(version, expected.get(key, 0))
        assert sorted(rows_of(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(table.obsolete_folders()) == (3 if batch_id == 4 else 0)


def test_failed_batch_preserves_last_commit_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"id": "bigint", "value": "bigint"},
        ["id"],
        snapshot_every=1,
    )
    table.commit(0, make_df(spark, id=[1], value=[10]))
    with pytest.raises(SPARK_FAILURES):
        table.commit(1, spark.range(2).withColumn("value", 1 / F.col("id")))
    assert rows_of(table.read()) == [(1, 10)]
    table.commit(1, make_df(spark, id=[1], value=[11]))
    assert rows_of(table.read()) == [(1, 11)]
