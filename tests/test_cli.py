"""Test the CLI and the cluster configuration that jobs require."""

import json
import os
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from marketloom import runtime
from marketloom.cli import main
from marketloom.entry_points import entry_points
from tests.comparison import assert_same_table, run_sql_definition
from tests.tables import read_tables, write_csv_extract


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(entry_points())
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_job():
    jobs_doc = (
        Path(__file__)
        .parent.parent.joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == list(
        entry_points()
    )


def test_converts_csv_and_runs_job_on_output(spark, tmp_path, small_dir):
    csv_dir = write_csv_extract(tmp_path / "csv", read_tables(small_dir))
    Path(csv_dir, "orders.csv").rename(f"{csv_dir}/all orders.csv")
    main(
        [
            "convert",
            csv_dir,
            f"{tmp_path}/raw",
            "--file",
            "orders=all orders.csv",
            "--single-line",
            "orders",
        ]
    )
    main(["run", "top_sellers", f"{tmp_path}/raw", "--save", f"{tmp_path}/result"])
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/result"),
        run_sql_definition("top_sellers", small_dir),
    )


@pytest.mark.usefixtures("spark")
def test_ask_runs_sql_script_against_loaded_tables(tmp_path, small_dir, capsys):
    tables = read_tables(small_dir)
    db_args = [
        "--tables",
        os.path.relpath(tmp_path / "tables"),
        "--database",
        "from_command_line",
    ]
    main(
        [
            "refresh",
            write_csv_extract(tmp_path / "csv", tables),
            f"{tmp_path}/out",
            "--stop-after",
            "load",
            *db_args,
        ]
    )
    script = "CREATE TEMP VIEW stores AS TABLE sellers;\n-- shops: How many are there?\nSELECT count(*) FROM stores;"
    (tmp_path / "script.sql").write_text(script)
    main(["ask", f"{tmp_path}/script.sql", f"{tmp_path}/answers", *db_args])
    assert f" {len(tables['sellers'])}|" in capsys.readouterr().out
    assert (tmp_path / "answers" / "shops" / "_SUCCESS").exists()


def test_jdbc_load_supports_partitioned_reads_and_query_pushdown(
    spark, tmp_path, small_dir
):
    entry_points()["csv_sink"](spark, small_dir, f"{tmp_path}/clean")
    # Derby ships with Spark and runs embedded in its JVM.
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    by_zip = {
        "partitionColumn": "seller_zip_code_prefix",
        "lowerBound": 0,
        "upperBound": 99_999,
        "numPartitions": 3,
    }
    jdbc_config = {
        "url": "jdbc:derby:memory:command_line;create=true",
        "partitioning": {"sellers": by_zip},
    }
    (tmp_path / "database.json").write_text(json.dumps(jdbc_config))
    db_args = ["--jdbc", f"{tmp_path}/database.json"]
    main(["load", f"{tmp_path}/clean", *db_args])

    def query_scalar(query: str, *options: str) -> int:
        (tmp_path / "script.sql").write_text(query)
        main(
            ["ask", f"{tmp_path}/script.sql", f"{tmp_path}/answers", *db_args, *options]
        )
        return spark.read.parquet(f"{tmp_path}/answers/statement_1").first()[0]

    assert (
        query_scalar(
            "SELECT count(DISTINCT task) FROM (SELECT spark_partition_id() AS task FROM sellers)"
        )
        > 1
    )
    assert (
        query_scalar(
            "SELECT COUNT(*) AS n FROM sys.systables WHERE tabletype = 'T'",
            "--in-database",
        )
        == 8
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="marketloom: Missing CSV input: orders"):
        main(["profile", str(tmp_path), f"{tmp_path}/out"])


def test_scratch_path_is_under_configured_shared_dir(spark):
    shared_dir = spark.conf.get(
        runtime.CHECKPOINT_DIR_KEY, None
    ) or runtime.get_shared_dir(spark)
    assert shared_dir in runtime.new_scratch_path(spark, "job")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
