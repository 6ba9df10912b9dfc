"""From raw CSV files to stored tables and reports."""

import csv
import logging
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from marketloom import Marketplace
from marketloom.errors import IntegrityError, MissingInputError
from marketloom.jobs import extract, load, refresh, reports
from marketloom.plans import business
from marketloom.schemas import CLEAN_SCHEMAS, EXTRACT_SCHEMAS
from marketloom.sources import csv_files
from marketloom.sources.warehouse import CatalogWarehouse, JdbcWarehouse
from tests.comparison import assert_same_table, run_sql_definition, rows_of, sorted_rows
from tests.tables import make_df, read_tables, write_csv_extract

QUESTIONS = {
    "Q1": business.overall_kpis,
    "Q2": business.monthly_growth,
    "Q3": business.top_categories,
    "Q4": business.top_states,
    "Q5": business.payment_methods,
    "Q6": business.delay_vs_review,
    "Q7": business.top_sellers,
}


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory, awkward_dir) -> str:
    return write_csv_extract(
        tmp_path_factory.mktemp("extract"), read_tables(awkward_dir)
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, csv_dir) -> refresh.Refresh:
    """A refresh that was stopped after the load."""
    output_dir = str(tmp_path_factory.mktemp("loaded"))
    return refresh.full_refresh(
        spark, csv_dir, output_dir, CatalogWarehouse.scratch(spark), stop_after="load"
    )


@pytest.fixture
def resume(spark, tmp_path, caplog, csv_dir, loaded):
    """Starts a copy of the stopped refresh again, in ``tmp_path``, and tells which stages ran."""
    shutil.copytree(loaded.output_dir, tmp_path, dirs_exist_ok=True)
    caplog.set_level(logging.INFO, refresh.__name__)

    def stages_run(
        input_dir=csv_dir, warehouse=loaded.warehouse, **options
    ) -> list[str]:
        caplog.clear()
        refresh.full_refresh(spark, input_dir, str(tmp_path), warehouse, **options)
        return [
            message.split()[-1]
            for message in caplog.messages
            if message.startswith("Running stage")
        ]

    return stages_run


def test_the_audit_counts_rows_before_and_after_cleaning(spark, loaded, awkward_dir):
    audit = spark.read.parquet(f"{loaded.output_dir}/clean/audit/row_counts")
    assert_same_table(
        audit.drop("n_duplicates").dropna(),
        run_sql_definition("cleaning_audit", awkward_dir),
    )
    statuses = spark.read.parquet(f"{loaded.output_dir}/clean/audit/order_statuses")
    assert_same_table(statuses, run_sql_definition("status_counts", awkward_dir))


@pytest.mark.parametrize("table", ["orders", "order_items", "products", "geolocation"])
def test_two_trips_through_csv_leave_the_cleaned_table(
    spark, loaded, awkward_dir, table
):
    assert_same_table(
        loaded.warehouse.read(spark, table),
        run_sql_definition(f"clean_{table}", awkward_dir),
    )


def test_a_stopped_refresh_runs_only_what_is_unfinished(
    spark, tmp_path, resume, loaded, awkward_dir
):
    assert resume() == ["rfm", "charts", "report"]
    inventory = sorted_rows(replace(loaded, output_dir=str(tmp_path)).inventory())
    assert len(inventory) == 29
    assert resume() == []

    (tmp_path / "charts" / "top_states" / "_SUCCESS").unlink()
    assert resume() == ["charts", "report"]
    assert (
        sorted_rows(replace(loaded, output_dir=str(tmp_path)).inventory()) == inventory
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/report/Q7"),
        run_sql_definition("top_sellers", awkward_dir),
    )


def test_a_torn_note_costs_one_stage_and_new_input_all(tmp_path, resume, csv_dir):
    # A made-up note that breaks off, as after a crash.
    (tmp_path / "_progress" / ".load.crc").unlink()
    (tmp_path / "_progress" / "load").write_text("4f")
    assert resume(stop_after="load") == ["load"]
    assert resume(
        shutil.copytree(csv_dir, f"{tmp_path}/new input"), stop_after="clean"
    ) == ["clean"]


def test_lost_rows_stop_the_refresh_before_the_analyses(spark, tmp_path, resume):
    class LossyWarehouse(CatalogWarehouse):
        def replace(self, table, rows):
            super().replace(table, rows.limit(3) if table == "sellers" else rows)

    with pytest.raises(IntegrityError, match=r"sellers \(14 sent, 3 stored\)"):
        resume(warehouse=LossyWarehouse.scratch(spark))
    assert not (tmp_path / "rfm").exists()


def test_a_missing_file_stops_the_refresh_before_it_writes(spark, tmp_path, csv_dir):
    warehouse = CatalogWarehouse.scratch(spark)
    with pytest.raises(MissingInputError, match="sellers"):
        refresh.full_refresh(
            spark,
            csv_dir,
            str(tmp_path),
            warehouse,
            file_names={"sellers": "elsewhere.csv"},
        )
    assert not any(tmp_path.iterdir())


def test_the_profile_counts_records_not_lines(spark, tmp_path, csv_dir, awkward_dir):
    profile = extract.profile_extract(
        spark, csv_files.build_extract_manifest(csv_dir), str(tmp_path)
    )
    shapes = profile.missing_values.select(
        "table_name", "n_rows", "n_columns"
    ).distinct()
    assert_same_table(shapes, run_sql_definition("table_shapes", awkward_dir))
    assert profile.previews.count() == 2 * 9


@pytest.mark.usefixtures("like_a_cluster")
def test_the_sql_script_and_the_dataframe_plans_agree_in_rows_and_order(
    spark, tmp_path, loaded
):
    answers = reports.execute_warehouse_queries(spark, loaded.warehouse, str(tmp_path))
    market = Marketplace.from_warehouse(spark, loaded.warehouse)
    assert list(answers) == list(QUESTIONS)
    for name, plan in QUESTIONS.items():
        assert answers[name].dtypes == plan(market).dtypes
        assert rows_of(answers[name]) == rows_of(plan(market))


def test_the_segment_exports_are_plain_csv_in_order(
    spark, tmp_path, loaded, awkward_dir
):
    exports = reports.export_segments(
        spark, Marketplace.from_warehouse(spark, loaded.warehouse), str(tmp_path)
    )
    for name in ("rfm_customers", "rfm_summary", "repeat_rate"):
        assert_same_table(getattr(exports, name), run_sql_definition(name, awkward_dir))
    (summary_file,) = Path(tmp_path, "rfm_summary").glob("*.csv")
    revenue = [
        float(row["total_revenue"])
        for row in csv.DictReader(summary_file.read_text().splitlines())
    ]
    assert revenue == sorted(revenue, reverse=True)


@pytest.fixture(params=["catalog", "database"])
def warehouse(request, spark, tmp_path):
    if request.param == "catalog":
        return CatalogWarehouse.scratch(spark)
    # Derby ships with Spark and runs inside its process.
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    return JdbcWarehouse(f"jdbc:derby:memory:{tmp_path.name};create=true")


def test_a_load_replaces_rows_and_schema(spark, warehouse, loaded, awkward_dir):
    assert not warehouse.holds(spark, "orders")
    warehouse.replace("orders", make_df(spark, outdated=[1, 2, 3]))
    verification = load.load_warehouse(spark, f"{loaded.output_dir}/clean", warehouse)
    assert_same_table(
        verification, run_sql_definition("load_verification", awkward_dir)
    )
    assert {
        table: dict(warehouse.read(spark, table).dtypes) for table in CLEAN_SCHEMAS
    } == CLEAN_SCHEMAS
    assert_same_table(
        warehouse.read(spark, "orders"), run_sql_definition("clean_orders", awkward_dir)
    )


def test_a_broken_value_leaves_every_stored_table_as_it_was(spark, tmp_path):
    for table, columns in CLEAN_SCHEMAS.items():
        # The seller is made up, and its zip prefix is broken on purpose.
        records = "s,none,Town,SP\n" if table == "sellers" else ""
        (tmp_path / f"{table}_clean").write_text(f"{','.join(columns)}\n{records}")
    warehouse = CatalogWarehouse.scratch(spark)
    warehouse.replace("orders", make_df(spark, earlier=[1]))
    with pytest.raises(
        (PySparkException, Py4JJavaError),
        match="Invalid number in seller_zip_code_prefix",
    ):
        load.load_warehouse(spark, str(tmp_path), warehouse)
    assert rows_of(warehouse.read(spark, "orders")) == [(1,)]


def test_a_refresh_keeps_its_copies_of_the_tables_compressed(loaded):
    for table in CLEAN_SCHEMAS:
        assert {
            part.suffix
            for part in Path(loaded.output_dir, "clean", f"{table}_clean").glob(
                "part-*"
            )
        } == {".gz"}
        assert all(
            name.endswith(".zstd.parquet")
            for name in loaded.warehouse.read(loaded.spark, table).inputFiles()
        )


def test_a_database_that_cannot_be_reached_is_not_taken_for_an_empty_one(
    spark, tmp_path
):
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    with pytest.raises(Py4JJavaError, match="not found"):
        JdbcWarehouse("jdbc:derby:memory:never_created").holds(spark, "orders")


def test_the_audit_counts_repeats_and_gaps_from_one_parse(spark, tmp_path, monkeypatch):
    seller = {"seller_id": "s", "seller_city": "NA"}
    products = [{"product_id": "p", "product_weight_g": 1}]
    tables = dict.fromkeys(EXTRACT_SCHEMAS, []) | {
        "sellers": [seller, seller, {"seller_id": "s"}],
        "products": products,
    }
    manifest = csv_files.build_extract_manifest(
        write_csv_extract(tmp_path / "csv", tables)
    )
    parse = csv_files.parsed_once

    def parse_and_blank_the_files(*arguments):
        parsed = parse(*arguments)
        for path in manifest.values():
            Path(path).write_text("")
        return parsed

    monkeypatch.setattr(csv_files, "parsed_once", parse_and_blank_the_files)
    report = extract.clean_extract(spark, manifest, f"{tmp_path}/out")
    counts = report.row_counts.filter("rows_before > 0")
    assert sorted_rows(counts) == [("products", 1, 0, 1), ("sellers", 3, 2, 3)]
    assert [row.n_nulls for row in report.product_nulls.collect()] == [1] * 7


def test_a_forgetful_catalog_finds_its_tables_again(spark, loaded):
    reopened = CatalogWarehouse("reopened", loaded.warehouse.location)
    assert reopened.read(spark, "sellers").count() == 14


def test_two_locations_under_one_database_name_are_not_mixed_up(spark, tmp_path):
    warehouses = [
        CatalogWarehouse("shared_name", f"{tmp_path}/place {number}")
        for number in range(2)
    ]
    for number, target in enumerate(warehouses):
        target.replace("sellers", make_df(spark, number=[number]))
    assert [rows_of(target.read(spark, "sellers")) for target in warehouses] == [
        [(0,)],
        [(1,)],
    ]
