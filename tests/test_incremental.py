"""Test jobs that update stored tables for crash recovery, idempotency and handling of new feed data."""

from datetime import datetime

import pytest

from marketloom import Marketplace
from marketloom.errors import IntegrityError
from marketloom.jobs import restatement, star_schema, upserts
from marketloom.schemas import EXTRACT_SCHEMAS
from marketloom.sources import feeds
from marketloom.sources.parquet import read_raw
from tests.comparison import assert_same_table, run_sql_definition, sorted_rows
from tests.faults import crash_while_writing
from tests.tables import add_file, item, order, read_tables, write_tables


@pytest.mark.parametrize(
    ("job", "feed", "table", "rejected"),
    [
        (
            "order_upsert",
            "order_updates",
            "orders",
            lambda df: feeds.validate_order_updates(df).rejected.distinct(),
        ),
        (
            "review_upsert",
            "review_files",
            "reviews",
            lambda df: feeds.validate_review_files(df).rejected,
        ),
    ],
)
def test_upsert_resumes_after_crash_with_new_feed_data(
    spark, tmp_path, awkward_dir, job, feed, table, rejected
):
    run_upsert = getattr(upserts, f"run_{job}")
    tables = read_tables(awkward_dir)
    output_dir = f"{tmp_path}/out"
    data_dir = write_tables(tmp_path, **{**tables, feed: tables[feed][::2]})
    with crash_while_writing(table, after=1):
        run_upsert(spark, data_dir, output_dir)
    add_file(tmp_path, feed, tables[feed][1::2])
    for _ in range(2):
        assert_same_table(
            run_upsert(spark, data_dir, output_dir),
            run_sql_definition(job, awkward_dir),
        )
    quarantine = spark.read.parquet(f"{output_dir}/quarantine/*")
    assert_same_table(
        quarantine.drop("_batch"), rejected(read_raw(spark, awkward_dir, feed))
    )


def update(update_id: int, record: dict) -> dict:
    timestamp = datetime(2018, 9, update_id)
    return {
        **record,
        "update_id": update_id,
        "updated_at": timestamp,
        "exported_at": timestamp,
    }


def test_restatement_rewrites_only_changed_month_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        orders=[
            order("calm", "2018-01-05"),
            order("moved", "2018-02-05"),
            order("gone", "2018-03-05"),
        ],
        order_items=[item("calm", 1), item("moved", 20), item("gone", 300)],
        order_updates=[
            update(1, order("moved", "2018-04-05")),
            update(2, order("calm", "2018-01-06")),
        ],
    )

    def run_restatement() -> list[tuple]:
        return sorted_rows(
            restatement.run_monthly_revenue_restatement(
                spark, data_dir, f"{tmp_path}/out"
            )
        )

    def list_data_files() -> set:
        return set(tmp_path.glob("out/monthly_revenue/*/*.parquet"))

    assert run_restatement()[1:] == [
        ("2018-02", 20, 0, 0, 1),
        ("2018-03", 300, 300, 0, 0),
        ("2018-04", 0, 20, 1, 0),
    ]
    initial_files = list_data_files()
    new_updates = [
        update(3, order("moved", "2018-02-05")),
        update(4, order("gone", "2018-03-05", status="canceled")),
    ]
    add_file(tmp_path, "order_updates", new_updates)
    expected = [
        ("2018-01", 1, 1, 0, 0),
        ("2018-02", 20, 20, 0, 0),
        ("2018-03", 300, 0, 0, 1),
    ]
    assert run_restatement() == expected
    (unchanged_file,) = initial_files & list_data_files()
    assert unchanged_file.parent.name == "month=2018-01"

    unchanged_file.unlink()
    assert run_restatement() == expected


def test_restatement_handles_crash_between_table_writes_and_new_extract(
    spark, tmp_path, monkeypatch
):
    updates = [update(1, order("A", "2018-02-05"))]
    data_dir = write_tables(
        tmp_path, orders=[order("A")], order_items=[item("A", 1)], order_updates=updates
    )
    original_replace_table = restatement.replace_table

    def replace_baseline_or_fail(df, path, *args):
        if not path.endswith("baseline"):
            raise OSError("power cut")
        return original_replace_table(df, path, *args)

    for revenue in (1, 21):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(restatement, "replace_table", replace_baseline_or_fail)
            restatement.run_monthly_revenue_restatement(
                spark, data_dir, f"{tmp_path}/out"
            )
        restated = restatement.run_monthly_revenue_restatement(
            spark, data_dir, f"{tmp_path}/out"
        )
        assert sorted_rows(restated) == [
            ("2018-01", revenue, 0, 0, 1),
            ("2018-02", 0, revenue, 1, 0),
        ]
        add_file(tmp_path, "order_items", [item("A", 20, position=2)])


def test_updates_with_tied_export_times_split_into_three_batches(spark, tmp_path):
    updates = [
        {**update(n, order("A")), "exported_at": datetime(2018, 10, 1 + (n == 1))}
        for n in (1, 2, 3, 4, 4)
    ]
    upserts.run_order_upsert(
        spark, write_tables(tmp_path, order_updates=updates), f"{tmp_path}/out"
    )
    inbox = spark.read.parquet(f"{tmp_path}/out/inbox/*").select("update_id", "batch")
    assert sorted_rows(inbox) == [(1, 3), (2, 1), (3, 2), (4, 3), (4, 3)]


def test_two_review_files_split_into_two_batches(spark, tmp_path):
    files = [
        {"file_name": name, "csv_text": ",".join(EXTRACT_SCHEMAS["reviews"])}
        for name in "ab"
    ]
    upserts.run_review_upsert(
        spark, write_tables(tmp_path, review_files=files), f"{tmp_path}/out"
    )
    inbox = spark.read.parquet(f"{tmp_path}/out/inbox/*").select("file_name", "batch")
    assert sorted_rows(inbox) == [("a", 1), ("b", 2)]


def test_star_schema_validation_detects_duplicate_and_missing_dimension_keys(
    spark, small_dir
):
    star = star_schema.build_star_schema(Marketplace.from_parquet(spark, small_dir))
    faulty = {
        **star,
        "dim_seller": star["dim_seller"].union(star["dim_seller"]),
        "dim_date": star["dim_date"].limit(0),
    }
    with pytest.raises(IntegrityError) as exc_info:
        star_schema.validate_star_schema(faulty)
    exc_info.match(r"seller_key: [1-9]\d* repeated, 0 missing")
    exc_info.match(r"date_key: 0 repeated, [1-9]\d* missing")
