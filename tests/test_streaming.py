"""Tests that streaming results are unaffected by arrival order, batch boundaries, crashes and restarts."""

from datetime import datetime
from functools import partial
from random import Random

import pytest

from marketloom.entry_points import entry_points
from marketloom.sources.feeds import read_review_folder
from marketloom.sources.parquet import read_raw, stream_raw
from marketloom.streaming import order_changes, reviews
from tests.comparison import (
    query_duckdb,
    assert_same_table,
    run_sql_definition,
    rows_of,
)
from tests.event_log import measure_max_stage_rows
from tests.faults import crash_while_writing
from tests.tables import add_file, buyer, item, order, read_tables, review, write_tables

# Maps each job to its streaming source tables and the table it writes last in a micro-batch.
STREAMS = {
    "stream_review_files": (["review_files"], "audit"),
    "stream_monthly_revenue": (["order_items"], "monthly_revenue"),
    "stream_latest_review": (["reviews"], "latest_reviews"),
    "stream_delay_vs_review": (["orders", "reviews"], "scores_by_delay"),
    "stream_customer_value": (["orders"], "customer_value"),
    "stream_order_status": (["order_updates"], "status_counts"),
    "stream_daily_order_activity": (["order_updates"], "daily_activity"),
    "stream_late_delivery_alerts": (["order_updates"], "alerts"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, tmp_path, awkward_dir, name
):
    stream_sources, last_sink = STREAMS[name]
    tables = read_tables(awkward_dir)
    data_dir = write_tables(
        tmp_path,
        **{
            table: rows for table, rows in tables.items() if table not in stream_sources
        },
    )
    for table in stream_sources:
        Random(table).shuffle(tables[table])

    def add_batch_and_run(batch_index: int):
        for table in stream_sources:
            add_file(tmp_path, table, tables[table][batch_index::3])
        return entry_points()[name](spark, data_dir, f"{tmp_path}/out")

    add_batch_and_run(0)
    with crash_while_writing(last_sink):
        add_batch_and_run(1)
    assert_same_table(add_batch_and_run(2), run_sql_definition(name, awkward_dir))


@pytest.mark.parametrize("name", sorted(set(STREAMS) - {"stream_review_files"}))
def test_small_batch_does_not_shuffle_or_rewrite_full_table(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ts = datetime(2018, 9, 1)
    ids = [str(i) for i in range(3000)]
    orders = [order(key, delivered="2018-02-01", estimated="2018-01-20") for key in ids]
    tables = {
        "orders": orders,
        "order_items": [item(key, 1) for key in ids],
        "customers": [buyer(key, key) for key in ids],
        "reviews": [review(key, 3) for key in ids],
        "order_updates": [
            {**row, "update_id": n, "updated_at": ts, "exported_at": ts}
            for n, row in enumerate(orders)
        ],
    }
    stream_sources, _ = STREAMS[name]
    data_dir = write_tables(
        tmp_path, **tables | {table: tables[table][10:] for table in stream_sources}
    )
    run_job = partial(entry_points()[name], spark, data_dir, f"{tmp_path}/out")
    assert measure_max_stage_rows(spark, tmp_path / "first", run_job) > 2900
    for table in stream_sources:
        add_file(tmp_path, table, tables[table][:10])
    assert 10 <= measure_max_stage_rows(spark, tmp_path / "later", run_job) <= 40


def test_redelivered_late_update_is_quarantined_once(spark, tmp_path, awkward_dir):
    for _ in range(2):
        add_file(tmp_path, "order_updates", read_tables(awkward_dir)["order_updates"])
    updates_stream = stream_raw(
        spark, str(tmp_path), "order_updates", bytes_per_batch=1
    )
    counts_df = order_changes.daily_activity_job(
        updates_stream, f"{tmp_path}/out"
    ).catch_up()
    assert_same_table(
        counts_df, run_sql_definition("stream_daily_order_activity", awkward_dir)
    )

    late_updates = order_changes.late_updates_table(
        read_raw(spark, awkward_dir, "order_updates"), f"{tmp_path}/out"
    )
    expected_sql = "SELECT DISTINCT * FROM raw_order_updates WHERE exported_at > updated_at + INTERVAL 24 HOUR"
    assert late_updates.last_batch() == 2
    assert_same_table(late_updates.read(), query_duckdb(expected_sql, awkward_dir))


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, small_dir):
    (tmp_path / "inbox").mkdir()
    for file in read_tables(small_dir)["review_files"]:
        (tmp_path / "inbox" / file["file_name"]).write_bytes(file["csv_text"].encode())
        files_stream = read_review_folder(spark, f"{tmp_path}/inbox", as_stream=True)
        reviews.review_files_job(files_stream, f"{tmp_path}/out").catch_up()
    ingestion_tables = reviews.ReviewIngestionTables.at(spark, f"{tmp_path}/out")
    assert_same_table(
        ingestion_tables.reviews.read(),
        run_sql_definition("review_csv_scan", small_dir),
    )


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    add_file(tmp_path, "reviews", [review("A", 5, "2018-02-02", "newer")])
    job = reviews.latest_review_job(
        stream_raw(spark, str(tmp_path), "reviews"), f"{tmp_path}/out"
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows_of(job.result().select("review_id", "n_reviews")) == [("newer", 1)]
        add_file(tmp_path, "reviews", [review("A", 1, "2018-02-01", "older")])
        query.processAllAvailable()
        assert rows_of(job.result().select("review_id", "n_reviews")) == [("newer", 2)]
    finally:
        query.stop()
