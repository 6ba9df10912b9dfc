"""Tests that compare each job's output with its reference SQL definition, run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from marketloom.entry_points import entry_points, load_sql_definitions
from tests.comparison import assert_same_table, run_sql_definition
from tests.tables import read_tables, write_tables

JOBS = entry_points()
SQL_DEFINED_JOBS = sorted(load_sql_definitions())

# Jobs that compute running totals or lag values across partition boundaries.
SLICED_JOBS = [
    "order_status_history",
    "product_concentration",
    "seller_scorecard",
    "seller_track_record",
    "winback_targets",
]
# Jobs that salt their joins when dimensions are too large to broadcast.
SALTED_JOBS = [
    "top_categories",
    "delivery_by_route",
    "revenue_reconciliation",
    "star_schema",
]


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir) -> dict[str, Future]:
    """Return a completed future for each selected job. Small jobs underutilize Spark, so they run concurrently."""
    names = {
        test.callspec.params["name"]
        for test in request.session.items
        if "outcomes" in test.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in sorted(names)
        }


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_output_matches_sql_definition(outcomes, data_dir, name):
    assert_same_table(outcomes[name].result(), run_sql_definition(name, data_dir))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", SLICED_JOBS)
def test_partitioning_does_not_change_results(spark, awkward_dir, name):
    assert_same_table(
        JOBS[name](spark, awkward_dir), run_sql_definition(name, awkward_dir)
    )


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory, medium_dir) -> str:
    """Write a skewed dataset: a third of the orders share one customer, and a third of the items duplicate one row."""
    tables = read_tables(medium_dir)
    for order in tables["orders"][::3]:
        order["customer_id"] = tables["customers"][0]["customer_id"]
    tables["order_items"] += tables["order_items"][:1] * (
        len(tables["order_items"]) // 2
    )
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", SALTED_JOBS)
def test_salting_does_not_change_results(spark, skewed_dir, capsys, name):
    result_df = JOBS[name](spark, skewed_dir)
    result_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert_same_table(result_df, run_sql_definition(name, skewed_dir))


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(SQL_DEFINED_JOBS)))
def test_jobs_without_sql_definition_handle_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {"approx_column_profile": 52, "review_score_drivers": 6}
    assert JOBS[name](spark, empty_dir).toArrow().num_rows == fixed_row_counts.get(
        name, 0
    )


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_sql_definition_returns_rows_for_edge_case_data(awkward_dir, name):
    assert run_sql_definition(name, awkward_dir).num_rows > 0
