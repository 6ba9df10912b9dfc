"""Test approximate and randomized results against exact values and documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from marketloom import Marketplace
from marketloom.jobs import marts
from marketloom.plans import campaigns, delivery, profiling, rfm
from tests.comparison import (
    query_cleaned_views,
    assert_same_table,
    rows_of,
    sorted_rows,
)
from tests.tables import make_df, read_tables


def test_column_profile_has_exact_counts_and_distinct_counts_within_tolerance(
    spark, medium_dir
):
    tables = read_tables(medium_dir)
    for table, column, n_values, n_distinct, max_len in rows_of(
        profiling.run_approx_column_profile(spark, medium_dir)
    ):
        values = [row[column] for row in tables[table] if row[column] is not None]
        assert n_distinct <= n_values == len(values)
        assert abs(n_distinct - len(set(values))) <= 0.03 * len(set(values))
        assert max_len == max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )


def test_unique_customer_counts_from_stored_sketches_are_within_tolerance(
    spark, large_dir
):
    query = """
        SELECT month, customer_state, count(*), count(DISTINCT customer_unique_id) FROM dated_orders
        WHERE customer_state IS NOT NULL GROUP BY CUBE (month, customer_state)"""
    exact = {
        (month, state): counts
        for month, state, *counts in query_cleaned_views(query, large_dir).to_numpy()
    }
    estimates = rows_of(marts.run_approx_unique_customers(spark, large_dir))
    assert len(estimates) == len(exact)
    for month, state, n_orders, approx_customers in estimates:
        exact_orders, exact_customers = exact[month, state]
        assert n_orders == exact_orders
        assert abs(approx_customers - exact_customers) <= 0.03 * exact_customers


def test_delivery_percentiles_are_within_rank_error_bound(spark, large_dir):
    query = """
        SELECT month, customer_state, list(epoch(order_delivered_customer_date - purchased_at) / 3600)
        FROM deliveries JOIN raw_customers USING (customer_id) WHERE delivery_days IS NOT NULL GROUP BY ALL"""
    groups = {
        (month, state): hours
        for month, state, hours in query_cleaned_views(query, large_dir).to_numpy()
    }
    estimates = rows_of(delivery.run_approx_delivery_percentiles(spark, large_dir))
    assert len(estimates) == len(groups)
    for month, state, n_orders, *percentiles in estimates:
        hours = groups[month, state]
        assert n_orders == len(hours)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert (hours <= value).sum() >= (quantile - 0.001) * n_orders
            assert (hours < value).sum() <= (quantile + 0.001) * n_orders


def test_approx_rfm_scores_are_monotonic_and_rarely_change_segment(spark, large_dir):
    approx = (
        rfm.run_approx_rfm_scores(spark, large_dir)
        .toArrow()
        .to_pandas()
        .set_index("customer_unique_id")
    )
    exact = (
        query_cleaned_views("SELECT * FROM people", large_dir)
        .set_index("customer_unique_id")
        .loc[approx.index]
    )
    pd.testing.assert_frame_equal(
        approx[["recency", "frequency"]], exact[["recency", "frequency"]]
    )
    assert (approx.segment != exact.segment).mean() < 0.002
    assert approx.sort_values("monetary").M.dropna().is_monotonic_increasing
    assert approx.sort_values("recency").R.dropna().is_monotonic_decreasing


def test_holdout_is_unbiased_deterministic_ten_percent_of_each_segment(
    spark, medium_dir, configure
):
    customers_df = rfm.get_segmented_customers(
        Marketplace.from_parquet(spark, medium_dir)
    )
    holdout = marts.run_campaign_holdout(spark, medium_dir, seed=7).toArrow()
    arms = holdout.to_pandas().merge(customers_df.toArrow().to_pandas(), how="right")
    assert (arms.arm.isna() == (arms.segment == rfm.LOST)).all()
    for _, segment in arms.dropna(subset="arm").groupby("segment"):
        control = segment[segment.arm == "control"]
        assert len(control) == math.ceil(len(segment) / 10)
        assert abs(
            control.recency.mean() - segment.recency.mean()
        ) < 4 * segment.recency.std() / np.sqrt(len(control))

    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "11",
        }
    )
    assert_same_table(
        campaigns.campaign_holdout(customers_df.repartition(5), seed=7), holdout
    )
    assert sorted_rows(campaigns.campaign_holdout(customers_df, seed=8)) != sorted_rows(
        holdout
    )


def test_lift_includes_customers_without_purchases(spark):
    arms = make_df(
        spark,
        customer_unique_id=list("abcde"),
        segment=["S"] * 5,
        arm=["offer"] * 3 + ["control"] * 2,
    )
    orders = make_df(
        spark, customer_unique_id=list("aabdz"), revenue=[10, 20, None, 4, 99]
    )
    lift = campaigns.compute_campaign_lift(arms, orders)
    assert rows_of(lift) == [
        ("S", 3, 2, 2, 1, 10.0, 2.0, 8.0, pytest.approx(math.sqrt(300 / 3 + 8 / 2)))
    ]


def test_lift_is_not_significant_without_treatment(spark, large_dir):
    largest_segment = (
        campaigns.run_campaign_lift(spark, large_dir)
        .orderBy("offer_buyers", ascending=False)
        .first()
    )
    assert abs(largest_segment.lift) < 3 * largest_segment.lift_std_error
