"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from marketloom import Marketplace
from marketloom.jobs.load import store_cleaned_tables
from marketloom.operators import salting
from marketloom.operators.combine import lookup_join
from marketloom.plans import business, charts, cleaning, delivery, sales
from marketloom.sources.warehouse import CatalogWarehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(business.run_overall_kpis(spark, small_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "customer_id:string,customer_unique_id:string",
        "order_id:string,customer_id:string,order_status:string",
        "order_id:string,price:decimal(18,2)",
    ]


def test_not_null_filter_is_pushed_down_to_timestamp_strings(spark, small_dir, plan_of):
    plan = plan_of(business.run_delay_vs_review(spark, small_dir))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(order_delivered_customer_date\)", plan
    )
    assert "review_comment_message" not in plan


def test_month_range_filter_is_pushed_down_to_timestamp_strings(
    spark, small_dir, configure, plan_of
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of(charts.run_report_monthly_revenue(spark, small_dir))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01)" in plan
    assert "LessThanOrEqual(order_purchase_timestamp,2018-08-32)" in plan


@pytest.mark.usefixtures("like_a_cluster")
def test_hot_key_detection_runs_once_per_table_and_key(spark, small_dir, monkeypatch):
    checked_keys = []
    monkeypatch.setattr(
        salting, "_hot_keys", lambda _, key: checked_keys.append(key) or []
    )
    market = Marketplace.from_parquet(spark, small_dir)
    for build_plan in (
        business.overall_kpis,
        business.top_states,
        business.top_categories,
        charts.revenue_cells,
    ):
        build_plan(market)
    assert checked_keys == ["customer_id", "product_id"]


def test_reviews_are_partially_deduplicated_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(cleaning.run_clean_reviews(spark, small_dir)),
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "run",
    [
        business.run_top_sellers,
        business.run_top_categories,
        delivery.run_delivery_by_distance,
    ],
)
def test_broadcast_is_not_forced_for_unbounded_tables(spark, small_dir, plan_of, run):
    assert not re.search("Broadcast|Cartesian|Python", plan_of(run(spark, small_dir)))


@pytest.mark.parametrize(("limit", "is_shuffled"), [("100k", False), ("4k", True)])
def test_products_are_broadcast_only_within_threshold(
    spark, small_dir, configure, plan_of, limit, is_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    plan = plan_of(
        sales.get_items_with_category(Marketplace.from_parquet(spark, small_dir))
    )
    assert ("hashpartitioning" in plan) == is_shuffled


@pytest.mark.usefixtures("like_a_cluster")
def test_bucketed_warehouse_joins_orders_without_shuffle(
    spark, tmp_path, small_dir, plan_of
):
    warehouse = CatalogWarehouse("bucketed", str(tmp_path), order_buckets=3)
    tables = ("orders", "order_items", "reviews", "sellers")
    market = Marketplace.from_warehouse(
        spark, store_cleaned_tables(spark, small_dir, tables, warehouse)
    )
    assert not re.search(
        r"hashpartitioning\(.*order_id", plan_of(business.top_sellers(market))
    )
    plan = plan_of(charts.build_monthly_revenue_chart(sales.sales_per_order(market)))
    assert "hashpartitioning(order_id" not in plan
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01" in plan


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    assert joined_df.toArrow().num_rows == 50_001
    assert "skew=true" in plan_of(joined_df)
