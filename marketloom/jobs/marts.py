"""Data marts for downstream teams. Each job overwrites its previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.marketplace import Marketplace
from marketloom.plans import campaigns, orders, revenue, rfm
from marketloom.runtime import materialize, new_scratch_path
from marketloom.sources.csv_files import write_csv
from marketloom.sources.parquet import read_raw, replace_table


def _path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or new_scratch_path(spark, 'marts')}/{name}"


def run_order_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized fact table with one row per order."""
    facts_df = orders.order_facts(Marketplace.from_parquet(spark, data_dir))
    return replace_table(facts_df, _path(spark, output_dir, "order_facts"))


def run_order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the time intervals that each order spent in each status."""
    history_df = orders.order_status_history(read_raw(spark, data_dir, "order_updates"))
    return replace_table(history_df, _path(spark, output_dir, "order_status_history"))


def run_revenue_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write revenue, orders and customers by month, state and category, including all subtotals."""
    dashboard_df = revenue.revenue_dashboard(Marketplace.from_parquet(spark, data_dir))
    return replace_table(dashboard_df, _path(spark, output_dir, "revenue_dashboard"))


def run_approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer sketches by month and state, and use them to estimate distinct customers at every level."""
    sketches_df = revenue.customer_sketches(Marketplace.from_parquet(spark, data_dir))
    return revenue.approx_unique_customers(
        replace_table(sketches_df, _path(spark, output_dir, "customer_sketches"))
    )


def run_winback_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the target customers for a win-back offer to CSV, sorted by priority."""
    targets_df = materialize(
        campaigns.winback_targets(Marketplace.from_parquet(spark, data_dir))
    )
    write_csv(
        targets_df.orderBy("priority"), _path(spark, output_dir, "winback_targets")
    )
    return targets_df


def run_campaign_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write treatment and holdout assignments so the campaign can be evaluated later."""
    assignments_df = campaigns.campaign_holdout(
        rfm.get_segmented_customers(Marketplace.from_parquet(spark, data_dir)), seed
    )
    return replace_table(assignments_df, _path(spark, output_dir, "campaign_holdout"))
