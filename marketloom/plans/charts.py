"""Datasets for the five charts, sorted in plot order and independent of any plotting library.

Values are rounded half to even from unrounded aggregates; ``digits=None`` disables rounding.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import percent, ratio, round_half_even
from marketloom.functions.times import midnight, month_start
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import lookup_join
from marketloom.plans import business, rfm, sales
from marketloom.schemas import TIMESTAMP_TYPE
from marketloom.sources.parquet import read_raw

# Default month range for the trend chart; months outside it have incomplete data.
FIRST_MONTH = "2017-01"
LAST_MONTH = "2018-08"


def is_purchased_between(first_month: str, last_month: str) -> Column:
    """Return a predicate for purchases in an inclusive month range. It is pushed down to scans of cleaned tables."""
    last_month_start = date.fromisoformat(f"{last_month}-01")
    end_exclusive = date(
        last_month_start.year + last_month_start.month // 12,
        last_month_start.month % 12 + 1,
        1,
    )
    purchased_at = F.col(sales.PURCHASED_AT)
    return (purchased_at >= midnight(date.fromisoformat(f"{first_month}-01"))) & (
        purchased_at < midnight(end_exclusive)
    )


def revenue_cells(market: Marketplace) -> DataFrame:
    """Aggregate revenue by month, state and category into a small table that can feed all three revenue charts.

    The purchase timestamp is truncated to the month. Sales of unknown products have a null ``category``, and
    ``has_customer`` distinguishes a missing customer row from a null state.
    """
    orders = sales.with_customer(
        sales.get_delivered_orders(market), market, "left"
    ).select(
        "order_id",
        month_start(F.col(sales.PURCHASED_AT))
        .cast(TIMESTAMP_TYPE)
        .alias(sales.PURCHASED_AT),
        "customer_state",
        F.col(sales.CUSTOMER_KEY).isNotNull().alias("has_customer"),
    )
    item_totals = sales.aggregate_item_totals(
        sales.get_items_with_category(market, "left"), "category"
    )
    grouped = lookup_join(item_totals, orders, "order_id").groupBy(
        sales.PURCHASED_AT, "customer_state", "has_customer", "category"
    )
    return grouped.agg(F.sum("revenue").alias("revenue"))


def build_monthly_revenue_chart(
    sales_df: DataFrame,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    digits: int | None = 0,
) -> DataFrame:
    """Return revenue for months with sales in an inclusive range. Requires a purchase timestamp and ``revenue``."""
    monthly_revenue = business.revenue_by_month(
        sales_df.filter(is_purchased_between(first_month, last_month))
    )
    return monthly_revenue.select(
        "month", round_half_even(F.col("revenue"), digits).alias("revenue")
    ).orderBy("month")


def run_report_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset for the revenue trend chart."""
    # Timestamp strings sort chronologically, so day 32 bounds any month. A string range is pushed down to the raw scan.
    in_range = F.col(sales.PURCHASED_AT).between(FIRST_MONTH, f"{LAST_MONTH}-32")
    orders = read_raw(spark, data_dir, "orders").filter(in_range)
    items = read_raw(spark, data_dir, "order_items")
    return build_monthly_revenue_chart(
        sales.sales_per_order(
            Marketplace.from_raw({"orders": orders, "order_items": items})
        )
    )


def build_top_categories_chart(
    sales_df: DataFrame, n: int = business.TOP_N, digits: int | None = 1
) -> DataFrame:
    """Return revenue and share of total for the top ``n`` categories. Requires ``category`` and ``revenue``."""
    return business.get_top_categories(sales_df, n).select(
        "category",
        round_half_even(F.col("revenue"), digits).alias("revenue"),
        round_half_even(percent(F.col("revenue"), F.col("grand_total")), digits).alias(
            "share_pct"
        ),
    )


def run_report_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset for the top categories chart."""
    return build_top_categories_chart(
        sales.sales_per_order_and_category(Marketplace.from_parquet(spark, data_dir))
    )


def build_top_states_chart(
    sales_df: DataFrame, n: int = business.TOP_N, digits: int | None = 0
) -> DataFrame:
    """Return revenue for the top ``n`` states. Requires ``customer_state`` and ``revenue``."""
    return business.get_top_states(sales_df, n).select(
        F.col("customer_state").alias("state"),
        round_half_even(F.col("revenue"), digits).alias("revenue"),
    )


def run_report_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset for the top states chart."""
    return build_top_states_chart(
        sales.customer_sales(Marketplace.from_parquet(spark, data_dir))
    )


def build_delay_review_chart(market: Marketplace, digits: int | None = 2) -> DataFrame:
    """Return the mean review score per delay bucket, with a two-decimal ``label`` for each bar."""
    mean_score = ratio(F.col("score_sum"), F.col("scores"))
    return business.scores_by_delay(market).select(
        "delivery_bucket",
        "orders",
        round_half_even(mean_score, digits).alias("avg_review_score"),
        round_half_even(mean_score, 2)
        .cast("decimal(18,2)")
        .cast("string")
        .alias("label"),
    )


def run_report_delay_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset for the chart of review scores by delay."""
    return build_delay_review_chart(Marketplace.from_parquet(spark, data_dir))


def build_segments_chart(summary: DataFrame) -> DataFrame:
    """Select customers and revenue per segment from a segment summary, preserving row order."""
    return summary.select("segment", "customers", "total_revenue")


def run_report_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset for the segment chart."""
    return build_segments_chart(rfm.run_rfm_summary(spark, data_dir))
