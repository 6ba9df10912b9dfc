"""Core business reports: revenue, growth, top-N rankings, payments, and the effect of late delivery on reviews.

Metrics are rounded once, at the end, half away from zero. The unrounded aggregates are public
because the chart data uses a different rounding mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.labels import delivery_bucket
from marketloom.functions.numbers import rounded_ratio
from marketloom.functions.times import month_label, month_start
from marketloom.marketplace import Marketplace
from marketloom.operators.leaders import build_ranking_order, top_n_with_total
from marketloom.plans import sales

TOP_N = 10


def _revenue_as_double() -> Column:
    return F.col("revenue").cast("double").alias("revenue")


def _aggregate_orders_and_revenue(orders: DataFrame, key: str | Column) -> DataFrame:
    return orders.groupBy(key).agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )


def overall_kpis(market: Marketplace) -> DataFrame:
    """Return one row with delivered orders, unique customers, revenue and average order value."""
    customer_totals = _aggregate_orders_and_revenue(
        sales.customer_sales(market), sales.CUSTOMER_KEY
    )
    totals = customer_totals.agg(
        F.zeroifnull(F.sum("orders")).alias("total_orders"),
        F.count(sales.CUSTOMER_KEY).alias("unique_customers"),
        F.sum("revenue").alias("revenue"),
    )
    avg_order_value = rounded_ratio(F.col("revenue"), F.col("total_orders"), 2)
    return totals.select(
        "total_orders",
        "unique_customers",
        _revenue_as_double(),
        avg_order_value.alias("avg_order_value"),
    )


def run_overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, customers, revenue and average order value."""
    return overall_kpis(Marketplace.from_parquet(spark, data_dir))


def revenue_by_month(order_sales: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and exact ``revenue`` by purchase ``month``, which is null if the timestamp is missing."""
    months = _aggregate_orders_and_revenue(
        order_sales, month_start(F.col(sales.PURCHASED_AT)).alias("month")
    )
    return months.withColumn("month", month_label(F.col("month")))


def monthly_growth(market: Marketplace) -> DataFrame:
    """Return monthly revenue and its percentage change from the previous month with sales."""
    month_order = F.col("month").asc_nulls_last()
    # The unpartitioned window is safe: there is only one row per calendar month.
    months = revenue_by_month(sales.sales_per_order(market)).withColumn(
        "previous", F.lag("revenue").over(Window.orderBy(month_order))
    )
    growth = rounded_ratio(
        100 * (F.col("revenue") - F.col("previous")), F.col("previous"), 1
    )
    return months.select(
        "month", _revenue_as_double(), growth.alias("mom_growth_pct")
    ).orderBy(month_order)


def run_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and its growth."""
    return monthly_growth(Marketplace.from_parquet(spark, data_dir))


def get_top_categories(order_lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` categories sorted by exact ``revenue``, with ``orders`` and the overall ``grand_total``."""
    return top_n_with_total(
        _aggregate_orders_and_revenue(order_lines, "category"), "category", "revenue", n
    )


def top_categories(market: Marketplace, n: int = TOP_N) -> DataFrame:
    """Return the top categories by revenue and their share of the total. An order counts in each of its categories."""
    share = rounded_ratio(100 * F.col("revenue"), F.col("grand_total"), 1)
    top_df = get_top_categories(sales.sales_per_order_and_category(market), n)
    return top_df.select(
        "category", "orders", _revenue_as_double(), share.alias("revenue_share_pct")
    )


def run_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten categories by revenue."""
    return top_categories(Marketplace.from_parquet(spark, data_dir))


def compute_category_concentration(market: Marketplace, n: int = TOP_N) -> DataFrame:
    """Return revenue per order and the cumulative share of total revenue for the top ``n`` categories."""
    revenue = F.col("revenue")
    # The unpartitioned window is safe: it covers only the top n rows.
    running_window = Window.orderBy(
        *build_ranking_order("revenue", "category")
    ).rowsBetween(Window.unboundedPreceding, 0)
    cumulative_revenue = F.when(
        revenue.isNotNull(), F.sum(revenue).over(running_window)
    )
    top_df = get_top_categories(
        sales.sales_per_order_and_category(market), n
    ).withColumn("held", cumulative_revenue)
    return top_df.orderBy(*build_ranking_order("revenue", "category")).select(
        "category",
        rounded_ratio(revenue, F.col("orders"), 2).alias("revenue_per_order"),
        rounded_ratio(100 * F.col("held"), F.col("grand_total"), 1).alias(
            "cumulative_share_pct"
        ),
    )


def run_category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative revenue share of the top ten categories."""
    return compute_category_concentration(Marketplace.from_parquet(spark, data_dir))


def get_top_states(order_sales: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` customer states sorted by exact ``revenue``, with ``orders``."""
    states = _aggregate_orders_and_revenue(order_sales, "customer_state")
    return states.orderBy(*build_ranking_order("revenue", "customer_state")).limit(n)


def top_states(market: Marketplace, n: int = TOP_N) -> DataFrame:
    """Return the top customer states by revenue. States are matched exactly, and nulls form their own group."""
    return get_top_states(sales.customer_sales(market), n).select(
        "customer_state", "orders", _revenue_as_double()
    )


def run_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten customer states by revenue."""
    return top_states(Marketplace.from_parquet(spark, data_dir))


def payments_per_order_and_type(payments: DataFrame) -> DataFrame:
    """Sum payments by order and type. ``installments`` and ``plans`` are the sum and count of non-null installments."""
    return payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("paid"),
        F.sum("payment_installments").alias("installments"),
        F.count("payment_installments").alias("plans"),
    )


def payment_methods(market: Marketplace) -> DataFrame:
    """Return the order count, total value and mean installments per payment type, most used first.

    All payments are included regardless of order status. An order with several payment types counts
    under each, and the mean is over payments, not orders.
    """
    return (
        payments_per_order_and_type(market.payments)
        .groupBy("payment_type")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("paid").cast("double").alias("total_value"),
            rounded_ratio(F.sum("installments"), F.sum("plans"), 1).alias(
                "avg_installments"
            ),
        )
        .orderBy(*build_ranking_order("orders", "payment_type"))
    )


def run_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment method usage."""
    return payment_methods(Marketplace.from_parquet(spark, data_dir))


def _get_reviewed_deliveries(market: Marketplace) -> DataFrame:
    return sales.with_review_score(
        sales.get_delivered_orders(market, sales.DELAY_TIMESTAMP_COLS), market
    )


def scores_by_delay(market: Marketplace, late_days: int = 7) -> DataFrame:
    """Return ``orders``, score sum and score count of reviewed deliveries per ``delivery_bucket``, sorted by bucket."""
    return (
        _get_reviewed_deliveries(market)
        .groupBy(
            delivery_bucket(F.col("delay_days"), late_days).alias("delivery_bucket")
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("scores"),
        )
        .orderBy("delivery_bucket")
    )


def delay_vs_review(market: Marketplace, late_days: int = 7) -> DataFrame:
    """Return the mean review score for on-time, late and very late deliveries."""
    mean_score = rounded_ratio(F.col("score_sum"), F.col("scores"), 2)
    return scores_by_delay(market, late_days).select(
        "delivery_bucket", "orders", mean_score.alias("avg_review_score")
    )


def run_delay_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how review scores fall with late delivery."""
    return delay_vs_review(Marketplace.from_parquet(spark, data_dir))


def compute_late_delivery_rate(market: Marketplace) -> DataFrame:
    """Return one row with the count and percentage of reviewed deliveries that were at least a day late."""
    counts = _get_reviewed_deliveries(market).agg(
        F.count("*").alias("orders"), F.count_if(sales.is_late()).alias("late_orders")
    )
    return counts.withColumn(
        "late_pct", rounded_ratio(100 * F.col("late_orders"), F.col("orders"), 1)
    )


def run_late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of late deliveries."""
    return compute_late_delivery_rate(Marketplace.from_parquet(spark, data_dir))


def unit_weighted_score_terms() -> tuple[Column, Column]:
    """Return the numerator and denominator of the mean review score weighted by each order's ``units``."""
    score = F.col("review_score")
    units = F.col("units")
    return F.sum(score * units), F.sum(F.when(score.isNotNull(), units))


def top_sellers(market: Marketplace, n: int = TOP_N) -> DataFrame:
    """Return the top sellers by revenue, with their mean review score weighted by units sold."""
    orders = sales.with_review_score(sales.get_delivered_orders(market), market, "left")
    sellers = (
        sales.join_orders(
            sales.aggregate_item_totals(market.order_items, "seller_id"), orders, market
        )
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            rounded_ratio(*unit_weighted_score_terms(), 2).alias("avg_review"),
        )
        .join(market.sellers, "seller_id")
    )
    top_df = sellers.orderBy(*build_ranking_order("revenue", "seller_id")).limit(n)
    return top_df.select(
        "seller_id", "seller_state", "orders", _revenue_as_double(), "avg_review"
    )


def run_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten sellers by revenue."""
    return top_sellers(Marketplace.from_parquet(spark, data_dir))
