"""Revenue and payment aggregates by time, location, category and order size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.labels import bin_number
from marketloom.functions.numbers import money, ratio
from marketloom.functions.times import month_label, month_start
from marketloom.marketplace import Marketplace
from marketloom.operators.calendar import fill_gaps
from marketloom.operators.combine import lookup_join
from marketloom.operators.quantiles import QUINTILE_SHARES, compute_exact_quantiles
from marketloom.plans import sales
from marketloom.plans.business import payments_per_order_and_type
from marketloom.plans.profiling import SKETCH_PRECISION
from marketloom.plans.sales import CUSTOMER_KEY, PURCHASED_AT
from marketloom.runtime import materialize
from marketloom.schemas import MONEY_TYPE


def revenue_dashboard(market: Marketplace) -> DataFrame:
    """Aggregate orders, distinct customers and revenue by month, state and category, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for category.

    A cube with two distinct counts would expand every item row 24 times. Instead, items are pre-aggregated
    to one row per order and category plus one per order, which makes order counts additive, and then to one
    row per customer and cube cell, so that a plain count gives distinct customers.
    """
    order_lines = (
        sales.get_items_with_category(market)
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(
            F.grouping("category").alias("all_categories"),
            F.sum("price").alias("revenue"),
        )
    )
    orders = sales.with_customer(sales.get_delivered_orders(market), market).select(
        "order_id",
        CUSTOMER_KEY,
        "customer_state",
        month_start(F.col(PURCHASED_AT)).alias("month"),
    )
    base_keys = [CUSTOMER_KEY, "all_categories", "category"]
    grouping_sets = [
        [*base_keys, *dims]
        for dims in (["month", "customer_state"], ["month"], ["customer_state"], [])
    ]
    level = (
        4 * F.grouping("month")
        + 2 * F.grouping("customer_state")
        + F.col("all_categories")
    )
    customer_cells = (
        lookup_join(order_lines, orders, "order_id")
        .groupingSets(grouping_sets, *base_keys, "month", "customer_state")
        .agg(
            level.alias("level"),
            F.count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    cube = customer_cells.groupBy("level", "month", "customer_state", "category").agg(
        F.sum("orders").alias("orders"),
        F.count("*").alias("customers"),
        money(F.sum("revenue")).alias("revenue"),
    )
    return cube.withColumn("month", month_label(F.col("month")))


def customer_sketches(market: Marketplace) -> DataFrame:
    """Return the exact ``orders`` count and a customer HyperLogLog ``sketch`` (at most 16 KB) per month and state."""
    return (
        sales.get_dated_customer_sales(market)
        .filter(F.col("customer_state").isNotNull())
        .groupBy(month_label(F.col(PURCHASED_AT)).alias("month"), "customer_state")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg(F.xxhash64(CUSTOMER_KEY), SKETCH_PRECISION).alias(
                "sketch"
            ),
        )
    )


def approx_unique_customers(sketches: DataFrame) -> DataFrame:
    """Cube order counts and approximate distinct customers by month and state, using only :func:`customer_sketches`."""
    return sketches.cube("month", "customer_state").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )


def compute_daily_revenue_trend(market: Marketplace) -> DataFrame:
    """Compute each category's daily revenue since its first sale, with rolling 7-day, 28-day and cumulative sums."""
    dated_sales = sales.sales_per_order_and_category(market).filter(
        F.col(PURCHASED_AT).isNotNull()
    )
    day = F.col(PURCHASED_AT).cast("date").alias("day")
    daily = materialize(
        dated_sales.groupBy("category", day).agg(
            money(F.sum("revenue")).alias("revenue")
        )
    )
    series = fill_gaps(
        daily, ["category"], "day", daily.agg(F.max("day")).scalar(), ["revenue"]
    )

    def sum_trailing_revenue(frame_start: int) -> Column:
        return money(
            F.sum("revenue").over(
                Window.partitionBy("category")
                .orderBy("day")
                .rowsBetween(frame_start, 0)
            )
        )

    return series.select(
        "category",
        "day",
        money("revenue").alias("revenue"),
        sum_trailing_revenue(-6).alias("revenue_7d"),
        sum_trailing_revenue(-27).alias("revenue_28d"),
        sum_trailing_revenue(Window.unboundedPreceding).alias("revenue_to_date"),
    )


def run_daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a gap-filled daily revenue series with rolling sums for each category."""
    return compute_daily_revenue_trend(Marketplace.from_parquet(spark, data_dir))


def revenue_bridge(market: Marketplace) -> DataFrame:
    """Decompose each month's revenue change into order volume, basket size and unit price effects.

    Each month is compared with the previous month that had sales. The factors are applied sequentially, in
    that order, so the three effects sum to the total change.
    """
    monthly_totals = (
        sales.sales_per_order(market, [PURCHASED_AT])
        .groupBy(month_start(F.col(PURCHASED_AT)).alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("units").alias("units"),
            money(F.sum("revenue")).alias("revenue"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    with_previous = monthly_totals.withColumn(
        "previous", F.lag(F.struct("*")).over(Window.orderBy("month"))
    )
    revenue = F.col("revenue")
    previous_revenue = F.col("previous.revenue")
    order_adjusted_revenue = previous_revenue * ratio(
        F.col("orders"), F.col("previous.orders")
    )
    unit_adjusted_revenue = previous_revenue * ratio(
        F.col("units"), F.col("previous.units")
    )
    return with_previous.select(
        month_label(F.col("month")).alias("month"),
        "orders",
        "units",
        "revenue",
        (revenue - previous_revenue).cast(MONEY_TYPE).alias("revenue_change"),
        (order_adjusted_revenue - previous_revenue).alias("from_orders"),
        (unit_adjusted_revenue - order_adjusted_revenue).alias("from_basket_size"),
        (revenue - unit_adjusted_revenue).alias("from_unit_price"),
    )


def run_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue growth to order volume, basket size and unit price."""
    return revenue_bridge(Marketplace.from_parquet(spark, data_dir))


def installments_by_order_value(market: Marketplace) -> DataFrame:
    """Compute order count, total value and average installments by payment type and quintile of order amount paid."""
    # Payments are pre-aggregated, so each window partition has only one row per payment type.
    order_window = Window.partitionBy("order_id")
    window_cols = {
        "value": F.sum("paid").over(order_window).cast(MONEY_TYPE),
        "part": F.row_number().over(order_window.orderBy("payment_type")),
    }
    payments = materialize(
        payments_per_order_and_type(market.payments).withColumns(window_cols)
    )
    quintiles = compute_exact_quantiles(
        payments.filter(F.col("part") == 1),
        [],
        "value",
        QUINTILE_SHARES,
        band_width=1000,
    ).first()
    value_band = bin_number(F.col("value"), quintiles.quantiles if quintiles else [])
    return (
        payments.filter(F.col("value").isNotNull())
        .groupBy(value_band.alias("value_band"), "payment_type")
        .agg(
            F.count("*").alias("orders"),
            F.sum("paid").cast(MONEY_TYPE).alias("total_value"),
            ratio(F.sum("installments"), F.sum("plans")).alias("avg_installments"),
        )
    )


def run_installments_by_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how payment types and installments vary with order value."""
    return installments_by_order_value(Marketplace.from_parquet(spark, data_dir))
