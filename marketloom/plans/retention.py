"""Customer retention: repeat purchase rates, time to second order and cohort analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.labels import delivery_bucket
from marketloom.functions.numbers import money, percent
from marketloom.functions.times import days, month_label, whole_days_between
from marketloom.marketplace import Marketplace
from marketloom.operators.calendar import fill_gaps
from marketloom.operators.leaders import top_n_per_key
from marketloom.plans.sales import CUSTOMER_KEY, PURCHASED_AT, get_dated_customer_sales
from marketloom.runtime import materialize


def get_first_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return each customer's first order with ``columns``, their ``second_purchase`` and the global ``latest_purchase``.

    ``orders`` must have one row per order with a non-null purchase timestamp. Ties are broken by ``order_id``.
    Only two orders per customer are shuffled, which avoids skew from high-volume customers such as resellers.
    """
    orders = materialize(
        orders.select(CUSTOMER_KEY, PURCHASED_AT, "order_id", *columns)
    )
    sort_cols = [PURCHASED_AT, "order_id"]
    return (
        top_n_per_key(orders, [CUSTOMER_KEY], sort_cols, 2)
        .withColumn(
            "second_purchase",
            F.lead(PURCHASED_AT).over(
                Window.partitionBy(CUSTOMER_KEY).orderBy(*sort_cols)
            ),
        )
        .filter(F.col("position") == 1)
        .drop("position")
        .withColumn("latest_purchase", orders.agg(F.max(PURCHASED_AT)).scalar())
    )


def has_reordered_within(horizon_days: int) -> Column:
    """Return whether a :func:`get_first_orders` row has a second purchase within the horizon."""
    return F.coalesce(
        F.col("second_purchase") <= F.col(PURCHASED_AT) + days(horizon_days),
        F.lit(False),
    )


def is_horizon_observed(horizon_days: int) -> Column:
    """Return whether the data covers the full horizon after the first purchase in a :func:`get_first_orders` row."""
    return F.col(PURCHASED_AT) + days(horizon_days) <= F.col("latest_purchase")


def repeat_rate_by_first_order_delay(
    market: Marketplace, horizon_days: int = 180
) -> DataFrame:
    """Compute the repeat purchase rate within the horizon, grouped by the first order's delivery delay.

    Customers whose horizon extends past the end of the data are excluded, since they may still reorder.
    """
    first_orders = get_first_orders(get_dated_customer_sales(market), "delay_days")
    counts = (
        first_orders.filter(
            F.col("delay_days").isNotNull() & is_horizon_observed(horizon_days)
        )
        .groupBy(delivery_bucket(F.col("delay_days")).alias("delivery_bucket"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if(has_reordered_within(horizon_days)).alias("returned"),
        )
    )
    return counts.withColumn(
        "returned_pct", percent(F.col("returned"), F.col("customers"))
    ).orderBy("delivery_bucket")


def run_late_first_order_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repeat purchase rate by first-order delivery delay."""
    return repeat_rate_by_first_order_delay(Marketplace.from_parquet(spark, data_dir))


def second_order_timing(market: Marketplace) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the cumulative reorder rate for each elapsed day with a second order.

    Customers without a second order are right-censored at the latest purchase in the data.
    """
    wait_days = whole_days_between(
        F.col(PURCHASED_AT), F.coalesce("second_purchase", "latest_purchase")
    )
    duration_counts = (
        get_first_orders(get_dated_customer_sales(market))
        .groupBy(wait_days.alias("wait_days"))
        .agg(F.count("*").alias("people"), F.count("second_purchase").alias("returned"))
    )
    # Unpartitioned windows are safe here: there is only one row per elapsed day.
    at_risk_window = Window.orderBy(F.desc("wait_days")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    survival_window = Window.orderBy("wait_days").rowsBetween(
        Window.unboundedPreceding, 0
    )
    events = duration_counts.withColumn(
        "still_waiting", F.sum("people").over(at_risk_window)
    ).filter(F.col("returned") > 0)
    survival = F.product(1 - F.col("returned") / F.col("still_waiting")).over(
        survival_window
    )
    return events.select(
        "wait_days",
        "still_waiting",
        "returned",
        (1 - survival).alias("cumulative_return"),
    )


def run_second_order_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how soon first-time customers place a second order."""
    return second_order_timing(Marketplace.from_parquet(spark, data_dir))


def cohort_retention(market: Marketplace) -> DataFrame:
    """Compute active customers and revenue per first-purchase cohort, for every month from its first to the latest."""
    month_index = (
        F.year(F.col(PURCHASED_AT).cast("date")) * 12
        + F.month(F.col(PURCHASED_AT).cast("date"))
        - 1
    )
    # Window inputs stay small: one row per customer and month here, then one per cohort and month.
    customer_months = (
        get_dated_customer_sales(market)
        .groupBy(CUSTOMER_KEY, month_index.alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy(CUSTOMER_KEY))
        )
    )
    activity = customer_months.groupBy("first_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    latest_month = F.max("month").over(Window.partitionBy())
    filled = fill_gaps(
        activity,
        ["first_month"],
        "month",
        latest_month,
        ["active_customers", "revenue"],
    ).withColumn(
        "cohort_size",
        F.first("active_customers").over(
            Window.partitionBy("first_month").orderBy("month")
        ),
    )
    first_month = F.col("first_month")
    return filled.select(
        month_label(
            F.make_date(F.floor(first_month / 12), first_month % 12 + 1, F.lit(1))
        ).alias("cohort"),
        (F.col("month") - first_month).alias("months_since"),
        "cohort_size",
        "active_customers",
        money("revenue").alias("revenue"),
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each first-purchase cohort."""
    return cohort_retention(Marketplace.from_parquet(spark, data_dir))
