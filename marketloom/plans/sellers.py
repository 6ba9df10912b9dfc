"""Seller performance metrics: scorecards, churn and delivery history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import money, ratio
from marketloom.functions.times import days, month_label, month_start
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import lookup_join
from marketloom.operators.ordered import OrderedGroups, with_rank
from marketloom.plans import sales
from marketloom.plans.business import unit_weighted_score_terms
from marketloom.plans.sales import DELIVERED_AT, HANDED_OVER_AT, PURCHASED_AT
from marketloom.runtime import materialize

LOW_SCORE = 2


def seller_scorecard(market: Marketplace) -> DataFrame:
    """Compute each seller's sales, late orders, missed shipping deadlines, reviews and revenue rank within its state."""
    shipments = market.order_items.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("units"),
        F.sum("price").alias("revenue"),
        F.min("shipping_limit_date").alias("deadline"),
    )
    orders = sales.with_review_score(sales.get_delivered_orders(market), market, "left")
    measures = {
        "orders": F.count("*"),
        "revenue": money(F.sum("revenue")),
        "late_orders": F.count_if(sales.is_late()),
        "missed_handovers": F.count_if(F.col(HANDED_OVER_AT) > F.col("deadline")),
        "low_reviews": F.count_if(F.col("review_score") <= LOW_SCORE),
        "avg_review": ratio(*unit_weighted_score_terms()),
    }
    scorecards = (
        lookup_join(shipments, orders, "order_id")
        .groupBy("seller_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(market.sellers, "seller_id")
        .select("seller_id", "seller_state", *measures)
    )
    return with_rank(materialize(scorecards), ["seller_state"], "revenue", "state_rank")


def run_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, on-time delivery and review metrics for each seller."""
    return seller_scorecard(Marketplace.from_parquet(spark, data_dir))


def seller_churn(market: Marketplace) -> DataFrame:
    """Count active, new, reactivated and churned sellers for each month with sales.

    A seller churns if it has no sales in the next calendar month. Churn metrics are null for the latest month.
    """
    month = F.col("month")
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    # Window inputs stay small: one row per seller and month here, then one per month.
    seller_months = (
        sales.sales_per_order_and_key(market, "seller_id")
        .filter(F.col(PURCHASED_AT).isNotNull())
        .groupBy("seller_id", month_start(F.col(PURCHASED_AT)).alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "previous": F.lag(month).over(seller_window),
                "next": F.lead(month).over(seller_window),
            }
        )
    )
    is_churned = ~F.col("next").eqNullSafe(F.add_months(month, 1))
    is_churn_observable = month < F.max(month).over(Window.partitionBy())
    monthly_churn = seller_months.groupBy(month).agg(
        F.count("*").alias("active_sellers"),
        F.count_if(F.col("previous").isNull()).alias("new_sellers"),
        F.count_if(F.col("previous") < F.add_months(month, -1)).alias(
            "returned_sellers"
        ),
        F.when(is_churn_observable, F.count_if(is_churned)).alias("lapsed_sellers"),
        F.when(
            is_churn_observable, money(F.sum(F.when(is_churned, F.col("revenue"))))
        ).alias("lapsed_revenue"),
    )
    return monthly_churn.withColumn("month", month_label(month)).orderBy("month")


def run_seller_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's active, new, reactivated and churned sellers."""
    return seller_churn(Marketplace.from_parquet(spark, data_dir))


def seller_track_record(market: Marketplace, window_days: int = 90) -> DataFrame:
    """For each order and seller, count the seller's total and late deliveries in the ``window_days`` before purchase.

    A range join of purchases to deliveries would be quadratic for a large seller. Instead, both become events
    on a per-seller timeline: a delivery increments a running total and decrements it ``window_days`` later,
    and each purchase reads the total as of its timestamp.
    """
    timeline = _build_seller_timeline(market, days(window_days))
    # Purchases sort first on timestamp ties, so they exclude a simultaneous delivery but include an expiring one.
    sort_cols = ["at", F.col("is_purchase").desc(), "order_id"]
    totals = OrderedGroups.of(timeline, ["seller_id"], sort_cols).with_running_totals(
        on_record=F.col("deliveries"), late_on_record=F.col("late")
    )
    prior_deliveries = F.col("on_record") - F.col("own_deliveries")
    prior_late = F.col("late_on_record") - F.col("own_late")
    return totals.rows.filter("is_purchase").select(
        "order_id",
        "seller_id",
        prior_deliveries.alias("prior_deliveries"),
        prior_late.alias("prior_late"),
        ratio(prior_late, prior_deliveries).alias("prior_late_share"),
    )


def _build_seller_timeline(market: Marketplace, lookback: Column) -> DataFrame:
    """Build up to three events per order and seller: purchase, delivery and its expiry from the lookback window.

    With out-of-order timestamps, an order's delivery can fall within its own lookback window.
    ``own_deliveries`` and ``own_late`` flag this case.
    """
    is_valid_delivery = sales.is_delivered() & F.col("delay_days").isNotNull()
    orders = market.orders.select(
        "order_id",
        PURCHASED_AT,
        F.when(is_valid_delivery, F.col(DELIVERED_AT)).alias("enters"),
        sales.is_late().cast("int").alias("was_late"),
    )
    purchased_at = F.col(PURCHASED_AT)
    delivered_at = F.col("enters")
    was_late = F.col("was_late")
    own_deliveries = F.zeroifnull(
        (
            (delivered_at < purchased_at) & (purchased_at <= delivered_at + lookback)
        ).cast("int")
    )

    def make_event(event_time: Column, delta: int) -> Column:
        return F.struct(event_time.alias("at"), F.lit(delta).alias("deliveries"))

    shipments = lookup_join(
        market.order_items.select("order_id", "seller_id").distinct(),
        orders,
        "order_id",
    )
    events = shipments.select(
        "*",
        F.inline(
            F.array(
                make_event(purchased_at, 0),
                make_event(delivered_at, 1),
                make_event(delivered_at + lookback, -1),
            )
        ),
    )
    return events.filter(F.col("at").isNotNull()).select(
        "seller_id",
        "order_id",
        "at",
        (F.col("deliveries") == 0).alias("is_purchase"),
        "deliveries",
        F.zeroifnull(F.col("deliveries") * was_late).alias("late"),
        own_deliveries.alias("own_deliveries"),
        F.zeroifnull(own_deliveries * was_late).alias("own_late"),
    )


def run_seller_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recent late delivery rate of each order's sellers as of the purchase time."""
    return seller_track_record(Marketplace.from_parquet(spark, data_dir))
