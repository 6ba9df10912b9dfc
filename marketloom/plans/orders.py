"""Order-level views: a denormalized fact table and status history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.marketplace import Marketplace
from marketloom.operators.ordered import OrderedGroups
from marketloom.plans import sales
from marketloom.runtime import materialize
from marketloom.schemas import MONEY_TYPE
from marketloom.sources.feeds import UPDATE_SORT_COLUMNS


def order_facts(market: Marketplace) -> DataFrame:
    """Build one wide row per order. Items, payments and reviews are reduced to order grain first to prevent fan-out."""
    items = (
        sales.aggregate_item_totals(market.order_items, "seller_id")
        .groupBy("order_id")
        .agg(
            F.sum("units").alias("n_items"),
            F.count("seller_id").alias("n_sellers"),
            F.sum("revenue").cast(MONEY_TYPE).alias("item_value"),
            F.sum("freight").cast(MONEY_TYPE).alias("freight_value"),
        )
    )
    payments = market.payments.groupBy("order_id").agg(
        F.count("*").alias("n_payments"),
        F.sum("payment_value").cast(MONEY_TYPE).alias("paid_value"),
    )
    orders = sales.with_customer(market.orders, market, "left")
    facts = sales.with_review_score(orders, market, "left").join(
        items, "order_id", "left"
    )
    return facts.join(payments, "order_id", "left").select(
        "order_id",
        "order_status",
        sales.CUSTOMER_KEY,
        "customer_state",
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("n_sellers").alias("n_sellers"),
        "item_value",
        "freight_value",
        F.zeroifnull("n_payments").alias("n_payments"),
        "paid_value",
        "delay_days",
        "review_score",
    )


def order_status_history(updates: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) of contiguous order status periods from the change feed.

    Updates are deduplicated and ordered by event time, regardless of arrival order. They are sorted in slices
    to avoid skew, so an order that a faulty system updates repeatedly is not processed by a single task.
    """
    distinct_updates = updates.select(
        "order_id", *UPDATE_SORT_COLUMNS, "order_status"
    ).distinct()
    status = F.struct("order_status")
    # The struct distinguishes a null previous status from no previous update.
    is_period_start = ~status.eqNullSafe(F.col("previous"))
    versioned = (
        OrderedGroups.of(distinct_updates, ["order_id"], UPDATE_SORT_COLUMNS)
        .with_previous("previous", status)
        .with_running_totals(version=is_period_start.cast("int"))
    )
    periods = materialize(
        versioned.rows.groupBy(
            "order_id", F.col("version").cast("int").alias("version"), "order_status"
        ).agg(F.min("updated_at").alias("valid_from"), F.count("*").alias("n_updates"))
    )
    period_ends = periods.select(
        "order_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return periods.join(period_ends, ["order_id", "version"], "left").select(
        "order_id",
        "version",
        "order_status",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "n_updates",
    )
