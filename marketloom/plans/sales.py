"""Sales definitions and joins shared by all analyses.

*Sales* are the item rows of orders whose status is exactly 'delivered', and *revenue* is the sum of
their prices, excluding freight. Items are aggregated before the join to orders, so very large orders and
heavily duplicated rows are reduced map-side and do not skew that join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.marketplace import Marketplace
from marketloom.operators.combine import lookup_join
from marketloom.operators.salting import salted_lookup_join

DELIVERED = "delivered"
SHIPPED = "shipped"
OPEN_STATUSES = ("created", "approved", "processing", SHIPPED)

CUSTOMER_KEY = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
HANDED_OVER_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"

# Timestamp columns required to compute ``delay_days``, ``delivery_days``, or both.
DELAY_TIMESTAMP_COLS = (ESTIMATED_AT, DELIVERED_AT)
DURATION_TIMESTAMP_COLS = (PURCHASED_AT, DELIVERED_AT)
DELAY_AND_DURATION_TIMESTAMP_COLS = (PURCHASED_AT, *DELAY_TIMESTAMP_COLS)


def is_delivered() -> Column:
    """Return whether an order's status is 'delivered'. The match is case- and whitespace-sensitive."""
    return F.col("order_status") == DELIVERED


def is_late() -> Column:
    """Return whether an order arrived 24 hours or more after its estimate; null if either timestamp is null."""
    return F.col("delay_days") > 0


def get_delivered_orders(
    market: Marketplace, non_null_cols: Sequence[str] = ()
) -> DataFrame:
    """Return delivered orders, with or without items, that have no nulls in ``non_null_cols``."""
    return market.orders.filter(
        reduce(
            and_, (F.col(name).isNotNull() for name in non_null_cols), is_delivered()
        )
    )


def aggregate_item_totals(items: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``units``, ``revenue`` and ``freight`` by order and ``keys``. A sum of only nulls is null."""
    return items.groupBy("order_id", *keys).agg(
        F.count("*").alias("units"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def sales_per_order(
    market: Marketplace, non_null_cols: Sequence[str] = ()
) -> DataFrame:
    """Return order columns and item totals for each delivered order with items and no nulls in ``non_null_cols``."""
    return get_delivered_orders(market, non_null_cols).join(
        aggregate_item_totals(market.order_items), "order_id"
    )


def join_orders(
    order_lines: DataFrame, orders: DataFrame, market: Marketplace
) -> DataFrame:
    """Join ``order_lines`` to ``orders`` (many-to-one). Bucketed tables are joined without a shuffle."""
    return (
        order_lines.join(orders, "order_id")
        if market.is_bucketed
        else lookup_join(order_lines, orders, "order_id")
    )


def sales_per_order_and_key(market: Marketplace, key: str) -> DataFrame:
    """Return order columns and item totals per delivered order and ``key`` (``seller_id`` or ``product_id``)."""
    return join_orders(
        aggregate_item_totals(market.order_items, key),
        get_delivered_orders(market),
        market,
    )


def sales_per_order_and_category(market: Marketplace) -> DataFrame:
    """Return one row per delivered order and ``category``, excluding items with no matching product."""
    return lookup_join(
        aggregate_item_totals(get_items_with_category(market), "category"),
        get_delivered_orders(market),
        "order_id",
    )


def customer_sales(market: Marketplace) -> DataFrame:
    """Return :func:`sales_per_order` with customer columns, excluding orders with no matching customer."""
    return with_customer(sales_per_order(market), market)


def get_dated_customer_sales(market: Marketplace) -> DataFrame:
    """Return the :func:`customer_sales` rows that have a non-null purchase timestamp."""
    return with_customer(sales_per_order(market, [PURCHASED_AT]), market)


def with_customer(
    orders: DataFrame, market: Marketplace, how: str = "inner"
) -> DataFrame:
    """Add customer columns to ``orders`` by joining on ``customer_id``."""
    return salted_lookup_join(
        orders, market.customers, "customer_id", how, origin=market.orders
    )


def categories(market: Marketplace) -> DataFrame:
    """Return a lookup table from ``product_id`` to its English ``category``."""
    return market.products.select(
        "product_id", F.col("product_category_name_english").alias("category")
    )


def get_items_with_category(market: Marketplace, how: str = "inner") -> DataFrame:
    """Return order items with their product's ``category``."""
    return salted_lookup_join(market.order_items, categories(market), "product_id", how)


def with_review_score(
    orders: DataFrame, market: Marketplace, how: str = "inner"
) -> DataFrame:
    """Add the latest review's ``review_score``. ``orders`` must have at most one row per order."""
    return orders.join(
        market.reviews.select("order_id", "review_score"), "order_id", how
    )
