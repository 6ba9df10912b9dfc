"""Streaming jobs that incrementally update revenue and customer value from items and orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.times import month_label
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import filter_by_batch_keys
from marketloom.operators.salting import salted_lookup_join
from marketloom.plans import sales
from marketloom.plans.cleaning import clean_orders
from marketloom.plans.sales import CUSTOMER_KEY, PURCHASED_AT
from marketloom.runtime import new_scratch_path
from marketloom.schemas import MONEY_TYPE, TIMESTAMP_TYPE
from marketloom.sources.batched_table import KeyedTable
from marketloom.sources.parquet import stream_raw
from marketloom.streaming.job import StreamJob
from marketloom.streaming.state import (
    IncrementalTotals,
    materialize_static_side,
    totals_table,
)


def monthly_revenue_job(
    items: DataFrame, market: Marketplace, output_dir: str
) -> StreamJob:
    """Build a job that totals units, orders and revenue per purchase month from streamed items and static ``market`` orders.

    Items are aggregated per order in Spark's state store, so an order is counted once even if its items span batches.
    """
    spark = items.sparkSession
    order_totals = sales.aggregate_item_totals(items).select(
        "order_id", "units", "revenue"
    )
    months = (
        sales.get_delivered_orders(market)
        .select("order_id", month_label(F.col(PURCHASED_AT)).alias("month"))
        .dropna()
    )

    def compute_deltas(signed_df: DataFrame) -> DataFrame:
        sign = F.col("sign")
        return signed_df.filter(F.col("month").isNotNull()).select(
            "month",
            (sign * F.col("units")).alias("units"),
            sign.alias("orders"),
            (sign * F.col("revenue")).alias("revenue"),
        )

    measures = {"units": "bigint", "orders": "bigint", "revenue": MONEY_TYPE}
    monthly = totals_table(
        spark, f"{output_dir}/monthly_revenue", {"month": "string"}, measures
    )
    orders = KeyedTable(
        spark, f"{output_dir}/order_totals", dict(order_totals.dtypes), ["order_id"]
    )
    totals = IncrementalTotals(
        orders,
        monthly,
        compute_deltas,
        materialize_static_side(months, f"{output_dir}/order_months", "order_id"),
    )
    return StreamJob(order_totals, totals.store, monthly.read, output_dir)


def run_stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available order items and return monthly revenue."""
    items = stream_raw(spark, data_dir, "order_items")
    market = Marketplace.from_parquet(spark, data_dir)
    return monthly_revenue_job(
        items, market, output_dir or new_scratch_path(spark, "monthly-revenue")
    ).catch_up()


def _combine_purchases(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )


def customer_value_job(
    orders: DataFrame, market: Marketplace, output_dir: str
) -> StreamJob:
    """Build a job that aggregates purchases per customer from streamed raw orders and static ``market`` items and customers.

    The aggregates can be merged across batches, so the output table is the only state. The joins run as batch
    queries, where Spark can split a skewed key; it cannot do so in a stateful streaming query.
    """
    measures = {
        "first_purchase": TIMESTAMP_TYPE,
        "last_purchase": TIMESTAMP_TYPE,
        "frequency": "bigint",
        "monetary": MONEY_TYPE,
    }
    customer_value = KeyedTable(
        orders.sparkSession,
        f"{output_dir}/customer_value",
        {CUSTOMER_KEY: "string", **measures},
        [CUSTOMER_KEY],
        _combine_purchases,
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        totals = sales.aggregate_item_totals(
            filter_by_batch_keys(market.order_items, batch_df, "order_id")
        ).join(batch_df, "order_id")
        enriched = salted_lookup_join(
            totals,
            filter_by_batch_keys(market.customers, batch_df, "customer_id"),
            "customer_id",
            origin=batch_df,
        )
        purchases = enriched.select(
            CUSTOMER_KEY, PURCHASED_AT, PURCHASED_AT, F.lit(1), "revenue"
        )
        customer_value.commit(batch_id, purchases.toDF(CUSTOMER_KEY, *measures))

    delivered = (
        clean_orders(orders)
        .filter(sales.is_delivered())
        .select("order_id", "customer_id", PURCHASED_AT)
    )
    return StreamJob(
        delivered, process_batch, customer_value.read, output_dir, keeps_state=False
    )


def run_stream_customer_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available orders and return the purchase aggregates for each customer."""
    orders = stream_raw(spark, data_dir, "orders")
    market = Marketplace.from_parquet(spark, data_dir)
    return customer_value_job(
        orders, market, output_dir or new_scratch_path(spark, "customer-value")
    ).catch_up()
