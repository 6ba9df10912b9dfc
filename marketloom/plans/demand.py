"""Demand analysis: geographic supply gaps and order volume anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.labels import first_match
from marketloom.functions.numbers import money
from marketloom.marketplace import Marketplace
from marketloom.operators.calendar import fill_gaps
from marketloom.operators.combine import lookup_join
from marketloom.operators.nearby import with_nearby_sites
from marketloom.plans import sales
from marketloom.runtime import stage

NEARBY_KM = 100.0
BASELINE_WEEKS = 8
ANOMALY_THRESHOLD = 3.5

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826


def find_supply_gaps(market: Marketplace, radius_km: float = NEARBY_KM) -> DataFrame:
    """Compute revenue, nearest supplier distance and nearby supplier count per customer zip prefix and category.

    A category's suppliers are sellers with sales in it to any customer. Zip prefixes without coordinates are excluded.
    """
    coordinates = stage(
        market.geolocation.select(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
        )
    )

    def with_coordinates(df: DataFrame, zip_col: str) -> DataFrame:
        return lookup_join(
            df, coordinates.dropna().toDF(zip_col, "lat", "lng"), zip_col
        )

    customer_zip_col = "customer_zip_code_prefix"
    seller_zip_col = "seller_zip_code_prefix"
    item_totals = sales.aggregate_item_totals(
        sales.get_items_with_category(market), "category", "seller_id"
    )
    orders = sales.with_customer(sales.get_delivered_orders(market), market, "left")
    sales_df = stage(
        lookup_join(item_totals, orders, "order_id").select(
            customer_zip_col, "category", "seller_id", "revenue"
        )
    )
    demand = sales_df.groupBy(customer_zip_col, "category").agg(
        money(F.sum("revenue")).alias("revenue")
    )
    suppliers = lookup_join(
        sales_df.select("category", "seller_id").distinct(), market.sellers, "seller_id"
    )
    supply = suppliers.groupBy(seller_zip_col, "category").agg(
        F.count("*").alias("weight")
    )
    return with_nearby_sites(
        with_coordinates(demand, customer_zip_col),
        with_coordinates(supply, seller_zip_col),
        "category",
        radius_km,
    ).select(
        customer_zip_col,
        "category",
        "revenue",
        "nearest_km",
        F.col("weight").alias("nearby_sellers"),
    )


def run_supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zip prefix's distance to the nearest seller in every category purchased there."""
    return find_supply_gaps(Marketplace.from_parquet(spark, data_dir))


def detect_order_volume_anomalies(
    market: Marketplace,
    weeks: int = BASELINE_WEEKS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compare each state's daily order count (all statuses) with the same-weekday median of the previous ``weeks``.

    ``score`` is a robust z-score. Its denominator is the scaled MAD, floored at both 1 and the Poisson standard
    deviation of the expected count. A state's first weeks are used only as a baseline.
    """

    def array_median(values: Column) -> Column:
        sorted_values = F.sort_array(values)
        return (sorted_values[(weeks - 1) // 2] + sorted_values[weeks // 2]) / 2

    orders = sales.with_customer(market.orders, market)
    order_dates = orders.select(
        "customer_state", F.col(sales.PURCHASED_AT).cast("date").alias("day")
    ).dropna()
    daily_counts = stage(
        order_dates.groupBy("customer_state", "day").agg(F.count("*").alias("orders"))
    )
    series = fill_gaps(
        daily_counts,
        ["customer_state"],
        "day",
        daily_counts.agg(F.max("day")).scalar(),
        ["orders"],
    )

    # Each window partition has only one row per day.
    state_window = Window.partitionBy("customer_state").orderBy("day")
    lagged_counts = F.array(
        *(F.lag("orders", 7 * week).over(state_window) for week in range(weeks, 0, -1))
    )
    history = F.col("past")
    expected = F.col("expected")
    score = F.col("score")
    scaled_mad = _MAD_SCALE_FACTOR * array_median(
        F.transform(history, lambda count: F.abs(count - expected))
    )
    return (
        series.withColumn("past", lagged_counts)
        .filter(history[0].isNotNull())
        .withColumn("expected", array_median(history))
        .withColumn(
            "score",
            (F.col("orders") - expected)
            / F.greatest(scaled_mad, F.sqrt(expected), F.lit(1.0)),
        )
        .withColumn(
            "finding",
            first_match(
                [(score > threshold, "spike"), (score < -threshold, "drop")], "normal"
            ),
        )
        .drop("past")
    )


def run_order_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each state's daily order volume."""
    return detect_order_volume_anomalies(Marketplace.from_parquet(spark, data_dir))
