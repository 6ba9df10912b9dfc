"""Delivery performance: delivery times, stage durations, at-risk shipments and order backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.geo import great_circle_km
from marketloom.functions.labels import delivery_bucket, first_match
from marketloom.functions.times import (
    SECONDS_PER_DAY,
    days,
    hours_between,
    month_label,
    seconds_between,
)
from marketloom.marketplace import Marketplace
from marketloom.operators.calendar import fill_gaps
from marketloom.operators.combine import lookup_join
from marketloom.operators.quantiles import compute_exact_quantiles
from marketloom.operators.salting import salted_lookup_join
from marketloom.plans import sales
from marketloom.plans.sales import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
)
from marketloom.runtime import stage

DISTANCE_BANDS_KM = (0, 100, 300, 600, 1000, 2000)
UNKNOWN_DISTANCE = -1


def delivery_by_route(market: Marketplace) -> DataFrame:
    """Aggregate order counts, late orders and delivery days by seller state and customer state.

    An order is counted once per distinct route among its items.
    """
    delivered_orders = sales.get_delivered_orders(
        market, sales.DELAY_AND_DURATION_TIMESTAMP_COLS
    )
    items = salted_lookup_join(market.order_items, market.sellers, "seller_id")
    origins = items.select("order_id", "seller_state").distinct()
    shipments = lookup_join(
        origins, sales.with_customer(delivered_orders, market), "order_id"
    )
    # percentile keeps one counter per distinct value, and whole days have low cardinality even on high-volume routes.
    quantiles = F.percentile("delivery_days", [0.5, 0.9])
    return shipments.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("orders"),
        F.count_if(sales.is_late()).alias("late_orders"),
        F.avg("delivery_days").alias("avg_days"),
        quantiles[0].alias("median_days"),
        quantiles[1].alias("p90_days"),
    )


def run_delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery times and late deliveries across routes."""
    return delivery_by_route(Marketplace.from_parquet(spark, data_dir))


def with_distance(shipments: DataFrame, market: Marketplace) -> DataFrame:
    """Add seller columns and the distance ``km`` (null if unknown). Requires ``seller_id`` and the customer zip prefix."""
    coordinates = stage(
        market.geolocation.select(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
        )
    )

    def with_coordinates(df: DataFrame, role: str) -> DataFrame:
        zip_col = f"{role}_zip_code_prefix"
        return lookup_join(
            df, coordinates.toDF(zip_col, f"{role}_lat", f"{role}_lng"), zip_col, "left"
        )

    sellers = with_coordinates(market.sellers, "seller")
    geocoded = salted_lookup_join(
        with_coordinates(shipments, "customer"),
        sellers,
        "seller_id",
        "left",
        origin=market.order_items,
    )
    distance_km = great_circle_km(
        F.col("seller_lat"),
        F.col("seller_lng"),
        F.col("customer_lat"),
        F.col("customer_lng"),
    )
    return geocoded.withColumn("km", distance_km)


def delivery_by_distance(
    market: Marketplace, bands_km: Sequence[int] = DISTANCE_BANDS_KM
) -> DataFrame:
    """Compute mean distance, delivery days and freight per distance band. A shipment is one order-seller pair."""
    orders = sales.with_customer(sales.get_delivered_orders(market), market, "left")
    shipments = lookup_join(
        sales.aggregate_item_totals(market.order_items, "seller_id"), orders, "order_id"
    )
    band = first_match(
        ((F.col("km") >= start, start) for start in sorted(bands_km, reverse=True)),
        UNKNOWN_DISTANCE,
    )
    return (
        with_distance(shipments, market)
        .groupBy(band.alias("band_km"))
        .agg(
            F.count("*").alias("shipments"),
            F.avg("km").alias("avg_km"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg(F.col("freight").cast("double")).alias("avg_freight"),
        )
        .orderBy("band_km")
    )


def run_delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery time and freight by seller-to-customer distance."""
    return delivery_by_distance(Marketplace.from_parquet(spark, data_dir))


def compute_delivery_stage_times(market: Marketplace) -> DataFrame:
    """Compute mean approval, handling and transit hours per purchase month and delay bucket.

    Only deliveries with complete, chronological timestamps are included, so the three means sum to the mean total.
    """
    stages = {
        "approval": (PURCHASED_AT, APPROVED_AT),
        "handling": (APPROVED_AT, HANDED_OVER_AT),
        "transit": (HANDED_OVER_AT, DELIVERED_AT),
    }
    orders = sales.get_delivered_orders(market, [ESTIMATED_AT])
    for start, end in stages.values():
        orders = orders.filter(F.col(start) <= F.col(end))
    return orders.groupBy(
        month_label(F.col(PURCHASED_AT)).alias("month"),
        delivery_bucket(F.col("delay_days")).alias("delivery_bucket"),
    ).agg(
        F.count("*").alias("orders"),
        *(
            F.avg(hours_between(F.col(start), F.col(end))).alias(
                f"avg_{stage_name}_hours"
            )
            for stage_name, (start, end) in stages.items()
        ),
    )


def run_delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivery time by stage to show where delays occur."""
    return compute_delivery_stage_times(Marketplace.from_parquet(spark, data_dir))


def approx_delivery_percentiles(
    market: Marketplace, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery hours per purchase month and state using bounded-size sketches."""
    hours = hours_between(F.col(PURCHASED_AT), F.col(DELIVERED_AT))
    delivered_orders = sales.get_delivered_orders(
        market, sales.DURATION_TIMESTAMP_COLS
    ).withColumn("hours", hours)
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "hours", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        sales.with_customer(delivered_orders, market)
        .groupBy(month_label(F.col(PURCHASED_AT)).alias("month"), "customer_state")
        .agg(
            F.count("*").alias("orders"),
            *(
                quantiles[index].alias(f"p{percentile}_hours")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def run_approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per state and month."""
    return approx_delivery_percentiles(Marketplace.from_parquet(spark, data_dir))


def transit_quantile_by_state(market: Marketplace, quantile: float) -> DataFrame:
    """Compute the exact, non-interpolated ``quantile`` of transit time (handover to delivery) per customer state."""
    transit_times = sales.get_delivered_orders(
        market, [HANDED_OVER_AT, DELIVERED_AT]
    ).withColumn("seconds", seconds_between(F.col(HANDED_OVER_AT), F.col(DELIVERED_AT)))
    valid_df = sales.with_customer(transit_times.filter(F.col("seconds") >= 0), market)
    state_quantiles = compute_exact_quantiles(
        valid_df,
        ["customer_state"],
        "seconds",
        [quantile],
        band_width=SECONDS_PER_DAY,
        interpolate=False,
    )
    return state_quantiles.select(
        "customer_state",
        F.make_dt_interval(secs=F.col("quantiles")[0]).alias("slow_transit"),
    )


def at_risk_shipments(market: Marketplace, quantile: float = 0.9) -> DataFrame:
    """Classify in-transit shipments as overdue, at risk, on track or unknown, as of the latest purchase.

    A shipment is at risk if it would arrive late at the given ``quantile`` of its destination state's transit times.
    """
    as_of = market.orders.agg(F.max(PURCHASED_AT)).scalar()
    in_transit = market.orders.filter(
        (F.col("order_status") == sales.SHIPPED)
        & F.col(DELIVERED_AT).isNull()
        & F.col(HANDED_OVER_AT).isNotNull()
        & F.col(ESTIMATED_AT).isNotNull()
    )
    shipments = lookup_join(
        sales.with_customer(in_transit, market, "left"),
        transit_quantile_by_state(market, quantile),
        "customer_state",
        "left",
    )
    expected_by = F.col(HANDED_OVER_AT) + F.col("slow_transit")
    late_cutoff = F.col(ESTIMATED_AT) + days(1)
    risk = first_match(
        [
            (as_of >= late_cutoff, "overdue"),
            (expected_by.isNull(), "unknown"),
            (expected_by >= late_cutoff, "at_risk"),
        ],
        "on_track",
    )
    return shipments.select(
        "order_id",
        "customer_state",
        expected_by.alias("expected_by"),
        risk.alias("risk"),
    )


def run_at_risk_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipments that are overdue or likely to miss their estimated delivery date."""
    return at_risk_shipments(Marketplace.from_parquet(spark, data_dir))


def open_order_backlog(market: Marketplace) -> DataFrame:
    """Count placed, open and overdue orders for every day up to the last purchase.

    To avoid a range join between orders and dates, each order emits a +1 delta on one day and a -1 on another.
    A running sum of the daily deltas gives the backlog.
    """
    orders = market.orders.filter(
        F.col(PURCHASED_AT).isNotNull()
        & (
            F.col(DELIVERED_AT).isNotNull()
            | F.col("order_status").isin(*sales.OPEN_STATUSES)
        )
    ).select(
        *(
            F.col(name).cast("date")
            for name in (PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT)
        )
    )
    placed_on = F.col(PURCHASED_AT)
    closed_on = F.col(DELIVERED_AT)
    due_on = F.col(ESTIMATED_AT)
    overdue_from = F.when(due_on.isNotNull(), F.greatest(placed_on, due_on + 1))

    def is_open_on(day: Column) -> Column:
        return (day.isNotNull() & (closed_on.isNull() | (closed_on > day))).cast("int")

    def build_delta(
        day: Column, placed: int, opened: Column, overdue: Column
    ) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(placed).alias("placed"),
            opened.alias("opened"),
            overdue.alias("due"),
        )

    open_delta = is_open_on(placed_on)
    overdue_delta = is_open_on(overdue_from)
    deltas = F.array(
        build_delta(placed_on, 1, open_delta, F.lit(0)),
        build_delta(overdue_from, 0, F.lit(0), overdue_delta),
        build_delta(closed_on, 0, -open_delta, -overdue_delta),
    )
    delta_cols = ["placed", "opened", "due"]
    daily_deltas = (
        orders.select(placed_on, F.inline(deltas))
        .filter(F.col("day") >= placed_on)
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in delta_cols))
    )
    # These unpartitioned windows process only one row per calendar day.
    last_purchase = F.max(F.when(F.col("placed") > 0, F.col("day"))).over(
        Window.partitionBy()
    )
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return fill_gaps(daily_deltas, [], "day", last_purchase, delta_cols).select(
        "day",
        "placed",
        F.sum("opened").over(cumulative_window).alias("open_orders"),
        F.sum("due").over(cumulative_window).alias("overdue_orders"),
    )


def run_open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day."""
    return open_order_backlog(Marketplace.from_parquet(spark, data_dir))


def delay_effect_by_category(market: Marketplace) -> DataFrame:
    """Compute mean on-time and late review scores per category, their difference, and its Welch standard error."""
    delivered_orders = sales.get_delivered_orders(market, sales.DELAY_TIMESTAMP_COLS)
    reviewed_orders = sales.with_review_score(delivered_orders, market).filter(
        F.col("review_score").isNotNull()
    )
    categories = (
        sales.get_items_with_category(market).select("order_id", "category").distinct()
    )
    on_time_score = F.when(~sales.is_late(), F.col("review_score"))
    late_score = F.when(sales.is_late(), F.col("review_score"))
    gap_variance = sum(
        F.try_divide(F.var_samp(score), F.count(score))
        for score in (on_time_score, late_score)
    )
    return (
        lookup_join(categories, reviewed_orders, "order_id")
        .groupBy("category")
        .agg(
            F.count(on_time_score).alias("on_time_orders"),
            F.count(late_score).alias("late_orders"),
            F.avg(on_time_score).alias("on_time_score"),
            F.avg(late_score).alias("late_score"),
            (F.avg(on_time_score) - F.avg(late_score)).alias("score_gap"),
            F.sqrt(gap_variance).alias("gap_std_error"),
        )
    )


def run_delay_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether late deliveries get lower review scores within each category."""
    return delay_effect_by_category(Marketplace.from_parquet(spark, data_dir))
