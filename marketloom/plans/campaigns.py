"""Marketing analyses based on customer segments: win-back targets, segment migration, holdouts and campaign lift."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import money
from marketloom.functions.times import days, midnight
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import lookup_join
from marketloom.operators.leaders import first_per_key
from marketloom.operators.ordered import OrderedGroups
from marketloom.plans import rfm, sales
from marketloom.plans.sales import CUSTOMER_KEY, PURCHASED_AT
from marketloom.runtime import run_concurrently, materialize, stage
from marketloom.sources.parquet import read_raw

MIGRATION_START = date(2018, 3, 1)
CAMPAIGN_LAUNCH = date(2018, 3, 1)
NEW_CUSTOMER = "New"
ARMS = ("offer", "control")
RESPONSE_DAYS = 60


def winback_targets(market: Marketplace) -> DataFrame:
    """The 'High-Value At Risk' people by spend, each with their only order: what it was and how it went."""
    order_columns = ["order_id", "customer_state", "delay_days"]
    orders = materialize(
        sales.customer_sales(market).select(
            CUSTOMER_KEY, PURCHASED_AT, "revenue", *order_columns
        )
    )
    at_risk = rfm.assign_segments(rfm.build_purchase_history(orders)).filter(
        F.col("segment") == rfm.HIGH_VALUE_AT_RISK
    )
    by_spend = OrderedGroups.of(
        at_risk.select(CUSTOMER_KEY, "monetary", "recency"),
        [],
        [F.desc("monetary"), CUSTOMER_KEY],
    )
    # Each target has exactly one order, so orders can be deduplicated by customer before the join.
    deduplicated_orders = first_per_key(
        orders.select(CUSTOMER_KEY, *order_columns), [CUSTOMER_KEY], ["order_id"]
    )
    targets = deduplicated_orders.join(
        by_spend.with_position("priority").rows, CUSTOMER_KEY
    )
    highest_priced_items = first_per_key(
        market.order_items,
        ["order_id"],
        [F.col("price").desc_nulls_last(), "order_item_id"],
    )
    reviewed = sales.with_review_score(
        targets.join(highest_priced_items, "order_id"), market, "left"
    )
    return rfm.to_output_schema(
        lookup_join(reviewed, sales.categories(market), "product_id", "left")
    ).select(
        CUSTOMER_KEY,
        "priority",
        "monetary",
        "recency",
        "order_id",
        "customer_state",
        "category",
        "delay_days",
        "review_score",
    )


def _materialize_order_values(market: Marketplace) -> DataFrame:
    return materialize(
        sales.customer_sales(market).select(CUSTOMER_KEY, PURCHASED_AT, "revenue")
    )


def compute_segment_migration(
    market: Marketplace, since: date = MIGRATION_START
) -> DataFrame:
    """Return the customer count and added revenue for each segment transition between ``since`` and now.

    The two segmentations are computed independently, each with its own latest purchase date and quintiles.
    """
    orders = _materialize_order_values(market)
    snapshots = {
        "from": orders.filter(F.col(PURCHASED_AT) < midnight(since)),
        "to": orders,
    }

    def segment_snapshot(name: str) -> DataFrame:
        customers = rfm.assign_segments(rfm.build_purchase_history(snapshots[name]))
        return customers.select(CUSTOMER_KEY, "segment", "monetary").toDF(
            CUSTOMER_KEY, f"{name}_segment", f"{name}_spend"
        )

    segmentations = run_concurrently(orders.sparkSession, segment_snapshot, snapshots)
    return (
        segmentations["to"]
        .join(segmentations["from"], CUSTOMER_KEY, "left")
        .groupBy(
            F.coalesce("from_segment", F.lit(NEW_CUSTOMER)).alias("from_segment"),
            "to_segment",
        )
        .agg(
            F.count("*").alias("customers"),
            money(F.sum(F.zeroifnull("to_spend") - F.zeroifnull("from_spend"))).alias(
                "added_revenue"
            ),
        )
    )


def run_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments."""
    return compute_segment_migration(Marketplace.from_parquet(spark, data_dir))


def campaign_holdout(
    segmented: DataFrame,
    seed: int = 0,
    holdout_divisor: int = 10,
    excluded_segments: Collection[str] = (rfm.LOST,),
) -> DataFrame:
    """Assign each targeted customer an ``arm``, with ``ceil(size / holdout_divisor)`` of each segment in 'control'.

    Customers are ordered by a hash of the seed and their ID, and those with the lowest hashes are held out,
    so the assignment does not depend on the order or partitioning of the input.
    """
    customers = segmented.filter(~F.col("segment").isin(*excluded_segments)).select(
        CUSTOMER_KEY,
        "segment",
        F.xxhash64(F.lit(seed).cast("bigint"), CUSTOMER_KEY).alias("lot"),
    )
    by_hash = OrderedGroups.of(customers, ["segment"], ["lot", CUSTOMER_KEY])
    # Safe to broadcast: there is only one row per segment.
    segment_sizes = F.broadcast(
        by_hash.rows.groupBy("segment").agg(F.count("*").alias("size"))
    )
    is_held_out = (F.col("drawn") - 1) * holdout_divisor < F.col("size")
    return lookup_join(
        by_hash.with_position("drawn").rows, segment_sizes, "segment"
    ).select(
        CUSTOMER_KEY,
        "segment",
        F.when(is_held_out, "control").otherwise("offer").alias("arm"),
    )


def compute_campaign_lift(
    assignments: DataFrame, campaign_sales: DataFrame
) -> DataFrame:
    """Return, per segment, each arm's customers, buyers and mean spend, plus the spend ``lift`` and its standard error.

    ``assignments`` comes from :func:`campaign_holdout`, and ``campaign_sales`` has one row per order placed during
    the campaign. Customers with no purchases are included with a spend of 0.
    """
    customer_spend = campaign_sales.groupBy(CUSTOMER_KEY).agg(
        money(F.sum("revenue")).cast("double").alias("spend")
    )
    return _compare_arms(
        assignments.join(customer_spend, CUSTOMER_KEY, "left"), "segment"
    )


def _compare_arms(participants: DataFrame, group_col: str) -> DataFrame:
    """Compare offer and control per group. ``participants`` has an ``arm`` and a ``spend`` (null for non-buyers)."""
    arm_filters = {arm: F.col("arm") == arm for arm in ARMS}
    spend = {
        arm: F.when(in_arm, F.zeroifnull("spend"))
        for arm, in_arm in arm_filters.items()
    }
    lift_variance = sum(
        F.try_divide(F.var_samp(values), F.count(values)) for values in spend.values()
    )
    return participants.groupBy(group_col).agg(
        *(
            F.count_if(in_arm).alias(f"{arm}_people")
            for arm, in_arm in arm_filters.items()
        ),
        *(
            F.count_if(in_arm & F.col("spend").isNotNull()).alias(f"{arm}_buyers")
            for arm, in_arm in arm_filters.items()
        ),
        *(F.avg(values).alias(f"{arm}_spend") for arm, values in spend.items()),
        (F.avg(spend["offer"]) - F.avg(spend["control"])).alias("lift"),
        F.sqrt(lift_variance).alias("lift_std_error"),
    )


def run_campaign_lift(
    spark: SparkSession,
    data_dir: str,
    launch: date = CAMPAIGN_LAUNCH,
    campaign_days: int = 90,
    seed: int = 0,
) -> DataFrame:
    """Assign the holdout as of the launch date and compare the subsequent spend of both arms.

    If no offer was sent, this is an A/A test: the lift is pure noise and indicates the minimum detectable effect.
    """
    orders = _materialize_order_values(Marketplace.from_parquet(spark, data_dir))
    purchased_at = F.col(PURCHASED_AT)
    start = midnight(launch)
    assignments = campaign_holdout(
        rfm.assign_segments(
            rfm.build_purchase_history(orders.filter(purchased_at < start))
        ),
        seed,
    )
    return compute_campaign_lift(
        assignments,
        orders.filter(
            (purchased_at >= start) & (purchased_at < start + days(campaign_days))
        ),
    )


def get_participants(contacts: DataFrame) -> DataFrame:
    """Return each customer's first contact per campaign, among those with a ``sent_at`` and an arm in ``ARMS``."""
    valid_contacts = contacts.filter(
        F.col("sent_at").isNotNull() & F.col("arm").isin(*ARMS)
    )
    first_contacts = first_per_key(
        valid_contacts,
        ["campaign", CUSTOMER_KEY],
        [F.asc("sent_at"), F.asc("contact_id")],
    )
    return first_contacts.select("campaign", CUSTOMER_KEY, "arm", "sent_at")


def join_customer_sales(participants: DataFrame, market: Marketplace) -> DataFrame:
    """Join each sale's timestamp and ``revenue`` to its customer's participant rows (at most one per campaign).

    This is an inner join because an outer join could not split a skewed customer's sales across tasks.
    """
    return lookup_join(
        sales.get_dated_customer_sales(market).select(
            CUSTOMER_KEY, PURCHASED_AT, "revenue"
        ),
        participants,
        CUSTOMER_KEY,
    )


def campaign_results(
    contacts: DataFrame, market: Marketplace, response_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Return the :func:`compute_campaign_lift` metrics for each campaign that was actually sent.

    Each customer from :func:`get_participants` has a window of ``response_days`` starting at their contact time,
    inclusive. A sale is attributed to every campaign whose window contains it. The lift is null if either arm is
    empty, and its standard error is null if either arm has fewer than two participants.
    """
    participants = stage(get_participants(contacts))
    purchased_at = F.col(PURCHASED_AT)
    sent_at = F.col("sent_at")
    customer_spend = (
        join_customer_sales(participants, market)
        .filter(
            (purchased_at >= sent_at) & (purchased_at < sent_at + days(response_days))
        )
        .groupBy("campaign", CUSTOMER_KEY)
        .agg(F.zeroifnull(F.sum("revenue")).cast("double").alias("spend"))
    )
    return _compare_arms(
        participants.join(customer_spend, ["campaign", CUSTOMER_KEY], "left"),
        "campaign",
    )


def run_campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each past campaign's lift over its control group."""
    return campaign_results(
        read_raw(spark, data_dir, "campaign_contacts"),
        Marketplace.from_parquet(spark, data_dir),
    )
