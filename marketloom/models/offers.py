"""Next-category recommendations for each customer.

Each order is assigned the category of its first item. The model counts distinct customers per category
transition between consecutive orders, and recommends the most common next categories for each customer's
latest order. When repeat purchases are sparse, priors favour the same category and popular categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.times import midnight
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import lookup_join, union_by_name
from marketloom.operators.leaders import first_per_key, top_n_per_key
from marketloom.operators.ordered import OrderedGroups
from marketloom.plans import sales
from marketloom.plans.sales import CUSTOMER_KEY, PURCHASED_AT
from marketloom.runtime import materialize, stage

CUTOFF = date(2018, 4, 1)
NUM_OFFERS = 3

# Prior pseudo-counts: customers who repeat their category, and customers who choose by popularity.
LOYALTY_PRIOR = 3.0
POPULARITY_PRIOR = 10.0

_CHRONOLOGICAL_ORDER = (PURCHASED_AT, "order_id")


def recommend_next_categories(
    market: Marketplace, cutoff: date = CUTOFF, num_offers: int = NUM_OFFERS
) -> DataFrame:
    """Rank the top ``num_offers`` categories by ``position`` for each buyer of a known product before the cutoff."""
    past_orders = sales.get_delivered_orders(market).filter(
        F.col(PURCHASED_AT) < midnight(cutoff)
    )
    categories = (
        sales.get_items_with_category(market)
        .groupBy("order_id", "category")
        .agg(F.min("order_item_id").alias("first_item"))
    )
    order_categories = materialize(
        lookup_join(
            categories,
            sales.with_customer(past_orders, market).select(
                CUSTOMER_KEY, *_CHRONOLOGICAL_ORDER
            ),
            "order_id",
        )
    )
    orders = first_per_key(
        order_categories, ["order_id"], ["first_item", "category"]
    ).drop("first_item")
    histories = OrderedGroups.of(orders, [CUSTOMER_KEY], _CHRONOLOGICAL_ORDER)

    # Count distinct customers rather than orders so that one reseller cannot dominate the recommendations.
    transitions = (
        histories.with_previous("last_category", F.col("category"))
        .rows.filter(F.col("last_category").isNotNull())
        .groupBy("last_category", "category")
        .agg(F.count_distinct(CUSTOMER_KEY).cast("double").alias("people"))
    )
    next_categories = stage(
        _rank_next_categories(
            transitions,
            materialize(order_categories.groupBy("category").count()),
            num_offers,
        )
    )
    latest_orders = first_per_key(
        histories.rows, [CUSTOMER_KEY], [F.desc(name) for name in _CHRONOLOGICAL_ORDER]
    )
    recommendations = lookup_join(
        latest_orders.withColumnRenamed("category", "last_category"),
        next_categories,
        "last_category",
    )
    return recommendations.select(CUSTOMER_KEY, F.inline("offers"))


def _rank_next_categories(
    transitions: DataFrame, popularity: DataFrame, num_offers: int
) -> DataFrame:
    """Return the top-ranked next categories for each ``last_category`` as an ``offers`` array.

    An unobserved transition to another category is scored by popularity alone, so only the most popular
    categories need to be added as candidates. This keeps the ranking exact without a cross join.
    """
    most_popular = [
        row.category
        for row in popularity.orderBy(F.desc("count"), "category").take(num_offers)
    ]
    last_categories = popularity.select(F.col("category").alias("last_category"))
    candidates = [
        transitions,
        last_categories.withColumns(
            {"category": F.col("last_category"), "people": F.lit(LOYALTY_PRIOR)}
        ),
        last_categories.withColumn(
            "category", F.explode(F.lit(most_popular).cast("array<string>"))
        ),
    ]
    counts = (
        union_by_name(candidates)
        .groupBy("last_category", "category")
        .agg(F.zeroifnull(F.sum("people")).alias("people"))
    )
    share = F.col("count") / popularity.agg(F.sum("count")).scalar()
    scored = lookup_join(counts, popularity, "category").withColumn(
        "score", F.col("people") + POPULARITY_PRIOR * share
    )
    top_categories = top_n_per_key(
        scored, ["last_category"], [F.desc("score"), "category"], num_offers
    )
    return top_categories.groupBy("last_category").agg(
        F.collect_list(F.struct("position", "category")).alias("offers")
    )


def run_next_category_offers(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend three categories for each customer's next order."""
    return recommend_next_categories(Marketplace.from_parquet(spark, data_dir), cutoff)
