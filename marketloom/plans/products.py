"""Product revenue rankings, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.labels import first_match
from marketloom.functions.numbers import money, percent
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import lookup_join
from marketloom.operators.components import connected_components
from marketloom.operators.cooccurrence import find_frequent_pairs
from marketloom.operators.leaders import top_n_per_key
from marketloom.operators.ordered import OrderedGroups
from marketloom.plans import sales
from marketloom.runtime import materialize, stage

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
REVENUE_CLASSES = {"A": 80, "B": 95}
LAST_REVENUE_CLASS = "C"


def aggregate_product_sales(market: Marketplace) -> DataFrame:
    """Aggregate ``units``, ``orders`` and ``revenue`` per sold product, including those not in the products table."""
    return (
        sales.sales_per_order_and_key(market, "product_id")
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"),
            F.count("*").alias("orders"),
            money(F.sum("revenue")).alias("revenue"),
        )
    )


def top_products_per_category(market: Marketplace, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue in each category, with their share of category revenue."""
    products = materialize(
        aggregate_product_sales(market).join(sales.categories(market), "product_id")
    )
    top_products = top_n_per_key(
        products, ["category"], [F.desc("revenue"), "product_id"], n
    )
    totals = products.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    share = percent(F.col("revenue"), F.col("category_revenue"))
    return top_products.join(totals, "category").select(
        "category",
        "position",
        "product_id",
        "units",
        "orders",
        "revenue",
        share.alias("category_share_pct"),
    )


def run_top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue in each category."""
    return top_products_per_category(Marketplace.from_parquet(spark, data_dir))


def product_concentration(market: Marketplace) -> DataFrame:
    """Rank all sold products by revenue and add their cumulative share and ABC class."""
    by_revenue = OrderedGroups.of(
        aggregate_product_sales(market).select("product_id", "revenue"),
        [],
        [F.desc("revenue"), "product_id"],
    )
    ranked = by_revenue.with_running_totals(
        position=F.lit(1), held=F.col("revenue")
    ).rows.withColumn("total", by_revenue.rows.agg(F.sum("revenue")).scalar())
    cumulative_revenue = F.col("held")
    total = F.col("total")
    preceding_revenue = (cumulative_revenue - F.col("revenue")) * F.signum(total).cast(
        "int"
    )
    revenue_class = first_match(
        (
            (preceding_revenue * 100 < F.abs(total) * threshold, name)
            for name, threshold in REVENUE_CLASSES.items()
        ),
        LAST_REVENUE_CLASS,
    )
    return ranked.select(
        "product_id",
        "revenue",
        "position",
        percent(cumulative_revenue, total).alias("cumulative_share_pct"),
        F.when(total != 0, revenue_class).alias("revenue_class"),
    )


def run_product_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them by cumulative share."""
    return product_concentration(Marketplace.from_parquet(spark, data_dir))


def _build_baskets(market: Marketplace) -> DataFrame:
    """Return the distinct products of each delivered order as ``basket`` and ``item`` columns."""
    sales_df = sales.sales_per_order_and_key(market, "product_id")
    return stage(
        sales_df.select(
            F.col("order_id").alias("basket"), F.col("product_id").alias("item")
        )
    )


def find_products_bought_together(market: Marketplace) -> DataFrame:
    """Find product pairs that co-occur in at least two delivered orders. Lift above 1 means more often than chance."""
    baskets = _build_baskets(market)
    pairs = find_frequent_pairs(baskets).toDF("product_a", "product_b", "orders_both")
    order_counts = baskets.groupBy("item").count()
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    total_orders = baskets.agg(F.count_distinct("basket").cast("double")).scalar()
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn(
        "lift", F.col("orders_both") * total_orders / lift_denominator
    )


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs and their lift."""
    return find_products_bought_together(Marketplace.from_parquet(spark, data_dir))


def find_product_families(market: Marketplace) -> DataFrame:
    """Group sold products into connected components of frequent co-purchases, identified by their minimum product ID."""
    baskets = _build_baskets(market)
    non_root_members = connected_components(
        find_frequent_pairs(baskets), "item_a", "item_b"
    ).toDF("product_id", "family_id")
    members = (
        baskets.select(F.col("item").alias("product_id"))
        .distinct()
        .join(non_root_members, "product_id", "left")
        .withColumn("family_id", F.coalesce("family_id", "product_id"))
    )
    non_root_counts = non_root_members.groupBy("family_id").agg(
        F.count("*").alias("followers")
    )
    return lookup_join(members, non_root_counts, "family_id", "left").select(
        "product_id", "family_id", (F.zeroifnull("followers") + 1).alias("family_size")
    )


def run_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products linked by repeated co-purchases, directly or transitively."""
    return find_product_families(Marketplace.from_parquet(spark, data_dir))
