"""Star schema for the cleaned data: one fact row per order item, with customer, product, seller and date dimensions.

Surrogate keys are derived from natural keys, so they are stable across runs, cannot collide and
need no global sequence. Each dimension also has an unknown member for unmatched fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.errors import IntegrityError
from marketloom.functions.times import month_label
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import union_by_name
from marketloom.operators.salting import salted_lookup_join
from marketloom.plans.sales import CUSTOMER_KEY, PURCHASED_AT
from marketloom.runtime import new_scratch_path
from marketloom.sources.parquet import replace_tables

FACT_TABLE = "fact_order_items"
DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_seller": "seller_key",
    "dim_date": "date_key",
}
UNKNOWN_MEMBER = "unknown"


def _surrogate_key(natural_key: str) -> Column:
    """Build a surrogate key. The prefix prevents any natural key from colliding with the unknown member."""
    return F.concat(F.lit("#"), F.col(natural_key).cast("string"))


def build_star_schema(market: Marketplace) -> dict[str, DataFrame]:
    """Return the fact table and the four dimensions by name. Items without a matching order are dropped."""
    customers = market.customers.select(
        _surrogate_key("customer_id").alias("customer_key"), "*"
    )
    sellers = market.sellers.select(
        _surrogate_key("seller_id").alias("seller_key"), "*"
    )
    products = market.products.select(
        _surrogate_key("product_id").alias("product_key"), "*"
    ).withColumnRenamed("product_category_name_english", "category")
    orders = market.orders.withColumn(
        "purchase_date", F.col(PURCHASED_AT).cast("date")
    ).withColumn("date_key", _surrogate_key("purchase_date"))
    dates = _with_calendar_columns(
        orders.select("date_key", "purchase_date").dropna().distinct()
    )

    items = market.order_items
    enriched_items = salted_lookup_join(
        salted_lookup_join(items, products, "product_id", "left"),
        sellers,
        "seller_id",
        "left",
        items,
    )
    enriched_orders = salted_lookup_join(orders, customers, "customer_id", "left")
    facts = salted_lookup_join(
        enriched_items, enriched_orders, "order_id", origin=items
    ).select(
        "order_id",
        "order_item_id",
        "order_status",
        *(
            F.coalesce(key, F.lit(UNKNOWN_MEMBER)).alias(key)
            for key in DIMENSION_KEYS.values()
        ),
        "price",
        "freight_value",
    )
    dimensions = {
        "dim_customer": customers,
        "dim_product": products,
        "dim_seller": sellers,
        "dim_date": dates,
    }
    return {FACT_TABLE: facts} | {
        name: _with_unknown_member(df, DIMENSION_KEYS[name])
        for name, df in dimensions.items()
    }


def _with_calendar_columns(dates: DataFrame) -> DataFrame:
    date = F.col("purchase_date")
    return dates.withColumns(
        {
            "year": F.year(date),
            "quarter": F.quarter(date),
            "month": month_label(date),
            "iso_weekday": F.weekday(date) + 1,
        }
    )


def _with_unknown_member(dim_df: DataFrame, key: str) -> DataFrame:
    return union_by_name(
        [
            dim_df,
            dim_df.sparkSession.range(1, numPartitions=1).select(
                F.lit(UNKNOWN_MEMBER).alias(key)
            ),
        ]
    )


def validate_star_schema(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` on duplicate dimension keys or orphaned foreign keys. Scans the fact table once."""
    foreign_keys = (
        tables[FACT_TABLE]
        .unpivot([], list(DIMENSION_KEYS.values()), "dimension", "key")
        .withColumn("members", F.lit(0))
    )
    primary_keys = (
        tables[name].select(
            F.lit(key).alias("dimension"),
            F.col(key).alias("key"),
            F.lit(1).alias("members"),
        )
        for name, key in DIMENSION_KEYS.items()
    )
    member_count = F.col("members")
    violations = (
        union_by_name([foreign_keys, *primary_keys])
        .groupBy("dimension", "key")
        .agg(F.sum(member_count).alias("members"))
        .filter(member_count != 1)
        .groupBy("dimension")
        .agg(
            F.count_if(member_count > 1).alias("repeated"),
            F.count_if(member_count == 0).alias("missing"),
        )
        .collect()
    )
    if violations:
        details = "; ".join(
            f"{row.dimension}: {row.repeated} repeated, {row.missing} missing"
            for row in violations
        )
        raise IntegrityError(f"The star schema has faulty keys. {details}")


def publish_star_schema(
    spark: SparkSession, market: Marketplace, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the five tables, validate the written data, and return the tables."""
    tables = replace_tables(spark, build_star_schema(market), output_dir)
    validate_star_schema(tables)
    return tables


def denormalize_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to all of its dimensions."""
    df = tables[FACT_TABLE]
    for name, key in DIMENSION_KEYS.items():
        df = salted_lookup_join(df, tables[name], key, origin=tables[FACT_TABLE])
    return df


def run_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema and return a denormalized view of the written tables."""
    tables = publish_star_schema(
        spark,
        Marketplace.from_parquet(spark, data_dir),
        output_dir or new_scratch_path(spark, "star"),
    )
    return denormalize_star_schema(tables).select(
        "order_id",
        "order_item_id",
        "order_status",
        "purchase_date",
        CUSTOMER_KEY,
        "customer_state",
        "category",
        "seller_state",
        "price",
        "freight_value",
    )
