"""Data quality checks: referential integrity, spelling variants, timestamp consistency and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.labels import first_match
from marketloom.functions.numbers import money
from marketloom.functions.times import seconds_between
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import lookup_join, union_by_name
from marketloom.operators.salting import salted_lookup_join
from marketloom.plans import charts, sales
from marketloom.plans.profiling import profile_tables
from marketloom.plans.sales import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
)
from marketloom.sources.parquet import read_extract


class ForeignKey(NamedTuple):
    """A column of a child table that should reference a row of a parent table."""

    child: str
    child_key: str
    parent: str
    parent_key: str


FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("payments", "order_id", "orders", "order_id"),
    ForeignKey("reviews", "order_id", "orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
    ForeignKey(
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)

# Maps each event-ordering rule to two timestamp columns. The first must not precede the second.
SEQUENCE_RULES = {
    "approved_before_purchase": (APPROVED_AT, PURCHASED_AT),
    "carrier_before_approved": (HANDED_OVER_AT, APPROVED_AT),
    "delivered_before_carrier": (DELIVERED_AT, HANDED_OVER_AT),
    "delivered_before_purchase": (DELIVERED_AT, PURCHASED_AT),
}

# The string columns that reports group by.
LABEL_COLUMNS = {
    "orders": ("order_status",),
    "customers": ("customer_city", "customer_state"),
    "payments": ("payment_type",),
    "products": ("product_category_name",),
    "sellers": ("seller_city", "seller_state"),
}


def referential_audit(
    raw: Mapping[str, DataFrame], foreign_keys: tuple[ForeignKey, ...] = FOREIGN_KEYS
) -> DataFrame:
    """Count child rows, null keys and orphaned references for each foreign key in the raw tables."""
    return union_by_name(
        _audit_foreign_key(raw[fk.child], raw[fk.parent], fk) for fk in foreign_keys
    )


def _audit_foreign_key(
    child: DataFrame, parent: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Audit a foreign key by counting both sides in one aggregation, avoiding join fan-out on duplicate keys."""
    children = child.select(
        F.col(fk.child_key).alias("key"),
        F.lit(1).alias("children"),
        F.lit(0).alias("parents"),
    )
    parents = parent.select(
        F.col(fk.parent_key).alias("key"),
        F.lit(0).alias("children"),
        F.lit(1).alias("parents"),
    )
    key_counts = (
        children.unionByName(parents)
        .groupBy("key")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    )
    is_orphan = F.col("key").isNotNull() & (F.col("parents") == 0)

    def count_child_rows(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("children"))))

    return key_counts.agg(
        F.lit(fk.child).alias("child_table"),
        F.lit(fk.parent).alias("parent_table"),
        count_child_rows(F.lit(True)).alias("n_rows"),
        count_child_rows(F.col("key").isNull()).alias("null_keys"),
        count_child_rows(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def run_referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned rows for each foreign key in the raw tables."""
    return referential_audit(read_extract(spark, data_dir))


def find_spelling_variants(
    raw: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels that differ only in case, accents or spacing from a more common ``usual_spelling``, with both counts.

    Reports compare strings exactly, so each variant splits a group or excludes orders from sales.
    """
    labels = profile_tables(
        {table: raw[table].select(*names) for table, names in columns.items()},
        lambda df: df.unpivot([], df.columns, "column_name", "spelling").dropna(),
    )
    normalized = F.collate(
        F.trim(F.regexp_replace("spelling", r"[\s\p{Z}]+", " ")), "UNICODE_CI_AI"
    )
    # Each window partition has only one row per spelling of a single label.
    by_frequency = Window.partitionBy("table_name", "column_name", normalized).orderBy(
        F.desc("n_rows"), "spelling"
    )
    return (
        labels.groupBy("table_name", "column_name", "spelling")
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "usual_spelling": F.first("spelling").over(by_frequency),
                "usual_rows": F.first("n_rows").over(by_frequency),
            }
        )
        .filter(F.col("spelling") != F.col("usual_spelling"))
    )


def run_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses, locations, payment types and categories with inconsistent spellings."""
    return find_spelling_variants(read_extract(spark, data_dir))


def order_timeline_audit(market: Marketplace) -> DataFrame:
    """Return one row per order and violated timestamp rule, with the gap in seconds for out-of-order events."""
    is_delivered = F.coalesce(sales.is_delivered(), F.lit(False))
    has_delivery_time = F.col(DELIVERED_AT).isNotNull()
    presence_rules = {
        "no_purchase_time": F.col(PURCHASED_AT).isNull(),
        "no_estimate": F.col(ESTIMATED_AT).isNull(),
        "delivered_without_time": is_delivered & ~has_delivery_time,
        "time_without_delivered": ~is_delivered & has_delivery_time,
    }
    rule_results = [
        _build_rule_result(rule, is_violated, F.lit(None))
        for rule, is_violated in presence_rules.items()
    ] + [
        _build_rule_result(
            rule,
            F.col(later) < F.col(earlier),
            seconds_between(F.col(later), F.col(earlier)),
        )
        for rule, (later, earlier) in SEQUENCE_RULES.items()
    ]
    checked = market.orders.select(
        "order_id", "order_status", F.inline(F.array(*rule_results))
    )
    return checked.filter("broken").select(
        "order_id", "rule", "order_status", "seconds_early"
    )


def _build_rule_result(rule: str, is_violated: Column, seconds: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        is_violated.alias("broken"),
        seconds.cast("bigint").alias("seconds_early"),
    )


def run_order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose timestamps are inconsistent with each other or with the order status."""
    return order_timeline_audit(Marketplace.from_parquet(spark, data_dir))


def payment_reconciliation(market: Marketplace) -> DataFrame:
    """Return orders whose payments differ from prices plus freight, or that have no items or no payments.

    Order IDs missing from the orders table are included.
    """
    billed = market.order_items.groupBy("order_id").agg(
        money(
            F.zeroifnull(F.sum("price")) + F.zeroifnull(F.sum("freight_value"))
        ).alias("billed")
    )
    paid = market.payments.groupBy("order_id").agg(
        money(F.sum("payment_value")).alias("paid")
    )
    difference = money(money("paid") - money("billed"))
    finding = first_match(
        [
            (F.col("billed").isNull(), "no_items"),
            (F.col("paid").isNull(), "no_payment"),
            (difference > 0, "overpaid"),
            (difference < 0, "underpaid"),
        ]
    )
    findings = (
        billed.join(paid, "order_id", "full")
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
    )
    return findings.join(market.orders, "order_id", "left").select(
        "order_id",
        "order_status",
        money("billed").alias("billed"),
        money("paid").alias("paid"),
        difference.alias("difference"),
        "finding",
    )


def run_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders whose payments don't match what was billed."""
    return payment_reconciliation(Marketplace.from_parquet(spark, data_dir))


def revenue_reconciliation(
    market: Marketplace,
    first_month: str = charts.FIRST_MONTH,
    last_month: str = charts.LAST_MONTH,
) -> DataFrame:
    """Return, for each report type, the sales it covers and those excluded by its joins or date range."""
    coverage_conditions = {
        "monthly": F.lit(True),
        "customers": F.col("has_customer"),
        "categories": F.col("has_product"),
        "sellers": F.col("has_seller"),
        "monthly_chart": F.col("in_chart"),
    }
    customers = _flag_keys(market.customers, "customer_id", "has_customer")
    orders = salted_lookup_join(
        sales.get_delivered_orders(market), customers, "customer_id", "left"
    )
    orders = orders.withColumn(
        "in_chart", charts.is_purchased_between(first_month, last_month)
    )
    items = market.order_items
    for dim_df, entity in (
        (market.product_details, "product"),
        (market.sellers, "seller"),
    ):
        dim_keys = _flag_keys(dim_df, f"{entity}_id", f"has_{entity}")
        items = salted_lookup_join(
            items, dim_keys, f"{entity}_id", "left", origin=market.order_items
        )
    flagged_sales = lookup_join(
        sales.aggregate_item_totals(items, "has_product", "has_seller"),
        orders,
        "order_id",
    )

    def aggregate_coverage(report: str, condition: Column) -> Column:
        is_covered = F.coalesce(condition, F.lit(False))
        return F.struct(
            F.lit(report).alias("report"),
            F.zeroifnull(F.sum(F.when(is_covered, F.col("units")))).alias(
                "rows_covered"
            ),
            F.zeroifnull(F.sum(F.when(~is_covered, F.col("units")))).alias(
                "rows_left_out"
            ),
            money(F.sum(F.when(is_covered, F.col("revenue")))).alias("revenue_covered"),
            money(F.sum(F.when(~is_covered, F.col("revenue")))).alias(
                "revenue_left_out"
            ),
        )

    reports = F.array(
        *(
            aggregate_coverage(report, condition)
            for report, condition in coverage_conditions.items()
        )
    )
    return flagged_sales.agg(reports.alias("reports")).select(F.inline("reports"))


def _flag_keys(dim_df: DataFrame, key: str, flag_col: str) -> DataFrame:
    return dim_df.select(key, F.lit(True).alias(flag_col))


def run_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why revenue totals differ between reports."""
    return revenue_reconciliation(Marketplace.from_parquet(spark, data_dir))
