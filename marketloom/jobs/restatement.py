"""Restate stored monthly revenue after late deliveries and cancellations.

``baseline`` holds the extract's totals and changes only when the extract does; ``monthly_revenue`` holds
the current totals, partitioned by month. A restatement adds the deltas from changed orders to the baseline
and overwrites only the partitions that differ. This also restores any partition lost in a crash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import money
from marketloom.functions.times import month_label
from marketloom.marketplace import Marketplace
from marketloom.operators.leaders import first_per_key
from marketloom.plans import business, sales
from marketloom.plans.cleaning import clean_orders
from marketloom.runtime import materialize, new_scratch_path
from marketloom.schemas import MONEY_TYPE, to_ddl
from marketloom.sources import files
from marketloom.sources.feeds import UPDATE_SORT_COLUMNS, validate_order_updates
from marketloom.sources.parquet import get_raw_file_name, read_raw, replace_table

BASELINE_SCHEMA = {
    "month": "string",
    "orders_before": "bigint",
    "revenue_before": MONEY_TYPE,
}
CURRENT_SCHEMA = {
    **BASELINE_SCHEMA,
    "revenue_after": MONEY_TYPE,
    "orders_added": "bigint",
    "orders_removed": "bigint",
}


def store_monthly_revenue(market: Marketplace, folder: str) -> None:
    """Initialize the baseline and current tables from the extract, excluding orders without a purchase timestamp."""
    monthly_df = business.revenue_by_month(
        sales.sales_per_order(market, [sales.PURCHASED_AT])
    )
    baseline_df = replace_table(
        monthly_df.select("month", "orders", money("revenue")).toDF(*BASELINE_SCHEMA),
        f"{folder}/baseline",
    )
    zero = F.lit(0).cast("bigint")
    current_df = baseline_df.select("*", "revenue_before", zero, zero).toDF(
        *CURRENT_SCHEMA
    )
    replace_table(current_df, f"{folder}/monthly_revenue", ["month"])


def restate_monthly_revenue(
    market: Marketplace, updates: DataFrame, folder: str
) -> None:
    """Apply all order updates since the extract. Idempotent, and safe to rerun with additional updates."""
    spark = updates.sparkSession
    baseline_df = spark.read.schema(to_ddl(BASELINE_SCHEMA)).parquet(
        f"{folder}/baseline"
    )
    current_df = _read_current_revenue(spark, folder)
    # A month that exists only because of an earlier update must be reset if that update is reverted.
    all_months_df = baseline_df.join(current_df.select("month"), "month", "full")
    restated_df = all_months_df.join(
        _compute_monthly_deltas(market, updates), "month", "full"
    ).select(
        "month",
        F.zeroifnull("orders_before").alias("orders_before"),
        money("revenue_before").alias("revenue_before"),
        money(money("revenue_before") + money("revenue_moved")).alias("revenue_after"),
        F.zeroifnull("orders_added").alias("orders_added"),
        F.zeroifnull("orders_removed").alias("orders_removed"),
    )
    changed_df = materialize(restated_df.subtract(current_df))
    writer = (
        changed_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
    )
    writer.parquet(f"{folder}/monthly_revenue")


def read_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and order changes for each month with sales before or after the restatement."""
    return (
        _read_current_revenue(spark, folder)
        .filter(F.col("orders_before") + F.col("orders_added") > 0)
        .drop("orders_before")
    )


def _read_current_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(to_ddl(CURRENT_SCHEMA))
        .parquet(f"{folder}/monthly_revenue")
        .select(*CURRENT_SCHEMA)
    )


def _sales_month() -> Column:
    return F.when(sales.is_delivered(), month_label(F.col(sales.PURCHASED_AT)))


def _compute_monthly_deltas(market: Marketplace, updates: DataFrame) -> DataFrame:
    """Compute the number of orders added and removed, and the net revenue change, for each month."""
    latest_updates = first_per_key(
        validate_order_updates(updates).accepted,
        ["order_id"],
        [F.struct(*UPDATE_SORT_COLUMNS).desc()],
    )
    changes = (
        clean_orders(latest_updates)
        .select("order_id", _sales_month().alias("joins"))
        .join(
            market.orders.select("order_id", _sales_month().alias("leaves")),
            "order_id",
            "left",
        )
        .filter(~F.col("joins").eqNullSafe(F.col("leaves")))
    )
    changes_with_revenue = changes.join(
        sales.aggregate_item_totals(market.order_items), "order_id"
    )
    is_added = F.col("direction") == "joins"
    return (
        changes_with_revenue.unpivot(
            ["revenue"], ["joins", "leaves"], "direction", "month"
        )
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.sum(
                F.when(is_added, F.col("revenue")).otherwise(-F.col("revenue"))
            ).alias("revenue_moved"),
            F.count_if(is_added).alias("orders_added"),
            F.count_if(~is_added).alias("orders_removed"),
        )
    )


def run_monthly_revenue_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate stored monthly revenue from the change feed and return the totals before and after.

    Both tables are rebuilt first, unless a previous run finished building them from the same source files.
    """
    market = Marketplace.from_parquet(spark, data_dir)
    folder = output_dir or new_scratch_path(spark, "restatement")
    source_fingerprint = files.fingerprint(
        spark,
        (
            f"{data_dir}/{get_raw_file_name(table)}"
            for table in ("orders", "order_items")
        ),
    )
    is_intact = files.is_complete(spark, f"{folder}/baseline") and files.exists(
        spark, f"{folder}/monthly_revenue"
    )
    if (
        not is_intact
        or files.read_control_file(spark, f"{folder}/_built_from") != source_fingerprint
    ):
        files.write_control_file(spark, f"{folder}/_built_from", "unfinished")
        store_monthly_revenue(market, folder)
        files.write_control_file(spark, f"{folder}/_built_from", source_fingerprint)
    restate_monthly_revenue(market, read_raw(spark, data_dir, "order_updates"), folder)
    return read_monthly_revenue(spark, folder)
