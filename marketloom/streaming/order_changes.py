"""Streaming jobs on the order change feed: counts per status, daily activity and late delivery alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.labels import first_match
from marketloom.functions.times import days, whole_days_between
from marketloom.operators.combine import union_by_name
from marketloom.plans import sales
from marketloom.plans.cleaning import clean_orders
from marketloom.plans.sales import ESTIMATED_AT
from marketloom.runtime import new_scratch_path
from marketloom.schemas import TIMESTAMP_TYPE
from marketloom.sources.batched_table import AppendTable, KeyedTable
from marketloom.sources.feeds import UPDATE_SORT_COLUMNS, validate_order_updates
from marketloom.sources.parquet import read_raw, stream_raw
from marketloom.streaming.job import StreamJob
from marketloom.streaming.state import (
    IncrementalTotals,
    deduplicate_stream,
    materialize_static_side,
    totals_table,
)


def get_latest_changes(updates: DataFrame, *columns: str) -> DataFrame:
    """Return the timestamp and the given columns of the latest update for each order."""
    latest = updates.groupBy("order_id").agg(
        F.max(F.struct(*UPDATE_SORT_COLUMNS, *columns)).alias("latest")
    )
    return latest.select("order_id", "latest.*")


def order_status_job(
    updates: DataFrame, orders: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that counts orders per status, applying a stream of updates to the static ``orders``."""
    spark = updates.sparkSession
    changes = get_latest_changes(updates, "order_status").select(
        "order_id", "order_status"
    )
    updated_orders = KeyedTable(
        spark, f"{output_dir}/updated_orders", dict(changes.dtypes), ["order_id"]
    )
    measures = {"orders": "bigint", "updated_orders": "bigint"}
    counts = totals_table(
        spark, f"{output_dir}/status_counts", {"order_status": "string"}, measures
    )
    baseline = orders.select("order_id", F.col("order_status").alias("first_status"))
    baseline = materialize_static_side(
        baseline, f"{output_dir}/first_statuses", "order_id"
    )
    counts.commit(
        0, baseline.select("first_status", F.lit(1), F.lit(0)).toDF(*counts.columns)
    )

    def compute_deltas(signed_df: DataFrame) -> DataFrame:
        """Add each updated order to the count of its current status and subtract it from its initial status."""
        additions = signed_df.select("order_status", "sign", "sign")
        retractions = signed_df.filter(F.col("first_status").isNotNull()).select(
            "first_status", -F.col("sign"), F.lit(0)
        )
        return union_by_name(
            deltas.toDF(*counts.columns) for deltas in (additions, retractions)
        )

    def read_result() -> DataFrame:
        return counts.read().filter(
            F.col("order_status").isNotNull() & (F.col("orders") > 0)
        )

    return StreamJob(
        changes,
        IncrementalTotals(updated_orders, counts, compute_deltas, baseline).store,
        read_result,
        output_dir,
    )


def run_stream_order_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available order updates and return the order counts per status."""
    updates = stream_raw(spark, data_dir, "order_updates")
    orders = read_raw(spark, data_dir, "orders")
    return order_status_job(
        updates, orders, output_dir or new_scratch_path(spark, "order-status")
    ).catch_up()


def late_updates_table(updates: DataFrame, output_dir: str) -> AppendTable:
    """Return the table where :func:`daily_activity_job` stores late updates with all their columns."""
    return AppendTable(
        updates.sparkSession, f"{output_dir}/late_updates", dict(updates.dtypes)
    )


def daily_activity_job(
    updates: DataFrame, output_dir: str, late_after_days: int = 1
) -> StreamJob:
    """Build a job that counts updates per day and status, deduplicating redeliveries with no time limit.

    Updates that the source exported more than ``late_after_days`` after their event time are counted separately
    and written to the late updates table. Lateness depends only on the row, not on processing time.
    """
    is_late = F.col("exported_at") > F.col("updated_at") + days(late_after_days)
    deduplicated = deduplicate_stream(
        updates.select(
            "update_id",
            F.col("updated_at").cast("date").alias("day"),
            "order_status",
            F.when(is_late, F.struct("*")).alias("late_update"),
        )
    )
    late_updates = late_updates_table(updates, output_dir)
    keys = {"day": "date", "order_status": "string"}
    measures = {"updates": "bigint", "late_updates": "bigint"}
    activity = totals_table(
        updates.sparkSession, f"{output_dir}/daily_activity", keys, measures
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        late = F.col("late_update").isNotNull()
        late_updates.commit(batch_id, batch_df.filter(late).select("late_update.*"))
        activity.commit(
            batch_id,
            batch_df.withColumns(
                {"updates": (~late).cast("int"), "late_updates": late.cast("int")}
            ),
        )

    return StreamJob(deduplicated, process_batch, activity.read, output_dir)


def run_stream_daily_order_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available order updates and return the daily update counts."""
    updates = stream_raw(spark, data_dir, "order_updates")
    return daily_activity_job(
        updates, output_dir or new_scratch_path(spark, "order-activity")
    ).catch_up()


def _is_open() -> Column:
    return F.col("order_status").isin(*sales.OPEN_STATUSES)


def _evaluate_alerts(orders: DataFrame, as_of: Column) -> DataFrame:
    """Return a candidate ``alert`` for each order; it is active only if ``days_late`` is positive."""
    alert = first_match(
        [(sales.is_delivered(), "delivered_late"), (_is_open(), "overdue")]
    )
    days_late = first_match(
        [
            (sales.is_delivered(), F.col("delay_days")),
            (_is_open(), whole_days_between(F.col(ESTIMATED_AT), as_of)),
        ]
    )
    return orders.select("order_id", alert.alias("alert"), days_late.alias("days_late"))


def late_delivery_alerts_job(updates: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that keeps one alert per order delivered late, or open a day past its estimate as of the latest update.

    Each batch evaluates its own orders, plus the open orders whose days overdue increase as event time advances.
    An order is therefore reported even without new updates, and an alert is cleared once its condition no longer
    holds. Updates with invalid timestamps are ignored.
    """
    spark = updates.sparkSession
    accepted = clean_orders(validate_order_updates(updates).accepted)
    changes = get_latest_changes(
        accepted, "order_status", ESTIMATED_AT, "delay_days"
    ).withColumn("is_open", _is_open())
    open_orders = KeyedTable(
        spark,
        f"{output_dir}/open_orders",
        dict(changes.dtypes),
        ["order_id"],
        keep="is_open",
    )
    clock = KeyedTable(
        spark,
        f"{output_dir}/clock",
        {"before": TIMESTAMP_TYPE, "now": TIMESTAMP_TYPE},
        ["now"],
    )
    alert_schema = {"order_id": "string", "alert": "string", "days_late": "bigint"}
    alerts = KeyedTable(
        spark, f"{output_dir}/alerts", alert_schema, ["order_id"], keep="days_late > 0"
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        event_times = union_by_name(
            [
                clock.read().selectExpr("now AS before", "now"),
                batch_df.selectExpr("updated_at AS now"),
            ]
        )
        clock.replace(
            batch_id,
            event_times.agg(*(F.max(name).alias(name) for name in clock.columns)),
        )
        open_orders.commit(batch_id, batch_df)

        clock_row = clock.read().selectExpr("string(before)", "string(now)").first()
        previous_ts, current_ts = (
            F.lit(value).cast(TIMESTAMP_TYPE) for value in clock_row
        )
        previous_delay, current_delay = (
            whole_days_between(F.col(ESTIMATED_AT), ts)
            for ts in (previous_ts, current_ts)
        )
        overdue = (
            open_orders.read()
            .filter(current_delay > F.greatest(previous_delay, F.lit(0)))
            .join(batch_df, "order_id", "anti")
        )
        alerts.commit(
            batch_id, _evaluate_alerts(overdue.unionByName(batch_df), current_ts)
        )

    return StreamJob(changes, process_batch, alerts.read, output_dir)


def run_stream_late_delivery_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available order updates and return the active late delivery alerts."""
    updates = stream_raw(spark, data_dir, "order_updates")
    return late_delivery_alerts_job(
        updates, output_dir or new_scratch_path(spark, "delivery-alerts")
    ).catch_up()
