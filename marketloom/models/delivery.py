"""Models that predict delivery duration and late delivery risk at purchase time.

To score new orders, add their features using :func:`with_purchase_features`, load the saved
:class:`~marketloom.models.linear.LinearModel`, and pass both to :func:`predict_lateness` or
:func:`predict_delivery_promise`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.times import hours_between, midnight
from marketloom.marketplace import Marketplace
from marketloom.models.backtest import probability_quality, publish_backtest
from marketloom.models.linear import LinearModel, ModelSpec, fit
from marketloom.operators.salting import salted_lookup_join
from marketloom.plans import sales
from marketloom.plans.delivery import with_distance
from marketloom.plans.sales import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT
from marketloom.runtime import materialize, new_scratch_path

CUTOFF = date(2018, 4, 1)
TARGET_ON_TIME_RATE = 0.9

NUMERIC_FEATURES = (
    "log_allowed_days",
    "root_km",
    "log_km",
    "same_state",
    "log_weight",
    "log_units",
    "log_freight",
)
CATEGORICAL_FEATURES = ("seller_id", "customer_state")

# Target-encode sellers and states by the fraction of allowed time used, which carries more signal than rare late orders.
LATENESS_SPEC = ModelSpec(
    "is_late",
    "binomial",
    "order_id",
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    rated_by="log_time_used",
)
DURATION_SPEC = replace(LATENESS_SPEC, label="log_days", family="gaussian")


def with_purchase_features(orders: DataFrame, market: Marketplace) -> DataFrame:
    """Add features available at purchase time to cleaned orders. Each order is attributed to its first item's seller."""
    item_features = (
        salted_lookup_join(
            market.order_items, market.product_details, "product_id", "left"
        )
        .groupBy("order_id")
        .agg(
            F.min_by("seller_id", "order_item_id").alias("seller_id"),
            F.log1p(F.max("product_weight_g")).alias("log_weight"),
            F.log(F.count("*")).alias("log_units"),
            F.log1p(F.max("freight_value")).alias("log_freight"),
        )
    )
    shipments = sales.with_customer(orders, market, "left").join(
        item_features, "order_id", "left"
    )
    route_features = {
        "log_allowed_days": F.log1p(
            hours_between(F.col(PURCHASED_AT), F.col(ESTIMATED_AT)) / 24
        ),
        "root_km": F.sqrt("km"),
        "log_km": F.log1p("km"),
        "same_state": F.col("seller_state") == F.col("customer_state"),
    }
    return (
        with_distance(shipments, market)
        .withColumns(route_features)
        .select(*orders.columns, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    )


def _with_labels(deliveries: DataFrame) -> DataFrame:
    log_days = F.log1p(F.greatest("delivery_days", F.lit(0)))
    return deliveries.withColumns(
        {
            "is_late": sales.is_late(),
            "log_days": log_days,
            "log_time_used": log_days - F.col("log_allowed_days"),
        }
    )


def train_lateness(deliveries: DataFrame) -> LinearModel:
    """Train a late delivery classifier on the output of :func:`with_purchase_features`.

    Deliveries must have purchase, delivery and estimated delivery timestamps.
    """
    return fit(_with_labels(deliveries), LATENESS_SPEC)


def predict_lateness(model: LinearModel, orders: DataFrame) -> DataFrame:
    """Add ``late_probability`` to the output of :func:`with_purchase_features`."""
    return model.predict(orders, "late_probability")


def train_delivery_promise(
    deliveries: DataFrame, on_time_rate: float = TARGET_ON_TIME_RATE
) -> LinearModel:
    """Train a delivery duration model and calibrate its margin to achieve ``on_time_rate`` on the training data.

    The model is fitted on a log scale, so it estimates the median and longer deliveries get larger margins.
    """
    train_df = _with_labels(deliveries)
    residual = F.col("log_days") - F.col("expected")
    return fit(train_df, DURATION_SPEC).calibrated(
        train_df, F.percentile_approx(residual, on_time_rate)
    )


def predict_delivery_promise(model: LinearModel, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` and integer ``promised_days`` to the output of :func:`with_purchase_features`."""
    predicted_days = F.greatest(F.expm1("_log_days"), F.lit(0.0))
    promised_days = F.greatest(
        F.floor(F.expm1(F.col("_log_days") + model.margin)), F.ceil(predicted_days)
    )
    predictions = model.predict(orders, "_log_days")
    return predictions.withColumns(
        {"predicted_days": predicted_days, "promised_days": promised_days}
    ).drop("_log_days")


def promise_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the order count, mean absolute error, average promised days and on-time rate."""
    actual_days = F.col("delivery_days")
    return predictions.agg(
        F.count("*").alias("orders"),
        F.avg(F.abs(actual_days - F.col("predicted_days"))).alias(
            "mean_absolute_error"
        ),
        F.avg("promised_days").alias("avg_promised_days"),
        F.avg((actual_days <= F.col("promised_days")).cast("int")).alias("share_kept"),
    )


def _split_train_test(
    market: Marketplace, required_cols: Sequence[str], cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Build features and split deliveries into train (completed before the cutoff) and test (purchased on or after it)."""
    deliveries = sales.get_delivered_orders(market, required_cols)
    columns = [
        "order_id",
        PURCHASED_AT,
        DELIVERED_AT,
        "delivery_days",
        "delay_days",
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    ]
    features = materialize(with_purchase_features(deliveries, market).select(*columns))
    cutoff_ts = midnight(cutoff)
    return features.filter(
        F.greatest(PURCHASED_AT, DELIVERED_AT) < cutoff_ts
    ), features.filter(F.col(PURCHASED_AT) >= cutoff_ts)


def run_late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train and save the late delivery model, then score orders purchased from the cutoff onwards."""
    output_path = output_dir or new_scratch_path(spark, "late-delivery")
    train_df, test_df = _split_train_test(
        Marketplace.from_parquet(spark, data_dir),
        sales.DELAY_AND_DURATION_TIMESTAMP_COLS,
        cutoff,
    )
    model = train_lateness(train_df).save(spark, f"{output_path}/model")
    predictions = predict_lateness(model, test_df).select(
        "order_id", sales.is_late().alias("is_late"), "late_probability"
    )
    evaluate = partial(
        probability_quality, truth="is_late", probability="late_probability"
    )
    return publish_backtest(predictions, evaluate, output_path)


def run_delivery_promise_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train and save the delivery promise model (90% on-time target), then score orders from the cutoff onwards."""
    output_path = output_dir or new_scratch_path(spark, "delivery-promise")
    train_df, test_df = _split_train_test(
        Marketplace.from_parquet(spark, data_dir), sales.DURATION_TIMESTAMP_COLS, cutoff
    )
    model = train_delivery_promise(train_df).save(spark, f"{output_path}/model")
    predictions = predict_delivery_promise(model, test_df).select(
        "order_id", "delivery_days", "predicted_days", "promised_days"
    )
    return publish_backtest(predictions, promise_quality, output_path)
