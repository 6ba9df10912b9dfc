"""Repeat purchase prediction and customer value forecasting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import money, ratio
from marketloom.functions.times import days, midnight, whole_days_between
from marketloom.marketplace import Marketplace
from marketloom.models.backtest import probability_quality, publish_backtest
from marketloom.models.linear import LinearModel, ModelSpec, fit
from marketloom.plans import sales
from marketloom.plans.retention import (
    get_first_orders,
    has_reordered_within,
    is_horizon_observed,
)
from marketloom.plans.sales import DELIVERED_AT, CUSTOMER_KEY, PURCHASED_AT
from marketloom.runtime import materialize, new_scratch_path

REPEAT_CUTOFF, REPEAT_DAYS = date(2018, 3, 1), 90
VALUE_CUTOFF, VALUE_DAYS = date(2018, 4, 1), 120

# Repeat purchases are rare, so per-category rates are smoothed with a strong prior.
_CATEGORY_ENCODING = {"groups": ("category",), "prior_examples": 50}
REPEAT_PURCHASE_SPEC = ModelSpec(
    "returned",
    "binomial",
    CUSTOMER_KEY,
    ("was_late", "log_days", "log_value", "log_units"),
    **_CATEGORY_ENCODING,
)
RETENTION_SPEC = ModelSpec(
    "returned",
    "binomial",
    CUSTOMER_KEY,
    ("idle_years", "log_idle_days", "is_regular", "log_orders", "was_late"),
    **_CATEGORY_ENCODING,
)
CONDITIONAL_SPEND_SPEC = ModelSpec(
    "log_spend",
    "gaussian",
    CUSTOMER_KEY,
    ("is_regular", "log_orders", "log_order_value"),
)


def get_enriched_orders(market: Marketplace) -> DataFrame:
    """Return delivered orders that have a purchase timestamp, with customer, ``units``, ``revenue`` and ``category``.

    The category comes from the first item with a known product.
    """
    item_position = F.when(F.col("category").isNotNull(), F.col("order_item_id"))
    item_summary = (
        sales.get_items_with_category(market, "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("units"),
            F.sum("price").alias("revenue"),
            F.min_by("category", item_position).alias("category"),
        )
    )
    return sales.with_customer(
        sales.get_delivered_orders(market, [PURCHASED_AT]).join(
            item_summary, "order_id"
        ),
        market,
    )


def build_first_order_features(market: Marketplace) -> DataFrame:
    """Return each customer's :func:`~marketloom.plans.retention.get_first_orders` row with features of that order."""
    first_orders = get_first_orders(
        get_enriched_orders(market),
        "category",
        "units",
        "revenue",
        "delay_days",
        "delivery_days",
    )
    return first_orders.withColumns(
        {
            "was_late": sales.is_late(),
            "log_days": F.log1p("delivery_days"),
            "log_value": F.log1p("revenue"),
            "log_units": F.log("units"),
        }
    )


def train_repeat_purchase(
    features: DataFrame, cutoff: date, horizon_days: int = REPEAT_DAYS
) -> LinearModel:
    """Train on :func:`build_first_order_features` rows whose horizon ends before the cutoff."""
    train_df = features.filter(
        F.col(PURCHASED_AT) + days(horizon_days) < midnight(cutoff)
    )
    return fit(
        train_df.withColumn("returned", has_reordered_within(horizon_days)),
        REPEAT_PURCHASE_SPEC,
    )


def predict_repeat_purchase(model: LinearModel, features: DataFrame) -> DataFrame:
    """Add ``return_probability`` to the output of :func:`build_first_order_features`."""
    return model.predict(features, "return_probability")


def run_repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = REPEAT_CUTOFF,
) -> DataFrame:
    """Train and save a 90-day repeat purchase model, then score first-time buyers from the cutoff onwards."""
    output_path = output_dir or new_scratch_path(spark, "repeat-purchase")
    features = materialize(
        build_first_order_features(Marketplace.from_parquet(spark, data_dir))
    )
    model = train_repeat_purchase(features, cutoff).save(spark, f"{output_path}/model")
    test_df = features.filter(
        (F.col(PURCHASED_AT) >= midnight(cutoff)) & is_horizon_observed(REPEAT_DAYS)
    )
    predictions = predict_repeat_purchase(model, test_df).select(
        CUSTOMER_KEY,
        has_reordered_within(REPEAT_DAYS).alias("returned"),
        "return_probability",
    )
    evaluate = partial(
        probability_quality, truth="returned", probability="return_probability"
    )
    return publish_backtest(predictions, evaluate, output_path)


def build_customer_snapshots(
    orders: DataFrame, snapshot_dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Snapshot existing customers at the start of each ``as_of`` date, with historical features and horizon spend."""
    as_of = F.col("as_of")
    purchased_at = F.col(PURCHASED_AT)
    is_past = purchased_at < as_of
    is_known_late = F.coalesce(
        sales.is_late() & (F.col(DELIVERED_AT) < as_of), F.lit(False)
    )
    last_order = F.max(
        F.when(
            is_past, F.struct(PURCHASED_AT, "category", is_known_late.alias("was_late"))
        )
    )
    snapshots = (
        orders.withColumn("as_of", F.explode(F.array(*map(midnight, snapshot_dates))))
        .filter(purchased_at < as_of + days(horizon_days))
        .groupBy(CUSTOMER_KEY, "as_of")
        .agg(
            F.count_if(is_past).alias("orders"),
            money(F.sum(F.when(is_past, F.col("revenue")))).alias("past_spend"),
            money(F.sum(F.when(~is_past, F.col("revenue")))).alias("actual_spend"),
            last_order.alias("last_order"),
        )
    )
    recency_days = whole_days_between(F.col("last_order")[PURCHASED_AT], as_of)
    return snapshots.filter(F.col("orders") > 0).select(
        CUSTOMER_KEY,
        "as_of",
        "past_spend",
        "actual_spend",
        (F.col("actual_spend") > 0).alias("returned"),
        "last_order.category",
        "last_order.was_late",
        (recency_days / 365).alias("idle_years"),
        F.log1p(recency_days).alias("log_idle_days"),
        (F.col("orders") > 1).alias("is_regular"),
        F.log("orders").alias("log_orders"),
        F.log1p(F.col("past_spend").cast("double") / F.col("orders")).alias(
            "log_order_value"
        ),
    )


def forecast_customer_value(
    market: Marketplace,
    cutoff: date = VALUE_CUTOFF,
    horizon_days: int = VALUE_DAYS,
    n_train_horizons: int = 2,
) -> DataFrame:
    """Return each existing customer's spend before the cutoff, and their actual and predicted spend over the horizon.

    Predicted spend is the repeat purchase probability times the expected spend given a repeat purchase. Both
    models are trained on snapshots taken at the start of each of the ``n_train_horizons`` that end by the cutoff.
    """
    snapshot_dates = [
        cutoff - timedelta(days=horizon_days * lag)
        for lag in range(n_train_horizons + 1)
    ]
    snapshots = materialize(
        build_customer_snapshots(
            get_enriched_orders(market), snapshot_dates, horizon_days
        )
    )
    train_df = snapshots.filter(F.col("as_of") < midnight(cutoff))
    test_df = snapshots.filter(F.col("as_of") == midnight(cutoff))
    retention_scores = fit(train_df, RETENTION_SPEC).predict(test_df, "chance")
    spend_model = _train_conditional_spend(train_df.filter("returned"))
    predicted_spend = F.col("chance") * F.exp(F.col("log_spend") + spend_model.margin)
    return spend_model.predict(retention_scores, "log_spend").select(
        CUSTOMER_KEY,
        "past_spend",
        "actual_spend",
        predicted_spend.alias("predicted_spend"),
    )


def _train_conditional_spend(repeat_customers: DataFrame) -> LinearModel:
    """Fit a log-spend model on repeat customers.

    The log transform dampens outliers but biases the mean downwards, so the margin is calibrated to match total spend.
    """
    model = fit(
        repeat_customers.withColumn("log_spend", F.log("actual_spend")),
        CONDITIONAL_SPEND_SPEC,
    )
    bias_correction = F.log(ratio(F.sum("actual_spend"), F.sum(F.exp("expected"))))
    return model.calibrated(repeat_customers, bias_correction)


def run_customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = VALUE_CUTOFF
) -> DataFrame:
    """Predict each existing customer's spend over the 120 days from the cutoff."""
    return forecast_customer_value(Marketplace.from_parquet(spark, data_dir), cutoff)
