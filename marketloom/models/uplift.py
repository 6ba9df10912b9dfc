"""Uplift model that estimates the incremental effect of an offer on each customer.

A single logistic model is trained on both arms of past campaigns, with treatment interaction terms. A
customer's uplift is their purchase probability with an offer minus their purchase probability without one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.times import days, midnight, whole_days_between
from marketloom.marketplace import Marketplace
from marketloom.models.linear import LinearModel, ModelSpec, fit
from marketloom.plans.campaigns import (
    RESPONSE_DAYS,
    get_participants,
    join_customer_sales,
)
from marketloom.plans.sales import CUSTOMER_KEY, PURCHASED_AT
from marketloom.runtime import new_scratch_path, stage
from marketloom.sources.parquet import read_raw

CUTOFF = date(2018, 4, 1)

_BASE_FEATURES = ("idle_years", "is_unknown", "is_regular", "log_spend")
PURCHASE_SPEC = ModelSpec(
    "bought",
    "binomial",
    CUSTOMER_KEY,
    (*_BASE_FEATURES, "offered", *(f"offered_{feature}" for feature in _BASE_FEATURES)),
)


def with_purchase_history(
    participants: DataFrame, market: Marketplace, response_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Add purchase history features and the ``bought`` label for each distinct customer and ``sent_at``.

    The response window starts at ``sent_at``. ``participants`` is read twice.
    """
    contact_keys = [CUSTOMER_KEY, "sent_at"]
    purchased_at = F.col(PURCHASED_AT)
    sent_at = F.col("sent_at")
    is_past = purchased_at < sent_at
    is_before_window_end = purchased_at < sent_at + days(response_days)
    histories = (
        join_customer_sales(participants.select(*contact_keys).distinct(), market)
        .groupBy(*contact_keys)
        .agg(
            (F.count_if(~is_past & is_before_window_end) > 0).alias("bought"),
            (
                F.min(F.when(is_past, whole_days_between(purchased_at, sent_at))) / 365
            ).alias("idle_years"),
            (F.count_if(is_past) == 0).alias("is_unknown"),
            (F.count_if(is_past) > 1).alias("is_regular"),
            F.log1p(F.sum(F.when(is_past, F.col("revenue")))).alias("log_spend"),
        )
    )
    return participants.join(histories, contact_keys, "left").fillna(
        {"bought": False, "is_unknown": True, "is_regular": False}
    )


def _with_treatment_features(histories: DataFrame, is_treated: Column) -> DataFrame:
    treatment = is_treated.cast("double")
    features = {
        feature: F.zeroifnull(F.col(feature).cast("double"))
        for feature in _BASE_FEATURES
    }
    interactions = {
        f"offered_{feature}": treatment * value for feature, value in features.items()
    }
    return histories.withColumns({**features, "offered": treatment, **interactions})


def train_uplift(
    histories: DataFrame, cutoff: date, response_days: int = RESPONSE_DAYS
) -> LinearModel:
    """Train on the participants whose response window had closed by the cutoff."""
    training_df = histories.filter(
        F.col("sent_at") + days(response_days) <= midnight(cutoff)
    )
    return fit(
        _with_treatment_features(training_df, F.col("arm") == "offer"), PURCHASE_SPEC
    )


def predict_uplift(model: LinearModel, histories: DataFrame) -> DataFrame:
    """Add ``predicted_uplift`` (-1 to 1) to the output of :func:`with_purchase_history`, ignoring the assigned arm."""
    with_offer = model.predict(
        _with_treatment_features(histories, F.lit(True)), "with_offer"
    )
    predictions = model.predict(
        _with_treatment_features(with_offer, F.lit(False)), "without_offer"
    )
    return predictions.select(
        *histories.columns,
        (F.col("with_offer") - F.col("without_offer")).alias("predicted_uplift"),
    )


def run_offer_uplift_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train and save an uplift model on earlier campaigns, then score participants contacted on or after the cutoff."""
    participants = stage(
        get_participants(read_raw(spark, data_dir, "campaign_contacts"))
    )
    histories = stage(
        with_purchase_history(participants, Marketplace.from_parquet(spark, data_dir))
    )
    model = train_uplift(histories, cutoff).save(
        spark, f"{output_dir or new_scratch_path(spark, 'uplift')}/model"
    )
    scored = predict_uplift(
        model, histories.filter(F.col("sent_at") >= midnight(cutoff))
    )
    return scored.select("campaign", CUSTOMER_KEY, "arm", "bought", "predicted_uplift")
