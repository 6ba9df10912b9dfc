"""Daily revenue forecast per customer state for the coming weeks.

Small states have too few sales to estimate their own trend or weekly seasonality, so the forecast is
top-down: total weekly revenue, times the weekday's share, times the state's share. The full history
is used, with weights that decay exponentially by week.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import money, ratio
from marketloom.functions.times import days, midnight
from marketloom.marketplace import Marketplace
from marketloom.plans.sales import PURCHASED_AT, sales_per_order, with_customer
from marketloom.runtime import materialize

CUTOFF = date(2018, 7, 1)
HORIZON_DAYS = 28

# Weekly exponential decay factors. Shares change more slowly than the level does.
LEVEL_DECAY = 0.85
SHARE_DECAY = 0.95
# Growth rarely persists, so only this fraction of the trend is extrapolated.
TREND_DAMPING = 0.5
# Ridge penalty that shrinks the slope by 96% with two weeks of history, 30% with eight, and 4% in the limit.
TREND_PENALTY = 10.0


def forecast_revenue(
    market: Marketplace, cutoff: date = CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return actual and forecast daily revenue over the horizon for every state with sales before the cutoff."""
    is_before_horizon_end = F.col(PURCHASED_AT) < midnight(cutoff) + days(horizon_days)
    daily_revenue = materialize(
        with_customer(sales_per_order(market).filter(is_before_horizon_end), market)
        .filter(F.col("customer_state").isNotNull())
        .groupBy(
            "customer_state",
            F.date_diff(F.col(PURCHASED_AT).cast("date"), F.lit(cutoff)).alias("ahead"),
        )
        .agg(money(F.sum("revenue")).alias("revenue"))
    )
    history = daily_revenue.filter(F.col("ahead") < 0).withColumn(
        "age", -F.floor(F.col("ahead") / 7) - 1
    )
    revenue_per_weight = F.lit(_forecast_market_revenue(history, horizon_days))
    forecast_grid = (
        history.groupBy("customer_state")
        .agg(F.sum(_decayed_revenue(SHARE_DECAY)).alias("weight"))
        .select("*", F.posexplode(revenue_per_weight).alias("ahead", "rate"))
    )
    return forecast_grid.join(
        daily_revenue, ["customer_state", "ahead"], "left"
    ).select(
        "customer_state",
        F.date_add(F.lit(cutoff), F.col("ahead")).alias("day"),
        money("revenue").alias("actual_revenue"),
        F.greatest(F.col("weight") * F.col("rate"), F.lit(0.0)).alias(
            "forecast_revenue"
        ),
    )


def _decayed_revenue(decay: float) -> Column:
    return F.col("revenue").cast("double") * F.pow(decay, F.col("age"))


def _forecast_market_revenue(history: DataFrame, horizon_days: int) -> list[float]:
    """Forecast market revenue for each day of the horizon, divided by the total weight of all states.

    A linear trend is fitted to weekly revenue by discounted least squares. The fit only needs sums,
    so days without sales need no rows and only a single row is collected to the driver.
    """
    age = F.col("age")
    level_revenue = _decayed_revenue(LEVEL_DECAY)
    share_revenue = _decayed_revenue(SHARE_DECAY)
    weekday = F.pmod("ahead", F.lit(7))
    share_exprs = (
        ratio(
            F.zeroifnull(F.sum(F.when(weekday == day, share_revenue))),
            F.sum(share_revenue),
        )
        for day in range(7)
    )
    max_age, total_weight, weekday_shares, *moments = history.agg(
        F.max(age),
        F.sum(share_revenue),
        F.array(*share_exprs),
        F.sum(level_revenue),
        F.sum(level_revenue * age),
    ).first()
    if not total_weight:
        return [0.0] * horizon_days

    ages = np.arange(max_age + 1)
    weights = LEVEL_DECAY**ages
    normal_matrix = [
        [weights.sum(), weights @ ages],
        [weights @ ages, weights @ ages**2 + TREND_PENALTY],
    ]
    level, age_slope = np.linalg.solve(normal_matrix, moments)
    return [
        float(
            (level - TREND_DAMPING * age_slope * (days_ahead // 7 + 1))
            * weekday_shares[days_ahead % 7]
            / total_weight
        )
        for days_ahead in range(horizon_days)
    ]


def run_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast four weeks of daily revenue for each customer state."""
    return forecast_revenue(Marketplace.from_parquet(spark, data_dir), cutoff)
