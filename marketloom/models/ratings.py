"""Models of how order attributes and sellers affect review scores."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.marketplace import Marketplace
from marketloom.operators.combine import lookup_join
from marketloom.operators.two_way_effects import fit_member_effects
from marketloom.plans import sales

# Features of the review score regression, as SQL expressions over an order and its item totals.
SCORE_FEATURE_EXPRS = {
    "late_1_7": "delay_days BETWEEN 1 AND 7",
    "late_8_plus": "delay_days >= 8",
    "delivery_days": "delivery_days",
    "log_value": "ln(revenue)",
    "n_items": "units",
}

# Shrinkage for seller and category effects, equivalent to this many extra reviews with zero effect.
RATING_PENALTY = 10.0


def _get_reviewed_orders(orders: DataFrame, market: Marketplace) -> DataFrame:
    return sales.with_review_score(orders, market).filter(
        F.col("review_score").isNotNull()
    )


def review_score_drivers(market: Marketplace) -> DataFrame:
    """Fit an OLS regression of the review score on lateness, delivery time, order value and order size.

    The coefficients are solved exactly from means and covariances computed in one aggregation. If the
    solution is not unique, the minimum-norm one is returned. With no orders, the coefficients are null.
    """
    priced_orders = sales.sales_per_order(
        market, sales.DELAY_AND_DURATION_TIMESTAMP_COLS
    ).filter(F.col("revenue") > 0)
    variables = {**SCORE_FEATURE_EXPRS, "score": "review_score"}
    training_df = _get_reviewed_orders(priced_orders, market).selectExpr(
        *(f"double({expr}) AS {name}" for name, expr in variables.items())
    )
    num_orders, means, upper_triangle = training_df.agg(
        F.count("*"),
        F.array(*map(F.avg, variables)),
        F.array(
            *(
                F.covar_pop(*pair)
                for pair in combinations_with_replacement(variables, 2)
            )
        ),
    ).first()
    terms = ["intercept", *SCORE_FEATURE_EXPRS]
    weights = (
        _solve_least_squares(means, upper_triangle)
        if num_orders
        else [None] * len(terms)
    )
    result = {
        "term": terms,
        "coefficient": pa.array(weights, pa.float64()),
        "orders": [num_orders] * len(terms),
    }
    return training_df.sparkSession.createDataFrame(pa.table(result))


def _solve_least_squares(
    means: list[float], upper_triangle: list[float]
) -> list[float]:
    """Return the intercept and weights that predict the last variable, given the means and covariance upper triangle."""
    covariances = np.zeros((len(means), len(means)))
    rows, columns = np.triu_indices(len(means))
    covariances[rows, columns] = covariances[columns, rows] = upper_triangle
    weights = np.linalg.lstsq(covariances[:-1, :-1], covariances[:-1, -1], rcond=None)[
        0
    ]
    return [means[-1] - weights @ means[:-1], *weights]


def run_review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of late delivery on review scores, controlling for other order attributes."""
    return review_score_drivers(Marketplace.from_parquet(spark, data_dir))


def compute_adjusted_seller_ratings(
    market: Marketplace, penalty: float = RATING_PENALTY
) -> DataFrame:
    """Compute each seller's mean review score and a rating adjusted for category mix and sample size.

    An order contributes one observation per distinct seller and category pair among its items.
    """
    order_lines = (
        sales.get_items_with_category(market)
        .select("order_id", "seller_id", "category")
        .distinct()
    )
    seller_category_totals = (
        lookup_join(
            order_lines,
            _get_reviewed_orders(sales.get_delivered_orders(market), market),
            "order_id",
        )
        .groupBy(F.col("seller_id").alias("member"), F.col("category").alias("group"))
        .agg(F.count("*").alias("n"), F.sum("review_score").alias("total"))
    )
    return fit_member_effects(seller_category_totals, penalty).select(
        F.col("member").alias("seller_id"),
        F.col("n").alias("observations"),
        (F.col("total") / F.col("n")).alias("raw_rating"),
        (F.col("mean") + F.col("effect")).alias("adjusted_rating"),
    )


def run_adjusted_seller_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller ratings adjusted for category mix and review count."""
    return compute_adjusted_seller_ratings(Marketplace.from_parquet(spark, data_dir))
