"""Customer segmentation by recency, frequency and monetary value (RFM).

Recency and monetary value are scored by quintile. Frequency is not, because most customers order only
once; the rules only check whether a customer made a repeat purchase.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.errors import DuplicateBinEdgesError
from marketloom.functions.labels import bin_number, first_match
from marketloom.functions.numbers import money, percent, ratio, round_half_even
from marketloom.functions.times import latest_time, whole_days_between
from marketloom.marketplace import Marketplace
from marketloom.operators.quantiles import QUINTILE_SHARES, compute_exact_quantiles
from marketloom.plans.sales import CUSTOMER_KEY, PURCHASED_AT, customer_sales
from marketloom.runtime import materialize
from marketloom.schemas import MONEY_TYPE

HIGH_VALUE_AT_RISK = "High-Value At Risk"
LOST = "Lost"

# Pairs of segment label and SQL condition, evaluated in order. The first match wins.
SEGMENT_RULES = (
    ("Champions", "frequency >= 2 AND R >= 4"),
    ("Loyal", "frequency >= 2"),
    ("Recent One-Time", "R >= 4"),
    (HIGH_VALUE_AT_RISK, "M >= 4"),
    (LOST, "R <= 2"),
)
DEFAULT_SEGMENT = "Need Attention"

SCORED_MEASURES = ("recency", "monetary")
QuintileEdges = Mapping[str, Sequence[Decimal]]


def build_purchase_history(order_sales: DataFrame) -> DataFrame:
    """Aggregate order-level sales into each customer's ``last_purchase``, ``frequency`` and decimal ``monetary``."""
    return order_sales.groupBy(CUSTOMER_KEY).agg(
        F.max(PURCHASED_AT).alias("last_purchase"),
        F.count("*").alias("frequency"),
        F.sum("revenue").cast(MONEY_TYPE).alias("monetary"),
    )


def with_recency(customers: DataFrame) -> DataFrame:
    """Add ``recency``: whole days from a customer's last purchase to one day after the latest purchase overall.

    Scoring reads the input three times (for the latest purchase, the bin edges and the scores), so it
    is checkpointed here to run the upstream joins only once.
    """
    customers = materialize(customers)
    latest_purchase = latest_time(customers, "last_purchase")
    return customers.withColumn(
        "recency", whole_days_between(F.col("last_purchase"), latest_purchase) + 1
    )


def compute_exact_edges(
    customers: DataFrame, allow_repeats: bool = False
) -> QuintileEdges:
    """Compute the four inner quintile edges for both recency and monetary value in one pass.

    Duplicate edges, including the minimum and maximum, would make a score unreachable and the segments
    misleading, so they raise :class:`DuplicateBinEdgesError` unless ``allow_repeats`` is set.
    """
    unpivoted = customers.unpivot([], list(SCORED_MEASURES), "measure", "value")
    quantiles = dict(
        compute_exact_quantiles(
            unpivoted, ["measure"], "value", (0, *QUINTILE_SHARES, 1), band_width=1000
        ).collect()
    )
    for measure, edges in quantiles.items():
        if len(set(edges)) < len(edges) and not allow_repeats:
            raise DuplicateBinEdgesError(
                f"The quintile edges of {measure} repeat: {[float(edge) for edge in edges]}"
            )
    return {measure: quantiles.get(measure, [])[1:-1] for measure in SCORED_MEASURES}


def compute_approx_edges(customers: DataFrame, accuracy: int = 10_000) -> QuintileEdges:
    """Estimate quintile edges with fixed-size sketches and no shuffle; relative rank error is at most 1/``accuracy``."""
    agg_exprs = (
        F.percentile_approx(measure, QUINTILE_SHARES, accuracy).alias(measure)
        for measure in SCORED_MEASURES
    )
    return {
        measure: edges or []
        for measure, edges in customers.agg(*agg_exprs).first().asDict().items()
    }


def with_scores(customers: DataFrame, edges: QuintileEdges) -> DataFrame:
    """Add ``R`` and ``M`` scores from 1 to 5, where 5 is the most recent and the highest spend."""
    return customers.withColumns(
        {
            "R": 6 - bin_number(F.col("recency"), edges["recency"]),
            "M": bin_number(F.col("monetary"), edges["monetary"]),
        }
    )


def with_segment(
    scored: DataFrame,
    rules: Sequence[tuple[str, str]] = SEGMENT_RULES,
    default: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Add ``segment`` using the first matching rule. A condition on a null score does not match."""
    return scored.withColumn(
        "segment",
        first_match(
            ((F.expr(condition), label) for label, condition in rules), default
        ),
    )


def assign_segments(customers: DataFrame, allow_repeats: bool = False) -> DataFrame:
    """Add recency, exact scores and the segment to the output of :func:`build_purchase_history`."""
    customers = with_recency(customers)
    return with_segment(
        with_scores(customers, compute_exact_edges(customers, allow_repeats))
    )


def get_segmented_customers(
    market: Marketplace, allow_repeats: bool = False
) -> DataFrame:
    """Return each purchasing customer's history, scores and segment, keeping ``monetary`` as an exact decimal."""
    return assign_segments(
        build_purchase_history(customer_sales(market)), allow_repeats
    )


def to_output_schema(customers: DataFrame) -> DataFrame:
    """Cast ``monetary`` to double for output."""
    return customers.withColumn("monetary", F.col("monetary").cast("double"))


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, averages, revenue and shares, rounded to one decimal, by descending revenue."""
    segments = segmented.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.avg("recency").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_orders"),
        ratio(F.sum("monetary"), F.count("monetary")).alias("avg_spend"),
        money(F.sum("monetary")).alias("revenue"),
    )
    # An unpartitioned window is safe here: there is only one row per segment.
    global_window = Window.partitionBy()
    measures = {
        "avg_recency_days": F.col("avg_recency_days"),
        "avg_orders": F.col("avg_orders"),
        "avg_spend": F.col("avg_spend"),
        "total_revenue": F.col("revenue"),
        "customers_pct": percent(
            F.col("customers"), F.sum("customers").over(global_window)
        ),
        "revenue_pct": percent(F.col("revenue"), F.sum("revenue").over(global_window)),
    }
    rounded = segments.withColumns(
        {name: round_half_even(value, 1) for name, value in measures.items()}
    )
    return rounded.orderBy(F.desc("revenue"), "segment").select(
        "segment", "customers", *measures
    )


def repeat_rate(customers: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return one row with the count and percentage of customers who have at least ``min_orders`` orders."""
    counts = customers.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("frequency") >= min_orders).alias("repeat_customers"),
    )
    share = ratio(F.col("repeat_customers"), F.col("customers"))
    return counts.withColumn("repeat_pct", round_half_even(share * 100, 1))


def _load_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_purchase_history(
        customer_sales(Marketplace.from_parquet(spark, data_dir))
    )


def run_rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each purchasing customer's last purchase, order count and total spend."""
    return to_output_schema(_load_purchase_history(spark, data_dir))


def run_rfm_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days since each customer's last purchase."""
    return to_output_schema(with_recency(_load_purchase_history(spark, data_dir)))


def run_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer's recency and monetary value by quintile."""
    customers = with_recency(_load_purchase_history(spark, data_dir))
    return to_output_schema(with_scores(customers, compute_exact_edges(customers)))


def run_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchasing customer to one of six segments."""
    return assign_segments(_load_purchase_history(spark, data_dir)).select(
        CUSTOMER_KEY, "segment"
    )


def run_rfm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each purchasing customer's history, scores and segment."""
    return to_output_schema(assign_segments(_load_purchase_history(spark, data_dir)))


def run_approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all purchasing customers using approximate quintile edges."""
    customers = with_recency(_load_purchase_history(spark, data_dir))
    segmented = with_segment(with_scores(customers, compute_approx_edges(customers)))
    return to_output_schema(segmented).select(
        CUSTOMER_KEY, "recency", "frequency", "monetary", "R", "M", "segment"
    )


def run_rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the customer segments."""
    return summarize_segments(assign_segments(_load_purchase_history(spark, data_dir)))


def run_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of customers who ordered at least twice."""
    return repeat_rate(_load_purchase_history(spark, data_dir))
