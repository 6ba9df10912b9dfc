"""Test business metrics and customer segmentation against hand-calculated results."""

from decimal import Decimal

import pandas as pd
import pytest

from marketloom import Marketplace
from marketloom.errors import DuplicateBinEdgesError
from marketloom.plans import business, charts, rfm, sales
from marketloom.plans.revenue import installments_by_order_value
from tests.comparison import rows_of, sorted_rows
from tests.tables import buyer, make_df, item, make_marketplace, order, review


def test_kpis_count_unique_customers_and_only_delivered_orders_with_items(spark):
    market = make_marketplace(
        spark,
        orders=[
            order("A"),
            order("B"),
            order("bare"),
            order("C", status="canceled"),
            order("D", status="Delivered"),
        ],
        order_items=[
            item("A", 10),
            item("A", 20),
            item("B", 30),
            item("C", 99),
            item("D", 99),
        ],
        customers=[
            buyer(order_id, "same person") for order_id in ("A", "B", "bare", "C", "D")
        ],
    )
    assert rows_of(business.overall_kpis(market)) == [(2, 1, 60.0, 30.0)]


@pytest.fixture
def months_with_a_gap(spark) -> Marketplace:
    revenue = {
        "2018-05-31 23:59:59": 10,
        "2018-01-01": 100,
        None: 5,
        "2018-03-01": 150.5,
        "2018-04-01": 0,
    }
    return make_marketplace(
        spark,
        orders=[order(str(timestamp), timestamp) for timestamp in revenue],
        order_items=[
            item(str(timestamp), price) for timestamp, price in revenue.items()
        ],
    )


def test_monthly_growth_compares_to_previous_month_with_sales(months_with_a_gap):
    assert rows_of(business.monthly_growth(months_with_a_gap)) == [
        ("2018-01", 100.0, None),
        ("2018-03", 150.5, 50.5),
        ("2018-04", 0.0, -100.0),
        ("2018-05", 10.0, None),
        (None, 5.0, -50.0),
    ]


def test_revenue_chart_uses_inclusive_range_and_rounds_half_to_even(months_with_a_gap):
    chart = charts.build_monthly_revenue_chart(
        sales.sales_per_order(months_with_a_gap), "2018-03", "2018-05"
    )
    assert rows_of(chart) == [("2018-03", 150.0), ("2018-04", 0.0), ("2018-05", 10.0)]


def test_top_categories_report_share_of_total_revenue_and_break_ties_by_name(spark):
    prices = {**dict.fromkeys("kjihgfedcba", 10), "unpriced": None}
    market = make_marketplace(
        spark,
        orders=[order("A")],
        order_items=[item("A", price, product=name) for name, price in prices.items()],
        products=[
            {"product_id": name, "product_category_name": name} for name in prices
        ],
        category_translation=[],
    )
    expected = [
        ("unpriced", 1, None, None),
        *((name, 1, 10.0, 9.1) for name in "abcdefghi"),
    ]
    assert rows_of(business.top_categories(market)) == expected
    assert [
        share
        for *_, share in rows_of(business.compute_category_concentration(market, 3))
    ] == [None, 9.1, 18.2]


def test_split_payment_order_counts_under_each_payment_type(spark):
    payments = [
        {
            "order_id": order_id,
            "payment_type": method,
            "payment_installments": n,
            "payment_value": Decimal(value),
        }
        for order_id, method, n, value in [
            ("A", "card", 3, 60),
            *[("A", "voucher", 1, 20)] * 2,
            ("B", "card", 6, 40),
        ]
    ]
    result = business.payment_methods(make_marketplace(spark, payments=payments))
    assert rows_of(result) == [("card", 2, 100.0, 4.5), ("voucher", 1, 40.0, 1.0)]


def test_seller_mean_review_is_unit_weighted_and_reviews_do_not_inflate_revenue(spark):
    market = make_marketplace(
        spark,
        orders=[order(order_id) for order_id in "ABC"],
        order_items=[item(order_id, 10) for order_id in "AABC"],
        reviews=[review("A", 5), review("A", 1, "2018-01-20", "older"), review("B", 2)],
        sellers=[{"seller_id": "s", "seller_state": "AA"}],
    )
    assert rows_of(business.top_sellers(market)) == [("s", "AA", 3, 40.0, 4.0)]


def test_recency_is_measured_from_one_day_after_latest_purchase(spark):
    purchases = {
        "A": "2018-01-10 12:00:00",
        "B": "2018-01-09 13:00:00",
        "C": "2018-01-09 12:00:00",
        "D": None,
    }
    market = make_marketplace(
        spark,
        orders=[order(*purchase) for purchase in purchases.items()],
        order_items=[item(order_id, 1) for order_id in purchases],
        customers=[buyer(order_id, order_id) for order_id in purchases],
    )
    customers_df = rfm.with_recency(
        rfm.build_purchase_history(sales.customer_sales(market))
    )
    assert [row[-1] for row in sorted_rows(customers_df)] == [1, 1, 2, None]


def test_segment_is_assigned_by_first_matching_rule(spark):
    scored = make_df(
        spark,
        frequency=[2, 2, 1, 1, 1, 1, 1],
        R=[4, 3, 4, 1, 2, 3, None],
        M=[1, 5, 5, 4, 3, 3, None],
    )
    assert [row[-1] for row in rows_of(rfm.with_segment(scored))] == [
        "Champions",
        "Loyal",
        "Recent One-Time",
        "High-Value At Risk",
        "Lost",
        "Need Attention",
        "Need Attention",
    ]


def test_duplicate_quintile_edges_raise_unless_allowed(spark):
    rfm_df = make_df(
        spark,
        recency=[1, 2, 3, 4, 5, 6],
        monetary=[Decimal(spend) for spend in (1, 1, 3, 4, 5, 6)],
    )
    with pytest.raises(DuplicateBinEdgesError, match="monetary"):
        rfm.compute_exact_edges(rfm_df)
    assert rfm.compute_exact_edges(rfm_df, allow_repeats=True) == {
        "recency": [2, 3, 4, 5],
        "monetary": [1, 3, 4, 5],
    }


def test_bin_edge_between_adjacent_cents_is_not_rounded(spark):
    amounts = {str(cents): Decimal(1000 + cents) / 100 for cents in range(5)}
    market = make_marketplace(
        spark,
        orders=[order(key, f"2018-01-1{key}") for key in amounts],
        order_items=[item(key, amount) for key, amount in amounts.items()],
        customers=[buyer(key, key) for key in amounts],
        payments=[
            {"order_id": key, "payment_value": amount}
            for key, amount in amounts.items()
        ],
    )
    expected_bands = [(band,) for band in range(1, 6)]
    assert (
        sorted_rows(rfm.get_segmented_customers(market).select("M")) == expected_bands
    )
    assert (
        sorted_rows(installments_by_order_value(market).select("value_band"))
        == expected_bands
    )


def test_rfm_scores_match_pandas_qcut(spark, medium_dir):
    scores = rfm.run_rfm_scores(spark, medium_dir).toArrow().to_pandas()
    assert (scores.R == 5 - pd.qcut(scores.recency, 5, labels=False))[
        scores.recency.notna()
    ].all()
    assert (scores.M == 1 + pd.qcut(scores.monetary, 5, labels=False))[
        scores.monetary.notna()
    ].all()


def test_segment_totals_reconcile_with_overall_kpis(spark, small_dir):
    kpis = business.run_overall_kpis(spark, small_dir).first()
    summary = rfm.run_rfm_summary(spark, small_dir).toArrow().to_pandas()
    assert summary.customers.sum() == kpis.unique_customers
    assert summary.total_revenue.sum() == pytest.approx(
        kpis.revenue, abs=0.05 * len(summary)
    )
    assert summary.total_revenue.is_monotonic_decreasing
