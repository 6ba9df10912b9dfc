"""Test models for held-out accuracy, data leakage, persistence and edge-case input."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from marketloom import Marketplace
from marketloom.errors import MissingInputError
from marketloom.models import (
    clusters,
    customers,
    delivery,
    forecast,
    locations,
    offers,
    ratings,
    topics,
    uplift,
)
from marketloom.models.linear import LinearModel, ModelSpec, fit
from marketloom.plans import rfm
from tests.comparison import (
    query_cleaned_views,
    assert_same_table,
    rows_of,
    sorted_rows,
)
from tests.tables import (
    buyer,
    make_df,
    item,
    make_marketplace,
    order,
    read_tables,
    review,
    write_tables,
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(truth: pd.Series, probability: pd.Series) -> float:
    differences = np.subtract.outer(
        probability[truth].to_numpy(), probability[~truth].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_late_delivery_model_meets_auc_threshold_and_matches_after_reload(
    spark, tmp_path, medium_dir
):
    predictions = delivery.run_late_delivery_model(spark, medium_dir, str(tmp_path))
    scored = to_pandas(predictions)
    holdout_query = "SELECT order_id FROM deliveries WHERE delay_days IS NOT NULL AND purchased_at >= '2018-04-01'"
    assert sorted(scored.order_id) == sorted(
        query_cleaned_views(holdout_query, medium_dir).order_id
    )
    auc = roc_auc(scored.is_late, scored.late_probability)
    assert auc > 0.72
    assert spark.read.parquet(f"{tmp_path}/quality").first().roc_auc == pytest.approx(
        auc, abs=1e-3
    )

    market = Marketplace.from_parquet(spark, medium_dir)
    model = LinearModel.load(spark, f"{tmp_path}/model")
    orders_at_purchase = market.orders.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
    )
    rescored = delivery.predict_lateness(
        model, delivery.with_purchase_features(orders_at_purchase, market)
    )
    expected = predictions.drop("is_late")
    assert_same_table(
        rescored.join(expected, "order_id", "semi").select(*expected.columns), expected
    )


def test_delivery_promise_model_beats_median_baseline_with_ninety_percent_coverage(
    spark, tmp_path, medium_dir
):
    promises = to_pandas(
        delivery.run_delivery_promise_model(spark, medium_dir, str(tmp_path))
    )
    days = promises.delivery_days
    assert (days - promises.predicted_days).abs().mean() < 0.85 * (
        days - days.median()
    ).abs().mean()
    assert 0.87 < (days <= promises.promised_days).mean() < 0.94
    assert (promises.promised_days >= promises.predicted_days).all()
    assert LinearModel.load(spark, f"{tmp_path}/model").margin > 0


def test_repeat_purchase_model_meets_auc_threshold(spark, large_dir):
    scored = to_pandas(customers.run_repeat_purchase_model(spark, large_dir))
    query = """
        SELECT customer_unique_id, coalesce(next_purchase <= purchased_at + INTERVAL 90 DAY, false) FROM dated_orders
        WHERE nth = 1 AND purchased_at BETWEEN '2018-03-01' AND latest_purchase - INTERVAL 90 DAY"""
    assert dict(scored.iloc[:, :2].to_numpy()) == dict(
        query_cleaned_views(query, large_dir).to_numpy()
    )
    assert roc_auc(scored.returned, scored.return_probability) > 0.68


def test_later_orders_do_not_leak_into_repeat_purchase_probability(
    spark, tmp_path, medium_dir
):
    query = """
        SELECT order_id FROM dated_orders
        WHERE nth > 1 AND purchased_at >= '2018-03-01' AND purchased_at < latest_purchase"""
    later_order_ids = set(query_cleaned_views(query, medium_dir).order_id)
    tables = read_tables(medium_dir)
    tables["orders"] = [
        row for row in tables["orders"] if row["order_id"] not in later_order_ids
    ]
    original = customers.run_repeat_purchase_model(spark, medium_dir)
    modified = customers.run_repeat_purchase_model(
        spark, write_tables(tmp_path, **tables)
    )
    assert modified.where("returned").count() < original.where("returned").count()
    assert_same_table(modified.drop("returned"), original.drop("returned"))


def test_top_predicted_value_quintile_captures_most_spend(spark, large_dir):
    result = customers.run_customer_value_forecast(spark, large_dir)
    query = """
        SELECT customer_unique_id,
               coalesce(sum(price) FILTER (purchased_at < '2018-04-01'), 0),
               coalesce(sum(price) FILTER (purchased_at >= '2018-04-01' AND purchased_at < '2018-07-30'), 0)
        FROM customer_sales GROUP BY 1 HAVING min(purchased_at) < '2018-04-01'"""
    scored = to_pandas(result).sort_values("predicted_spend", ascending=False)
    expected = query_cleaned_views(query, large_dir)
    assert sorted(scored.iloc[:, :3].to_numpy().tolist()) == sorted(
        expected.to_numpy().tolist()
    )
    actual = scored.actual_spend.astype(float)
    assert actual.head(len(scored) // 5).sum() > 0.7 * actual.sum()
    assert scored.predicted_spend.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_customer_value_forecast_handles_extreme_prices(spark, tmp_path, awkward_dir):
    tables = read_tables(awkward_dir)
    for row in tables["order_items"][::9]:
        row["price"] = Decimal(10**11)
    scored = to_pandas(
        customers.run_customer_value_forecast(spark, write_tables(tmp_path, **tables))
    )
    assert scored.predicted_spend.between(0, np.inf, inclusive="left").all()


def test_offer_hit_rate_beats_popularity_baseline(spark, large_dir):
    recommended = to_pandas(offers.run_next_category_offers(spark, large_dir))
    query = """
        SELECT DISTINCT customer_unique_id, category, purchased_at < '2018-04-01' AS is_past
        FROM customer_sales JOIN categories USING (product_id) WHERE purchased_at IS NOT NULL"""
    purchases = query_cleaned_views(query, large_dir)
    train = purchases[purchases.is_past]
    holdout = purchases[
        ~purchases.is_past & purchases.customer_unique_id.isin(train.customer_unique_id)
    ]
    assert len(recommended) == 3 * train.customer_unique_id.nunique()
    assert (recommended.groupby("customer_unique_id").nunique() == 3).all(axis=None)
    baseline_hits = holdout[
        holdout.category.isin(train.category.value_counts().index[:3])
    ]
    assert (
        holdout.merge(recommended).customer_unique_id.nunique()
        > 1.5 * baseline_hits.customer_unique_id.nunique()
    )


def test_top_predicted_uplift_quintile_exceeds_average_observed_uplift(
    spark, large_dir
):
    scored = to_pandas(uplift.run_offer_uplift_model(spark, large_dir))

    def measure_uplift(df: pd.DataFrame) -> float:
        conversion_rates = df.groupby("arm").bought.mean()
        return conversion_rates["offer"] - conversion_rates["control"]

    assert (
        measure_uplift(scored.nlargest(len(scored) // 5, "predicted_uplift"))
        > 2 * measure_uplift(scored)
        > 0
    )
    assert scored.predicted_uplift.mean() == pytest.approx(
        measure_uplift(scored), rel=0.4
    )


def test_sixty_day_response_window_starts_at_first_valid_contact(spark, tmp_path):
    sent = [
        ("u", "Offer", 1),
        ("u", "control", 2),
        ("u", "offer", 2),
        ("v", "offer", 2),
        ("w", "offer", None),
    ]
    contacts = [
        {
            "contact_id": n,
            "campaign": "c",
            "customer_unique_id": uid,
            "arm": arm,
            "sent_at": d and datetime(2018, 4, d),
        }
        for n, (uid, arm, d) in enumerate(sent)
    ]
    data_dir = write_tables(
        tmp_path,
        campaign_contacts=contacts * 2,
        orders=[order("A", "2018-05-31 23:59:59"), order("B", "2018-06-01")],
        order_items=[item("A", 1), item("B", 1)],
        customers=[buyer("A", "u"), buyer("B", "v")],
    )
    scored = uplift.run_offer_uplift_model(spark, data_dir)
    assert sorted_rows(scored) == [
        ("c", "u", "control", True, 0),
        ("c", "v", "offer", False, 0),
    ]


def test_offer_count_is_limited_by_available_categories(spark):
    market = make_marketplace(
        spark,
        orders=[order("A"), order("later", "2018-04-01")],
        order_items=[
            item("A", 1, "tea", position=1),
            item("A", 9, "cups", position=2),
            item("later", 1, "pots"),
        ],
        customers=[buyer("A", "u"), buyer("later", "u")],
        products=[
            {"product_id": name, "product_category_name": name}
            for name in ("tea", "cups", "pots")
        ],
        category_translation=[],
    )
    assert sorted_rows(offers.recommend_next_categories(market)) == [
        ("u", 1, "tea"),
        ("u", 2, "cups"),
    ]


def test_revenue_forecast_is_within_tolerance_on_held_out_weeks(spark, large_dir):
    predictions = to_pandas(forecast.run_revenue_forecast(spark, large_dir)).astype(
        {"actual_revenue": float}
    )
    assert len(predictions) == 28 * predictions.customer_state.nunique()
    daily = predictions.groupby("day")[["actual_revenue", "forecast_revenue"]].sum()
    assert (
        daily.actual_revenue - daily.forecast_revenue
    ).abs().sum() < 0.2 * daily.actual_revenue.sum()


def test_revenue_forecast_is_exact_for_pure_weekly_seasonality(spark):
    days = [date(2018, 7, 1) + timedelta(days=offset) for offset in range(-70, 28)]
    scales = {"A": 30, "B": 10}
    sales = {
        f"{state} {day}": (state, day, scale * day.weekday())
        for state, scale in scales.items()
        for day in days
    }
    market = make_marketplace(
        spark,
        orders=[order(key, str(day)) for key, (_, day, _) in sales.items()],
        order_items=[item(key, price) for key, (*_, price) in sales.items() if price],
        customers=[buyer(key, key, state) for key, (state, *_) in sales.items()],
    )
    predictions = to_pandas(forecast.forecast_revenue(market))
    assert len(predictions) == 2 * 28
    assert predictions.forecast_revenue.to_numpy() == pytest.approx(
        predictions.actual_revenue.to_numpy(float)
    )


def assert_compact_converged_centres(df: pd.DataFrame) -> np.ndarray:
    points = np.column_stack(
        [df.recency, np.log(df.frequency), np.log1p(df.monetary.astype(float))]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centres = np.array(
        [points[df.cluster == cluster_id].mean(axis=0) for cluster_id in range(1, 7)]
    )
    squared_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == df.cluster).mean() > 0.99
    assert squared_distances.min(axis=1).sum() < 0.28 * (points**2).sum()
    return centres


def test_clusters_are_compact_and_converged(spark, tmp_path, medium_dir):
    centres = assert_compact_converged_centres(
        to_pandas(clusters.run_customer_clusters(spark, medium_dir, str(tmp_path)))
    )
    saved_centres = to_pandas(
        spark.read.parquet(f"{tmp_path}/cluster_centres")
    ).sort_values("cluster")
    assert saved_centres[list(clusters.FEATURE_EXPRS)].to_numpy() == pytest.approx(
        centres
    )


def test_cluster_quality_holds_on_large_dataset(spark, large_dir):
    customers_df = rfm.get_segmented_customers(
        Marketplace.from_parquet(spark, large_dir)
    )
    assert_compact_converged_centres(
        to_pandas(clusters.cluster_customers(customers_df))
    )


@pytest.mark.parametrize("distinct", [1, 4, 6, 7])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, distinct):
    recency = [1] * 50 + [3**power for power in range(distinct)]
    rfm_df = make_df(
        spark,
        recency=recency,
        frequency=[1] * len(recency),
        monetary=[Decimal(5)] * len(recency),
    )
    assignments = set(
        rows_of(clusters.cluster_customers(rfm_df).select("recency", "cluster"))
    )
    assert len(assignments) == distinct
    assert {cluster for _, cluster in assignments} == set(
        range(1, min(distinct, 6) + 1)
    )


def test_review_score_drivers_match_least_squares_on_all_orders(spark, awkward_dir):
    query = """
        SELECT review_score, 1, delay_days BETWEEN 1 AND 7, delay_days > 7, delivery_days, ln(sum(price)), count(*)
        FROM sales JOIN reviews USING (order_id) WHERE review_score + delay_days + delivery_days IS NOT NULL
        GROUP BY order_id, review_score, delay_days, delivery_days HAVING sum(price) > 0"""
    orders = query_cleaned_views(query, awkward_dir).to_numpy(float)
    actual = to_pandas(ratings.run_review_score_drivers(spark, awkward_dir))
    assert actual.coefficient.to_numpy() == pytest.approx(
        np.linalg.lstsq(orders[:, 1:], orders[:, 0])[0], abs=1e-9
    )
    assert set(actual.orders) == {len(orders)}


def test_adjusted_ratings_match_dense_ridge_regression(spark, awkward_dir):
    query = """
        SELECT DISTINCT order_id, seller_id, category, review_score
        FROM sales JOIN categories USING (product_id) JOIN reviews USING (order_id) WHERE review_score IS NOT NULL"""
    train = query_cleaned_views(query, awkward_dir)
    design = pd.get_dummies(train[["seller_id", "category"]]).to_numpy(float)
    mean = train.review_score.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (train.review_score - mean),
    )
    sellers = train.groupby("seller_id").review_score.agg(["count", "mean"])
    actual = (
        to_pandas(ratings.run_adjusted_seller_ratings(spark, awkward_dir))
        .set_index("seller_id")
        .sort_index()
    )
    assert actual.to_numpy() == pytest.approx(
        sellers.assign(adjusted=mean + effects[: len(sellers)]).to_numpy()
    )


def test_zip_centres_ignore_invalid_coordinates_and_are_robust_to_outliers(spark):
    points = make_df(
        spark,
        geolocation_zip_code_prefix=[1, 1, 1, 1, 1, 2, 2, None],
        geolocation_lat=[-20.0, -20.0, -20.0, 20.0, 91.0, float("nan"), None, 0.0],
        geolocation_lng=[-50.0] * 8,
    )
    assert rows_of(locations.compute_robust_zip_centres(points)) == [
        pytest.approx((1, 4, -20, -50, 10), abs=0.02)
    ]


def test_late_orders_have_distinct_complaint_topic(spark, large_dir):
    summary = to_pandas(topics.run_complaint_topics(spark, large_dir))
    late_topic = summary.loc[summary.late_share_pct.idxmax()]
    assert late_topic.late_share_pct > 40 > 15 > late_topic.punctual_share_pct
    assert summary[
        ["late_share_pct", "punctual_share_pct"]
    ].sum().tolist() == pytest.approx([100, 100])


def test_rare_word_topic_is_learned_and_assigned(spark, monkeypatch):
    fit_calls = []
    original_fit_topics = topics.fit_topics

    def fit_topics_spy(hashed_df, *args):
        model = original_fit_topics(hashed_df, *args)
        fit_calls.append((hashed_df.count(), model.getSubsamplingRate()))
        return model

    monkeypatch.setattr(topics, "fit_topics", fit_topics_spy)
    # Synthetic comments: 52,000 words that occur three times each, plus a topic whose words occur only twice.
    words = [[f"w{n % 52}x{i}" for i in range(1000)] for n in range(156)] + [
        ["rare", "theme"]
    ] * 2
    assignments = topics.with_topic(
        make_df(spark, order_id=range(158), words=words), topics=2
    )
    (topic,) = {row.topic for row in assignments.where("order_id >= 156").collect()}
    assert topic != topics.NO_TOPIC
    assert fit_calls == [(158, 1.0)]


def test_topic_model_separates_synthetic_topics(spark):
    # Synthetic (comment, late) pairs; the flag marks orders that were delivered late.
    comments = [
        ("The parcel is SLOW, waiting!", True),
        ("broken, cracked lid", False),
    ] * 20 + [("unheard", False)]
    comments += [(None, True), ("... the 😞", True)]
    market = make_marketplace(
        spark,
        orders=[
            order(str(n), None, f"2018-01-0{1 + late}", "2018-01-01")
            for n, (_, late) in enumerate(comments)
        ],
        reviews=[
            review(str(n), 1, review_comment_message=text)
            for n, (text, _) in enumerate(comments)
        ],
    )
    summary = topics.summarize_complaint_topics(market, topics=2).select(
        "top_words", "late_orders", "punctual_orders"
    )
    actual = {
        (*counts, frozenset(words.split(", ")[:3]) if words else None)
        for words, *counts in rows_of(summary)
    }
    assert actual == {
        (20, 0, frozenset({"parcel", "slow", "waiting"})),
        (0, 20, frozenset({"broken", "cracked", "lid"})),
        (0, 1, None),
    }


@pytest.mark.parametrize(
    ("run", "cutoff", "hidden", "predicted"),
    [
        (
            delivery.run_late_delivery_model,
            "2018-04-01",
            "order_delivered_customer_date",
            ["late_probability"],
        ),
        (
            delivery.run_delivery_promise_model,
            "2018-04-01",
            "order_delivered_customer_date",
            ["promised_days"],
        ),
        (
            customers.run_customer_value_forecast,
            "2018-04-01",
            "order_status",
            ["predicted_spend"],
        ),
        (
            offers.run_next_category_offers,
            "2018-04-01",
            "order_status",
            ["position", "category"],
        ),
        (
            forecast.run_revenue_forecast,
            "2018-02-15",
            "order_status",
            ["day", "forecast_revenue"],
        ),
    ],
)
def test_predictions_on_edge_case_data_have_no_nulls_or_future_leakage(
    spark, tmp_path, awkward_dir, run, cutoff, hidden, predicted
):
    tables = read_tables(awkward_dir)
    for row in tables["orders"]:
        if (row["order_purchase_timestamp"] or "") >= cutoff and row[hidden]:
            row[hidden] = "2019-01-01"
    data_dirs = (awkward_dir, write_tables(tmp_path, **tables))
    results = [
        run(spark, data_dir, cutoff=date.fromisoformat(cutoff))
        for data_dir in data_dirs
    ]
    original, modified = (
        result.select(result.columns[0], *predicted).toArrow() for result in results
    )
    assert original.num_rows > 0
    assert original.to_pandas().notna().all(axis=None)
    assert_same_table(modified, original)


def test_linear_model_recovers_weights_and_treats_missing_or_unseen_values_as_average(
    spark,
):
    size = np.tile(np.arange(10.0), 400)
    shop = np.repeat(["dear", "cheap"], 2000)
    train_df = make_df(
        spark,
        id=range(4000),
        size=size,
        shop=shop,
        price=1 + 2 * size + np.where(shop == "dear", 3, -3),
    )
    model = fit(train_df, ModelSpec("price", "gaussian", "id", ("size",), ("shop",)))
    test_df = make_df(
        spark,
        size=[1.0, 1.0, None, float("nan"), 1e9],
        shop=["dear", "new", None, "cheap", None],
    )
    predicted = [
        row[-1] for row in sorted_rows(model.predict(test_df, "price").select("price"))
    ]
    assert predicted == pytest.approx([3, 6, 7, 10, 19], abs=0.15)


@pytest.mark.parametrize(
    ("family", "label"),
    [("binomial", 0), ("binomial", 1), ("gaussian", 0), ("gaussian", 2)],
)
@pytest.mark.parametrize("size", [1, 5])
def test_fit_handles_zero_variance_training_data(spark, family, label, size):
    train_df = make_df(
        spark,
        id=range(size),
        number=[float("nan")] * size,
        group=["g"] * size,
        label=[label] * size,
    )
    model = fit(train_df, ModelSpec("label", family, "id", ("number",), ("group",)))
    assert rows_of(model.predict(train_df, "expected"))[0][-1] == pytest.approx(
        label, abs=1e-3
    )


def test_loading_partially_saved_model_raises(spark, tmp_path):
    (tmp_path / "weights.json").touch()
    with pytest.raises(MissingInputError):
        LinearModel.load(spark, str(tmp_path))
