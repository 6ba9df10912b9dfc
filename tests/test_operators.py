"""Tests for the distributed operators against brute-force results on heavily skewed data."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.operators.calendar import fill_gaps
from marketloom.operators.combine import lookup_join
from marketloom.operators.components import connected_components
from marketloom.operators.cooccurrence import (
    generate_candidate_pairs,
    find_frequent_pairs,
)
from marketloom.operators.geometric_median import (
    ABSOLUTE_ERROR,
    RELATIVE_ERROR,
    compute_geometric_medians,
)
from marketloom.operators.ordered import OrderedGroups, with_rank
from marketloom.operators.quantiles import compute_exact_quantiles
from marketloom.operators.salting import salted_lookup_join
from marketloom.operators.two_way_effects import fit_member_effects
from tests.comparison import assert_same_table, rows_of, sorted_rows
from tests.tables import make_df

SKEWED_KEYS = ["hot"] * 200 + [None] * 30 + ["cold"] * 9 + ["lone"]


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, key=[1, None, 3])
    lookup_df = make_df(spark, key=[1, None], name=["one", "none"])
    assert sorted_rows(lookup_join(df, lookup_df, "key", "left")) == [
        (1, "one"),
        (3, None),
        (None, None),
    ]
    assert sorted_rows(lookup_join(df, lookup_df, "key", match_nulls=True)) == [
        (1, "one"),
        (None, "none"),
    ]


def test_lookup_join_matches_int_and_bigint_keys(spark):
    lookup_df = make_df(spark, key=[1], name=["one"]).withColumn(
        "key", F.col("key").cast("int")
    )
    assert rows_of(lookup_join(make_df(spark, key=[1]), lookup_df, "key")) == [
        (1, "one")
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_duplicate_rows_without_data_loss(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id") % 999)
    df = spark.range(40_000, numPartitions=26).select(key.alias("key"))
    lookup_df = make_df(spark, key=range(900), name=[f"member {i}" for i in range(900)])
    joined = (
        salted_lookup_join(df, lookup_df, "key", "left")
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_same_table(joined.drop_columns("task"), df.join(lookup_df, "key", "left"))
    assert max(Counter(joined["task"].to_pylist()).values()) < 40_000 / 4


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("band_width", [1, 7, 10_000])
@pytest.mark.parametrize("method", ["linear", "inverted_cdf"])
def test_exact_quantiles_match_numpy(spark, band_width, method):
    rng = Random(1)
    probabilities = [0, 0.25, 0.5, 0.875, 1]
    values = [
        Decimal(rng.choice([5, rng.randrange(-3000, 3000)])) / 100 for _ in SKEWED_KEYS
    ]
    df = make_df(spark, key=[*SKEWED_KEYS, "hot", "blank"], value=[*values, None, None])
    actual = dict(
        rows_of(
            compute_exact_quantiles(
                df,
                ["key"],
                "value",
                probabilities,
                band_width,
                interpolate=method == "linear",
            )
        )
    )
    assert set(actual) == set(SKEWED_KEYS)
    for key, quantiles in actual.items():
        group = [
            float(value)
            for row_key, value in zip(SKEWED_KEYS, values, strict=True)
            if row_key == key
        ]
        assert [*map(float, quantiles)] == pytest.approx(
            np.quantile(group, probabilities, method=method)
        )


def test_quantiles_of_max_precision_decimals_keep_interpolated_digits(spark):
    df = make_df(spark, value=["0.01", "0.02"]).selectExpr(
        "cast(value AS decimal(38, 2))"
    )
    assert rows_of(compute_exact_quantiles(df, [], "value", [0, 0.6], 1)) == [
        ([Decimal("0.01"), Decimal("0.016")],)
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_ordered_groups_compute_running_totals_and_lag_across_partitions(spark):
    steps = Random(2).sample(range(1000), len(SKEWED_KEYS))
    groups = OrderedGroups.of(
        make_df(spark, key=SKEWED_KEYS, step=steps), ["key"], ["step"]
    )
    result = (
        groups.with_position("nth")
        .with_running_totals(total=F.col("step"))
        .with_previous("last", F.col("step"))
    )
    expected = set()
    for key in set(SKEWED_KEYS):
        key_steps = sorted(
            step
            for row_key, step in zip(SKEWED_KEYS, steps, strict=True)
            if row_key == key
        )
        rows = zip(
            key_steps,
            range(1, len(key_steps) + 1),
            accumulate(key_steps),
            [None, *key_steps[:-1]],
            strict=True,
        )
        expected |= {(key, *row) for row in rows}
    assert Counter(rows_of(result.rows)) == Counter(expected)
    max_partition_size = max(
        Counter(row[-1] for row in rows_of(groups.sliced)).values()
    )
    assert max_partition_size < len(SKEWED_KEYS) / 8


@pytest.mark.usefixtures("like_a_cluster")
def test_tied_rows_share_a_rank(spark):
    pairs = [(key, i % 17) for i, key in enumerate(SKEWED_KEYS)]
    ranked_df = with_rank(
        make_df(spark, key=SKEWED_KEYS, size=[size for _, size in pairs]),
        ["key"],
        "size",
        "rank",
    )
    expected = [
        (key, size, 1 + sum(k == key and s > size for k, s in pairs))
        for key, size in pairs
    ]
    assert Counter(rows_of(ranked_df)) == Counter(expected)


def test_fill_gaps_stops_at_last_step(spark):
    series_df = make_df(
        spark, key=["a", "a", "b", "b"], step=[1, 3, 4, 9], amount=[10, 30, 40, 90]
    )
    filled_df = fill_gaps(series_df, ["key"], "step", F.lit(4), ["amount"])
    assert sorted_rows(filled_df) == [
        ("a", 1, 10),
        ("a", 2, 0),
        ("a", 3, 30),
        ("a", 4, 0),
        ("b", 4, 40),
    ]


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(
        spark,
        basket=[basket_id for basket_id, _ in rows],
        item=[item for _, item in rows],
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_frequent_pairs_match_brute_force_counts(spark, seed):
    rng = Random(seed)
    small_baskets = [
        {0, *(int(rng.paretovariate(0.5)) % 300 for _ in range(rng.randrange(6)))}
        for _ in range(200)
    ]
    baskets = small_baskets + [
        set(rng.sample(range(300), size)) for size in (20, 40, 90, 250)
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 2)
    assert sorted_rows(find_frequent_pairs(make_baskets_df(spark, baskets))) == expected


def test_large_basket_is_not_exploded_into_all_pairs(spark):
    # Enumerating this basket's five billion pairs would hang the test.
    size = 100_000
    baskets = [range(size), *([item, item + 1] for item in range(0, size, 2))]
    assert sorted_rows(find_frequent_pairs(make_baskets_df(spark, baskets))) == [
        (*pair, 2) for pair in baskets[1:]
    ]


def test_candidate_pairs_do_not_exceed_total_pairs_for_overlapping_baskets(spark):
    rng = Random(3)
    baskets = [sorted(rng.sample(range(300), 200)) for _ in range(120)]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    baskets_df = make_baskets_df(spark, baskets)
    assert generate_candidate_pairs(baskets_df).count() <= counts.total()
    assert sorted_rows(find_frequent_pairs(baskets_df)) == sorted(
        (*pair, count) for pair, count in counts.items()
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(4).sample(range(1000, 1400), 400)
    star = [(50, leaf) for leaf in range(10, 200)]
    cycle = [(1, 2), (2, 3), (3, 1), (2, 1)]
    src, dst = zip(
        *zip(chain, chain[1:], strict=False), *star, *cycle, (7, 7), strict=True
    )
    expected = [
        (node, nodes[0])
        for nodes in (range(1, 4), range(10, 200), range(1000, 1400))
        for node in nodes[1:]
    ]
    assert (
        sorted_rows(
            connected_components(make_df(spark, one=src, other=dst), "one", "other")
        )
        == expected
    )


def find_min_mean_distance(points: np.ndarray) -> float:
    """Return the minimum mean distance to the points, using nested ternary search on the convex objective."""

    def minimize(cost, low: float, high: float) -> float:
        for _ in range(45):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (low, right) if cost(left) < cost(right) else (left, high)
        return cost(low)

    x, y = points.T
    return minimize(
        lambda a: minimize(lambda b: np.hypot(x - a, y - b).mean(), y.min(), y.max()),
        x.min(),
        x.max(),
    )


def test_geometric_medians_are_within_tolerance_for_edge_cases(spark):
    rng = np.random.default_rng(5)

    def gaussian(centre, stddev, size):
        return rng.normal(centre, stddev, (size, 2))

    shapes = {
        "single": gaussian((3, 4), 0, 1),
        "copies": gaussian((3, 4), 0, 50),
        "pair": gaussian((0, 0), 9, 2),
        "line": np.outer(rng.exponential(5, 101), (1, -2)),
        "outliers": np.vstack(
            [gaussian((-20, -50), 0.01, 3000), gaussian((20, 50), 30, 300)]
        ),
        "heavy corner": np.vstack(
            [
                gaussian((10, 0), 0, 49),
                gaussian((0, 0), 0, 26),
                gaussian((-5, 9), 0, 25),
            ]
        ),
        "triangle": np.array([(0, 0), (80, 0), (0, 80)]),
        **{
            f"twins {n}": np.vstack(
                [gaussian((0, 0), n / 20, 200), gaussian((60, 40), n / 20, 200)]
            )
            for n in range(1, 7)
        },
    }
    x, y = np.vstack(list(shapes.values())).T
    points_df = make_df(
        spark,
        shape=[name for name, shape in shapes.items() for _ in shape],
        x=x.copy(),
        y=y.copy(),
    )
    medians = rows_of(compute_geometric_medians(points_df, "shape"))
    assert {name: size for name, size, *_ in medians} == {
        name: len(shape) for name, shape in shapes.items()
    }
    for name, _, *centre, mean_distance in medians:
        assert mean_distance == pytest.approx(
            np.mean([math.dist(point, centre) for point in shapes[name]])
        )
        assert (
            mean_distance
            <= find_min_mean_distance(shapes[name]) * (1 + RELATIVE_ERROR)
            + ABSOLUTE_ERROR
        ), name


@pytest.mark.parametrize("groups", [1, 5])
def test_member_effects_match_dense_ridge_regression(spark, groups):
    rng, n_members, penalty = Random(6), 12, 3.0
    observations = [
        (
            max(0, rng.randrange(-12, n_members)),
            rng.randrange(groups),
            rng.randint(1, 5),
        )
        for _ in range(400)
    ]
    cells = defaultdict(list)
    design = np.zeros((len(observations), n_members + groups))
    for row, (member, group, score) in enumerate(observations):
        cells[member, group].append(score)
        design[row, [member, n_members + group]] = 1
    scores = np.array([score for *_, score in observations])
    normal_matrix = design.T @ design + penalty * np.eye(n_members + groups)
    expected = np.linalg.solve(normal_matrix, design.T @ (scores - scores.mean()))

    member, group = zip(*cells, strict=True)
    df = make_df(
        spark,
        member=member,
        group=group,
        n=[*map(len, cells.values())],
        total=[*map(sum, cells.values())],
    )
    actual = sorted_rows(fit_member_effects(df, penalty).select("member", "effect"))
    assert [effect for _, effect in actual] == pytest.approx(
        expected[:n_members], abs=1e-9
    )
