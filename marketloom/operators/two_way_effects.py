"""Ridge regression on two crossed factors, such as sellers and the categories that they sell.

The effects minimise the squared error of ``mean + member effect + group effect`` plus an L2 penalty.
Given the group effects, each member effect is a regularised mean, so members can be eliminated from
the equations, however many there are. The reduced system has one unknown per group. It is solved
by conjugate gradients on DataFrames, so it also scales to many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketloom.errors import NotConvergedError
from marketloom.operators.combine import lookup_join
from marketloom.runtime import stage

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 2000


def fit_member_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Return each ``member`` with its count ``n``, its ``total``, the overall ``mean`` and its fitted ``effect``.

    ``cells`` has one row per non-null ``member`` and ``group``, with the count ``n`` and the sum ``total`` of the
    observed values. ``penalty`` must be positive.
    """
    cells = stage(cells)
    mean = F.lit(cells.agg(F.sum("total") / F.sum("n")).first()[0]).cast("double")
    centred = cells.withColumn("excess", F.col("total") - mean * F.col("n"))
    group_effects = _solve_group_effects(centred, penalty)

    member_residual = F.col("excess") - F.col("n") * F.col("effect")
    return (
        lookup_join(centred, group_effects, "group")
        .groupBy("member")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            mean.alias("mean"),
            _regularized_mean(member_residual, penalty).alias("effect"),
        )
    )


def _regularized_mean(amount: Column, penalty: float) -> Column:
    return F.sum(amount) / (F.sum("n") + penalty)


def _solve_group_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve for the group effects using conjugate gradients with a Jacobi (diagonal) preconditioner.

    Each iteration performs one write, which also collects four inner products as observed metrics.
    """
    n, diagonal, residual, direction, matvec = map(
        F.col, ("n", "diagonal", "residual", "direction", "image")
    )
    members = cells.groupBy("member").agg(
        (F.sum("n") + penalty).alias("weight"),
        _regularized_mean(F.col("excess"), penalty).alias("taken"),
    )
    groups = (
        lookup_join(cells, members, "member")
        .groupBy("group")
        .agg(
            (F.sum("n") + penalty).alias("own_weight"),
            (F.sum(n - n * (n / F.col("weight"))) + penalty).alias("diagonal"),
            F.sum(F.col("excess") - n * F.col("taken")).alias("residual"),
        )
    )
    vectors = stage(groups).withColumns(
        {"effect": F.lit(0.0), "direction": residual / diagonal}
    )
    products = {
        "error": residual * residual / diagonal,
        "curvature": direction * matvec,
        "cross": residual * matvec / diagonal,
        "square": matvec * matvec / diagonal,
    }

    error_threshold = None
    for _ in range(_MAX_ITERATIONS):
        by_member = lookup_join(cells, vectors, "group").groupBy("member")
        member_means = by_member.agg(
            _regularized_mean(n * direction, penalty).alias("taken")
        )
        corrections = (
            lookup_join(cells, member_means, "member")
            .groupBy("group")
            .agg(F.sum(n * F.col("taken")).alias("image"))
        )
        matvec_df = vectors.join(corrections, "group").withColumn(
            "image", F.col("own_weight") * direction - matvec
        )
        metrics = Observation()
        matvec_df = stage(
            matvec_df.observe(
                metrics,
                *(F.sum(product).alias(name) for name, product in products.items()),
            )
        )
        error, curvature, cross_term, square_term = (
            metrics.get[name] for name in products
        )
        if not error:
            return vectors.select("group", "effect")

        step = error / curvature
        error_threshold = error_threshold or _TOLERANCE**2 * error
        next_error = error - 2 * step * cross_term + step**2 * square_term
        updated = matvec_df.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        # After a very large drop, rounding dominates the predicted error, so run another iteration to measure it.
        if max(next_error, _TOLERANCE * error) <= error_threshold:
            return updated.select("group", "effect")
        vectors = updated.withColumn(
            "direction", residual / diagonal + next_error / error * direction
        ).drop("image")
    raise NotConvergedError(
        f"The group effects did not settle in {_MAX_ITERATIONS} steps"
    )
