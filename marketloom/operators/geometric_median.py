"""Geometric median of each group of 2D points, with a guaranteed error bound, for groups of any size.

Iterating over the raw points would take dozens of passes. Instead:

1. Spark aggregates the points into the cells of a polar grid around an initial estimate. Cells grow with
   distance from it, so the number of cells per group is bounded and every point still contributes.
2. The median of the cell centroids is solved in memory. Merging points never increases their mean
   distance to any position, so this also gives a lower bound for the raw points.
3. Spark computes the actual mean distance. The few groups that exceed the tolerance are iterated again,
   with an additional grid around the latest estimate.
"""

from __future__ import annotations

import math
import sys
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.errors import NotConvergedError
from marketloom.operators.combine import lookup_join, union_by_name
from marketloom.runtime import stage

RELATIVE_ERROR = 1e-3
ABSOLUTE_ERROR = 1e-4

# For distances up to 400 a grid has 256 sectors of about 710 rings.
_CELL_ANGLE = 2 * math.pi / 256
_MIN_RING_RADIUS = ABSOLUTE_ERROR / 10
_MAX_GRIDS = 12
_MAX_CUTS = 200

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return each key's point count (``points``), geometric median (``x``, ``y``) and ``mean_distance``.

    Keys must be non-null, and the input coordinates ``x`` and ``y`` must be finite.
    The mean distance exceeds the optimum by at most ``RELATIVE_ERROR`` times the optimum plus ``ABSOLUTE_ERROR``.
    """
    initial_estimate = F.struct(
        *(F.percentile_approx(axis, 0.5, 100).alias(axis) for axis in ("x", "y"))
    )
    pending = stage(points.groupBy(key).agg(F.array(initial_estimate).alias("poles")))
    is_converged = (
        F.col("mean_distance")
        <= F.col("fit.lower_bound") * (1 + RELATIVE_ERROR) + ABSOLUTE_ERROR
    )
    solve_udf = F.arrow_udf(_solve_ellipsoid, "x double, y double, lower_bound double")

    converged = []
    for num_grids in count(1):
        cells = _aggregate_grid_cells(lookup_join(points, pending, key), key, num_grids)
        estimates = stage(cells.select(key, solve_udf("cells").alias("fit")))
        distances = (
            lookup_join(points, estimates, key)
            .groupBy(key)
            .agg(
                F.count("*").alias("points"),
                F.avg(_distance_to(F.col("fit"))).alias("mean_distance"),
            )
        )
        evaluated = stage(distances.join(estimates, key))
        converged.append(evaluated.filter(is_converged))
        unconverged = evaluated.filter(~is_converged)
        if unconverged.isEmpty():
            return union_by_name(converged).select(
                key, "points", "fit.x", "fit.y", "mean_distance"
            )
        if num_grids == _MAX_GRIDS:
            raise NotConvergedError(
                f"The geometric median of {key} {unconverged.first()[key]} was not found"
            )
        updated_poles = F.array_append("poles", F.struct("fit.x", "fit.y"))
        pending = stage(
            unconverged.join(pending, key).select(key, updated_poles.alias("poles"))
        )


def _distance_to(position: Column) -> Column:
    dx = F.col("x") - position.x
    dy = F.col("y") - position.y
    return F.sqrt(dx * dx + dy * dy)


def _aggregate_grid_cells(points: DataFrame, key: str, num_grids: int) -> DataFrame:
    """Aggregate each group into ``cells`` with a centroid and weight. Each point uses the grid of its nearest pole."""
    poles = [F.col("poles")[index] for index in range(num_grids)]
    pole_distances = F.array(
        *(
            F.struct(_distance_to(pole).alias("radius"), pole.alias("pole"))
            for pole in poles
        )
    )
    ring = F.floor(F.log(F.greatest("radius", F.lit(_MIN_RING_RADIUS))) / _CELL_ANGLE)
    sector = F.floor(
        F.atan2(F.col("y") - F.col("pole.y"), F.col("x") - F.col("pole.x"))
        / _CELL_ANGLE
    )
    cell = F.struct(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("weight")
    )
    return (
        points.select(key, "x", "y", F.array_min(pole_distances).alias("nearest"))
        .select(key, "x", "y", "nearest.*")
        .groupBy(
            key,
            F.col("pole.x").alias("pole_x"),
            F.col("pole.y").alias("pole_y"),
            ring,
            sector,
        )
        .agg(cell.alias("cell"))
        .groupBy(key)
        .agg(F.collect_list("cell").alias("cells"))
    )


def _solve_ellipsoid(groups: pa.Array) -> pa.Array:
    """Solve a batch of groups with the ellipsoid method, whose convergence rate, unlike Weiszfeld's, is data-independent.

    Each iteration halves an ellipse containing the median using the gradient at its centre, then replaces
    it with the smallest ellipse enclosing the remaining half.
    """
    group_idx = groups.value_parent_indices().to_numpy()
    x, y, weight = (field.to_numpy() for field in groups.flatten().flatten())
    norm_weight = weight / np.bincount(group_idx, weight)[group_idx]

    def evaluate_objective(centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dx = centre[:, 0][group_idx] - x
        dy = centre[:, 1][group_idx] - y
        distance = np.sqrt(dx * dx + dy * dy)
        scale = norm_weight / np.maximum(distance, 1e-300)
        gradient = np.stack(
            [np.bincount(group_idx, scale * dx), np.bincount(group_idx, scale * dy)],
            axis=1,
        )
        return np.bincount(group_idx, norm_weight * distance), gradient

    best = centre = np.stack(
        [
            np.bincount(group_idx, norm_weight * x),
            np.bincount(group_idx, norm_weight * y),
        ],
        axis=1,
    )
    upper = evaluate_objective(centre)[0]
    lower = np.zeros(len(groups))
    axes = 2 * upper[:, None, None] * np.eye(2)
    for _ in range(_MAX_CUTS):
        mean_distance, gradient = evaluate_objective(centre)
        scaled_gradient = np.einsum("gji,gj->gi", axes, gradient)
        max_improvement = np.linalg.norm(scaled_gradient, axis=1)
        best = np.where((mean_distance < upper)[:, None], centre, best)
        upper = np.minimum(upper, mean_distance)
        lower = np.maximum(lower, mean_distance - max_improvement)
        is_active = upper - lower > (RELATIVE_ERROR * lower + ABSOLUTE_ERROR) / 10
        if not is_active.any():
            break
        direction = scaled_gradient[is_active] / max_improvement[is_active, None]
        ascent_step = np.einsum("gij,gj->gi", axes[is_active], direction)
        centre[is_active] -= ascent_step / 3
        expansion = 2 / math.sqrt(3)
        axes[is_active] = (
            expansion * axes[is_active]
            + (2 / 3 - expansion) * ascent_step[:, :, None] * direction[:, None, :]
        )
    return pa.StructArray.from_arrays(
        [best[:, 0], best[:, 1], lower], ["x", "y", "lower_bound"]
    )
