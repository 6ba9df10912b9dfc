"""Find the nearest site and count nearby sites for each geographic position, without a cross join.

Positions are indexed in a 3D grid, which needs no special handling for the poles or the date line. With a cell
width of twice the search radius, all sites within that radius of a position lie in the eight surrounding cells.
Positions with no match are retried with a larger radius.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.geo import EARTH_RADIUS_KM, great_circle_km
from marketloom.operators.combine import lookup_join, union_by_name
from marketloom.operators.salting import salted_lookup_join
from marketloom.runtime import stage

_RADIUS_GROWTH_FACTOR = 4


def with_nearby_sites(
    positions: DataFrame, sites: DataFrame, group_col: str, radius_km: float
) -> DataFrame:
    """Add ``nearest_km`` (null if the group has no sites) and the total ``weight`` of sites within the radius.

    Both DataFrames must have non-null ``lat`` and ``lng`` columns, and ``positions`` must have no duplicate rows.
    """
    if radius_km <= 0:
        raise ValueError(f"The radius must be positive, not {radius_km}")
    sites = stage(sites)
    pending = stage(positions)
    search_km = radius_km
    results = []
    while True:
        searched = stage(
            _search_within_radius(pending, sites, group_col, search_km, radius_km)
        )
        is_resolved = (F.col("nearest_km") <= search_km).eqNullSafe(True) | F.lit(
            search_km >= math.pi * EARTH_RADIUS_KM
        )
        unresolved = searched.filter(~is_resolved)
        site_groups = sites.select(group_col).distinct()
        results += [
            searched.filter(is_resolved),
            lookup_join(unresolved, site_groups, group_col, "anti"),
        ]
        pending = lookup_join(unresolved, site_groups, group_col, "semi").select(
            *positions.columns
        )
        search_km = search_km * _RADIUS_GROWTH_FACTOR
        if pending.isEmpty():
            return union_by_name(results)


def _search_within_radius(
    positions: DataFrame,
    sites: DataFrame,
    group_col: str,
    search_km: float,
    radius_km: float,
) -> DataFrame:
    lat = F.radians("lat")
    lng = F.radians("lng")
    scale = EARTH_RADIUS_KM / (2 * search_km)
    grid_coords = F.array(
        scale * F.cos(lat) * F.cos(lng),
        scale * F.cos(lat) * F.sin(lng),
        scale * F.sin(lat),
    )

    def hash_cell(offsets: tuple[float, ...]) -> Column:
        return F.xxhash64(
            group_col,
            *(
                F.floor(F.col("place")[axis] + offset)
                for axis, offset in enumerate(offsets)
            ),
        )

    surrounding_cells = F.explode(
        F.array(*map(hash_cell, product((-0.5, 0.5), repeat=3)))
    )
    position_cells = positions.withColumn("place", grid_coords).withColumn(
        "cube", surrounding_cells
    )
    site = F.struct("lat", "lng", "weight").alias("site")
    site_cells = sites.withColumn("place", grid_coords).select(
        hash_cell((0, 0, 0)).alias("cube"), site
    )
    distance_km = great_circle_km(
        F.col("lat"), F.col("lng"), F.col("site.lat"), F.col("site.lng")
    )
    nearby_weight = F.zeroifnull(
        F.sum(F.when(distance_km <= radius_km, F.col("site.weight")))
    )
    grouped = salted_lookup_join(position_cells, site_cells, "cube", "left").groupBy(
        *positions.columns
    )
    return grouped.agg(
        F.min(distance_km).alias("nearest_km"), nearby_weight.alias("weight")
    )
