"""Distances between coordinates given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in km on a spherical Earth, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlng = F.sin(F.radians(lng_b - lng_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlng
        * sin_half_dlng
    )
    # Clamp so floating-point error cannot exceed the domain of asin. Unlike least(), when() preserves nulls.
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
