"""Outlier-robust centre coordinates for zip prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.geometric_median import compute_geometric_medians
from marketloom.sources.parquet import read_raw

ZIP_PREFIX_COL = "geolocation_zip_code_prefix"


def compute_robust_zip_centres(geolocation: DataFrame) -> DataFrame:
    """Compute the geometric median of each prefix's raw points and their mean distance from it in degrees.

    All points with valid coordinates are used, including outliers and duplicates.
    """
    points = geolocation.select(
        ZIP_PREFIX_COL,
        F.col("geolocation_lat").alias("x"),
        F.col("geolocation_lng").alias("y"),
    )
    valid_points = points.filter(
        F.col(ZIP_PREFIX_COL).isNotNull()
        & F.col("x").between(-90, 90)
        & F.col("y").between(-180, 180)
    )
    return compute_geometric_medians(valid_points, ZIP_PREFIX_COL).withColumnsRenamed(
        {"x": "centre_lat", "y": "centre_lng"}
    )


def run_robust_zip_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw geolocation data and compute the geometric median of each zip prefix."""
    return compute_robust_zip_centres(read_raw(spark, data_dir, "geolocation"))
