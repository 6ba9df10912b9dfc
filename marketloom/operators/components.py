"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step rewires edges towards smaller nodes, preserving connectivity without increasing the edge
count. The number of iterations grows with the logarithm of a component's size, not with its diameter.
High-degree nodes are only aggregated or looked up, so their neighbours are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.combine import lookup_join
from marketloom.runtime import stage


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` of an edge list to ``root``, the smallest node in its component. Roots themselves get no row."""
    edges = stage(
        df.filter(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges), "node")
    return joined.select(
        rewired_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.max("points_down").alias("points_down")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("edges") > 1)).isEmpty()
