"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. A chain of any length converges
in a roughly logarithmic number of iterations, the edge count never grows, and no node's adjacency list
is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cartlake.operators.joins import join_skewed
from cartlake.sources.storage import Scratch


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = join_skewed(
        edges, _min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    joined = join_skewed(edges, _min_neighbours(edges), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``edge_list`` must have two string columns. Root nodes get no row of their own.
    """
    src, dst = edge_list.columns
    oriented_edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    scratch = Scratch(edge_list.sparkSession, "edges")
    edges = scratch.hold(oriented_edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        with scratch:
            scratch = Scratch(edge_list.sparkSession, "edges")
            edges = scratch.hold(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
