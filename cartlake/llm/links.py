"""Helpers for grouping near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cartlake.operators.components import component_roots
from cartlake.operators.joins import join_skewed


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's updated root (the minimum node in its component) after adding the edges ``(src, dst)``.

    This lets a task emit one edge per node, regardless of how many it found.
    """
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots


def with_component_min(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Add ``least``, the minimum of ``value_col`` in each node's connected component. ``node`` must be unique."""
    roots = component_roots(edges)
    members = roots.union(roots.select("root", "root").distinct())
    minima = (
        members.join(nodes.select("node", value_col), "node")
        .groupBy("root")
        .agg(F.min(value_col).alias("least"))
    )
    joined = nodes.join(
        join_skewed(members, minima, "root").drop("root"), "node", "left"
    )
    return joined.withColumn("least", coalesce("least", value_col))
