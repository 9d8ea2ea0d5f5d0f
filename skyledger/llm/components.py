"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.joins import join_groups
from skyledger.session import materialize, releasing_intermediates


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to ``root``, the smallest node in its component.

    In each iteration, a node takes the minimum of itself and its neighbours as its parent. The edge
    to the parent is shortcut to the grandparent, and every other edge is rewired to the parents of
    its endpoints (Liu and Tarjan, 2019). The edge count never grows, and chains halve in length.
    The algorithm converges when every component is a star graph.
    """
    with releasing_intermediates(edge_list.sparkSession) as materialize_result:
        edges = _materialize_edges(edge_list, F.col("a"), F.col("b"))
        while True:
            nodes = materialize(_find_parents(edges), "parents")
            if nodes.filter("parent != node AND group_size > 1").isEmpty():
                return materialize_result(
                    nodes.select("node", F.col("parent").alias("root")), "components"
                )
            for endpoint in ("high", "low"):
                parents = nodes.withColumnsRenamed(
                    {"node": endpoint, "parent": f"{endpoint}_parent"}
                )
                edges = join_groups(edges, parents, endpoint).drop("group_size")
            is_parent_edge = F.col("low") == F.col("high_parent")
            new_endpoint = F.when(is_parent_edge, F.col("high")).otherwise(
                F.col("high_parent")
            )
            edges = _materialize_edges(edges, new_endpoint, F.col("low_parent"))


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``(a, b)`` into ``roots`` in memory and return each node's smallest root."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _materialize_edges(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    canonical_edges = edges.select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    return materialize(canonical_edges.filter("high != low").distinct(), "edges")


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's parent (the minimum of itself and its neighbours) and its degree."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), F.count("*").alias("group_size")
    )
