"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.frames import join_lookup_table
from jobloom.storage import materialize


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``graph_df`` is an edge list with one column per endpoint. No step increases the edge count, and the number of steps
    is logarithmic in the longest path. Each step is materialized, so losing an executor recomputes at most one step.
    """
    oriented_df = graph_df.select(
        F.greatest(*graph_df.columns).alias("high"),
        F.least(*graph_df.columns).alias("low"),
    )
    edges_df = materialize(oriented_df.where("high != low").distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df.toDF("node", "root")


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup_table(
        edges_df, _find_min_neighbours(edges_df).toDF("low", "least"), ["low"], "left"
    )
    return materialize(
        joined_df.select("high", F.coalesce("least", "low").alias("low")), "links"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_lookup_table(edges_df, _find_min_neighbours(edges_df), ["high"])
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return materialize(
        joined_df.select(
            new_high.alias("high"), F.col("least").alias("low")
        ).distinct(),
        "links",
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.groupBy("high").agg(F.min("low").alias("least")), "neighbours"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.where("is_high = 1 AND degree > 1").isEmpty()
