"""Connected components: a distributed algorithm, and in-memory union-find for the bounded rows of one task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.operators.lookups import join_stored_lookup
from hearthcast.sources.folders import materialize

EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum id in its component, given undirected edges (``node``, ``parent``).

    The minimum ids themselves get no row. Each iteration connects a node to its minimum neighbor's minimum
    neighbor and moves its other edges to that neighbor, so path lengths halve and the edge count never grows
    (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). A node's edges
    are only aggregated, never collected into a list, and every iteration is checkpointed.
    """
    edges = materialize(_orient_edges(edges, F.col("node"), F.col("parent")))
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // EDGES_PER_TASK,
    )
    edges = edges.coalesce(n_partitions)
    while not _is_star_forest(edges, n_partitions):
        min_neighbors = materialize(
            edges.groupBy("node")
            .agg(F.min("parent").alias("lowest"))
            .coalesce(n_partitions)
        )
        joined = join_stored_lookup(edges, min_neighbors, ["node"])
        joined = join_stored_lookup(
            joined, min_neighbors.toDF("parent", "beyond"), ["parent"]
        )
        next_edges = _orient_edges(
            joined,
            F.expr("if(parent = lowest, node, lowest)"),
            F.coalesce("beyond", "parent"),
        )
        edges = materialize(next_edges.coalesce(n_partitions))
    return edges


def with_component(df: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add the ``component_id`` for the ids in column ``node``. An isolated node is its own component."""
    labelled = join_stored_lookup(df, components.toDF(node, "component_id"), [node])
    return labelled.withColumn("component_id", F.coalesce("component_id", node))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. On entry and exit, ``roots`` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return df.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame, n_partitions: int) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    nodes = (
        endpoints.groupBy("id")
        .agg(F.expr("any(has_parent) AND count(*) > 1").alias("unsettled"))
        .coalesce(n_partitions)
    )
    return nodes.filter("unsettled").count() == 0
