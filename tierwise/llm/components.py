"""Distributed connected components for large graphs (based on Liu and Tarjan, 2019)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from tierwise.llm.runtime import Materializer, prepare_executors
from tierwise.operators.joins import salted_join

EDGES_PER_TASK = 250_000


def union_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components joined by the edges ``(src, dst)``, updating ``labels`` in place.

    ``labels`` maps each node index to the smallest index in its component.
    """
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    labels = np.arange(len(nodes))
    union_components(labels, *endpoint_indices.reshape(2, -1))
    return pa.record_batch({"node": nodes, "parent": nodes[labels]}).filter(
        nodes[labels] != nodes
    )


def _compress_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges, in bounded chunks, with star graphs that preserve connectivity."""
    edge_buffer = []
    for batch in batches:
        edge_buffer.append(np.stack([batch["node"], batch["parent"]]))
        if sum(edges.shape[1] for edges in edge_buffer) > EDGES_PER_TASK:
            yield _to_star_edges(np.hstack(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _to_star_edges(np.hstack(edge_buffer))


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    return edges.filter(col("node") != col("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "id")
    )
    n_roles = F.sum(1 - col("is_parent")) + F.max("is_parent")
    return (
        endpoints.groupBy("id")
        .agg(n_roles.alias("n_roles"))
        .filter(col("n_roles") > 1)
        .count()
        == 0
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Shortcut each node's edge to its minimum parent to the grandparent, and move its other edges to that parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent"))
    joined = salted_join(
        edges, min_parents.toDF("node", "least_parent"), ["node"], "parent"
    )
    joined = salted_join(
        joined,
        min_parents.toDF("parent", "grandparent"),
        ["parent"],
        "node",
        key_source=edges,
    )
    node = when(col("parent") == col("least_parent"), col("node")).otherwise(
        col("least_parent")
    )
    return joined.select(
        node.alias("node"), coalesce("grandparent", "parent").alias("parent")
    )


def connected_components(raw_edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest id in its component. Root nodes are omitted.

    ``raw_edges`` holds undirected edges between ``node`` and ``parent``. The edge count never grows, path lengths
    halve in every iteration, and joins are salted against skew, so a component may contain any fraction of the
    nodes. Between iterations, each task compresses its local edges, which needs no shuffle and speeds up convergence.
    """
    prepare_executors(raw_edges.sparkSession)
    while True:
        edges = materialize(_canonicalize_edges(raw_edges))
        n_tasks = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
        edges = materialize(
            edges.coalesce(n_tasks).mapInArrow(
                _compress_partition_edges, "node long, parent long"
            )
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component_id")
        raw_edges = _contract_edges(edges)
