"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step merges every node into the member of its neighborhood with the smallest hash. This removes
a constant fraction of the nodes regardless of topology, so even a long chain converges in O(log n)
steps. A step is one aggregation and two joins; no task collects a node's adjacency list. Once at most
``LOCAL_EDGE_THRESHOLD`` edges remain, they are merged in memory with union-find.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join, estimate_key_counts
from millrace.storage.scratch import (
    materialize,
    materialize_with_count,
    scratch_path,
    scratch_scope,
)

LOCAL_EDGE_THRESHOLD = 2_000_000
MAX_ITERATIONS = 100

_LABEL_SCHEMA = "graph int, node bigint, component bigint"


class ConvergenceError(RuntimeError):
    """Raised when contraction does not converge within the maximum number of steps."""


def connected_components(
    edges: DataFrame,
    finish_edges: int = LOCAL_EDGE_THRESHOLD,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return ``graph``, ``node`` and ``component`` for every node connected to another node.

    Each component is identified by its smallest node ID. ``edges`` holds 64-bit node IDs in ``src``
    and ``dst``; direction and duplicates are ignored. Its integer ``graph`` column distinguishes
    independent graphs so that they can be processed in the same steps.
    """
    output_path = scratch_path(edges.sparkSession, "components")
    with scratch_scope(edges.sparkSession):
        return materialize(_contract_graph(edges, finish_edges, max_steps), output_path)


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left[i]`` and ``right[i]``. ``roots`` maps each element to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_graph(edges: DataFrame, finish_edges: int, max_steps: int) -> DataFrame:
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    mappings = []
    while edge_count > finish_edges:
        if len(mappings) == max_steps:
            raise ConvergenceError(
                f"{edge_count} edges are left after {max_steps} contraction steps"
            )
        mappings.append(materialize(_choose_leaders(edges, len(mappings))))
        src_relabelled = _relabel(edges, "src", mappings[-1])
        relabelled = _relabel(
            src_relabelled,
            "dst",
            mappings[-1],
            estimate_key_counts(edges, ["graph", "dst"]),
        )
        edges, edge_count = materialize_with_count(_normalize_edges(relabelled))
    labels = edges.repartition("graph").mapInArrow(
        _compute_local_components, _LABEL_SCHEMA
    )
    if not mappings:
        return labels
    labels = materialize(labels)
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "component", labels))
    min_nodes_df = labels.groupBy("graph", "component").agg(
        F.min("node").alias("smallest")
    )
    joined_df = lookup_join(labels, min_nodes_df, ["graph", "component"])
    return joined_df.select("graph", "node", F.col("smallest").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return (
        edges.where(F.col("src") != F.col("dst")).select("graph", *endpoints).distinct()
    )


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    def priority(name: str) -> Column:
        # Ordering by ID in the first step collapses every star centered on its smallest node at once.
        return F.xxhash64(F.lit(step), name) if step else F.col(name)

    candidate = F.when(priority("src") < priority("dst"), F.col("src")).otherwise(
        F.col("dst")
    )
    return (
        edges.select(
            "graph",
            F.explode(F.array("src", "dst")).alias("node"),
            candidate.alias("to"),
        )
        .groupBy("graph", "node")
        .agg(F.min_by("to", priority("to")).alias("component"))
    )


def _relabel(
    df: DataFrame, node_col: str, labels: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    lookup_df = labels.select(
        "graph", F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined_df = lookup_join(df, lookup_df, ["graph", node_col], key_counts=key_counts)
    return joined_df.withColumn(node_col, F.coalesce("_label", node_col)).select(
        df.columns
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    graph_ids, src, dst = (table[name].to_numpy() for name in ("graph", "src", "dst"))
    for graph_id in np.unique(graph_ids):
        mask = graph_ids == graph_id
        nodes, endpoints = np.unique(
            np.concatenate([src[mask], dst[mask]]), return_inverse=True
        )
        roots = merge_sets(np.arange(len(nodes)), *np.split(endpoints, 2))
        yield pa.record_batch(
            {
                "graph": np.full(len(nodes), graph_id),
                "node": nodes,
                "component": nodes[roots],
            }
        )
