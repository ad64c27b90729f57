"""Regression trees as flat arrays, compact enough to keep in memory and distribute with millions of nodes."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.ml.arrays import as_lists, as_matrix


@dataclass(frozen=True)
class NodeArrays:
    """A tree ensemble stored as flat arrays.

    Each node has a ``child``, a ``value`` and a ``test``, which indexes ``feature`` and ``threshold``.
    A row goes left to ``child`` if its feature is at most the threshold, otherwise right to ``child + 1``.
    A leaf is its own child, with a threshold that no value exceeds. No leaf is deeper than ``depth``.
    """

    roots: np.ndarray
    child: np.ndarray
    test: np.ndarray
    value: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    depth: int

    @property
    def totalNumNodes(self) -> int:
        """The node count across all trees, named to match Spark ML's ensemble models."""
        return len(self.child)

    def total(self, features: Column, num_features: int) -> Column:
        """Return the sum of each row's leaf values across all trees."""
        return _apply_scoring_udf(
            features, num_features, lambda columns: sum(self.leaf_values(columns))[None]
        )[0]

    def totals_by_tree(self, features: Column, num_features: int) -> Column:
        """Return an array with the cumulative :meth:`total` after each tree."""
        return _apply_scoring_udf(
            features,
            num_features,
            lambda columns: np.cumsum(list(self.leaf_values(columns)), axis=0),
        )

    def means_by_depth(self, features: Column, num_features: int) -> Column:
        """Return an array with the mean prediction of the trees truncated at each depth, starting at 0."""

        def compute_means(columns: np.ndarray) -> np.ndarray:
            paths = (np.stack(list(self._levels(columns, root))) for root in self.roots)
            return sum(map(self.value.take, paths)) / len(self.roots)

        return _apply_scoring_udf(features, num_features, compute_means)

    def sizes_by_depth(self) -> list[tuple[int, int]]:
        """Return the node count and leaf count at each depth, starting at 0."""
        sizes, nodes = [], self.roots
        for _ in range(self.depth + 1):
            is_leaf = self.child[nodes] == nodes
            sizes.append((len(nodes), int(is_leaf.sum())))
            left_nodes = self.child[nodes[~is_leaf]]
            nodes = np.concatenate([left_nodes, left_nodes + 1])
        return sizes

    def leaf_values(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every row's leaf value, one tree at a time. ``columns`` has shape (features, rows)."""
        return (self.value.take(self.leaves(columns, root)) for root in self.roots)

    def leaves(self, columns: np.ndarray, root: int) -> np.ndarray:
        """Return the leaf that each row reaches from ``root``."""
        return deque(self._levels(columns, root), maxlen=1)[0]

    def descend(self, columns: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return the node each row reaches one level below its current node in ``node_ids``."""
        test = self.test.take(node_ids).astype(np.intp)
        offsets = np.multiply(self.feature.take(test), len(node_ids), dtype=np.intp)
        offsets += np.arange(len(node_ids))
        return np.add(
            self.child.take(node_ids),
            columns.take(offsets) > self.threshold.take(test),
            dtype=np.intp,
        )

    def _levels(self, columns: np.ndarray, root: int) -> Iterator[np.ndarray]:
        node_ids = np.full(columns.shape[1], root, np.intp)
        yield node_ids
        for _ in range(self.depth):
            node_ids = self.descend(columns, node_ids)
            yield node_ids


def _apply_scoring_udf(
    features: Column, num_features: int, score_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    def score_batch(batch: pa.Array) -> pa.Array:
        return as_lists(
            score_fn(np.ascontiguousarray(as_matrix(batch, num_features).T)).T
        )

    return F.arrow_udf(score_batch, "array<double>")(features)
