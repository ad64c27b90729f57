"""Grow regression trees level by level from histograms that Spark aggregates over blocks of binned rows.

A histogram holds the row count and label sum per node and feature bin. Labels are quantized to integer
multiples of a small step, so the sums are exact and the trees do not depend on how rows are partitioned.
"""

import math
from collections.abc import Callable
from operator import add

import numpy as np
from pyspark import RDD

from millrace.ml.binning import Bins, Block
from millrace.ml.nodes import NodeArrays

_MAX_DIRECT_SUMS = 64


def label_quantization_step(
    max_abs_label: float, num_rows: int, batch_size: int
) -> float:
    """Return the smallest power-of-two step that keeps batch sums exact in a double and the total in a long."""
    bits = min(
        48, 53 - min(num_rows, batch_size).bit_length(), 62 - num_rows.bit_length()
    )
    return math.ldexp(1, max(math.frexp(max_abs_label)[1] - bits, -1022))


def histogram(
    bins_per_feature: list[int],
    num_nodes: int,
    bins: np.ndarray,
    slots: np.ndarray,
    weighted_labels: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Sum ``weights`` and ``weighted_labels`` by node and feature bin. ``slots`` gives each row's node index."""
    sums = np.empty((2, num_nodes, sum(bins_per_feature)), np.int64)
    stride = max(bins_per_feature)
    end = 0
    offsets = slots * stride
    for bin_indices, num_bins in zip(bins, bins_per_feature):
        flat_indices = offsets + bin_indices
        end = end + num_bins
        for out, values in zip(sums, (weights, weighted_labels)):
            bin_sums = np.bincount(flat_indices, values, num_nodes * stride).reshape(
                num_nodes, stride
            )
            out[:, end - num_bins : end] = bin_sums[:, :num_bins]
    return sums


def summed_over(blocks: RDD, measure: Callable[[Block], np.ndarray]) -> np.ndarray:
    """Sum ``measure`` over the blocks in one pass, pre-aggregating on executors if there are many partitions."""
    sums = blocks.map(measure)
    return (
        sums.reduce(add)
        if blocks.getNumPartitions() <= _MAX_DIRECT_SUMS
        else sums.treeReduce(add)
    )


class TreeBuilder:
    """Builds trees. ``sums`` holds each node's row count and label sum, and ``saved`` its split gain."""

    def __init__(self, bins: Bins, quantization_step: float, trees: int = 1):
        self.bins = bins
        self.unit = quantization_step
        self.roots = np.arange(trees)
        self.child = np.empty(0, np.int32)
        self.test = np.empty(0, np.min_scalar_type(len(bins.feature)))
        self.sums = np.empty((2, 0), np.int64)
        self.saved = np.empty(0)
        self._add_leaves(np.zeros((2, trees), np.int64))

    def routes(self, depth: int) -> NodeArrays:
        """Return node arrays that route binned rows down to ``depth``, with mean labels as node values."""
        means = self.sums[1] / np.maximum(self.sums[0], 1) * self.unit
        return NodeArrays(
            self.roots,
            self.child,
            self.test,
            means,
            self.bins.feature,
            self.bins.number,
            depth,
        )

    def slots(self, nodes: np.ndarray) -> np.ndarray:
        """Map every node to its index in ``nodes``, or -1 if it is absent."""
        slots = np.full(len(self.child), -1)
        slots[nodes] = np.arange(len(nodes))
        return slots

    def weigh_roots(self, histograms: np.ndarray) -> None:
        self.sums[:, self.roots] = histograms[:, :, : self.bins.widths[0]].sum(axis=2)

    def split(
        self,
        nodes: np.ndarray,
        histograms: np.ndarray,
        min_rows: int = 1,
        min_gain: float = 0.0,
    ) -> np.ndarray:
        """Apply the split that most reduces each leaf's squared error, if any, and return the new child pairs."""
        totals = self.sums[:, nodes, None]
        # Each feature's bins sum to the node total, so one cumulative sum covers all features.
        left = histograms.cumsum(axis=2) - totals * self.bins.feature
        right = totals - left
        mean_diff = right[1] / np.maximum(right[0], 1) - left[1] / np.maximum(
            left[0], 1
        )
        # A difference of up to one quantization step may be due to rounding alone.
        is_valid = (np.minimum(left[0], right[0]) >= max(min_rows, 1)) & (
            np.abs(mean_diff) > 1
        )
        scores = mean_diff * mean_diff * left[0] * right[0] * is_valid
        best_splits = scores.argmax(axis=1)
        best_scores = scores.max(axis=1)
        gains = best_scores / np.maximum(totals[0, :, 0], 1) * self.unit * self.unit
        selected = np.flatnonzero((best_scores > 0) & (gains >= min_gain))
        parents = nodes[selected]
        splits = best_splits[selected]
        child_sums = np.stack(
            [left[:, selected, splits], right[:, selected, splits]], axis=2
        )
        children = self._add_leaves(child_sums.reshape(2, -1))
        self.child[parents], self.test[parents], self.saved[parents] = (
            children[::2],
            splits,
            gains[selected],
        )
        return children

    def _add_leaves(self, sums: np.ndarray) -> np.ndarray:
        leaves = len(self.child) + np.arange(sums.shape[1])
        self.child = np.append(self.child, leaves.astype(np.int32))
        self.test = np.append(
            self.test, np.full(len(leaves), self.bins.widths[0] - 1, self.test.dtype)
        )
        self.sums, self.saved = np.hstack([self.sums, sums]), np.append(
            self.saved, np.zeros(len(leaves))
        )
        return leaves
