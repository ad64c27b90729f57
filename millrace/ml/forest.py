"""Random forests (Breiman, 2001) for deep trees on large tables, based on PLANET (Panda et al., 2009).

Large nodes are split using histograms, with one pass over the data per level across all trees. Rows in
the remaining nodes are shuffled once by node, and each subtree is grown to full depth within one task.
The driver therefore never collects histograms for the many deep nodes, only about 14 bytes per finished node.

Larger tables have more levels of large nodes. To keep those passes cheap, each aggregates only the smaller
child of a split and selects its rows with bitsets instead of traversing from the root for every row.
"""

import json
import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml import binning
from millrace.ml.binning import Bins, Block, where
from millrace.ml.features import feature_array
from millrace.ml.growth import (
    TreeBuilder,
    histogram,
    label_quantization_step,
    summed_over,
)
from millrace.ml.nodes import NodeArrays
from millrace.ml.training import NoTrainingRows, to_labelled_arrays
from millrace.operators.cleaning import require_columns
from millrace.operators.split import DEFAULT_SEED
from millrace.storage.commits import resolve_published_path, publishing
from millrace.storage.folder import Folder

# The number of times a row appears in a bootstrap sample is Poisson distributed with mean 1.
_MAX_REPEATS, _DRAW_BITS = 8, 16
_REPEAT_BOUNDS = np.cumsum(
    [2**_DRAW_BITS / math.e / math.factorial(k) for k in range(_MAX_REPEATS)]
)

_NODES_AT_ONCE = 512
_MAX_BITSETS = 256
_NODES_PER_SAVED_ROW = 65_536
_NODE_FIELDS = "child", "test", "value"

Subtree = tuple[np.ndarray, np.ndarray, np.ndarray]
"""The ``child``, ``test`` and ``value`` arrays of a subtree, with the root at index 0."""


@dataclass(frozen=True)
class Forest:
    """A fitted random forest that averages one leaf value per tree. Missing features are treated as -1."""

    features: Sequence[str]
    ensemble: NodeArrays
    train_rows: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame."""
        require_columns(rows, self.features)
        total = self.ensemble.total(feature_array(self.features), len(self.features))
        return rows.withColumn("prediction", total / len(self.ensemble.roots))

    def nodes(self, spark: SparkSession) -> NodeArrays:
        """Return all nodes with their mean labels. Hyperparameters, not data size, bound the node count."""
        return self.ensemble

    def save(self, spark: SparkSession, path: str) -> None:
        nodes = self.ensemble
        metadata = {
            "type": type(self).__name__,
            "features": list(self.features),
            "train_rows": self.train_rows,
            "depth": nodes.depth,
            **{name: getattr(nodes, name).tolist() for name in ("roots", "feature")},
            "threshold": [
                edge if edge < math.inf else None for edge in nodes.threshold.tolist()
            ],
        }
        offsets = np.arange(0, len(nodes.child), _NODES_PER_SAVED_ROW)
        fields = zip(
            _NODE_FIELDS, (nodes.child, nodes.test.astype(np.int32), nodes.value)
        )
        table = pa.table(
            {
                "start": offsets,
                **{name: np.split(array, offsets[1:]) for name, array in fields},
            }
        )
        with publishing(spark, path) as folder:
            spark.createDataFrame(table).write.parquet(f"{folder}/nodes")
            Folder(spark, folder).create_text("model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        folder = resolve_published_path(spark, path)
        metadata = json.loads(Folder(spark, folder).read_text("model.json"))
        table = spark.read.parquet(f"{folder}/nodes").toArrow().sort_by("start")
        fields = (pc.list_flatten(table[name]).to_numpy() for name in _NODE_FIELDS)
        threshold = np.array(
            [math.inf if edge is None else edge for edge in metadata["threshold"]]
        )
        roots = np.array(metadata["roots"])
        feature = np.array(metadata["feature"])
        nodes = NodeArrays(roots, *fields, feature, threshold, metadata["depth"])
        return cls(metadata["features"], nodes, metadata["train_rows"])


@dataclass(frozen=True)
class RandomForest:
    """Trains regression trees on bootstrap samples, considering every feature at every split.

    A node with at most ``task_rows`` sampled rows is grown to full depth in a single task. The fitted
    model is independent of that setting, the row order and the file layout.
    """

    trees: int = 40
    depth: int = 16
    bins: int = 16
    seed: int = DEFAULT_SEED
    task_rows: int = 400_000

    def __post_init__(self):
        if self.trees < 1 or self.depth < 0 or self.bins < 2:
            raise ValueError(
                "a forest takes at least one tree, a depth from 0 and at least two bins"
            )
        if not 0 <= self.task_rows <= _MAX_REPEATS * binning.BLOCK_ROWS:
            raise ValueError(
                f"a task takes between 0 and {_MAX_REPEATS * binning.BLOCK_ROWS} rows"
            )

    @property
    def trees_per_pass(self) -> int:
        return self.trees

    def fit(
        self,
        rows: DataFrame,
        label_col: str,
        features: Sequence[str],
        key: Sequence[str] | None = None,
    ) -> Forest:
        """Fit a forest on the rows with a finite label, or raise ``NoTrainingRows`` if there are none.

        Passing a unique ``key`` avoids counting duplicate rows.
        """
        train_df = to_labelled_arrays(rows, label_col, features, key)
        count, min_label, max_label = train_df.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if not count:
            raise NoTrainingRows(f"no row has a finite {label_col}")
        columns, _ = binning.sample_for_bin_edges(
            train_df, binning.EDGE_SAMPLE_ROWS / count, len(features), self.seed
        )
        bins = Bins.of_quantiles(columns, self.bins)
        step = label_quantization_step(
            max_label - min_label,
            _MAX_REPEATS * count,
            _MAX_REPEATS * binning.BLOCK_ROWS,
        )
        seeds = binning.generate_tree_seeds(rows.sparkSession, self.seed, self.trees)

        def quantize_labels(block: Block) -> Block:
            binned, labels, keys = block
            return binned, np.rint((labels - min_label) / step), keys

        blocks = binning.cache_blocks(
            binning.build_binned_blocks(train_df, count, bins).map(quantize_labels)
        )
        try:
            builder = TreeBuilder(bins, step, self.trees)
            pending_depths = self._split_large_nodes(blocks, builder, seeds)
            child, test, value = _merge_subtrees(
                builder, self._subtrees(blocks, builder, seeds, pending_depths)
            )
        finally:
            blocks.unpersist()
        nodes = NodeArrays(
            builder.roots,
            child,
            test,
            min_label + value,
            bins.feature,
            bins.threshold,
            self.depth,
        )
        return Forest(list(features), nodes, count)

    def _split_large_nodes(
        self, blocks: RDD, builder: TreeBuilder, seeds: list[int]
    ) -> dict[int, int]:
        """Grow the upper levels of every tree and return the depth of each node deferred to a single task."""
        nodes, pending_depths = builder.roots, {}
        histograms = _compute_level_histograms(blocks, builder, seeds, nodes, 0)
        builder.weigh_roots(histograms)
        for depth in range(1, self.depth + 1):
            children = builder.split(nodes, histograms)
            if depth == self.depth:
                break
            is_large = builder.sums[0, children] > self.task_rows
            pending_depths |= dict.fromkeys(children[~is_large].tolist(), depth)
            if not is_large.any():
                break
            parent_hists = histograms[:, builder.child[nodes] != nodes].repeat(
                2, axis=1
            )[:, is_large]
            siblings = children.reshape(-1, 2)
            nodes = children[is_large]
            smaller_nodes = (
                siblings[:, 0] + builder.sums[0, siblings].argmin(axis=1)
            ).repeat(2)[is_large]
            unique_nodes, inverse = np.unique(smaller_nodes, return_inverse=True)
            smaller_hists = _compute_level_histograms(
                blocks, builder, seeds, unique_nodes, depth
            )[:, inverse]
            histograms = np.where(
                (nodes == smaller_nodes)[:, None],
                smaller_hists,
                parent_hists - smaller_hists,
            )
        return pending_depths

    def _subtrees(
        self,
        blocks: RDD,
        builder: TreeBuilder,
        seeds: list[int],
        pending_depths: dict[int, int],
    ) -> dict[int, Subtree]:
        """Shuffle each pending node's sampled rows to a single task and grow its subtree there."""
        if not pending_depths:
            return {}
        # Give each task a contiguous range of nodes, so that a block sends it one chunk per tree.
        # With one chunk per node, the chunk count would grow quadratically with the row count.
        max_depth = max(pending_depths.values())
        ancestors = _get_ancestors(builder, np.array(list(pending_depths)), max_depth)
        nodes = ancestors[0, np.lexsort(ancestors)]
        cores = blocks.context.defaultParallelism
        sizes = builder.sums[0, nodes]
        num_tasks = min(
            len(nodes), cores * -(-int(sizes.sum()) // (cores * 8 * self.task_rows))
        )
        task_by_slot = (sizes.cumsum() - sizes) * num_tasks // sizes.sum()
        sampler = _BootstrapSampler(builder, seeds, nodes, max_depth)
        slot_dtype = np.min_scalar_type(len(nodes))
        bins = builder.bins
        step = builder.unit
        levels_left = [self.depth - pending_depths[node] for node in nodes]

        def partition_samples(block: Block) -> Iterator[tuple[int, tuple[bytes, int]]]:
            for binned, slots, labels, repeats in sampler.samples(block):
                sample = binned, slots.astype(slot_dtype), labels, repeats
                order = sample[1].argsort(kind="stable")
                for task, row_indices in _runs(task_by_slot.take(slots), order):
                    chunk = pickle.dumps(
                        [array.take(row_indices, axis=-1) for array in sample]
                    )
                    # Bin indices use few of their bits, which Spark's shuffle codec does not exploit.
                    yield task, (pa.compress(chunk, "zstd", asbytes=True), len(chunk))

        def grow_subtrees(
            chunks: Iterable[tuple[bytes, int]],
        ) -> Iterator[tuple[int, Subtree]]:
            samples = (pickle.loads(pa.decompress(*chunk, "zstd")) for chunk in chunks)
            binned, slots, labels, repeats = binning.concat_blocks(list(samples))
            for slot, row_indices in _runs(slots, slots.argsort(kind="stable")):
                block = tuple(
                    array.take(row_indices, axis=-1)
                    for array in (binned, labels, repeats)
                )
                yield int(nodes[slot]), _grow_subtree(
                    TreeBuilder(bins, step), block, levels_left[slot]
                )

        return dict(
            blocks.flatMap(partition_samples)
            .groupByKey(num_tasks, int)
            .values()
            .flatMap(grow_subtrees)
            .collect()
        )


class _BootstrapSampler:
    """Selects the bootstrap samples for target leaves of partially built trees, at most ``depth`` deep."""

    def __init__(
        self, builder: TreeBuilder, seeds: list[int], nodes: np.ndarray, depth: int
    ):
        self.routes = builder.routes(depth)
        self.slots = builder.slots(nodes)
        self.seeds = seeds
        self.is_on_way = np.isin(
            np.arange(len(builder.child)), _get_ancestors(builder, nodes, depth)
        )
        self.repeats = _REPEAT_BOUNDS.searchsorted(
            np.arange(2**_DRAW_BITS) + 0.5
        ).astype(np.uint8)

    def samples(self, block: Block) -> Iterator[Block]:
        """Yield the bins, slots, labels and repeat counts of each tree's sampled rows in the target leaves."""
        all_binned, labels, keys = block
        splits = zip(self.routes.feature, self.routes.threshold)
        left_bitsets = np.stack(
            [
                np.packbits(all_binned[feature] <= threshold)
                for feature, threshold in splits
            ]
        )
        for root, seed in zip(self.routes.roots, self.seeds):
            if not self.is_on_way[root]:
                continue
            row_indices, node_ids, depth = self._narrowed(left_bitsets, root)
            repeats = self.repeats.take(
                binning.hash_keys(keys.take(row_indices), seed, _DRAW_BITS)
            )
            row_indices, node_ids, repeats = where(
                repeats > 0, row_indices, node_ids, repeats
            )
            binned = all_binned.take(row_indices, axis=1)
            for _ in range(depth, self.routes.depth):
                node_ids = self.routes.descend(binned, node_ids)
            slots = self.slots.take(node_ids)
            if (is_target := slots >= 0).any():
                yield where(is_target, binned, slots, labels.take(row_indices), repeats)

    def _narrowed(
        self, left_bitsets: np.ndarray, root: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the indices of rows on a path to a target leaf, their current nodes and the depth reached.

        ``left_bitsets`` marks the rows that go left at each split test. Traversal stops early when a level
        is too wide, because routing rows individually is then cheaper.
        """
        # Every row passes the last test, whose bin has no upper edge.
        nodes = np.array([root])
        bitsets = left_bitsets[-1:]
        depth = 0
        while depth < self.routes.depth and len(nodes) <= _MAX_BITSETS:
            left_nodes = self.routes.child[nodes]
            left = bitsets & left_bitsets[self.routes.test[nodes]]
            visit_left = self.is_on_way[left_nodes]
            visit_right = (left_nodes != nodes) & self.is_on_way.take(
                left_nodes + 1, mode="clip"
            )
            nodes = np.concatenate(
                [left_nodes[visit_left], left_nodes[visit_right] + 1]
            )
            bitsets = np.concatenate(
                [left[visit_left], bitsets[visit_right] ^ left[visit_right]]
            )
            depth = depth + 1
        nonzero_idx = np.flatnonzero(bitsets != 0)
        set_bits = np.flatnonzero(np.unpackbits(bitsets.take(nonzero_idx)).view(bool))
        (node_idx, byte_idx), positions = (
            np.divmod(nonzero_idx, bitsets.shape[1]),
            set_bits >> 3,
        )
        return (
            (byte_idx << 3).take(positions) | set_bits & 7,
            nodes.take(node_idx).take(positions),
            depth,
        )


def _get_ancestors(builder: TreeBuilder, nodes: np.ndarray, depth: int) -> np.ndarray:
    """Stack ``nodes`` and ``depth`` levels of their ancestors, one row per level. A root is its own parent."""
    parent = np.arange(len(builder.child))
    levels = [nodes]
    internal_nodes = np.flatnonzero(builder.child != parent)
    parent[builder.child[internal_nodes]] = parent[
        builder.child[internal_nodes] + 1
    ] = internal_nodes
    for _ in range(depth):
        levels.append(parent[levels[-1]])
    return np.stack(levels)


def _runs(group_ids: np.ndarray, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each group ID with its row indices. ``order`` must keep each group's rows contiguous."""
    for row_indices in np.split(
        order, np.flatnonzero(np.diff(group_ids.take(order))) + 1
    ):
        yield int(group_ids[row_indices[0]]), row_indices


def _compute_level_histograms(
    blocks: RDD, builder: TreeBuilder, seeds: list[int], nodes: np.ndarray, depth: int
) -> np.ndarray:
    sampler = _BootstrapSampler(builder, seeds, nodes, depth)
    bins_per_feature = builder.bins.widths

    def compute_block_histograms(block: Block) -> np.ndarray:
        sums = np.zeros((2, len(nodes), sum(bins_per_feature)), np.int64)
        for binned, slots, labels, repeats in sampler.samples(block):
            start = slots.min()
            end = slots.max() + 1
            weights = repeats.astype(float)
            weighted_labels = labels * weights
            sums[:, start:end] += histogram(
                bins_per_feature,
                end - start,
                binned,
                slots - start,
                weighted_labels,
                weights,
            )
        return sums

    return summed_over(blocks, compute_block_histograms)


def _grow_subtree(builder: TreeBuilder, block: Block, max_depth: int) -> Subtree:
    """Grow up to ``max_depth`` levels below one node, batching wide levels to bound histogram size."""
    binned, labels, repeats = block
    root_block = (
        binned,
        np.zeros(len(labels), np.intp),
        labels * repeats,
        repeats.astype(float),
    )
    stack = [(builder.roots, 0, root_block)]
    while stack:
        nodes, depth, (binned, node_ids, weighted_labels, weights) = stack.pop()
        histograms = histogram(
            builder.bins.widths,
            len(nodes),
            binned,
            node_ids - nodes[0],
            weighted_labels,
            weights,
        )
        if not depth:
            builder.weigh_roots(histograms)
        children = builder.split(nodes, histograms)
        if depth + 1 < max_depth:
            node_ids = builder.routes(max_depth).descend(binned, node_ids)
            for start in range(0, len(children), _NODES_AT_ONCE):
                batch = children[start : start + _NODES_AT_ONCE]
                in_batch = (node_ids >= batch[0]) & (node_ids <= batch[-1])
                stack.append(
                    (
                        batch,
                        depth + 1,
                        where(in_batch, binned, node_ids, weighted_labels, weights),
                    )
                )
    return builder.child, builder.test, builder.routes(max_depth).value


def _merge_subtrees(builder: TreeBuilder, subtrees: dict[int, Subtree]) -> Subtree:
    """Assemble the full trees: each subtree's root replaces its pending node, and the rest are appended."""
    parts = [(builder.child, builder.test, builder.routes(0).value)]
    offset = len(builder.child)
    for node in sorted(subtrees):
        child, test, value = subtrees[node]
        if len(child) > 1:
            builder.child[node], builder.test[node] = child[0] + offset - 1, test[0]
            parts.append((child[1:] + (offset - 1), test[1:], value[1:]))
            offset += len(child) - 1
    return binning.concat_blocks(parts)
