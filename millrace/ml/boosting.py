"""Histogram-based gradient boosting with squared error loss (Friedman, 2001).

Rows are binned once and cached with their residuals. Each tree level takes one pass over that round's
sample, in which the executors aggregate histograms. Histogram size depends only on the hyperparameters.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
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
from millrace.storage.scratch import checkpoint_root

TREE_TABLE_SCHEMA = (
    "round_no int, train_rows bigint, base double, node_id array<int>, feature_name array<string>,"
    " threshold array<double>, sample_rows array<bigint>, mean_residual array<double>,"
    " loss_reduction array<double>, leaf_value array<double>"
)

# Refresh the cached residuals after this many trees. In between, pending trees are applied to each sample.
_TREES_PER_UPDATE = 5
# Checkpoint periodically to truncate the lineage of the residual updates.
_TREES_PER_CHECKPOINT = 50
# Each round computes bin edges from about this fraction of a shared row pool, so rounds rarely share edges.
_EDGE_SAMPLE_FRACTION = 0.1


class Node(NamedTuple):
    """A tree node with its sample statistics and either a split or a leaf value."""

    feature_name: str | None
    threshold: float | None
    sample_rows: int
    mean_residual: float
    loss_reduction: float | None
    leaf_value: float | None


Tree = dict[int, Node]
"""Nodes keyed by id. The root is 1; node k routes values <= its threshold to 2k and the rest to 2k + 1."""


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model that predicts ``base`` plus one leaf value per tree. Missing values are imputed as -1."""

    features: Sequence[str]
    train_rows: int
    base: float
    trees: list[Tree]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame."""
        require_columns(df, self.features)
        return df.withColumn(
            "prediction", self.prediction(feature_array(self.features))
        )

    def prediction(self, features: Column) -> Column:
        return self.base + self._nodes().total(features, len(self.features))

    def staged_predict(self, df: DataFrame) -> DataFrame:
        """Return each row's cumulative ``prediction`` after every boosting round (``round_no``)."""
        require_columns(df, self.features)
        totals = self._nodes().totals_by_tree(
            feature_array(self.features), len(self.features)
        )
        return df.select(
            "*", F.posexplode_outer(totals).alias("round_no", "prediction")
        ).withColumns(
            {
                "round_no": F.col("round_no") + 1,
                "prediction": self.base + F.col("prediction"),
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per tree, with one array per node field, ordered by node id."""
        rows = [
            (
                round_no,
                self.train_rows,
                self.base,
                *map(list, zip(*((i, *tree[i]) for i in sorted(tree)))),
            )
            for round_no, tree in enumerate(self.trees, start=1)
        ]
        return spark.createDataFrame(rows, TREE_TABLE_SCHEMA)

    @classmethod
    def from_table(cls, trees_df: DataFrame, features: Sequence[str]) -> "BoostedTrees":
        """Deserialize a model from :meth:`to_table` output. ``features`` may be in any order."""
        rows = sorted(trees_df.collect(), key=lambda row: row.round_no)
        trees = [
            dict(zip(row.node_id, map(Node, *(row[name] for name in Node._fields))))
            for row in rows
        ]
        return cls(features, rows[0].train_rows, rows[0].base, trees)

    def save(self, spark: SparkSession, path: str) -> None:
        with publishing(spark, path) as model_dir:
            self.to_table(spark).write.parquet(f"{model_dir}/trees")
            metadata = {"type": type(self).__name__, "features": list(self.features)}
            Folder(spark, model_dir).create_text("model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        model_dir = resolve_published_path(spark, path)
        features = json.loads(Folder(spark, model_dir).read_text("model.json"))[
            "features"
        ]
        return cls.from_table(
            spark.read.schema(TREE_TABLE_SCHEMA).parquet(f"{model_dir}/trees"), features
        )

    def _nodes(self) -> NodeArrays:
        node_keys = [
            (tree_idx, node_id)
            for tree_idx, tree in enumerate(self.trees)
            for node_id in sorted(tree)
        ]
        indices = {key: idx for idx, key in enumerate(node_keys)}

        def encode_node(tree_idx: int, node_id: int) -> tuple:
            node = self.trees[tree_idx][node_id]
            if node.feature_name is None:
                return indices[tree_idx, node_id], node.leaf_value, 0, np.inf
            return (
                indices[tree_idx, 2 * node_id],
                0.0,
                self.features.index(node.feature_name),
                node.threshold,
            )

        roots = np.array([indices[tree_idx, 1] for tree_idx in range(len(self.trees))])
        child, *arrays = map(np.array, zip(*(encode_node(*key) for key in node_keys)))
        depth = max(map(max, self.trees)).bit_length() - 1
        return NodeArrays(roots, child, np.arange(len(node_keys)), *arrays, depth)


@dataclass(frozen=True)
class BoostedRegression:
    """Gradient-boosted regression estimator. The fitted model is independent of row order and file layout.

    The initial prediction is the mean label. Each tree is fitted on a new ``row_sample`` fraction of the
    rows, and its leaf values are the mean residuals scaled by ``learning_rate``. A split must reduce the
    sum of squared errors of its sampled rows by ``min_loss_reduction``.
    """

    rounds: int = 10
    depth: int = 8
    learning_rate: float = 0.3
    row_sample: float = 0.6
    min_loss_reduction: float = 0.0
    min_leaf_rows: int = 1
    bins: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.rounds < 1 or not 0 < self.row_sample <= 1:
            raise ValueError(
                "boosting takes at least one round, and a row sample above 0 and up to 1"
            )
        if not 0 <= self.depth <= 30 or self.bins < 2:
            raise ValueError(
                "boosting takes a depth between 0 and 30, and at least two bins"
            )

    def fit(
        self,
        df: DataFrame,
        label: str,
        features: Sequence[str],
        key: Sequence[str] | None = None,
    ) -> BoostedTrees:
        """Fit a model on the rows with a finite ``label``. Raise ``NoTrainingRows`` if there are none.

        Passing a unique ``key`` avoids counting the duplicates of each row.
        """
        train_df = to_labelled_arrays(df, label, features, key)
        agg_exprs = F.count("*"), F.avg("label"), F.min("label"), F.max("label")
        num_rows, base, min_label, max_label = train_df.agg(*agg_exprs).first()
        if not num_rows:
            raise NoTrainingRows(f"no row has a finite {label}")
        checkpoint_root(df.sparkSession)
        seeds = binning.generate_tree_seeds(df.sparkSession, self.seed, self.rounds)
        bins_by_round = self._bins_by_round(train_df, num_rows, len(features), seeds)
        fine_bins = Bins.union(bins_by_round)
        residuals = binning.build_binned_blocks(
            train_df.withColumn("label", F.col("label") - base), num_rows, fine_bins
        )
        model = BoostedTrees(list(features), num_rows, base, [])
        pending_trees = ()
        cached_rdds = [binning.cache_blocks(residuals)]
        # Upper bound on the absolute value of any residual.
        residual_bound = max(max_label - base, base - min_label)
        try:
            for round_idx, (seed, bins) in enumerate(zip(seeds, bins_by_round)):
                if len(pending_trees) == _TREES_PER_UPDATE:
                    residuals, pending_trees = (
                        residuals.map(partial(_update_residuals, pending_trees)),
                        (),
                    )
                    cached_rdds.append(binning.cache_blocks(residuals))
                    if round_idx % _TREES_PER_CHECKPOINT == 0:
                        residuals.checkpoint()
                builder = TreeBuilder(
                    bins,
                    label_quantization_step(
                        residual_bound, num_rows, binning.BLOCK_ROWS
                    ),
                )
                sampler = partial(
                    _sample_block,
                    seed,
                    self.row_sample,
                    pending_trees,
                    bins.locate(fine_bins.edges),
                    builder.unit,
                )
                cached_rdds.append(binning.cache_blocks(residuals.map(sampler)))
                self._grow(builder, cached_rdds[-1])
                cached_rdds.pop().unpersist()
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                model.trees.append(self._listed(builder, model.features))
                pending_trees += (self._steps(builder, fine_bins),)
                residual_bound += np.abs(pending_trees[-1].value).max()
            return model
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _bins_by_round(
        self, train_df: DataFrame, num_rows: int, num_features: int, seeds: list[int]
    ) -> list[Bins]:
        """Compute quantile bins from a separate sample per round, so the ensemble splits finer than one tree."""
        pool_size = binning.EDGE_SAMPLE_ROWS / _EDGE_SAMPLE_FRACTION
        columns, keys = binning.sample_for_bin_edges(
            train_df, pool_size / num_rows, num_features, self.seed
        )
        fraction = min(
            max(self.row_sample, _EDGE_SAMPLE_FRACTION),
            binning.EDGE_SAMPLE_ROWS / max(len(keys), 1),
        )
        # Jitter approximate quantiles; otherwise no round could split within the outermost bins.
        jitter = float(num_rows * self.row_sample > binning.EDGE_SAMPLE_ROWS)
        return [
            Bins.of_quantiles(
                columns[:, _is_sampled(keys, seed, fraction)],
                self.bins,
                jitter * seed / 2**63,
            )
            for seed in seeds
        ]

    def _grow(self, builder: TreeBuilder, sample_rdd: RDD) -> None:
        nodes = builder.roots
        histograms = _compute_level_histograms(sample_rdd, builder, builder.roots, 0)
        builder.weigh_roots(histograms)
        for depth in range(1, self.depth + 1):
            children = builder.split(
                nodes, histograms, self.min_leaf_rows, self.min_loss_reduction
            )
            if depth == self.depth or not len(children):
                break
            # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
            smaller_idx = np.arange(0, len(children), 2) + builder.sums[
                0, children
            ].reshape(-1, 2).argmin(axis=1)
            smaller_histograms = _compute_level_histograms(
                sample_rdd, builder, children[smaller_idx], depth
            )
            histograms = (
                histograms[:, builder.child[nodes] != nodes] - smaller_histograms
            ).repeat(2, axis=1)
            histograms[:, smaller_idx], nodes = smaller_histograms, children

    def _listed(self, builder: TreeBuilder, features: Sequence[str]) -> Tree:
        tree = {}
        node_ids = {0: 1}
        means = builder.routes(self.depth).value.tolist()
        for idx, (child, split_idx, mean) in enumerate(
            zip(builder.child.tolist(), builder.test, means)
        ):
            node_id = node_ids[idx]
            num_rows = int(builder.sums[0, idx])
            if child == idx:
                tree[node_id] = Node(
                    None, None, num_rows, mean, None, self.learning_rate * mean
                )
            else:
                name = features[builder.bins.feature[split_idx]]
                threshold = float(builder.bins.threshold[split_idx])
                tree[node_id] = Node(
                    name, threshold, num_rows, mean, float(builder.saved[idx]), None
                )
                node_ids[child], node_ids[child + 1] = 2 * node_id, 2 * node_id + 1
        return tree

    def _steps(self, builder: TreeBuilder, fine_bins: Bins) -> NodeArrays:
        """Return the tree with values scaled by the learning rate and thresholds mapped to ``fine_bins``."""
        tree = builder.routes(self.depth)
        thresholds = np.concatenate(fine_bins.locate(builder.bins.edges))
        return replace(
            tree, value=self.learning_rate * tree.value, threshold=thresholds
        )


def _is_sampled(keys: np.ndarray, seed: int, share: float) -> np.ndarray:
    return binning.hash_keys(keys, seed, 53) < int(share * 2**53)


def _update_residuals(trees: Sequence[NodeArrays], block: Block) -> Block:
    bin_indices, residuals, *rest = block
    for tree in trees:
        residuals = residuals - next(tree.leaf_values(bin_indices))
    return bin_indices, residuals, *rest


def _sample_block(
    seed: int,
    share: float,
    newest: Sequence[NodeArrays],
    coarser: Sequence[np.ndarray],
    unit: float,
    block: Block,
) -> Block:
    """Sample a block for one round, remap it to that round's bins and quantize its updated residuals."""
    bin_indices, residuals = _update_residuals(
        newest, where(_is_sampled(block[2], seed, share), *block[:2])
    )
    return np.stack(
        [lookup.take(indices) for lookup, indices in zip(coarser, bin_indices)]
    ), np.rint(residuals / unit)


def _compute_level_histograms(
    sample_rdd: RDD, builder: TreeBuilder, nodes: np.ndarray, depth: int
) -> np.ndarray:
    tree = builder.routes(depth)
    slots = builder.slots(nodes)
    widths = builder.bins.widths

    def compute_block_histogram(block: Block) -> np.ndarray:
        bin_indices, residuals = block
        row_slots = slots.take(tree.leaves(bin_indices, 0))
        return histogram(
            widths,
            len(nodes),
            *where(row_slots >= 0, bin_indices, row_slots, residuals),
        )

    return summed_over(sample_rdd, compute_block_histogram)
