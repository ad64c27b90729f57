"""Multiclass gradient-boosted trees with softmax loss, which Spark ML does not provide.

Each boosting round grows one tree per class using Newton steps on histograms of binned features
(Friedman 2001; Chen and Guestrin 2016). Rows with the same combination of bins (a "cell") always get
the same scores, so training runs on class counts pre-aggregated per cell instead of individual rows.

With one or two features those counts form a small joint histogram whose size depends only on the
hyperparameters, and the input is scanned twice in total regardless of its size. With more features
the cells stay in a distributed DataFrame, and each tree level requires one aggregation over it.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.ml.arrays import as_lists, as_matrix
from millrace.ml.features import feature_array, feature_value
from millrace.operators.cleaning import require_columns
from millrace.storage.commits import resolve_published_path, publishing
from millrace.storage.folder import Folder
from millrace.storage.scratch import materialize

MAX_CLASSES = 256
MAX_JOINT_HISTOGRAM = 1 << 22

# Gradients are rounded to fixed-point precision so that their sums are independent of task order.
_FIXED_POINT_SCALE = 2.0**20


@dataclass(frozen=True)
class Trees:
    """One complete binary tree per class, stored by level. Unsplit nodes route all cells left.

    Each level holds the split feature and the last bin of the left child, indexed by class and node.
    """

    levels: list[np.ndarray]
    leaves: np.ndarray | None = None

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return the node each cell reaches after the last split level, indexed by class and cell."""
        if not self.levels:
            return np.zeros((1, len(bins)), np.intp)
        roots = np.arange(self.levels[0].shape[1])[:, None]
        nodes = roots
        row_offsets = np.arange(len(bins)) * bins.shape[1]
        for feature, threshold in self.levels:
            nodes = 2 * nodes + (
                bins.take(row_offsets + feature.take(nodes)) > threshold.take(nodes)
            )
        return nodes - (roots << len(self.levels))

    def scores(self, bins: np.ndarray) -> np.ndarray:
        """Return the trees' score contributions, indexed by cell and class."""
        return np.take_along_axis(self.leaves, self.route(bins), 1).T


@dataclass(frozen=True)
class SoftmaxModel:
    features: list[str]
    classes: list[int]
    edges: list[list[float]]
    rounds: list[Trees]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the highest-scoring class, to a batch or streaming DataFrame."""
        binned_df = _with_bins(df, self.features, self.edges)
        return binned_df.withColumn("prediction", self._stages(last_only=True)[0]).drop(
            "_bins"
        )

    def probabilities(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``class_id``, with the predicted ``probability``."""
        rounds = self.rounds
        num_features = len(self.features)

        def softmax(batch: pa.Array) -> pa.Array:
            bins, row_to_cell = np.unique(
                as_matrix(batch, num_features), axis=0, return_inverse=True
            )
            scores = sum(trees.scores(bins) for trees in rounds)
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            return as_lists(
                (exp_scores / exp_scores.cumsum(axis=1)[:, -1:])[row_to_cell]
            )

        classes = F.lit(self.classes).cast("array<bigint>")
        probs = F.map_from_arrays(
            classes, F.arrow_udf(softmax, "array<double>")("_bins")
        )
        binned_df = _with_bins(df, self.features, self.edges)
        return binned_df.select(
            "*", F.explode_outer(probs).alias("class_id", "probability")
        ).drop("_bins")

    def learning_curve(
        self, df: DataFrame, label: str, group_col: str = "split"
    ) -> DataFrame:
        """Return ``row_count`` and ``errors`` for each ``round_no`` and value of ``group_col``."""
        cells_df = (
            _with_bins(df, self.features, self.edges)
            .groupBy(group_col, label, "_bins")
            .count()
        )
        error_count = F.when(
            F.col("prediction") != F.col(label), F.col("count")
        ).otherwise(0)
        return (
            cells_df.withColumn("stages", self._stages(last_only=False))
            .select(
                group_col,
                label,
                "count",
                F.posexplode_outer("stages").alias("stage", "prediction"),
            )
            .groupBy((F.col("stage") + 1).alias("round_no"), group_col)
            .agg(F.sum("count").alias("row_count"), F.sum(error_count).alias("errors"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        state = {**vars(self), "rounds": [vars(trees) for trees in self.rounds]}
        with publishing(spark, path) as folder:
            model_json = json.dumps(state, default=np.ndarray.tolist)
            Folder(spark, folder).create_text("model.json", model_json)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SoftmaxModel":
        state = json.loads(
            Folder(spark, resolve_published_path(spark, path)).read_text("model.json")
        )
        rounds = [
            Trees(
                [np.array(level) for level in trees["levels"]],
                np.array(trees["leaves"]),
            )
            for trees in state.pop("rounds")
        ]
        return cls(**state, rounds=rounds)

    def _stages(self, last_only: bool) -> Column:
        classes = np.array(self.classes, np.int64)
        rounds = self.rounds
        num_features = len(self.features)
        if not self.classes:
            return F.array(F.lit(None).cast("bigint"))

        def predict_classes(batch: pa.Array) -> pa.Array:
            bins, row_to_cell = np.unique(
                as_matrix(batch, num_features), axis=0, return_inverse=True
            )
            scores, predictions = 0.0, []
            for trees in rounds:
                scores = scores + trees.scores(bins)
                predictions.append(classes[scores.argmax(axis=1)])
            return as_lists(
                np.stack(predictions[-1:] if last_only else predictions, axis=1)[
                    row_to_cell
                ]
            )

        return F.arrow_udf(predict_classes, "array<bigint>")("_bins")


@dataclass(frozen=True)
class SoftmaxBoosting:
    rounds: int = 20
    depth: int = 8
    learning_rate: float = 0.1
    l2_penalty: float = 1.0
    min_child_weight: float = 1.0
    bins: int = 256
    max_joint_histogram: int = MAX_JOINT_HISTOGRAM

    def __post_init__(self):
        if min(self.rounds, self.depth, self.bins - 1) < 1 or self.l2_penalty <= 0:
            raise ValueError(
                "rounds, depth and l2_penalty must be positive, and bins at least 2"
            )

    def fit(
        self,
        df: DataFrame,
        label: str,
        features: Sequence[str],
        classes: Sequence[int] | None = None,
    ) -> SoftmaxModel:
        """Fit a classifier for the integer ``label`` column. Class IDs need not be consecutive.

        Missing features are treated as -1, and ``classes`` defaults to the distinct labels. The model
        does not depend on row order or partitioning.
        """
        return fit_multiple([self], df, label, features, classes)[0]

    def _boost(self, cells: "_Cells | _CellTable") -> list[Trees]:
        rounds = [self._grow(cells)]
        while len(rounds) < self.rounds:
            cells.add(rounds[-1])
            rounds.append(self._grow(cells))
        return rounds

    def _grow(self, cells: "_Cells | _CellTable") -> Trees:
        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.l2_penalty)

        levels = []
        for _ in range(self.depth):
            histogram = cells.histogram(Trees(levels))
            num_features, num_bins = histogram.shape[3:]
            parent = histogram[..., 0, :].sum(axis=-1)
            best_split = np.full(parent.shape[1:], num_bins - 1)
            best_left = parent.copy()
            can_split = parent[1] >= 2 * self.min_child_weight
            left = (
                histogram[:, can_split]
                .cumsum(axis=-1)
                .reshape(2, -1, num_features * num_bins)
            )
            right = parent[:, can_split, None] - left
            gain = (
                score_node(left)
                + score_node(right)
                - score_node(parent[:, can_split, None])
            )
            gain[np.minimum(left[1], right[1]) < self.min_child_weight] = 0
            best_split[can_split] = np.where(
                gain.max(axis=1) > 1e-6, gain.argmax(axis=1), num_bins - 1
            )
            best_left[:, can_split] = left[
                :, np.arange(len(gain)), best_split[can_split]
            ]
            levels.append(np.stack(np.divmod(best_split, num_bins)))
        gradient, hessian = np.stack([best_left, parent - best_left], axis=-1)
        leaf_values = -self.learning_rate * gradient / (hessian + self.l2_penalty)
        return Trees(levels, leaf_values.reshape(len(leaf_values), -1))


def fit_multiple(
    learners: Sequence[SoftmaxBoosting],
    df: DataFrame,
    label: str,
    features: Sequence[str],
    classes: Sequence[int] | None = None,
) -> list[SoftmaxModel]:
    """Fit several learners with the same ``bins``, binning only once. See :meth:`SoftmaxBoosting.fit`."""
    (num_bins,) = {learner.bins for learner in learners}
    require_columns(df, [label, *features])
    df = df.where(column(label).isNotNull())
    classes = distinct_classes(df, label) if classes is None else sorted(classes)
    edges = _compute_bin_edges(df, features, num_bins)
    if not classes:
        return [SoftmaxModel(list(features), classes, edges, []) for _ in learners]
    class_counts = F.array(
        *(F.count_if(column(label) == class_id) for class_id in classes)
    )
    cells_df = (
        _with_bins(df, features, edges)
        .groupBy(F.col("_bins").alias("bins"))
        .agg(class_counts.alias("counts"))
        .withColumn("scores", F.array_repeat(F.lit(0.0), len(classes)))
    )
    shape = len(classes), len(features), max(map(len, edges)) + 1
    is_small = len(classes) * num_bins ** len(features) <= min(
        x.max_joint_histogram for x in learners
    )
    make_cells = (
        partial(_Cells, cells_df.toArrow())
        if is_small
        else partial(_CellTable, cells_df)
    )
    return [
        SoftmaxModel(list(features), classes, edges, x._boost(make_cells(shape)))
        for x in learners
    ]


def count_errors(
    models: Sequence[SoftmaxModel], df: DataFrame, label: str
) -> list[int]:
    """Count misclassified rows in a single pass for each model from one :func:`fit_multiple` call."""
    cells_df = (
        _with_bins(df, models[0].features, models[0].edges)
        .groupBy(label, "_bins")
        .count()
    )
    errors = (
        F.when(model._stages(last_only=True)[0] != F.col(label), F.col("count"))
        for model in models
    )
    return [
        error_count or 0 for error_count in cells_df.agg(*map(F.sum, errors)).first()
    ]


def distinct_classes(df: DataFrame, label: str) -> list[int]:
    """Return the sorted distinct non-null labels. Raise if there are more than ``MAX_CLASSES``."""
    label_rows = (
        df.select(column(label))
        .dropna()
        .distinct()
        .orderBy(column(label))
        .take(MAX_CLASSES + 1)
    )
    if len(label_rows) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    return [row[0] for row in label_rows]


class _Cells:
    """A bounded in-memory batch of cells with their bins, class counts and current scores."""

    def __init__(self, batch: pa.Table | pa.RecordBatch, shape: tuple[int, int, int]):
        num_classes, num_features, self.bin_count = shape
        self.bins = as_matrix(batch["bins"], num_features)
        self.counts = as_matrix(batch["counts"], num_classes)
        self.scores = as_matrix(batch["scores"], num_classes)
        self._terms = None

    def add(self, trees: Trees) -> None:
        self.scores, self._terms = self.scores + trees.scores(self.bins), None

    def histogram(self, trees: Trees) -> np.ndarray:
        """Sum gradients and hessians by class, node of the next level, feature and bin."""
        if self._terms is None:
            self._terms = self._derivatives()
        num_classes = self.counts.shape[1]
        num_nodes = 2 ** len(trees.levels)
        num_features = self.bins.shape[1]
        shape = num_classes, num_nodes, num_features, self.bin_count
        offsets = (
            np.arange(num_classes)[:, None] * num_nodes + trees.route(self.bins)
        ) * np.prod(shape[2:])
        indices = (
            offsets[..., None] + (np.arange(num_features) * self.bin_count + self.bins)
        ).ravel()
        sums = [
            np.bincount(indices, term.repeat(num_features), np.prod(shape))
            for term in self._terms
        ]
        return np.array(sums, float).reshape(2, *shape)

    def _derivatives(self) -> np.ndarray:
        """Return the loss gradient and hessian, summed over each cell's rows, by class and cell."""
        exp_scores = np.exp(self.scores - self.scores.max(axis=1, keepdims=True))
        probs = exp_scores / exp_scores.sum(axis=1, keepdims=True)
        expected_counts = probs * self.counts.sum(axis=1, keepdims=True)
        derivatives = np.array(
            [(expected_counts - self.counts).T, (2 * expected_counts * (1 - probs)).T]
        )
        return np.rint(derivatives * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE


class _CellTable:
    """A distributed table of cells, materialized with updated scores after each boosting round."""

    def __init__(self, table: DataFrame, shape: tuple[int, int, int]):
        self._table = materialize(table)
        self._shape = shape

    def add(self, trees: Trees) -> None:
        shape = self._shape

        def update_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = _Cells(batch, shape)
                cells.add(trees)
                yield batch.drop_columns("scores").append_column(
                    "scores", as_lists(cells.scores)
                )

        self._table = materialize(
            self._table.mapInArrow(update_scores, self._table.schema)
        )

    def histogram(self, trees: Trees) -> np.ndarray:
        shape = num_classes, num_features, num_bins = self._shape
        histogram_shape = 2, num_classes, 2 ** len(trees.levels), num_features, num_bins

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            histograms = (_Cells(batch, shape).histogram(trees) for batch in batches)
            sums = sum(histograms, np.zeros(histogram_shape)).ravel()
            indices = np.flatnonzero(sums)
            yield pa.record_batch({"slot": indices, "part": sums[indices]})

        partial_sums_df = self._table.mapInArrow(
            aggregate_partition, "slot bigint, part double"
        )
        totals = (
            partial_sums_df.groupBy("slot").agg(F.sum("part").alias("total")).toArrow()
        )
        sums = np.zeros(histogram_shape)
        sums.flat[totals["slot"].to_numpy()] = totals["total"].to_numpy()
        return sums


def _compute_bin_edges(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> list[list[float]]:
    """Compute feature quantiles from exact counts of values grouped to about four significant digits.

    A quantile sketch would be just as cheap, but its result depends on row order.
    """
    value = F.col("value")
    counts_df = (
        df.select(F.posexplode(feature_array(features)).alias("feature", "value"))
        .groupBy("feature", F.signum(value), F.floor(F.log(F.abs(value)) * 10_000))
        .agg(F.min(value).alias("value"), F.count("*").alias("size"))
    )
    window = Window.partitionBy("feature")
    preceding_count = F.sum("size").over(window.orderBy("value")) - F.col("size")
    edge_rows = (
        counts_df.withColumn(
            "bin", F.ceil(preceding_count / F.sum("size").over(window) * (num_bins - 1))
        )
        .where(F.col("bin") > 0)
        .groupBy("feature", "bin")
        .agg(F.min(value).alias("edge"))
        .collect()
    )
    return [
        sorted(row.edge for row in edge_rows if row.feature == index) or [0.0]
        for index in range(len(features))
    ]


def _with_bins(
    df: DataFrame, features: Sequence[str], edges: Sequence[list[float]]
) -> DataFrame:
    require_columns(df, features)
    value_cols = [f"_value_{index}" for index in range(len(features))]
    bin_cols = [f"_bin_{index}" for index in range(len(features))]
    bucketizer = Bucketizer(
        splitsArray=[[-np.inf, *splits, np.inf] for splits in edges],
        inputCols=value_cols,
        outputCols=bin_cols,
    )
    binned_df = bucketizer.transform(
        df.withColumns(dict(zip(value_cols, map(feature_value, features))))
    )
    return binned_df.withColumn("_bins", F.array(*bin_cols).cast("array<int>")).drop(
        *value_cols, *bin_cols
    )
