"""Tests for the ML learners on small synthetic datasets with known signals."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.ml import metrics
from millrace.ml.boosting import BoostedRegression
from millrace.ml.features import (
    assemble_features,
    feature_array,
    recorded_feature_names,
)
from millrace.ml.roc import with_roc
from millrace.ml.saved import load_model
from millrace.ml.softmax import SoftmaxBoosting, SoftmaxModel
from millrace.ml.training import NoTrainingRows
from millrace.ml.trees import BoostedClassification, RandomForest
from millrace.storage.scratch import materialize
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return data where ``a`` and ``b`` determine target ``y`` and three-class label ``kind``; ``c`` is noise."""
    points = np.random.default_rng(0).uniform(-1, 1, (900, 3)).tolist()
    data = [
        (a, b, c, 3 * a + b, -4 if a < 0 else 7 if b < 0 else 90) for a, b, c in points
    ]
    data += [(None, math.nan, math.inf, 0.0, -4), (0.5, 0.5, 0.5, None, None)]
    return materialize(
        spark.createDataFrame(data, "a double, b double, c double, y double, kind long")
    )


def test_metrics_match_hand_computed_values(spark):
    scored = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "y int, prediction int")
    assert scored.agg(
        metrics.rmse("y"), metrics.r2_score("y")
    ).first() == pytest.approx((1, -0.5))
    assert scored.agg(metrics.r2_score(F.lit(0.1))).first()[0] is None
    assert scored.agg(metrics.error_rate("y", F.lit(2))).first()[0] == pytest.approx(
        2 / 3
    )
    assert scored.limit(0).agg(metrics.error_rate("y")).first()[0] is None


def test_feature_order_is_persisted_with_feature_matrix(spark, rows, tmp_path):
    assemble_features(rows.where("a IS NULL"), "y", ["c", "kind", "a"]).write.parquet(
        f"{tmp_path}/m"
    )
    stored = spark.read.parquet(f"{tmp_path}/m")
    assert recorded_feature_names(stored) == ["c", "kind", "a"]
    assert_same_rows(stored, [(0.0, [-1.0, -4.0, -1.0])])


@pytest.mark.parametrize(
    "learner", [RandomForest(trees=5, depth=5), BoostedRegression(5, depth=4)]
)
def test_regression_is_unchanged_by_repartition_and_save_load(
    spark, rows, learner, tmp_path
):
    model = learner.fit(rows.where("c < 0.5"), "y", ["a", "b"])
    assert (
        model.predict(rows.where("c BETWEEN 0.5 AND 1"))
        .agg(metrics.r2_score("y"))
        .first()[0]
        > 0.9
    )
    learner.fit(rows.where("c < 0.5").repartition(5), "y", ["a", "b"]).save(
        spark, tmp_path
    )
    loaded = load_model(spark, tmp_path)
    assert_same_rows(loaded.predict(rows), model.predict(rows))
    with pytest.raises(ValueError, match="lacks the columns \\['b'\\]"):
        loaded.predict(rows.drop("b"))


def test_each_tree_reduces_residual_by_learning_rate(spark):
    df = spark.range(4).selectExpr(
        "id % 2 AS a", "id div 2 AS b", "10.0D * a + 2 * b AS y"
    )
    # Starting from the mean of 6, the split on a reduces the loss by 100 and each split on b by 2.
    for threshold, expected in [
        (1.9, [4.2, 3.15]),
        (2.1, [4.5, 3.45]),
        (101, [6.0, 6.0]),
    ]:
        learner = BoostedRegression(2, 2, 0.3, 1, min_loss_reduction=threshold)
        staged = learner.fit(df, "y", ["a", "b"]).staged_predict(df.where("y = 0"))
        assert [row.prediction for row in staged.collect()] == pytest.approx(expected)


def test_boosted_node_statistics_match_residuals(rows):
    train_df = rows.dropna()
    model = BoostedRegression(12, 5, row_sample=1, min_loss_reduction=0.05).fit(
        train_df, "y", ["a", "b"]
    )
    pdf = train_df.toPandas()
    residuals = pdf.y - pdf.y.mean()
    for tree in model.trees:
        masks = {1: pdf.y.notna()}
        for idx, node in sorted(tree.items()):
            subset = residuals[masks[idx]]
            assert (node.sample_rows, node.mean_residual) == (
                len(subset),
                pytest.approx(subset.mean(), abs=1e-9),
            )
            if node.feature_name:
                is_left = pdf[node.feature_name] <= node.threshold
                child_masks = masks[2 * idx], masks[2 * idx + 1] = (
                    masks[idx] & is_left,
                    masks[idx] & ~is_left,
                )
                child_loss = sum(
                    residuals[mask].var(ddof=0) * mask.sum() for mask in child_masks
                )
                assert (
                    0.05
                    <= node.loss_reduction
                    == pytest.approx(subset.var(ddof=0) * len(subset) - child_loss)
                )
            else:
                assert node.leaf_value == 0.3 * node.mean_residual
                residuals -= node.leaf_value * masks[idx]
    assert len(model.trees[-1]) > 1
    assert model.predict(train_df).toPandas().prediction.tolist() == pytest.approx(
        list(pdf.y - residuals)
    )


def test_boosting_fits_single_row_despite_empty_subsamples(spark):
    model = BoostedRegression(6).fit(
        spark.range(1).selectExpr("id AS a", "7.0D AS y"), "y", ["a"]
    )
    assert {tree[1].sample_rows for tree in model.trees} == {0, 1}
    assert model.predict(spark.range(1).toDF("a")).first().prediction == 7


@pytest.mark.parametrize(
    "learner", [RandomForest(), BoostedRegression(), BoostedClassification()]
)
def test_fit_raises_without_labelled_rows(rows, learner):
    with pytest.raises(NoTrainingRows):
        learner.fit(rows.where("y IS NULL"), "y", ["a"])


@pytest.mark.parametrize("depth", [0, 2, 5])
def test_truncated_forest_matches_forest_trained_to_same_depth(spark, rows, depth):
    nodes = RandomForest(trees=3, depth=5).fit(rows, "y", ["a", "b"]).nodes(spark)
    truncated_prediction = nodes.means_by_depth(feature_array(["a", "b"]), 2)[depth]
    shallow = RandomForest(trees=3, depth=depth).fit(rows, "y", ["a", "b"])
    assert_same_rows(
        rows.withColumn("prediction", truncated_prediction), shallow.predict(rows)
    )
    assert (
        sum(count for count, _ in nodes.sizes_by_depth()[: depth + 1])
        == shallow.ensemble.totalNumNodes
    )


def test_roc_points_and_auc_match_brute_force(spark):
    rng = np.random.default_rng(0)
    scores = np.round(rng.uniform(0, 1, 600) ** 4, 4).tolist()
    data = [
        (i % 2, bool(rng.uniform() < 0.2 + score), score)
        for i, score in enumerate(scores)
    ]
    data += [(2, True, 1.0), (2, True, 0.0), (3, False, 0.5)]

    def compute_expected(group, threshold):
        by_label = [
            np.array([row[2] for row in data if row[:2] == (group, label)])
            for label in (True, False)
        ]
        tp, fp = (int((values >= threshold).sum()) for values in by_label)
        rates = [
            count / len(values) if len(values) else None
            for count, values in zip((tp, fp), by_label)
        ]
        concordance = (np.sign(by_label[0][:, None] - by_label[1]) + 1) / 2
        return (
            *rates,
            tp / (tp + fp),
            float(concordance.mean()) if concordance.size else None,
        )

    result = with_roc(spark.createDataFrame(data, ["g", "hit", "p"]), ["g"], "hit", "p")
    assert_same_rows(
        result, [(*row, *compute_expected(row[0], row[2])) for row in data]
    )


def test_classifier_final_stage_matches_predict(rows):
    labelled = rows.withColumn("hit", (F.col("y") > 0).cast("int"))
    model = BoostedClassification(rounds=3, depth=2).fit(labelled, "hit", ["a", "b"])
    final_stage = model.staged_predict(labelled).where("round_no = 3")
    columns = "a", "probability", "prediction"
    assert_same_rows(
        final_stage.select(*columns), model.predict(labelled).select(*columns)
    )


def test_first_softmax_round_takes_newton_step(spark):
    binary_df = spark.range(20).selectExpr("id % 2 AS x", "id % 2 AS kind")
    model = SoftmaxBoosting(rounds=1, depth=1).fit(binary_df, "kind", ["x"])
    step = 0.1 * (10 * 0.5) / (10 * 0.5 + 1)
    assert model.rounds[0].leaves == pytest.approx(
        np.array([[step, -step], [-step, step]])
    )


def test_softmax_supports_arbitrary_class_ids_and_save_load(spark, rows, tmp_path):
    examples = rows.dropna(subset="kind").withColumn(
        "split", F.expr("IF(c < 0.5, 'train', 'test')")
    )
    SoftmaxBoosting(5, 3).fit(rows.where("c < 0.5"), "kind", ["a", "b"]).save(
        spark, tmp_path
    )
    model = SoftmaxModel.load(spark, tmp_path)
    assert model.classes == [-4, 7, 90]
    errors = (
        model.predict(examples)
        .groupBy("split")
        .agg(F.count("*"), metrics.error_count("kind"))
    )
    assert all(error_count < 0.03 * count for _, count, error_count in errors.collect())
    curve = model.learning_curve(examples, "kind")
    assert_same_rows(curve.where("round_no = 5").drop("round_no"), errors)


def test_distributed_softmax_training_builds_same_trees(rows):
    def fit_trees(df, limit):
        learner = SoftmaxBoosting(rounds=3, depth=2, bins=16, max_joint_histogram=limit)
        rounds = learner.fit(df, "kind", ["a", "b", "c"]).rounds
        return [
            ([level.tolist() for level in trees.levels], trees.leaves.tolist())
            for trees in rounds
        ]

    assert fit_trees(rows.repartition(7), limit=0) == fit_trees(rows, limit=10**6)
