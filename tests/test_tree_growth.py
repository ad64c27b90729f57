"""Test random forests and boosted trees against brute-force results and check their training cost."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from millrace.ml import binning, forest
from millrace.ml.boosting import BoostedRegression
from millrace.ml.saved import load_model
from millrace.ml.trees import RandomForest
from millrace.operators.copies import ROW_KEY, checkpoint_with_row_key
from millrace.plans.trips import fares
from millrace.sources.delimited import write_csv
from tests.support import assert_same_rows, count_jobs, settings

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data with noisy labels so trees grow deep. A third of the rows have identical features."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.uniform(-1, 1, (6000, 3)), columns=FEATURES)
    pdf.iloc[:2000] = 0.25
    pdf["y"] = 3 * pdf.a + pdf.b + rng.normal(size=len(pdf))
    return checkpoint_with_row_key(
        spark.createDataFrame(pdf.reset_index(names="id")), ["id"]
    )[0]


def test_deep_forest_is_compact_and_survives_save_and_load(spark, rows, tmp_path):
    model = RandomForest().fit(rows, "y", FEATURES)
    nodes = model.nodes(spark)
    node_count = sum(size for size, _ in nodes.sizes_by_depth())
    assert node_count > 70_000
    assert (
        sum(getattr(field, "nbytes", 0) for field in vars(nodes).values())
        < 15 * node_count
    )
    model.save(spark, tmp_path)
    assert_same_rows(load_model(spark, tmp_path).predict(rows), model.predict(rows))


def test_forest_predictions_are_independent_of_task_size_and_partitioning(spark, rows):
    def fit_and_predict(train_df, task_rows):
        return (
            RandomForest(trees=2, depth=13, task_rows=task_rows)
            .fit(train_df, "y", FEATURES)
            .predict(rows)
        )

    expected = fit_and_predict(rows, 0).collect()
    assert_same_rows(fit_and_predict(rows, 10_000), expected)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        assert_same_rows(fit_and_predict(rows.repartition(3), 300), expected)


def test_deep_fare_forest_levels_need_no_extra_passes(spark, rows, tmp_path):
    write_csv(rows.select(*FEATURES, F.col("y").alias("fare_amount")), str(tmp_path))

    def count_training_jobs(depth):
        learner = RandomForest(depth=depth)
        return count_jobs(
            spark, lambda: fares.run_fare_forest(spark, str(tmp_path), learner)
        )

    assert count_training_jobs(16) <= count_training_jobs(3) + 2


def test_non_root_forest_passes_aggregate_at_most_half_the_rows(rows, monkeypatch):
    row_counts = []
    original_summed_over = forest.summed_over

    def spy_summed_over(blocks, measure):
        sums = original_summed_over(blocks, measure)
        row_counts.append(sums[0].sum())
        return sums

    monkeypatch.setattr(forest, "summed_over", spy_summed_over)
    RandomForest(trees=3, depth=6, task_rows=100).fit(rows, "y", FEATURES)
    assert len(row_counts) == 6
    assert max(row_counts[1:]) <= row_counts[0] / 2


def test_distributed_and_task_local_training_match_on_wide_levels(rows):
    noiseless_df = rows.withColumn("y", F.expr("a + b + c"))
    distributed_model, task_local_model = (
        RandomForest(trees=2, depth=13, task_rows=task_rows).fit(
            noiseless_df, "y", FEATURES
        )
        for task_rows in (3, 10_000)
    )
    assert distributed_model.ensemble.sizes_by_depth()[10][0] > 600
    assert (
        distributed_model.ensemble.sizes_by_depth()
        == task_local_model.ensemble.sizes_by_depth()
    )
    assert_same_rows(distributed_model.predict(rows), task_local_model.predict(rows))


def test_forest_shuffle_records_scale_with_tasks_not_nodes(rows, monkeypatch):
    shuffles = []
    original_group_by_key = RDD.groupByKey

    def spy_group_by_key(rdd, task_count, *args):
        shuffles.append((rdd.count(), task_count))
        return original_group_by_key(rdd, task_count, *args)

    monkeypatch.setattr(RDD, "groupByKey", spy_group_by_key)
    learner = RandomForest(trees=3, depth=9, task_rows=150)
    learner.fit(rows.coalesce(1), "y", FEATURES)
    ((record_count, task_count),) = shuffles
    assert record_count < task_count + learner.trees


def test_forest_nodes_use_best_split_for_bootstrap_sample(spark, rows):
    learner = RandomForest(trees=2, depth=7, task_rows=500)
    nodes = learner.fit(rows.drop(ROW_KEY), "y", FEATURES, ["id"]).nodes(spark)
    pdf = rows.toPandas()
    feature_values = pdf[FEATURES].to_numpy().T
    labels = pdf.y.to_numpy()
    left_masks = feature_values[nodes.feature] <= nodes.threshold[:, None]
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])

    def compute_sse(weights):
        return (
            weights @ (labels - np.average(labels, weights=weights)) ** 2
            if weights.any()
            else 0
        )

    def check_subtree(node, weights, depth):
        assert nodes.value[node] == pytest.approx(
            np.average(labels, weights=weights), abs=1e-9
        )
        split_errors = [
            compute_sse(weights * mask) + compute_sse(weights * ~mask)
            for mask in left_masks
        ]
        if nodes.child[node] == node:
            assert depth == learner.depth or min(split_errors) == pytest.approx(
                compute_sse(weights)
            )
        else:
            assert split_errors[nodes.test[node]] == pytest.approx(min(split_errors))
            check_subtree(
                nodes.child[node], weights * left_masks[nodes.test[node]], depth + 1
            )
            check_subtree(
                nodes.child[node] + 1,
                weights * ~left_masks[nodes.test[node]],
                depth + 1,
            )

    for root, seed in zip(
        nodes.roots, binning.generate_tree_seeds(spark, learner.seed, learner.trees)
    ):
        sample_weights = poisson_cdf.searchsorted(
            (binning.hash_keys(pdf[ROW_KEY].to_numpy(), seed, 16) + 0.5) / 2**16
        )
        assert (sample_weights.mean(), sample_weights.var()) == pytest.approx(
            (1, 1), abs=0.08
        )
        check_subtree(root, sample_weights, 0)


def test_boosting_runs_one_job_per_tree_level(spark, rows):
    def count_training_jobs(rounds):
        return count_jobs(
            spark, lambda: BoostedRegression(rounds, depth=3).fit(rows, "y", FEATURES)
        )

    assert count_training_jobs(7) <= count_training_jobs(1) + 6 * 3 + 2


def test_boosting_rounds_sample_by_row_key_hash(rows):
    model = BoostedRegression(3, depth=1, seed=7).fit(rows, "y", FEATURES)
    for round_index, tree in enumerate(model.trees):
        row_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"7/{round_index}"), ROW_KEY), 11
        )
        assert tree[1].sample_rows == rows.where(row_hash < int(0.6 * 2**53)).count()


def test_later_boosting_rounds_use_correct_residuals_without_rescanning_input(
    spark, rows
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = rows.mapInArrow(count_rows_read, rows.schema)
    BoostedRegression(1, depth=1).fit(instrumented_df, "y", FEATURES)
    single_round_rows_read = rows_read.value
    model = BoostedRegression(57, depth=1, row_sample=1).fit(
        instrumented_df, "y", FEATURES
    )
    assert rows_read.value == 2 * single_round_rows_read
    root = model.trees[-1][1]
    left_child = model.trees[-1][2]
    staged_df = model.staged_predict(
        rows.where(F.col(root.feature_name) <= root.threshold)
    )
    expected = (
        staged_df.where("round_no = 56")
        .selectExpr("count(*)", "avg(y - prediction)")
        .first()
    )
    assert (left_child.sample_rows, left_child.mean_residual) == pytest.approx(
        expected, abs=1e-9
    )
