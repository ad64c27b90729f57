"""Classify devices into categories using only their hourly packet and byte counts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml import metrics
from millrace.ml.roc import with_roc
from millrace.ml.softmax import (
    SoftmaxBoosting,
    SoftmaxModel,
    count_errors,
    distinct_classes,
    fit_multiple,
)
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ranking import number_rows
from millrace.operators.split import TEST, TRAIN, split_bernoulli, get_training_rows
from millrace.plans.network.endpoints import (
    CATEGORY_COL,
    ENDPOINT_INPUTS,
    UNSET_MARKER,
    profile_endpoints,
)
from millrace.plans.network.traffic import (
    DEVICE_HOUR_KEY,
    HOUR_COL,
    aggregate_hourly_traffic,
    get_categorized_devices,
    counter_sums,
    device_hours,
    explode_bin_widths,
)
from millrace.sources.network import load_device_labels, read_flow_logs
from millrace.sources.text import Source, open_files
from millrace.storage.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("pkts", "ip_bytes")
TRAIN_FRACTION = 0.7

_VALIDATION_SCHEMA = (
    "max_depth int, learning_rate_percent int, fold int, train_rows bigint, test_rows bigint, errors bigint,"
    " cv_error double, is_best boolean"
)


@dataclass(frozen=True)
class DeviceClassification:
    """The model, the device-hours with ``split`` and ``prediction``, and the run's reports."""

    model: SoftmaxModel
    scored: DataFrame
    null_profile: DataFrame
    learning_curve: DataFrame
    categories: int
    train_rows: int
    test_rows: int
    error_rate: float | None


def build_device_examples(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """The device-hours, each drawn on its own for training or test."""
    return split_bernoulli(device_hours(flows, labels), DEVICE_HOUR_KEY, TRAIN_FRACTION)


def fit_classifier(
    flows: DataFrame, labels: DataFrame, estimator: SoftmaxBoosting = SoftmaxBoosting()
) -> tuple[SoftmaxModel, DataFrame]:
    """Fit a model for all categories in ``labels`` on the training split; return it with the materialized examples."""
    examples = materialize(build_device_examples(flows, labels))
    classes = distinct_classes(labels, CATEGORY_COL)
    return (
        estimator.fit(get_training_rows(examples), CATEGORY_COL, FEATURES, classes),
        examples,
    )


def compute_error_curve(model: SoftmaxModel, examples: DataFrame) -> DataFrame:
    """Compute ``errors`` and ``error_rate`` for each split after every boosting round."""
    curve = model.learning_curve(examples, CATEGORY_COL)
    return curve.withColumn("error_rate", F.col("errors") / F.col("row_count"))


def run_device_classification(
    spark: SparkSession,
    source: Source,
    labels: DataFrame | str,
    estimator: SoftmaxBoosting = SoftmaxBoosting(),
) -> DeviceClassification:
    """Train and evaluate the classifier on connection logs; ``labels`` is a DataFrame or a CSV path."""
    labels = load_device_labels(spark, labels)
    flows = materialize(read_flow_logs(open_files(spark, source), ENDPOINT_INPUTS))
    null_profile = materialize(profile_endpoints(flows, labels))
    for row in null_profile.collect():
        log.info(
            "%s: %d nulls, %d after filling",
            row.column_name,
            row.nulls_before,
            row.nulls_after,
        )
    model, examples = fit_classifier(flows, labels, estimator)
    curve = materialize(compute_error_curve(model, examples))
    split_sizes = {TRAIN: 0, TEST: 0}
    error_rates = {TEST: None}
    for row in sorted(curve.collect()):
        log.info(
            "after %d rounds the %s error is %.4f",
            row.round_no,
            row.split,
            row.error_rate,
        )
        split_sizes[row.split], error_rates[row.split] = row.row_count, row.error_rate
    log.info(
        "%d categories, device-hours %s, test error %s",
        len(model.classes),
        split_sizes,
        error_rates[TEST],
    )
    return DeviceClassification(
        model=model,
        scored=model.predict(examples),
        null_profile=null_profile,
        learning_curve=curve,
        categories=len(model.classes),
        train_rows=split_sizes[TRAIN],
        test_rows=split_sizes[TEST],
        error_rate=error_rates[TEST],
    )


def compute_errors_by_bin_width(
    flows: DataFrame,
    labels: DataFrame,
    widths: Sequence[int] = (3600, 21600, 86400),
    estimator: SoftmaxBoosting = SoftmaxBoosting(),
) -> DataFrame:
    """Train one model per bin width and report test errors by category. Widths must be multiples of an hour."""
    group_keys = ["bin_seconds", *DEVICE_HOUR_KEY]
    binned_traffic = (
        explode_bin_widths(device_hours(flows, labels), HOUR_COL, 3600, widths)
        .groupBy(*group_keys, CATEGORY_COL)
        .agg(*counter_sums(FEATURES).values())
    )
    examples = materialize(
        split_bernoulli(binned_traffic, DEVICE_HOUR_KEY, TRAIN_FRACTION).drop(
            *DEVICE_HOUR_KEY
        )
    )
    classes = distinct_classes(labels, CATEGORY_COL)

    def fit_and_predict(width: int) -> DataFrame:
        width_examples = examples.where(F.col("bin_seconds") == width)
        return estimator.fit(
            get_training_rows(width_examples), CATEGORY_COL, FEATURES, classes
        ).predict(width_examples)

    test_prediction = F.when(F.col("split") == TEST, F.col("prediction"))
    return (
        reduce(DataFrame.unionByName, map(fit_and_predict, widths))
        .groupBy("bin_seconds", CATEGORY_COL)
        .agg(
            F.count("*").alias("device_bins"),
            F.count(test_prediction).alias("test_rows"),
            metrics.error_count(CATEGORY_COL, test_prediction).alias("errors"),
        )
        .withColumn("error_rate", F.try_divide("errors", "test_rows"))
    )


def select_model(
    flows: DataFrame,
    labels: DataFrame,
    model_path: str,
    depths: Sequence[int] = (2, 4, 8),
    learning_rates_percent: Sequence[int] = (10, 30),
    num_folds: int = 3,
) -> DataFrame:
    """Cross-validate every depth and learning rate; train the best on all device-hours and save it.

    Whole devices are dealt to the folds in turn, by category and then address, so a model is tested on
    devices that it has not seen. Gives one row per setting and fold. Ties go to the smaller depth, then
    rate. With fewer devices than folds there are no rows, and no model is saved.
    """
    spark = flows.sparkSession
    hourly_traffic = materialize(device_hours(flows, labels))
    devices = hourly_traffic.select(
        CATEGORY_COL, "mac", F.lit(0).alias("everything")
    ).distinct()
    ranked_devices = number_rows(devices, "everything", [CATEGORY_COL, "mac"], "turn")
    examples = size_aware_lookup_join(
        hourly_traffic,
        ranked_devices.select("mac", (F.col("turn") % num_folds + 1).alias("fold")),
        ["mac"],
    )
    fold_sizes = dict(examples.groupBy("fold").count().collect())
    if len(fold_sizes) < num_folds:
        return spark.createDataFrame([], _VALIDATION_SCHEMA)
    param_grid = sorted(set(product(depths, learning_rates_percent)))
    classes = distinct_classes(hourly_traffic, CATEGORY_COL)
    estimators = [
        SoftmaxBoosting(depth=depth, learning_rate=rate / 100)
        for depth, rate in param_grid
    ]

    def evaluate_fold(fold: int) -> list[int]:
        is_held_out = F.col("fold") == fold
        models = fit_multiple(
            estimators, examples.where(~is_held_out), CATEGORY_COL, FEATURES, classes
        )
        return count_errors(models, examples.where(is_held_out), CATEGORY_COL)

    errors_by_fold = {fold: evaluate_fold(fold) for fold in sorted(fold_sizes)}
    total_rows = sum(fold_sizes.values())
    total_errors = [
        sum(estimator_errors) for estimator_errors in zip(*errors_by_fold.values())
    ]
    best_index = total_errors.index(min(total_errors))
    estimators[best_index].fit(hourly_traffic, CATEGORY_COL, FEATURES, classes).save(
        spark, model_path
    )
    report_rows = [
        (
            *params,
            fold,
            total_rows - fold_sizes[fold],
            fold_sizes[fold],
            fold_errors[i],
            total_errors[i] / total_rows,
            i == best_index,
        )
        for i, params in enumerate(param_grid)
        for fold, fold_errors in errors_by_fold.items()
    ]
    return spark.createDataFrame(report_rows, _VALIDATION_SCHEMA)


def compute_roc_curves(
    flows: DataFrame, labels: DataFrame, estimator: SoftmaxBoosting = SoftmaxBoosting()
) -> DataFrame:
    """Return the predicted probability and ROC point for each device-hour and category.

    One-vs-rest curves are computed per split. The result is empty if there are no training rows.
    """
    examples = materialize(build_device_examples(flows, labels))
    if get_training_rows(examples).isEmpty():
        examples = examples.limit(0)
    model = estimator.fit(
        get_training_rows(examples),
        CATEGORY_COL,
        FEATURES,
        distinct_classes(examples, CATEGORY_COL),
    )
    is_positive = (F.col("class_id") == F.col(CATEGORY_COL)).alias("is_positive")
    scored = model.probabilities(examples).select(
        *DEVICE_HOUR_KEY, "class_id", is_positive, "split", "probability"
    )
    return with_roc(
        materialize(scored), ["split", "class_id"], "is_positive", "probability"
    )


def suggest_categories(
    flows: DataFrame, labels: DataFrame, estimator: SoftmaxBoosting = SoftmaxBoosting()
) -> DataFrame:
    """Suggest a category for each uncategorized MAC address using its most frequent hourly prediction."""
    traffic_with_mac = aggregate_hourly_traffic(flows).where(
        F.col("mac") != UNSET_MARKER
    )
    hourly_traffic = materialize(
        traffic_with_mac.join(get_categorized_devices(labels), "mac", "left")
    )
    model = estimator.fit(
        hourly_traffic, CATEGORY_COL, FEATURES, distinct_classes(labels, CATEGORY_COL)
    )
    top_vote = F.min(F.struct(-F.col("hours"), "prediction"))
    return (
        model.predict(hourly_traffic.where(F.col(CATEGORY_COL).isNull()))
        .groupBy("mac", "prediction")
        .agg(F.count("*").alias("hours"), *counter_sums(FEATURES).values())
        .groupBy("mac")
        .agg(
            F.sum("hours").alias("device_hours"),
            *counter_sums(FEATURES).values(),
            top_vote["prediction"].alias("predicted_category_id"),
            F.max("hours").alias("votes"),
        )
    )
