"""Training, evaluation and batch scoring of fare models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml import metrics
from millrace.ml.boosting import BoostedRegression, BoostedTrees
from millrace.ml.features import feature_array, feature_names
from millrace.ml.forest import Forest, RandomForest
from millrace.ml.saved import load_model
from millrace.ml.training import NoTrainingRows
from millrace.operators.copies import ROW_KEY, checkpoint_with_row_key
from millrace.operators.profile import RowCounter
from millrace.operators.split import (
    TEST,
    TRAIN,
    get_test_rows,
    split_exact,
    get_training_rows,
)
from millrace.plans.trips.features import (
    CORE_COLUMNS,
    EXPORT_FEATURES,
    FARE_COL,
    FARE_FEATURES,
    PICKUP,
    add_full_features,
    build_fare_examples,
    split_by_day_of_month,
    filter_valid_trips,
)
from millrace.plans.trips.reports import hourly_fares
from millrace.sources.delimited import read_uniform_csv
from millrace.sources.text import Source, open_files
from millrace.sources.trips import (
    Months,
    filter_files_by_month,
    read_conformed_trips,
    read_trips,
)
from millrace.storage.commits import publish_table

log = logging.getLogger(__name__)

# These billing columns leak the target and are not available at pickup time.
MONEY_FEATURES = ("extra", "tip_amount", "total_amount")

HOLDOUT_LEARNER = BoostedRegression(rounds=100, min_loss_reduction=1)

Learner = BoostedRegression | RandomForest
FareModel = BoostedTrees | Forest


@dataclass(frozen=True)
class FareEvaluation:
    """A fitted model, its test metrics, and all rows with ``split`` and ``prediction`` columns."""

    model: FareModel
    scored: DataFrame
    train_rows: int
    test_rows: int
    rmse: float | None
    r2: float | None
    rows_read: int | None = None
    rows_kept: int | None = None
    hourly_fares: DataFrame | None = None
    rejected_files: DataFrame | None = None
    rejected_folder: str | None = None


@dataclass(frozen=True)
class TreeExport:
    """The published tree table and the test RMSE of the model reloaded from it."""

    trees: DataFrame
    rmse: float | None


def evaluate(
    examples: DataFrame, feature_cols: Sequence[str], learner: Learner
) -> FareEvaluation:
    """Fit a model on the training split of ``examples`` and evaluate it on the test split."""
    model = learner.fit(get_training_rows(examples), FARE_COL, feature_cols)
    scored = model.predict(examples).drop(ROW_KEY)
    metric_aggs = F.count("*"), metrics.rmse(FARE_COL), metrics.r2_score(FARE_COL)
    test_rows, rmse, r2 = get_test_rows(scored).agg(*metric_aggs).first()
    log.info(
        "%d training and %d test trips: rmse %s, r2 %s",
        model.train_rows,
        test_rows,
        rmse,
        r2,
    )
    return FareEvaluation(model, scored, model.train_rows, test_rows, rmse, r2)


def run_fare_forest(
    spark: SparkSession, export_path: str, learner: RandomForest = RandomForest()
) -> FareEvaluation:
    """Fit a random forest on 75 percent of a trip feature export, read as 32-bit floats."""
    trips = read_uniform_csv(spark, export_path, "float")
    keyed_df, _ = checkpoint_with_row_key(trips, work_per_row=learner.trees_per_pass)
    return evaluate(
        split_exact(keyed_df, [ROW_KEY]).rows,
        feature_names(trips, exclude=[FARE_COL]),
        learner,
    )


def run_fare_boosted(
    spark: SparkSession,
    data: Source,
    months: Months | None = None,
    include_billing: bool = True,
    legacy_weekday: bool = False,
    learner: Learner = BoostedRegression(min_loss_reduction=1),
) -> FareEvaluation:
    """Compute hourly mean fares from trip files and fit boosted trees on a random 75 percent split.

    Set ``include_billing`` to False to train a model that can be used before the bill is known.
    """
    billing_cols = MONEY_FEATURES if include_billing else ()
    trips = read_trips(
        filter_files_by_month(open_files(spark, data), months),
        [*CORE_COLUMNS, *billing_cols],
    )
    valid, counts = _clean_and_checkpoint(trips)
    examples = add_full_features(split_exact(valid, [ROW_KEY]).rows, legacy_weekday)
    features = sorted({*FARE_FEATURES, *billing_cols} - {"is_weekend"})
    return replace(
        evaluate(examples, features, learner),
        **counts,
        hourly_fares=hourly_fares(valid),
    )


def run_fare_holdout(
    spark: SparkSession,
    data: Source,
    months: Months | None = None,
    legacy_weekday: bool = False,
    learner: Learner = HOLDOUT_LEARNER,
    rejected: str | None = None,
) -> FareEvaluation:
    """Conform trip files by their headers, then train and evaluate with a day-of-month holdout.

    Files that cannot be conformed are reported at ``rejected``, by default under the checkpoint directory.
    """
    trips = read_conformed_trips(filter_files_by_month(open_files(spark, data), months))
    rejections = {
        "rejected_files": trips.rejected,
        "rejected_folder": trips.report_rejected(rejected),
    }
    valid, counts = _clean_and_checkpoint(trips.rows)
    examples = split_by_day_of_month(add_full_features(valid, legacy_weekday))
    return replace(evaluate(examples, FARE_FEATURES, learner), **counts, **rejections)


def learning_curve(
    trips: DataFrame, learner: BoostedRegression = BoostedRegression()
) -> DataFrame:
    """Compute train and test ``rmse`` after each boosting round, scoring all rounds in one pass."""
    examples = build_fare_examples(trips)
    model = learner.fit(
        get_training_rows(examples), FARE_COL, FARE_FEATURES, _get_key_columns(trips)
    )
    return (
        model.staged_predict(examples)
        .groupBy("round_no", "split")
        .agg(F.count("*").alias("row_count"), metrics.rmse(FARE_COL).alias("rmse"))
    )


def export_trees(
    trips: DataFrame, output: str, learner: BoostedRegression = HOLDOUT_LEARNER
) -> TreeExport:
    """Fit boosted trees, publish them as a table and evaluate the reloaded model on the holdout days.

    The table makes every node value and split auditable, and lets any system that can traverse a
    tree score trips.
    """
    examples = build_fare_examples(trips)
    model = learner.fit(
        get_training_rows(examples), FARE_COL, FARE_FEATURES, _get_key_columns(trips)
    )
    trees = publish_table(
        model.to_table(trips.sparkSession).withColumnRenamed("base", "base_fare"),
        output,
    )
    reloaded_model = BoostedTrees.from_table(
        trees.withColumnRenamed("base_fare", "base"), FARE_FEATURES
    )
    (rmse,) = (
        reloaded_model.predict(get_test_rows(examples))
        .agg(metrics.rmse(FARE_COL))
        .first()
    )
    log.info("the exported trees have a test rmse of %s", rmse)
    return TreeExport(trees, rmse)


def evaluate_forest_by_depth(
    trips: DataFrame, learner: RandomForest = RandomForest()
) -> DataFrame:
    """Return a forest's node and leaf counts per ``depth``, and its R-squared when truncated there.

    The forest is trained on the export features of a random 75 percent split. All depths are scored
    in one pass.
    """
    keys = _get_key_columns(trips)
    valid = add_full_features(filter_valid_trips(trips)).select(
        *(keys or ()), FARE_COL, *EXPORT_FEATURES
    )
    splits = split_exact(
        checkpoint_with_row_key(valid, keys, learner.trees_per_pass)[0], [ROW_KEY]
    )
    nodes = learner.fit(
        get_training_rows(splits.rows), FARE_COL, EXPORT_FEATURES
    ).nodes(trips.sparkSession)
    depth_preds = nodes.means_by_depth(
        feature_array(EXPORT_FEATURES), len(EXPORT_FEATURES)
    )
    sizes = F.lit([list(size) for size in nodes.sizes_by_depth()])[F.col("depth")].cast(
        "array<bigint>"
    )
    split_masks = {split: F.col("split") == split for split in (TRAIN, TEST)}
    split_preds = {
        split: F.when(mask, F.col("prediction")) for split, mask in split_masks.items()
    }
    return (
        splits.rows.select(
            "split",
            FARE_COL,
            F.posexplode_outer(depth_preds).alias("depth", "prediction"),
        )
        .groupBy("depth")
        .agg(
            *(
                F.count_if(mask).alias(f"{split}_rows")
                for split, mask in split_masks.items()
            ),
            sizes[0].alias("nodes"),
            sizes[1].alias("leaves"),
            *(
                metrics.r2_score(FARE_COL, pred).alias(f"{split}_r2")
                for split, pred in split_preds.items()
            ),
        )
    )


def predict_hourly_mean(trips: DataFrame) -> DataFrame:
    """Predict the mean training fare for each pickup hour, as a baseline for the fare models.

    Hours with no training trips fall back to the global mean. Returns no rows if the training split
    is empty.
    """
    examples = split_by_day_of_month(filter_valid_trips(trips)).withColumn(
        "hour", F.hour(PICKUP)
    )
    means = dict(
        get_training_rows(examples).rollup("hour").agg(F.avg(FARE_COL)).collect()
    )
    hourly_means = F.lit([means.get(hour, means.get(None)) for hour in range(24)]).cast(
        "array<double>"
    )
    return examples.where(F.lit(bool(means))).withColumn(
        "prediction", hourly_means[F.col("hour")]
    )


def compute_baseline_metrics(trips: DataFrame) -> DataFrame:
    """Compute ``rmse`` and ``r2`` of :func:`predict_hourly_mean` for each split."""
    return (
        predict_hourly_mean(trips)
        .groupBy("split")
        .agg(
            F.count("*").alias("trip_count"),
            metrics.rmse(FARE_COL).alias("rmse"),
            metrics.r2_score(FARE_COL).alias("r2"),
        )
    )


def train_fare_model(
    trips: DataFrame,
    model_path: str,
    hold_out: bool = False,
    learner: Learner = BoostedRegression(),
) -> FareModel:
    """Fit a model on the valid trips and save it. With ``hold_out``, fit on the training split only."""
    examples = build_fare_examples(trips)
    keys = _get_key_columns(trips)
    model = learner.fit(
        get_training_rows(examples) if hold_out else examples,
        FARE_COL,
        FARE_FEATURES,
        keys,
    )
    model.save(trips.sparkSession, model_path)
    return model


def score_trip_files(
    spark: SparkSession,
    data: Source,
    model_path: str,
    output: str,
    months: Months | None = None,
) -> DataFrame:
    """Score landed trip files with a saved model and publish the predictions.

    Only valid trips with a pickup time are scored. Files that cannot be conformed are reported in
    the ``rejected`` subdirectory of ``output``.
    """
    trips = read_conformed_trips(filter_files_by_month(open_files(spark, data), months))
    trips.report_rejected(f"{output}/rejected")
    scored = load_model(spark, model_path).predict(build_fare_examples(trips.rows))
    return publish_table(scored.select(*CORE_COLUMNS, "prediction"), output)


def _get_key_columns(trips: DataFrame) -> list[str] | None:
    return ["trip_id"] if "trip_id" in trips.columns else None


def _clean_and_checkpoint(trips: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint the valid trips with a row key so that the source text is parsed only once.

    Also returns the row counts before and after filtering.
    """
    input_counter = RowCounter()
    valid, valid_count = checkpoint_with_row_key(
        filter_valid_trips(input_counter.watch(trips))
    )
    if not valid_count:
        raise NoTrainingRows("no trip is valid")
    log.info("kept %d of %d trips", valid_count, input_counter.count)
    return valid, {"rows_read": input_counter.count, "rows_kept": valid_count}
