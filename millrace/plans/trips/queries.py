"""Queries that run the trip jobs and reports against the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import calendar
from millrace.ml import metrics
from millrace.ml.boosting import TREE_TABLE_SCHEMA, BoostedRegression
from millrace.ml.forest import RandomForest
from millrace.ml.training import empty_if_no_training_rows
from millrace.operators import profile, split
from millrace.plans.trips import fares, features, reports
from millrace.plans.trips.archive import TripArchive
from millrace.plans.trips.export import run_trip_etl
from millrace.plans.trips.features import (
    CORE_COLUMNS,
    DROPOFF,
    EXPORT_FEATURES,
    EXPORT_SCHEMA,
    FARE_COL,
    FARE_FEATURES,
    PICKUP,
)
from millrace.plans.trips.hotspots import find_hotspots
from millrace.sources.delimited import read_csv, write_csv
from millrace.sources.tables import read_line_table, read_table
from millrace.sources.text import TextFiles
from millrace.storage.scratch import scratch_path

_SCORED_TRIPS = "trip_id bigint, split string, fare_amount double, prediction double"
_TIMES = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
_TESTED = "split string, prediction double, r2 double"


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose fare, passenger count and coordinates are within bounds."""
    return features.filter_valid_trips(_read_trips(spark, data_dir))


def trip_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips rejected by each validation rule."""
    return profile.count_rule_results(
        _read_trips(spark, data_dir), features.TRIP_BOUNDS
    )


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return a deterministic preview of the first ``count`` valid trips by ``trip_id``."""
    return filter_outliers(spark, data_dir).orderBy("trip_id").limit(count)


def trip_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date parts and grid cells to the valid trips and drop their timestamps."""
    return features.add_basic_features(filter_outliers(spark, data_dir)).drop(
        PICKUP, DROPOFF
    )


def trip_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips with calendar, duration, grid, distance and weekend features."""
    return features.add_full_features(filter_outliers(spark, data_dir)).drop(
        PICKUP, DROPOFF
    )


def weekday_both_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's correct weekday and the legacy value used in older feature tables."""
    weekday = calendar.day_of_week(PICKUP)
    legacy_weekday = calendar.legacy_day_of_week(PICKUP)
    return _read_trips(spark, data_dir).select(
        "trip_id",
        weekday.alias("day_of_week"),
        calendar.is_weekend(weekday).alias("is_weekend"),
        legacy_weekday.alias("legacy_day_of_week"),
        calendar.is_weekend(legacy_weekday).alias("legacy_is_weekend"),
    )


def mean_fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare for each hour of the day."""
    return reports.hourly_fares(_read_trips(spark, data_dir))


def pickup_cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and mean fare by pickup cell, weekend flag and hour."""
    return reports.aggregate_cell_demand(_read_trips(spark, data_dir))


def cell_route_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean fare, distance and travel time between grid cells."""
    return reports.aggregate_route_fares(_read_trips(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-density pickup cells into hotspots."""
    return find_hotspots(_read_trips(spark, data_dir))


def feature_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 16 quantile bins for each exported feature."""
    return profile.compute_quantile_edges(
        trip_features_basic(spark, data_dir), EXPORT_FEATURES
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export features from the trips table as CSV and read them back."""
    export_path = scratch_path(spark, "trip-export")
    write_csv(features.export_features(_read_trips(spark, data_dir)), export_path)
    return read_csv(spark, export_path, EXPORT_SCHEMA)


def trip_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export features from the landed trip files as CSV and read them back."""
    return run_trip_etl(
        spark, _read_landed_files(spark, data_dir), scratch_path(spark, "trip-export")
    ).rows


def trip_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half the files into an archive, incrementally load the rest and summarize its contents."""
    files = _read_landed_files(spark, data_dir)
    archive = TripArchive(spark, scratch_path(spark, "trips"))
    archive.load(files, max_files=files.paths.count() // 2)
    archive.load(files)
    return archive.contents()


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split all trips, assigning exactly 75 percent to training."""
    result = split.split_exact(
        _read_trips(spark, data_dir).select("trip_id"), ["trip_id"]
    )
    sizes = {"train_rows": result.train_rows, "test_rows": result.test_rows}
    return result.rows.withColumns(
        {name: F.lit(size).cast("bigint") for name, size in sizes.items()}
    )


def split_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trips that have a pickup time, holding out day 25 onward of each month."""
    return features.split_by_day_of_month(_read_trips(spark, data_dir)).select(
        "trip_id", "split"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled fare matrix, with the feature order in the ``features`` column metadata."""
    return features.build_fare_matrix(_read_trips(spark, data_dir))


def fare_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared of the hourly mean baseline for each split."""
    return fares.compute_baseline_metrics(_read_trips(spark, data_dir))


def baseline_r2_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared of the hourly mean baseline for each month."""
    scored = fares.predict_hourly_mean(_read_trips(spark, data_dir))
    month = F.trunc(F.col(PICKUP).cast("date"), "month").alias("month")
    return scored.groupBy(month).agg(metrics.r2_score(FARE_COL).alias("r2"))


def baseline_rmse_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE of the hourly mean baseline for each rate code."""
    scored = fares.predict_hourly_mean(_read_trips(spark, data_dir))
    return scored.groupBy("rate_code").agg(metrics.rmse(FARE_COL).alias("rmse"))


@empty_if_no_training_rows(_SCORED_TRIPS)
def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on a random 75 percent split and predict fares for all valid trips."""
    examples = split.split_exact(trip_features_basic(spark, data_dir), ["trip_id"]).rows
    model = RandomForest().fit(
        split.get_training_rows(examples), FARE_COL, EXPORT_FEATURES, ["trip_id"]
    )
    return model.predict(examples).select("trip_id", "split", FARE_COL, "prediction")


@empty_if_no_training_rows(_SCORED_TRIPS)
def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with a day-of-month holdout and score all valid trips with a pickup time."""
    examples = features.build_fare_examples(_read_trips(spark, data_dir))
    model = BoostedRegression().fit(
        split.get_training_rows(examples), FARE_COL, FARE_FEATURES, ["trip_id"]
    )
    return model.predict(examples).select("trip_id", "split", FARE_COL, "prediction")


@empty_if_no_training_rows(
    "".join(f"{name} float, " for name in EXPORT_SCHEMA) + _TESTED
)
def fare_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported trips with random forest predictions and the test R-squared."""
    export_path = scratch_path(spark, "trip-export")
    run_trip_etl(spark, _read_landed_files(spark, data_dir), export_path)
    result = fares.run_fare_forest(spark, export_path)
    return result.scored.withColumn("r2", _double_literal(result.r2))


@empty_if_no_training_rows(
    f"{PICKUP} timestamp_ntz, {FARE_COL} double, diff bigint, h_distance float, day_of_week float, {_TESTED}"
)
def fare_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid landed trips with boosted tree predictions and the test R-squared."""
    result = fares.run_fare_boosted(spark, _read_landed_files(spark, data_dir))
    output_cols = (
        PICKUP,
        FARE_COL,
        "diff",
        "h_distance",
        "day_of_week",
        "split",
        "prediction",
    )
    return result.scored.select(*output_cols, _double_literal(result.r2).alias("r2"))


@empty_if_no_training_rows(
    f"{_TIMES}, {FARE_COL} float, train_rows bigint, prediction double, squared_error double, rmse double"
)
def fare_boosted_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 boosted trees and return their prediction errors on the day-of-month holdout."""
    result = fares.run_fare_holdout(spark, _read_landed_files(spark, data_dir))
    return split.get_test_rows(result.scored).select(
        PICKUP,
        DROPOFF,
        FARE_COL,
        F.lit(result.train_rows).cast("bigint").alias("train_rows"),
        "prediction",
        metrics.squared_error(FARE_COL).alias("squared_error"),
        _double_literal(result.rmse).alias("rmse"),
    )


@empty_if_no_training_rows("round_no int, split string, row_count bigint, rmse double")
def fare_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test RMSE of the fare model after each boosting round."""
    return fares.learning_curve(_read_trips(spark, data_dir))


@empty_if_no_training_rows(
    f"{_TIMES}, trip_distance float, {FARE_COL} float, prediction double"
)
def fare_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the trips table, save it and use it to score the landed trip files."""
    model_path = scratch_path(spark, "fare-model")
    output = scratch_path(spark, "scored-trips")
    fares.train_fare_model(_read_trips(spark, data_dir), model_path)
    scored = fares.score_trip_files(
        spark, _read_landed_files(spark, data_dir), model_path, output
    )
    return scored.select(PICKUP, DROPOFF, "trip_distance", FARE_COL, "prediction")


@empty_if_no_training_rows(TREE_TABLE_SCHEMA.replace("base", "base_fare"))
def fare_tree_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 100 boosted fare trees as a node table for auditing and external scoring."""
    return fares.export_trees(
        _read_trips(spark, data_dir), scratch_path(spark, "fare-trees")
    ).trees


@empty_if_no_training_rows(
    "depth int, train_rows long, test_rows long, nodes long, leaves long, train_r2 double, test_r2 double"
)
def fare_forest_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report node counts, leaf counts and R-squared at each depth of the full-depth fare forest."""
    return fares.evaluate_forest_by_depth(_read_trips(spark, data_dir))


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips").select("trip_id", *CORE_COLUMNS)


def _read_landed_files(spark: SparkSession, data_dir: str) -> TextFiles:
    return read_line_table(spark, data_dir, "trip_file_lines")


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
