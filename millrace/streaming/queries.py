"""Run the streaming jobs over historical data in a data folder. Each query returns its final output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.ml.training import empty_if_no_training_rows
from millrace.operators.split import get_test_rows
from millrace.plans.loans.delinquency import LOAN_ID_COL, PERIOD_COL, STATUS_COL
from millrace.plans.network.endpoints import ENDPOINT_INPUTS, TRAFFIC_INPUTS
from millrace.plans.network.traffic import device_hour_table
from millrace.plans.trips.fares import train_fare_model
from millrace.plans.trips.features import CORE_COLUMNS, split_by_day_of_month
from millrace.sources.tables import read_table, table_path
from millrace.storage.scratch import scratch_path
from millrace.storage.table import StoredTable
from millrace.streaming import jobs
from millrace.streaming.replay import replay_lines, replay_table


def trip_etl_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from the trip files, appending them in micro-batches."""
    lines_df = replay_lines(read_table(spark, data_dir, "trip_file_lines"))
    output_path = scratch_path(spark, "trip-features")
    jobs.featurize_trips(lines_df, output_path).awaitTermination()
    return spark.read.parquet(output_path)


def hourly_fare_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the trip count and mean fare per pickup hour."""
    output_path = scratch_path(spark, "hourly-fares")
    jobs.track_hourly_fares(
        _replay(spark, data_dir, "trips", CORE_COLUMNS), output_path
    ).awaitTermination()
    return jobs.hourly_fare_table(spark, output_path).read()


@empty_if_no_training_rows(
    "trip_id bigint, fare_amount double, prediction double, squared_error double"
)
def fare_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fare model on early-month trips, then score the late-month trips as a stream."""
    model_path = scratch_path(spark, "fare-model")
    output_path = scratch_path(spark, "scored-trips")
    train_fare_model(read_table(spark, data_dir, "trips"), model_path, hold_out=True)
    trips_df = _replay(spark, data_dir, "trips", ["trip_id", *CORE_COLUMNS])
    jobs.score_trips(
        get_test_rows(split_by_day_of_month(trips_df)), model_path, output_path
    ).awaitTermination()
    return spark.read.parquet(output_path)


def endpoint_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the labelled flow endpoints, appending them in micro-batches."""
    flows_df = _replay(spark, data_dir, "flows", ENDPOINT_INPUTS)
    labels_df = read_table(spark, data_dir, "device_labels")
    output_path = scratch_path(spark, "endpoints")
    jobs.append_labelled_endpoints(flows_df, labels_df, output_path).awaitTermination()
    return StoredTable(spark, output_path).read()


def device_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly traffic totals for each labelled device."""
    flows_df = _replay(spark, data_dir, "flows", TRAFFIC_INPUTS)
    labels_df = read_table(spark, data_dir, "device_labels")
    output_path = scratch_path(spark, "device-hours")
    jobs.track_device_hours(flows_df, labels_df, output_path).awaitTermination()
    return device_hour_table(spark, output_path).read()


def delinquency_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each loan's delinquency flags, first delinquency dates and latest period."""
    output_path = scratch_path(spark, "loan-summaries")
    performance_df = _replay(
        spark, data_dir, "loan_performance", [LOAN_ID_COL, PERIOD_COL, STATUS_COL]
    )
    jobs.track_delinquency(performance_df, output_path).awaitTermination()
    return jobs.read_delinquency(spark, output_path)


def _replay(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str]
) -> DataFrame:
    return replay_table(spark, table_path(data_dir, table), columns)
