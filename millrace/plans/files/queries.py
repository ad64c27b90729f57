"""Scans and validation of text files stored as line tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.plans.loans.delinquency import (
    BALANCE_COL,
    LOAN_ID_COL,
    PERIOD_COL,
    STATUS_COL,
)
from millrace.plans.trips.fares import MONEY_FEATURES
from millrace.plans.trips.features import CORE_COLUMNS
from millrace.sources import inference
from millrace.sources.delimited import read_by_position
from millrace.sources.matrix import read_matrix
from millrace.sources.network import read_flow_logs
from millrace.sources.tables import read_line_table
from millrace.sources.trips import read_conformed_trips, read_trips
from millrace.storage.scratch import scratch_path


def trip_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trips into 19 typed columns, mapping fields by position."""
    return read_trips(read_line_table(spark, data_dir, "trip_file_lines"))


def csv_projected_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 13 trip columns that the fare models can use, without casting the other six."""
    files = read_line_table(spark, data_dir, "trip_file_lines")
    return read_trips(files, [*CORE_COLUMNS, *MONEY_FEATURES])


def trip_conformed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ten trip columns, resolving them by name from each file's header."""
    trips = read_conformed_trips(read_line_table(spark, data_dir, "trip_file_lines"))
    trips.report_rejected()
    return trips.rows


def csv_multi_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each trip's pickup time, fare, total and file path, including files without coordinates."""
    required_schema = {
        name: schemas.TRIP[name]
        for name in ("pickup_datetime", "fare_amount", "total_amount")
    }
    files = read_line_table(spark, data_dir, "trip_file_lines")
    return read_conformed_trips(files, required_schema, keep=["file_path"]).rows


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trip file's column names and types from all of its lines."""
    return inference.infer_schemas(read_line_table(spark, data_dir, "trip_file_lines"))


def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trip files, taking column names from headers and inferring types from the data."""
    return inference.read_inferred(read_line_table(spark, data_dir, "trip_file_lines"))


def flow_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all flow log records into the 25 known columns."""
    return read_flow_logs(read_line_table(spark, data_dir, "flow_file_lines"))


def csv_rule_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flow logs with all columns in their headers, deriving types from the column names."""
    return read_flow_logs(
        read_line_table(spark, data_dir, "flow_file_lines"), columns=None
    )


def matrix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each matrix line as a vector of 128 doubles."""
    return read_matrix(read_line_table(spark, data_dir, "matrix_file_lines"), width=128)


def csv_matrix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each matrix line as a vector of 32-bit floats, inferring the width from the headers."""
    return read_matrix(
        read_line_table(spark, data_dir, "matrix_file_lines"), data_type="float"
    )
