"""Individual calendar, geographic and numeric features, computed without filtering invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions import calendar, geo, numbers
from millrace.functions.parsing import parse
from millrace.operators.cleaning import nans_to_null
from millrace.plans.loans.delinquency import (
    DELINQUENCY_LEVELS,
    LOAN_ID_COL,
    PERIOD_COL,
    STATUS_COL,
)
from millrace.plans.trips.features import COORDINATES, DROPOFF, PICKUP, straight_line_km
from millrace.sources import loans
from millrace.sources.delimited import read_by_position
from millrace.sources.tables import read_line_table, read_table


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, year, month and day of each pickup."""
    return _select_trip_features(spark, data_dir, **calendar.date_parts(PICKUP))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wall-clock time from pickup to drop-off in milliseconds."""
    return _select_trip_features(
        spark, data_dir, diff=calendar.elapsed(PICKUP, DROPOFF)
    )


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup's day of the week, where 0 is Saturday."""
    return _select_trip_features(
        spark, data_dir, day_of_week=calendar.day_of_week(PICKUP).cast("float")
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pickups on a Saturday or Sunday."""
    return _select_trip_features(
        spark, data_dir, is_weekend=calendar.is_weekend(calendar.day_of_week(PICKUP))
    )


def haversine_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from pickup to drop-off in kilometers."""
    return _select_trip_features(
        spark, data_dir, h_distance=straight_line_km().cast("float")
    )


def grid_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap the pickup and drop-off coordinates toward zero to a 0.01-degree grid."""
    return _select_trip_features(
        spark, data_dir, **{f"{name}_r": geo.snap_to_grid(name) for name in COORDINATES}
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct reporting period string in the raw files with its parsed date and line count."""
    files = read_line_table(spark, data_dir, "loan_file_lines").where(
        loans.in_folder("perf")
    )
    string_schema = dict.fromkeys(schemas.LOAN_PERFORMANCE, "string")
    return (
        read_by_position(files.lines, string_schema, loans.SEPARATOR, [PERIOD_COL])
        .groupBy(F.col(PERIOD_COL).alias("written"))
        .agg(F.count("*").alias("line_count"))
        .withColumn("period", parse("written", "date"))
    )


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's month index and the number of calendar months to maturity."""
    report_month_index = calendar.month_index(PERIOD_COL)
    return read_table(spark, data_dir, "loan_performance").select(
        LOAN_ID_COL,
        report_month_index.alias("month_no"),
        calendar.date_from_month_index(report_month_index).alias("report_month"),
        (calendar.month_index("maturity_date") - report_month_index).alias(
            "months_to_maturity"
        ),
    )


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports at least 30, 90 and 180 days delinquent; an unknown status is not flagged."""
    flags = (
        numbers.indicator(F.col(STATUS_COL) >= min_status, "tinyint").alias(
            f"behind_{days}"
        )
        for days, min_status in DELINQUENCY_LEVELS.items()
    )
    return read_table(spark, data_dir, "loan_performance").select(
        LOAN_ID_COL, PERIOD_COL, *flags
    )


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's term in years and months, and its fully amortizing monthly payment."""
    term = F.col("orig_loan_term")
    monthly_rate = F.col("orig_interest_rate") / 1200
    return nans_to_null(read_table(spark, data_dir, "loan_acquisition")).select(
        LOAN_ID_COL,
        numbers.floor_divide(term, 12).alias("term_years"),
        F.pmod(term, F.lit(12)).alias("term_months"),
        F.try_divide(
            F.col("orig_upb") * monthly_rate, 1 - F.pow(1 + monthly_rate, -term)
        ).alias("monthly_payment"),
    )


def time_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each flow's start time into hours and days since the epoch."""
    return read_table(spark, data_dir, "flows").select(
        "uid",
        numbers.time_bin("ts").alias("hour_time_bin"),
        numbers.time_bin("ts", 86400).alias("day_time_bin"),
    )


def _select_trip_features(
    spark: SparkSession, data_dir: str, **features: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "trips")
        .withColumns(features)
        .select("trip_id", *features)
    )
