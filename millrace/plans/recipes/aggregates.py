"""Count, min/max and mean aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.calendar import date_from_month_index
from millrace.functions.numbers import nan_to_null
from millrace.operators import profile
from millrace.operators.cleaning import is_within_bounds
from millrace.operators.panel import MONTH_COL, aggregate_by_month
from millrace.plans.loans.delinquency import (
    BALANCE_COL,
    LOAN_ID_COL,
    PERIOD_COL,
    STATUS_COL,
    filter_valid_reports,
)
from millrace.plans.trips.features import (
    FIRST_TEST_DAY,
    PICKUP,
    TRIP_BOUNDS,
    filter_valid_trips,
)
from millrace.plans.trips.reports import fare_aggs
from millrace.sources.tables import read_table


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's maximum delinquency in months."""
    reports = filter_valid_reports(read_table(spark, data_dir, "loan_performance"))
    return reports.groupBy(LOAN_ID_COL).agg(F.max(STATUS_COL).alias("worst_status"))


def group_min_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first zero-balance reporting period for each loan that has one."""
    reports = filter_valid_reports(read_table(spark, data_dir, "loan_performance"))
    return (
        reports.where(F.col(BALANCE_COL) == 0)
        .groupBy(LOAN_ID_COL)
        .agg(F.min(PERIOD_COL).alias("first_zero"))
    )


def group_multi_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst status and lowest balance (null if unknown) and the report count per loan and month."""
    loan_months = aggregate_by_month(
        filter_valid_reports(read_table(spark, data_dir, "loan_performance")),
        LOAN_ID_COL,
        PERIOD_COL,
        worst_status=F.max(STATUS_COL),
        lowest_balance=F.min(nan_to_null(BALANCE_COL)),
        reports=F.count("*"),
    )
    return loan_months.withColumn(
        MONTH_COL, date_from_month_index(MONTH_COL)
    ).withColumnRenamed(MONTH_COL, "report_month")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all trips, valid trips, and the valid trips in the training and test splits."""
    is_valid = is_within_bounds(TRIP_BOUNDS)
    is_train = F.day(PICKUP) < FIRST_TEST_DAY
    return read_table(spark, data_dir, "trips").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_valid).alias("valid_rows"),
        F.count_if(is_valid & is_train).alias("train_rows"),
        F.count_if(is_valid & ~is_train).alias("test_rows"),
    )


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct categories in the device labels."""
    labels = read_table(spark, data_dir, "device_labels")
    return labels.agg(F.count_distinct("category_id").alias("num_categories"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the loan reports."""
    return profile.null_profile(read_table(spark, data_dir, "loan_performance"))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean fare of all valid trips."""
    return filter_valid_trips(read_table(spark, data_dir, "trips")).agg(*fare_aggs())


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows with no response packets per protocol, and how many of those have a duration."""
    is_unanswered = F.col("resp_pkts") == 0
    return (
        read_table(spark, data_dir, "flows")
        .groupBy("proto")
        .agg(
            F.count_if(is_unanswered).alias("unanswered"),
            F.count(F.when(is_unanswered, F.col("duration"))).alias(
                "unanswered_with_duration"
            ),
        )
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and mean fare of valid trips, sorted by date."""
    trips_with_pickup = filter_valid_trips(read_table(spark, data_dir, "trips")).dropna(
        subset=PICKUP
    )
    trips_by_date = trips_with_pickup.groupBy(
        F.col(PICKUP).cast("date").alias("pickup_date")
    )
    return trips_by_date.agg(*fare_aggs()).orderBy("pickup_date")
