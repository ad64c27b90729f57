"""Projections, filters, fills, joins and unions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.numbers import MISSING_VALUE
from millrace.ml.features import feature_names
from millrace.operators import cleaning, joins
from millrace.plans.loans.delinquency import (
    BALANCE_COL,
    LOAN_ID_COL,
    NEVER_DELINQUENT_DATE,
    PERIOD_COL,
    STATUS_COL,
    compute_ever_delinquent_flags,
)
from millrace.plans.loans.labels import UNKNOWN_BALANCE, label_anchor_months
from millrace.plans.loans.training import canonicalize_sellers
from millrace.plans.network.endpoints import labels_for_side
from millrace.plans.trips.features import (
    CORE_COLUMNS,
    DROPOFF,
    FARE_COL,
    PICKUP,
    TRIP_BOUNDS,
)
from millrace.sources.network import read_flow_logs
from millrace.sources.tables import read_line_table, read_table


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four report columns that all labels derive from; the rest are pruned from the scan."""
    return read_table(spark, data_dir, "loan_performance").select(
        LOAN_ID_COL, PERIOD_COL, STATUS_COL, BALANCE_COL
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the fare and timestamps from trips and sort the remaining columns by name."""
    trips = read_table(spark, data_dir, "trips")
    return trips.select(feature_names(trips, exclude=[FARE_COL, PICKUP, DROPOFF]))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the device label columns to match a flow's originator side."""
    return labels_for_side(read_table(spark, data_dir, "device_labels"), "orig")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each loan's implied property value and monthly interest rate."""
    loans = cleaning.nans_to_null(read_table(spark, data_dir, "loan_acquisition"))
    return loans.select(
        LOAN_ID_COL,
        "orig_upb",
        F.try_divide(F.col("orig_upb") * 100.0, "orig_ltv").alias("property_value"),
        (F.col("orig_interest_rate") / 1200).alias("monthly_rate"),
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast trip columns to compact types; values that overflow an integer type become null."""
    return cleaning.nans_to_null(read_table(spark, data_dir, "trips")).select(
        "trip_id",
        F.col("passenger_count").try_cast("tinyint"),
        F.col("trip_distance").try_cast("smallint").alias("whole_miles"),
        F.col(FARE_COL).cast("float"),
        (F.col("store_and_fwd_flag") == "Y").cast("tinyint").alias("sent_late"),
    )


def filter_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a SQL predicate to select reports at least 90 days delinquent with an outstanding balance."""
    predicate = f"{STATUS_COL} >= 3 and {BALANCE_COL} > 0"
    return cleaning.filter_outliers(select_columns(spark, data_dir), predicate)


def filter_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips rejected by cleaning. A null predicate counts as invalid, so every trip is accounted for."""
    is_valid = F.coalesce(cleaning.is_within_bounds(TRIP_BOUNDS), F.lit(False))
    return (
        read_table(spark, data_dir, "trips")
        .where(~is_valid)
        .select("trip_id", *CORE_COLUMNS)
    )


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing report values with a default that matches each column's type."""
    defaults = {
        STATUS_COL: MISSING_VALUE,
        BALANCE_COL: UNKNOWN_BALANCE,
        "servicer": "none",
        "foreclosed_after": NEVER_DELINQUENT_DATE,
    }
    reports = read_table(spark, data_dir, "loan_performance").select(
        LOAN_ID_COL, PERIOD_COL, *defaults
    )
    return cleaning.fill_constants(reports, defaults)


def fill_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in the loan acquisition table with -1."""
    return cleaning.fill_numeric_nulls(read_table(spark, data_dir, "loan_acquisition"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stored trips to the same compact ten-column schema used for trip files."""
    trips = read_table(spark, data_dir, "trips")
    return cleaning.conform_schema(trips, schemas.CONFORMED_TRIP, schemas.TRIP_ALIASES)


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each loan's credit score to its delinquency flags, which are null if it has no reports."""
    credit_scores = read_table(spark, data_dir, "loan_acquisition").select(
        LOAN_ID_COL, "borrower_credit_score"
    )
    return joins.lookup_join(
        credit_scores,
        compute_ever_delinquent_flags(read_table(spark, data_dir, "loan_performance")),
        [LOAN_ID_COL],
    )


def left_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's first-year outcome by joining the labels anchored at its origination month."""
    originations = read_table(spark, data_dir, "loan_acquisition").select(
        LOAN_ID_COL,
        F.year("orig_date").alias("timestamp_year"),
        F.month("orig_date").alias("timestamp_month"),
    )
    anchor_labels = label_anchor_months(read_table(spark, data_dir, "loan_performance"))
    return joins.lookup_join(originations, anchor_labels, originations.columns)


def lookup_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw seller names in the loan acquisition table with canonical names."""
    seller_names = read_table(spark, data_dir, "seller_names")
    return canonicalize_sellers(
        read_table(spark, data_dir, "loan_acquisition"), seller_names
    )


def natural_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each flow to its responder device, using the only shared column as the join key."""
    flows = read_table(spark, data_dir, "flows").select(
        "uid", "id_resp_p", "resp_l2_addr"
    )
    responders = labels_for_side(read_table(spark, data_dir, "device_labels"), "resp")
    return joins.natural_left_join(flows, responders)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored flows with the flows from the raw logs, keeping duplicates."""
    stored_flows = read_table(spark, data_dir, "flows")
    logs = read_line_table(spark, data_dir, "flow_file_lines")
    return stored_flows.unionByName(read_flow_logs(logs, stored_flows.columns))
