"""Lifetime delinquency summaries for each loan."""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import indicator

LOAN_ID_COL = "loan_id"
PERIOD_COL = "monthly_reporting_period"
STATUS_COL = "current_loan_delinquency_status"
BALANCE_COL = "current_actual_upb"

DelinquencyLevels = Mapping[int, int]

# Maps days past due to the minimum delinquency status (months past due) for that level.
DELINQUENCY_LEVELS: DelinquencyLevels = {30: 1, 90: 3, 180: 6}

# Sentinel date for a delinquency level that a loan never reached.
NEVER_DELINQUENT_DATE = datetime.date(1970, 1, 1)


def filter_valid_reports(performance_df: DataFrame) -> DataFrame:
    """Drop rows with a null loan ID or reporting period, since the panel is keyed on both."""
    return performance_df.where(
        F.col(LOAN_ID_COL).isNotNull() & F.col(PERIOD_COL).isNotNull()
    )


def first_delinquency_aggs(
    levels: DelinquencyLevels = DELINQUENCY_LEVELS,
) -> dict[str, Column]:
    """Build ``first_<days>`` aggregates for the earliest period at or above each level, or null."""
    return {
        f"first_{days}": F.min(
            F.when(F.col(STATUS_COL) >= min_status, F.col(PERIOD_COL))
        )
        for days, min_status in levels.items()
    }


def summary_columns(levels: DelinquencyLevels = DELINQUENCY_LEVELS) -> list[Column]:
    """Build the ``ever_`` flags and ``delinquency_`` dates from :func:`first_delinquency_aggs`."""
    first_dates = {days: F.col(f"first_{days}") for days in levels}
    flags = [
        indicator(date.isNotNull(), "tinyint").alias(f"ever_{days}")
        for days, date in first_dates.items()
    ]
    dates = [
        F.coalesce(date, F.lit(NEVER_DELINQUENT_DATE)).alias(f"delinquency_{days}")
        for days, date in first_dates.items()
    ]
    return flags + dates


def summarize_loans(
    performance_df: DataFrame, levels: DelinquencyLevels = DELINQUENCY_LEVELS
) -> DataFrame:
    """Return each reported loan's ever-delinquent flag and first delinquency date per level."""
    aggs = (agg.alias(name) for name, agg in first_delinquency_aggs(levels).items())
    return (
        filter_valid_reports(performance_df)
        .groupBy(LOAN_ID_COL)
        .agg(*aggs)
        .select(LOAN_ID_COL, *summary_columns(levels))
    )


def compute_ever_delinquent_flags(
    performance_df: DataFrame, levels: DelinquencyLevels = DELINQUENCY_LEVELS
) -> DataFrame:
    """Flag whether each reported loan ever reached each delinquency level."""
    return summarize_loans(performance_df, levels).select(
        LOAN_ID_COL, *(f"ever_{days}" for days in levels)
    )


def compute_first_delinquency_dates(
    performance_df: DataFrame, levels: DelinquencyLevels = DELINQUENCY_LEVELS
) -> DataFrame:
    """Return the first delinquency date per level for loans that were ever delinquent."""
    delinquent_df = performance_df.where(F.col(STATUS_COL) >= min(levels.values()))
    return summarize_loans(delinquent_df, levels).select(
        LOAN_ID_COL, *(f"delinquency_{days}" for days in levels)
    )
