"""Forward-looking labels for monthly loan performance reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.calendar import (
    date_from_month_index,
    month_index,
    month_from_month_index,
    year_from_month_index,
)
from millrace.functions.numbers import MISSING_VALUE, indicator, nan_to_null
from millrace.operators import panel
from millrace.operators.cleaning import fill_numeric_nulls
from millrace.operators.joins import build_hot_key_predicate, lookup_join
from millrace.operators.panel import MONTH_COL
from millrace.plans.loans.delinquency import (
    BALANCE_COL,
    LOAN_ID_COL,
    PERIOD_COL,
    STATUS_COL,
    first_delinquency_aggs,
    filter_valid_reports,
    summarize_loans,
    summary_columns,
)
from millrace.storage.scratch import materialize

HORIZON_MONTHS = 12

# A loan is in default when it is more than this many months delinquent.
LOAN_DEFAULT_THRESHOLD = 3

# Sentinel for a missing balance: large and positive, so it never counts as zero or masks a zero in min().
UNKNOWN_BALANCE = 999_999_999.0


def balance_or_sentinel() -> Column:
    return F.coalesce(nan_to_null(BALANCE_COL), F.lit(UNKNOWN_BALANCE))


def is_label_event() -> Column:
    """Return a predicate for reports that trigger a positive label: a default or a zero balance."""
    return (F.col(STATUS_COL) > LOAN_DEFAULT_THRESHOLD) | (F.col(BALANCE_COL) == 0)


def aggregate_loan_months(performance: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate reports to one row per loan and month, with ``worst_status`` and ``lowest_balance``."""
    return panel.aggregate_by_month(
        filter_valid_reports(performance),
        LOAN_ID_COL,
        PERIOD_COL,
        worst_status=F.max(STATUS_COL),
        lowest_balance=F.min(balance_or_sentinel()),
        **extra_aggs,
    )


def lookahead_columns(horizon: int = HORIZON_MONTHS) -> dict[str, Column]:
    """Return the look-ahead window columns for the output of :func:`aggregate_loan_months`.

    ``upb_<horizon>`` is the minimum balance within the horizon. ``delinquency_<horizon>`` is the sum
    of two indicators: one for a default and one for a minimum balance of zero.
    """
    window = panel.horizon_window(LOAN_ID_COL, horizon)
    max_status = F.max("worst_status").over(window)
    min_balance = F.min("lowest_balance").over(window)
    return {
        f"delinquency_{horizon}": indicator(max_status > LOAN_DEFAULT_THRESHOLD)
        + indicator(min_balance == 0),
        f"upb_{horizon}": min_balance,
    }


def label_reports(performance: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Return the loan ID, period and look-ahead labels for each report.

    The rows are narrow, so non-skewed loans are windowed directly in a single shuffle.
    A hot key would overload one task, so those loans are pre-aggregated by month and joined back.
    """
    reports = filter_valid_reports(performance)
    label_cols = lookahead_columns(horizon)
    input_cols = {
        MONTH_COL: month_index(PERIOD_COL),
        "worst_status": F.col(STATUS_COL),
        "lowest_balance": balance_or_sentinel(),
    }
    is_hot = build_hot_key_predicate(reports, [LOAN_ID_COL])
    non_hot_reports = reports if is_hot is None else reports.where(~is_hot)
    labelled = (
        non_hot_reports.withColumns(input_cols)
        .withColumns(label_cols)
        .select(LOAN_ID_COL, PERIOD_COL, *label_cols)
    )
    if is_hot is None:
        return labelled
    hot_reports = reports.where(is_hot)
    monthly_labels = materialize(
        aggregate_loan_months(hot_reports).withColumns(label_cols)
    )
    return labelled.union(
        panel.join_by_month(
            hot_reports, monthly_labels, LOAN_ID_COL, PERIOD_COL
        ).select(labelled.columns)
    )


def label_anchor_months(
    performance: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Label every month whose look-ahead window contains a report, even if the month itself has none."""
    label_cols = lookahead_columns(horizon)
    anchor_months = panel.with_anchor_months(
        aggregate_loan_months(performance), LOAN_ID_COL, horizon
    )
    return anchor_months.withColumns(label_cols).select(
        LOAN_ID_COL,
        year_from_month_index(MONTH_COL).cast("smallint").alias("timestamp_year"),
        month_from_month_index(MONTH_COL).cast("tinyint").alias("timestamp_month"),
        *label_cols,
    )


def label_horizons(
    performance: DataFrame, horizons: Sequence[int] = (3, 6, 12, 24)
) -> DataFrame:
    """Return a binary label per horizon for each reported loan month, plus months until the last report.

    All horizons are derived from a single running minimum: the month of the next event.
    """
    loan_months = panel.aggregate_by_month(
        filter_valid_reports(performance),
        LOAN_ID_COL,
        PERIOD_COL,
        event=F.max(is_label_event()),
    )
    month = F.col(MONTH_COL)
    window = panel.remaining_months_window(LOAN_ID_COL)
    time_to_event = loan_months.select(
        LOAN_ID_COL,
        date_from_month_index(month).alias("report_month"),
        (F.min(F.when(F.col("event"), month)).over(window) - month).alias(
            "months_to_event"
        ),
        (F.max(month).over(window) - month).alias("months_to_last"),
    )
    label_cols = (
        indicator(F.col("months_to_event") < n).alias(f"label_{n}") for n in horizons
    )
    return time_to_event.select(
        LOAN_ID_COL, "report_month", *label_cols, "months_to_last"
    )


def narrow_panel(performance: DataFrame) -> DataFrame:
    """Join each report's status and balance, with missing values filled, to its loan's lifetime summary."""
    reports = filter_valid_reports(performance).select(
        LOAN_ID_COL,
        F.col(PERIOD_COL).alias("timestamp"),
        F.year(PERIOD_COL).alias("timestamp_year"),
        F.month(PERIOD_COL).alias("timestamp_month"),
        F.coalesce(STATUS_COL, F.lit(MISSING_VALUE)).alias("delinquency_12"),
        balance_or_sentinel().alias("upb_12"),
    )
    return lookup_join(reports, summarize_loans(performance), [LOAN_ID_COL])


def with_labels(performance: DataFrame) -> DataFrame:
    """Fill numeric nulls and add the loan's lifetime summary and look-ahead labels to each report.

    The summary and labels come from one narrow table, so the wide rows are joined only once.
    """
    first_date_aggs = first_delinquency_aggs()
    label_cols = lookahead_columns()
    lifetime_cols = {
        name: F.min(name).over(panel.lifetime_window(LOAN_ID_COL))
        for name in first_date_aggs
    }
    loan_months = aggregate_loan_months(performance, **first_date_aggs).withColumns(
        lifetime_cols | label_cols
    )
    loan_months = loan_months.select(
        LOAN_ID_COL, MONTH_COL, *summary_columns(), *label_cols
    )
    reports = fill_numeric_nulls(filter_valid_reports(performance)).withColumn(
        "timestamp", F.col(PERIOD_COL)
    )
    return panel.join_by_month(reports, loan_months, LOAN_ID_COL, PERIOD_COL)
