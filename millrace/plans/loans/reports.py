"""Data quality checks and portfolio reports for the monthly loan panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.calendar import date_from_month_index, quarter_start
from millrace.operators import panel
from millrace.operators.joins import lookup_join
from millrace.operators.panel import MONTH_COL
from millrace.plans.loans.delinquency import (
    BALANCE_COL,
    DELINQUENCY_LEVELS,
    LOAN_ID_COL,
    PERIOD_COL,
    STATUS_COL,
    compute_ever_delinquent_flags,
    filter_valid_reports,
)
from millrace.plans.loans.labels import LOAN_DEFAULT_THRESHOLD, HORIZON_MONTHS
from millrace.plans.loans.training import SELLER_COL, canonicalize_sellers


def audit_panel(performance: DataFrame, acquisition: DataFrame) -> DataFrame:
    """Return the date range and missing, duplicate and conflicting month counts per loan in either table."""
    loan_months = panel.aggregate_by_month(
        performance.dropna(subset=LOAN_ID_COL),
        LOAN_ID_COL,
        PERIOD_COL,
        rows=F.count("*"),
        conflicting=F.min(STATUS_COL) < F.max(STATUS_COL),
    )
    has_month = F.col(MONTH_COL).isNotNull()
    row_count = F.col("rows")
    audit_metrics = loan_months.groupBy(LOAN_ID_COL).agg(
        F.sum(F.when(has_month, row_count)).alias("reports"),
        F.sum(F.when(~has_month, row_count)).alias("undated_rows"),
        date_from_month_index(F.min(MONTH_COL)).alias("first_month"),
        date_from_month_index(F.max(MONTH_COL)).alias("last_month"),
        (F.max(MONTH_COL) - F.min(MONTH_COL) + 1 - F.count(MONTH_COL)).alias(
            "missing_months"
        ),
        F.count_if(has_month & (row_count > 1)).alias("repeated_months"),
        F.count_if(has_month & F.col("conflicting")).alias("conflicting_months"),
    )
    acquired_loans = acquisition.select(
        LOAN_ID_COL, F.lit(True).alias("has_acquisition")
    )
    return (
        acquired_loans.join(audit_metrics, LOAN_ID_COL, "full").fillna(0).fillna(False)
    )


def summarize_seller_vintages(
    performance: DataFrame, acquisition: DataFrame, seller_names: DataFrame
) -> DataFrame:
    """Count ever-delinquent loans by canonical seller and origination quarter.

    Loans are pre-aggregated by raw seller name, so a dominant seller does not skew the lookup join.
    """
    delinquent_loans = compute_ever_delinquent_flags(
        performance.where(F.col(STATUS_COL) >= min(DELINQUENCY_LEVELS.values()))
    )
    count_aggs = {"loans": F.count("*")}
    count_aggs |= {
        f"loans_{days}": F.count_if(F.col(f"ever_{days}") == 1)
        for days in DELINQUENCY_LEVELS
    }
    raw_seller_counts = (
        lookup_join(acquisition, delinquent_loans, [LOAN_ID_COL])
        .groupBy(SELLER_COL, quarter_start("orig_date").alias("vintage"))
        .agg(*(expr.alias(name) for name, expr in count_aggs.items()))
    )
    return (
        canonicalize_sellers(raw_seller_counts, seller_names)
        .groupBy(F.col(SELLER_COL).alias("seller"), "vintage")
        .agg(*(F.sum(name).alias(name) for name in count_aggs))
        .withColumn("rate_90", F.col("loans_90") / F.col("loans"))
    )


def compute_label_rates(
    performance: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compute the positive label rate per calendar month, with default and zero-balance loan counts."""
    loan_months = panel.aggregate_by_month(
        filter_valid_reports(performance),
        LOAN_ID_COL,
        PERIOD_COL,
        late=F.max(STATUS_COL) > LOAN_DEFAULT_THRESHOLD,
        repaid=F.max(F.col(BALANCE_COL) == 0),
    )
    window = panel.horizon_window(LOAN_ID_COL, horizon)
    return (
        loan_months.withColumns(
            {name: F.max(name).over(window) for name in ("late", "repaid")}
        )
        .groupBy(date_from_month_index(MONTH_COL).alias("report_month"))
        .agg(
            F.count("*").alias("loans"),
            F.count_if("late").alias("late_loans"),
            F.count_if("repaid").alias("zero_balance_loans"),
            F.count_if(F.col("late") | F.col("repaid")).alias("positive_loans"),
        )
        .withColumn("positive_rate", F.col("positive_loans") / F.col("loans"))
    )


def compute_roll_rates(performance: DataFrame) -> DataFrame:
    """Compute transition rates between delinquency levels across consecutive calendar months."""
    reports_with_status = filter_valid_reports(performance).dropna(subset=STATUS_COL)
    levels_reached = (
        F.when(F.max(STATUS_COL) >= status, days)
        for days, status in DELINQUENCY_LEVELS.items()
    )
    loan_months = panel.aggregate_by_month(
        reports_with_status,
        LOAN_ID_COL,
        PERIOD_COL,
        from_level=F.greatest(F.lit(0), *levels_reached),
    )
    window = panel.chronological_window(LOAN_ID_COL)
    transition_cols = {
        "to_level": F.lead("from_level").over(window),
        "gap": F.lead(MONTH_COL).over(window) - F.col(MONTH_COL),
    }
    return (
        loan_months.withColumns(transition_cols)
        .where(F.col("gap") == 1)
        .groupBy("from_level", "to_level")
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_level")),
        )
    )
