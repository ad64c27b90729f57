"""Entry points that run the loan jobs and reports against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml.training import empty_if_no_training_rows
from millrace.operators.encoding import CategoryDictionary, string_columns
from millrace.plans.loans import delinquency, labels, reports, training
from millrace.plans.loans.default_model import (
    DefaultModel,
    compute_loss_curve,
    train_default_model,
)
from millrace.plans.loans.delinquency import LOAN_ID_COL, PERIOD_COL
from millrace.plans.loans.training import LABEL_COL, SELLER_COL
from millrace.plans.loans.upkeep import LabelTable, ReportTable
from millrace.sources.tables import read_line_table, read_table
from millrace.sources.text import TextFiles
from millrace.storage.scratch import materialize, scratch_path


def ever_delinquent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each loan was ever 30, 90 or 180 days delinquent."""
    return delinquency.compute_ever_delinquent_flags(_read_performance(spark, data_dir))


def first_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates each delinquent loan first reached 30, 90 and 180 days past due."""
    return delinquency.compute_first_delinquency_dates(
        _read_performance(spark, data_dir)
    )


def delinquency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's 30-, 90- and 180-day delinquency flags and first delinquency dates."""
    return delinquency.summarize_loans(_read_performance(spark, data_dir))


def loan_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report's status and balance to its loan's lifetime summary."""
    return labels.narrow_panel(_read_performance(spark, data_dir))


def horizon_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12-month look-ahead labels for every month whose window contains a report."""
    return labels.label_anchor_months(_read_performance(spark, data_dir))


def forward_window_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12-month look-ahead labels for each report."""
    return labels.label_reports(_read_performance(spark, data_dir))


def multi_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each loan month at horizons of 3, 6, 12 and 24 months."""
    return labels.label_horizons(_read_performance(spark, data_dir))


def performance_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full reports with the lifetime summary and look-ahead labels."""
    return labels.with_labels(_read_performance(spark, data_dir))


def performance_with_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the labelled reports to their loan terms and canonical seller, producing 64 columns."""
    return training.with_acquisition(*_read_loan_tables(spark, data_dir))


def model_ready_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the stored loans: loan ID, period, 46 float features and the label."""
    return training.build_training_table(
        *_read_loan_tables(spark, data_dir), keep_seller=True
    ).rows


def loan_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, publish and return the training table for all landed loan files."""
    files = _read_landed_files(spark, data_dir)
    output_path = scratch_path(spark, "loan-training")
    seller_names = read_table(spark, data_dir, "seller_names")
    return training.run_loan_etl(
        spark, files, output_path, seller_names=seller_names
    ).rows


def seller_lookup_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's raw and canonical seller names, and whether the lookup matched."""
    loans = _read_acquisition(spark, data_dir).select(
        LOAN_ID_COL, F.col(SELLER_COL).alias("raw_seller_name"), SELLER_COL
    )
    return training.canonicalize_sellers(
        loans, read_table(spark, data_dir, "seller_names"), "matched"
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the dictionary for all categorical loan columns, and return its entries."""
    dictionary = CategoryDictionary.fit(
        _read_performance(spark, data_dir), _read_acquisition(spark, data_dir)
    )
    return dictionary.save(scratch_path(spark, "dictionary")).entries


def loan_panel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each loan's reports for missing, duplicate and conflicting months."""
    return reports.audit_panel(
        _read_performance(spark, data_dir), _read_acquisition(spark, data_dir)
    )


def delinquency_by_seller_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delinquency by canonical seller and origination quarter."""
    return reports.summarize_seller_vintages(*_read_loan_tables(spark, data_dir))


def label_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate per month."""
    return reports.compute_label_rates(_read_performance(spark, data_dir))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month transition rates between delinquency levels."""
    return reports.compute_roll_rates(_read_performance(spark, data_dir))


@empty_if_no_training_rows(
    f"{LOAN_ID_COL} bigint, {PERIOD_COL} date, {LABEL_COL} int, split string, probability double"
)
def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the loan default model, then predict each stored report's positive-label probability."""
    model, examples = train_default_model(*_read_loan_tables(spark, data_dir))
    model.save(spark, scratch_path(spark, "default-model"))
    return model.trees.predict(examples).select(
        LOAN_ID_COL, PERIOD_COL, LABEL_COL, "split", "probability"
    )


@empty_if_no_training_rows(
    "round_no int, split string, row_count bigint, error_rate double, rmse double"
)
def default_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan default model's training and test error after each boosting round."""
    return compute_loss_curve(*train_default_model(*_read_loan_tables(spark, data_dir)))


def _read_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_performance")


def _read_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_acquisition")


def _read_loan_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    seller_names = read_table(spark, data_dir, "seller_names")
    return (
        _read_performance(spark, data_dir),
        _read_acquisition(spark, data_dir),
        seller_names,
    )


def _read_landed_files(spark: SparkSession, data_dir: str) -> TextFiles:
    return read_line_table(spark, data_dir, "loan_file_lines")
