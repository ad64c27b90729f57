"""Build the numeric loan training table from quarterly files or stored tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.calendar import month_index
from millrace.functions.numbers import MISSING_VALUE, indicator
from millrace.operators.cleaning import fill_numeric_nulls
from millrace.operators.encoding import CategoryDictionary
from millrace.operators.joins import lookup_join, lookup_replace, estimate_key_counts
from millrace.plans.loans.delinquency import (
    LOAN_ID_COL,
    PERIOD_COL,
    filter_valid_reports,
)
from millrace.plans.loans.labels import HORIZON_MONTHS, is_label_event, with_labels
from millrace.sources.loans import read_acquisition, read_performance, read_seller_names
from millrace.sources.text import Source, open_files
from millrace.storage.commits import publish_tables, resolve_published_path
from millrace.storage.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

LABEL_COL = "delinquency_12"
SELLER_COL = "seller_name"


@dataclass(frozen=True)
class TrainingTable:
    """Float features and a binary label, with the dictionary used to encode categorical features."""

    rows: DataFrame
    dictionary: CategoryDictionary

    @property
    def features(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in (LOAN_ID_COL, PERIOD_COL, LABEL_COL)
        ]


def canonicalize_sellers(
    acquisition: DataFrame, seller_names: DataFrame, matched_col: str | None = None
) -> DataFrame:
    """Replace each loan's seller with its canonical name, or null if the lookup has no match."""
    return lookup_replace(
        acquisition, seller_names, SELLER_COL, "new_name", matched_col
    )


def upsert_acquisitions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one acquisition per loan, preferring incoming records over existing ones.

    Among duplicates, the record with the most non-null fields is kept, so a truncated line loses to a complete one.
    """
    value_cols = [name for name in existing.columns if name != LOAN_ID_COL]
    non_null_count = sum(indicator(F.col(name).isNotNull()) for name in value_cols)
    preferred_record = F.max(
        F.struct("is_landed", non_null_count, F.struct(*value_cols).alias("terms"))
    )["terms"]
    combined = existing.withColumn("is_landed", F.lit(0)).unionByName(
        incoming.withColumn("is_landed", F.lit(1))
    )
    return (
        combined.dropna(subset=LOAN_ID_COL)
        .groupBy(LOAN_ID_COL)
        .agg(preferred_record.alias("terms"))
        .select(LOAN_ID_COL, "terms.*")
    )


def with_acquisition(
    performance: DataFrame, acquisition: DataFrame, seller_names: DataFrame
) -> DataFrame:
    """Join the labelled reports to their loan terms, leaving categories unencoded for analysis.

    Missing numeric values are filled with -1 on both sides; loans with no acquisition record have null terms.
    """
    loan_terms = fill_numeric_nulls(
        canonicalize_sellers(acquisition.dropna(subset=LOAN_ID_COL), seller_names)
    )
    key_counts = estimate_key_counts(performance, [LOAN_ID_COL])
    return lookup_join(
        with_labels(performance), loan_terms, [LOAN_ID_COL], key_counts=key_counts
    )


def build_training_table(
    performance: DataFrame,
    acquisition: DataFrame,
    seller_names: DataFrame | None = None,
    keep_seller: bool = False,
    dictionary: CategoryDictionary | None = None,
) -> TrainingTable:
    """Left-join reports to acquisitions and return the loan ID, period, features and label.

    The label is 1 if the loan defaults or reaches a zero balance in the report's month or the next
    11. Dates and forward-looking columns are excluded from the features. Pass the ``dictionary`` of
    an earlier table to encode new loans for a model trained on that table.

    The label depends only on event months. These are collected per loan and materialized with the
    loan terms, so the wide report rows need only one join and no window.
    """
    reports = _drop_non_period_dates(filter_valid_reports(performance))
    loan_terms = _drop_non_period_dates(acquisition)
    term_cols = [name for name in loan_terms.columns if name != SELLER_COL]
    if keep_seller:
        if seller_names is None:
            raise ValueError("keeping the seller needs the lookup of seller names")
        loan_terms, term_cols = canonicalize_sellers(loan_terms, seller_names), [
            *term_cols,
            SELLER_COL,
        ]
    events = (
        reports.select(
            LOAN_ID_COL,
            F.when(is_label_event(), month_index(PERIOD_COL)).alias("month"),
        )
        .distinct()
        .groupBy(LOAN_ID_COL)
        .agg(F.collect_list("month").alias("event_months"))
    )
    loans = materialize(events.join(loan_terms.select(term_cols), LOAN_ID_COL, "left"))
    dictionary = dictionary or CategoryDictionary.fit(reports, loans)
    month = month_index(PERIOD_COL)
    label = indicator(
        F.exists(
            "event_months",
            lambda event_month: (event_month - month).between(0, HORIZON_MONTHS - 1),
        )
    )
    joined = lookup_join(
        dictionary.encode(reports), dictionary.encode(loans), [LOAN_ID_COL]
    )
    feature_exprs = [
        f"coalesce(nanvl(float({name}), NULL), float({MISSING_VALUE})) AS {name}"
        for name in joined.columns
        if name not in (LOAN_ID_COL, PERIOD_COL, "event_months")
    ]
    rows = joined.withColumn(LABEL_COL, label).selectExpr(
        LOAN_ID_COL, PERIOD_COL, *feature_exprs, LABEL_COL
    )
    return TrainingTable(rows, dictionary)


def run_loan_etl(
    spark: SparkSession,
    data: Source,
    output: str,
    year: int | None = None,
    quarter: int | None = None,
    seller_names: DataFrame | str | None = None,
    keep_seller: bool = False,
    header: bool = True,
) -> TrainingTable:
    """Transform loan files into 45 features and the label, and publish them with the category dictionary.

    ``seller_names`` is a DataFrame or a pipe-delimited file; ``keep_seller`` adds the canonical seller
    as a 46th feature. The table and dictionary replace the previous output in one atomic commit.
    """
    files = open_files(spark, data, header)
    if seller_names is not None and not isinstance(seller_names, DataFrame):
        seller_names = read_seller_names(open_files(spark, seller_names))
    # The reports are read three times, so materialize them to parse the text only once.
    reports, report_count = materialize_with_count(
        _drop_non_period_dates(
            filter_valid_reports(read_performance(files, year, quarter))
        )
    )
    log.info("read %d loan reports", report_count)
    table = build_training_table(
        reports, read_acquisition(files, year, quarter), seller_names, keep_seller
    )
    published = publish_tables(
        output,
        rows=table.rows.drop(LOAN_ID_COL, PERIOD_COL),
        dictionary=table.dictionary.entries,
    )
    return TrainingTable(published["rows"], CategoryDictionary(published["dictionary"]))


def read_training_table(spark: SparkSession, output: str) -> TrainingTable:
    """Read the latest training table that :func:`run_loan_etl` published to ``output``."""
    published_path = resolve_published_path(spark, output)
    dictionary = CategoryDictionary.load(spark, f"{published_path}/dictionary")
    return TrainingTable(spark.read.parquet(f"{published_path}/rows"), dictionary)


def _drop_non_period_dates(df: DataFrame) -> DataFrame:
    return df.drop(
        *(name for name, dtype in df.dtypes if dtype == "date" and name != PERIOD_COL)
    )
