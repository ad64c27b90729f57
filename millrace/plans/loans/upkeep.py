"""Incremental updates to the report and label tables for late-arriving or restated reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.calendar import date_from_month_index, month_index
from millrace.operators.cleaning import nans_to_null
from millrace.operators.copies import row_hash
from millrace.operators.panel import MONTH_COL
from millrace.plans.loans.delinquency import (
    LOAN_ID_COL,
    PERIOD_COL,
    filter_valid_reports,
)
from millrace.plans.loans.labels import aggregate_loan_months, lookahead_columns
from millrace.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from millrace.storage.table import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeCounts:
    replaced_months: int
    added_months: int


class ReportTable:
    """Table of monthly reports. Each batch replaces whole loan months, so merges are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, key=[LOAN_ID_COL, MONTH_COL])

    def create(self, performance: DataFrame) -> None:
        self._table.replace(self._prepared(performance, "stored"))

    def merge(self, incoming: DataFrame) -> MergeCounts:
        """Upsert a batch in a single commit, writing only the incoming rows."""
        incoming = materialize(self._prepared(incoming, "landed"))
        keys, key_count = materialize_with_count(
            incoming.select(LOAN_ID_COL, MONTH_COL).distinct()
        )
        replaced_count = (
            self._table.known_keys(keys).count() if self._table.exists() else 0
        )
        self._table.write(incoming)
        log.info(
            "replaced %d loan months and added %d",
            replaced_count,
            key_count - replaced_count,
        )
        return MergeCounts(replaced_count, key_count - replaced_count)

    def read(self) -> DataFrame:
        """Return all current reports; ``origin`` marks each row as ``stored`` or ``landed``."""
        return self._table.read().drop(MONTH_COL)

    @staticmethod
    def _prepared(performance: DataFrame, origin: str) -> DataFrame:
        reports = nans_to_null(filter_valid_reports(performance))
        return reports.withColumns(
            {"origin": F.lit(origin), MONTH_COL: month_index(PERIOD_COL)}
        )


class LabelTable:
    """Table of 12-month look-ahead labels per loan and month.

    Each month's worst status and lowest balance are also stored, so a refresh needs only this
    table and the incoming reports, not the full report history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, key=[LOAN_ID_COL], sort_by=LOAN_ID_COL)

    def create(self, performance: DataFrame) -> None:
        labelled = aggregate_loan_months(performance).withColumns(lookahead_columns())
        self._table.replace(labelled.withColumn("change_kind", F.lit("same")))

    def refresh(self, incoming: DataFrame) -> None:
        """Upsert the incoming loan months and recompute labels for the affected loans.

        Replaying the latest batch is a no-op, so a rerun preserves ``change_kind``.
        """
        if not self._table.exists():
            self.create(incoming.limit(0))
        loan_months = aggregate_loan_months(incoming)
        loan_months, metrics = materialize_with_metrics(
            loan_months, digest=F.bit_xor(row_hash(*map(F.col, loan_months.columns)))
        )
        if (batch_digest := str(metrics["digest"])) == self._table.last_delivery():
            return
        label_cols = lookahead_columns()
        label_inputs = F.struct("worst_status", "lowest_balance")
        updates = loan_months.select(LOAN_ID_COL, MONTH_COL, label_inputs.alias("new"))
        affected_rows = self._table.rows_of(updates.select(LOAN_ID_COL).distinct())
        existing = affected_rows.select(
            LOAN_ID_COL,
            MONTH_COL,
            label_inputs.alias("old"),
            F.struct(*label_cols).alias("old_labels"),
        )
        change_kind = (
            F.when(F.col("old").isNull(), "new")
            .when(F.struct(*label_cols) == F.col("old_labels"), "same")
            .otherwise("changed")
        )
        self._table.write(
            existing.join(updates, [LOAN_ID_COL, MONTH_COL], "full")
            .withColumn("facts", F.coalesce("new", "old"))
            .select(LOAN_ID_COL, MONTH_COL, "facts.*", "old", "old_labels")
            .withColumns(label_cols)
            .withColumn("change_kind", change_kind)
            .drop("old", "old_labels"),
            delivery=batch_digest,
        )

    def read(self) -> DataFrame:
        """Return the labels; ``change_kind`` records how the loan's latest refresh affected each row."""
        month = date_from_month_index(MONTH_COL).alias("report_month")
        return self._table.read().select(
            LOAN_ID_COL, month, *lookahead_columns(), "change_kind"
        )
