"""Look-ahead windows over a monthly panel.

Rows are first aggregated to one per entity and calendar month. This bounds each window partition by
the number of months, regardless of reporting frequency, and only narrow rows are sorted.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.calendar import month_index
from millrace.operators.joins import lookup_join

MONTH_COL = "month_no"


def aggregate_by_month(
    rows: DataFrame, entity_col: str, period_col: str, /, **aggs: Column
) -> DataFrame:
    """Aggregate to one row per entity and calendar month, with the month index in ``month_no``."""
    return rows.groupBy(entity_col, month_index(period_col).alias(MONTH_COL)).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )


def chronological_window(entity_col: str) -> WindowSpec:
    """Return a window partitioned by entity and ordered by ascending month."""
    return Window.partitionBy(entity_col).orderBy(MONTH_COL)


def lifetime_window(entity_col: str) -> WindowSpec:
    """Return a window over all of an entity's months, reusing the chronological window's sort."""
    return chronological_window(entity_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def remaining_months_window(entity_col: str) -> WindowSpec:
    """Return a window over the current and all later months, as a descending running frame."""
    descending_window = Window.partitionBy(entity_col).orderBy(F.desc(MONTH_COL))
    return descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def horizon_window(entity_col: str, horizon: int) -> WindowSpec:
    """Return a window over the current and next ``horizon - 1`` calendar months, regardless of gaps."""
    if horizon < 1:
        raise ValueError(f"a horizon covers at least one month, not {horizon}")
    return chronological_window(entity_col).rangeBetween(Window.currentRow, horizon - 1)


def with_anchor_months(
    monthly_df: DataFrame, entity_col: str, horizon: int
) -> DataFrame:
    """Add a row with null measures for each missing month whose horizon includes an observed month."""
    month = F.col(MONTH_COL)
    earliest_anchor = F.greatest(
        month - (horizon - 1), F.lag(month).over(chronological_window(entity_col)) + 1
    )
    anchors_df = monthly_df.withColumn("_earliest", earliest_anchor).withColumn(
        "_anchor", F.explode(F.sequence("_earliest", month))
    )
    is_observed = F.col("_anchor") == month
    measure_cols = [
        name for name in monthly_df.columns if name not in (entity_col, MONTH_COL)
    ]
    return anchors_df.select(
        entity_col,
        F.col("_anchor").alias(MONTH_COL),
        *(F.when(is_observed, F.col(name)).alias(name) for name in measure_cols),
    )


def join_by_month(
    rows: DataFrame, monthly_df: DataFrame, entity_col: str, period_col: str
) -> DataFrame:
    """Join ``monthly_df`` to ``rows`` on entity and calendar month."""
    keyed_df = rows.withColumn(MONTH_COL, month_index(period_col))
    return lookup_join(keyed_df, monthly_df, [entity_col, MONTH_COL]).drop(MONTH_COL)
