"""Data quality and distribution profiles, each computed in a single pass over the table."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.functions.numbers import FLOATING_TYPES, nan_to_null
from millrace.operators.cleaning import Bounds, is_within_bounds


class RowCounter:
    """Counts rows at one point in a query plan during its first action, without an extra scan."""

    def __init__(self):
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, F.count("*").alias("count"))

    @property
    def count(self) -> int:
        """The observed row count. Read it only after an action, as it blocks until one completes."""
        return self._observation.get["count"]


def build_missing_predicates(df: DataFrame) -> dict[str, Column]:
    """Map each column name to a predicate that is true when its value is null or NaN."""
    return {
        name: (
            nan_to_null(name) if data_type in FLOATING_TYPES else column(name)
        ).isNull()
        for name, data_type in df.dtypes
    }


def aggregate_each(
    df: DataFrame, label_col: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per ``aggs_by_label`` entry, with its key in ``label_col`` and its aggregates."""
    entries = (
        F.struct(
            F.lit(label).alias(label_col),
            *(agg.alias(name) for name, agg in aggs.items())
        )
        for label, aggs in aggs_by_label.items()
    )
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``total_rows`` and ``missing_rows`` (null or NaN) for each column."""
    total_count = F.count("*")
    aggs = {
        name: {"total_rows": total_count, "missing_rows": F.count_if(is_missing)}
        for name, is_missing in build_missing_predicates(df).items()
    }
    return aggregate_each(df, "column_name", aggs)


def count_rule_results(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Count missing, out-of-range and passing rows per rule and for all rules combined (``all``)."""
    missing_predicates = build_missing_predicates(df)
    total_count = F.count("*")

    def build_count_aggs(rule: Bounds) -> dict[str, Column]:
        missing_count = F.count_if(
            reduce(operator.or_, (missing_predicates[name] for name in rule))
        )
        passed_count = F.count_if(is_within_bounds(rule))
        return {
            "total_rows": total_count,
            "missing_rows": missing_count,
            "outside_rows": total_count - missing_count - passed_count,
            "passed_rows": passed_count,
        }

    aggs = {
        name: build_count_aggs({name: interval}) for name, interval in bounds.items()
    }
    return aggregate_each(df, "rule_name", aggs | {"all": build_count_aggs(bounds)})


def compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int = 16, accuracy: int = 2000
) -> DataFrame:
    """Compute ``num_bins - 1`` equal-frequency bin edges per column using mergeable sketches.

    Each edge is an actual column value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.lit([edge_no / num_bins for edge_no in range(1, num_bins)])
    numeric_df = df.select(
        *(nan_to_null(column(name).cast("double")).alias(name) for name in columns)
    )
    aggs = {
        name: {
            "edges": F.percentile_approx(column(name), quantiles, accuracy),
            "value_count": F.count(column(name)),
        }
        for name in columns
    }
    return (
        aggregate_each(numeric_df, "feature_name", aggs)
        .select(
            "feature_name",
            F.posexplode("edges").alias("position", "edge"),
            "value_count",
        )
        .select(
            "feature_name",
            (F.col("position") + 1).alias("edge_no"),
            "edge",
            "value_count",
        )
    )
