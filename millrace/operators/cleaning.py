"""Row-level cleaning. These functions trigger no jobs or shuffles, so they also work on streams."""

import operator
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import column, quoted
from millrace.functions.numbers import (
    FLOATING_TYPES,
    MISSING_VALUE,
    NUMERIC_TYPES,
    nan_to_null,
)
from millrace.functions.parsing import parse
from millrace.schemas import Schema

Bounds = Mapping[str, tuple[float, float]]
"""An open interval for each column."""


def is_within_bounds(bounds: Bounds) -> Column:
    """Build a predicate that every column is strictly within its bounds. Null and NaN never match."""
    conditions = (
        (column(name) > low) & (column(name) < high)
        for name, (low, high) in bounds.items()
    )
    return reduce(operator.and_, conditions, F.lit(True))


def filter_outliers(df: DataFrame, rules: Bounds | str) -> DataFrame:
    """Return the rows that satisfy ``rules``, with NaN replaced by null.

    ``rules`` is either per-column bounds or a SQL predicate such as ``"fare > 0 and fare < 500"``.
    Missing values fail the check in both cases. Bounds are pushed down to the Parquet scan.
    """
    if isinstance(rules, str):
        return nans_to_null(df).where(rules)
    return nans_to_null(df.where(is_within_bounds(rules)), set(df.columns) - set(rules))


def nans_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given floating-point columns (all of them by default)."""
    target_cols = set(df.columns if columns is None else columns)
    return df.withColumns(
        {
            name: F.expr(f"nanvl({quoted(name)}, NULL)")
            for name, data_type in df.dtypes
            if name in target_cols and data_type in FLOATING_TYPES
        }
    )


def fill_numeric_nulls(df: DataFrame, value: int = MISSING_VALUE) -> DataFrame:
    """Replace null and NaN in every numeric column. Strings, dates and times keep their nulls."""
    numeric_cols = [name for name, data_type in df.dtypes if data_type in NUMERIC_TYPES]
    return df.fillna(value, [quoted(name) for name in numeric_cols])


def fill_constants(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN with a constant per column. Unlike ``fillna``, this supports dates."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.coalesce(
                nan_to_null(name) if dtypes[name] in FLOATING_TYPES else column(name),
                F.lit(default).cast(dtypes[name]),
            )
            for name, default in defaults.items()
        }
    )


def normalize_headers(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Trim and lowercase column names, then apply ``aliases``. Raise ``ValueError`` on duplicates."""
    normalized = (name.strip().lower() for name in df.columns)
    names = [(aliases or {}).get(name, name) for name in normalized]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*names)


def conform_schema(
    df: DataFrame, schema: Schema, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the ``schema`` columns, cast them to their declared types and fill numeric nulls with -1."""
    renamed_df = normalize_headers(df, aliases)
    require_columns(renamed_df, schema)
    dtypes = dict(renamed_df.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        if dtypes[name] == "string":
            return parse(name, data_type)
        return column(name).try_cast(data_type)

    return fill_numeric_nulls(
        renamed_df.select(
            *(cast_column(*item).alias(item[0]) for item in schema.items())
        )
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in columns if name not in existing_cols]:
        raise ValueError(f"the input lacks the columns {missing_cols}")
