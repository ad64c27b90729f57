"""Assemble columns into a feature vector and record their order in the column metadata."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.functions.numbers import MISSING_VALUE
from millrace.operators.cleaning import require_columns


def feature_names(df: DataFrame, exclude: Collection[str]) -> list[str]:
    """Return the column names not in ``exclude``, sorted so the result is independent of column order."""
    return sorted(name for name in df.columns if name not in exclude)


def feature_value(name: str) -> Column:
    """Cast the column to double, replacing null, NaN and infinite values with -1."""
    return F.expr(_fill_missing_sql(f"double({quoted(name)})"))


def feature_array(feature_cols: Sequence[str]) -> Column:
    """Build an ``array<double>`` column named ``features`` with the feature names in its metadata."""
    # A single lambda keeps the generated code short; a check per feature would be too long to compile well.
    casts_sql = ", ".join(f"double({quoted(name)})" for name in feature_cols)
    values = F.expr(
        f"transform(array({casts_sql}), entry -> {_fill_missing_sql('entry')})"
    )
    return values.alias("features", metadata={"feature_names": list(feature_cols)})


def assemble_features(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, the label as a double and the :func:`feature_array` of ``feature_cols``."""
    require_columns(df, [label_col, *feature_cols])
    label = F.col(quoted(label_col)).cast("double").alias("label")
    return df.select(*keep, label, feature_array(feature_cols))


def recorded_feature_names(assembled_df: DataFrame) -> list[str]:
    """Read the ordered feature names from the ``features`` metadata, which survives a Parquet round trip."""
    return assembled_df.schema["features"].metadata["feature_names"]


def _fill_missing_sql(expr: str) -> str:
    return f"IF(abs({expr}) < double('inf'), {expr}, {MISSING_VALUE}D)"
