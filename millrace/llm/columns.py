"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ColumnOrName, column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return F.coalesce(column(text).cast("string"), F.lit(""))


def valid_utf8_text(text: ColumnOrName = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(text))


def document_key() -> Column:
    """Build a non-null document key from the ID and text hash. It sorts by ID, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(
    rows: DataFrame, struct: Column, **derived: Callable[[Column], Column]
) -> DataFrame:
    """Add the ``derived`` columns computed from ``struct``, or all of its fields if none are given.

    The struct is produced by a generator expression, so it is evaluated once per row regardless of
    downstream filters.
    """
    temp_col = unique_column_name(rows, "fields")
    struct_df = rows.select("*", F.explode(F.array(struct)).alias(temp_col))
    derived_cols = {name: derive(F.col(temp_col)) for name, derive in derived.items()}
    field_cols = {
        field: F.col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(derived_cols or field_cols).drop(temp_col)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
