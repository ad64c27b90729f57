"""Ordinal encoding of categorical columns that is consistent between training and scoring."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.functions.numbers import MISSING_VALUE
from millrace.operators.joins import lookup_replace
from millrace.operators.ranking import number_rows
from millrace.storage.commits import publish_table, resolve_published_path

_DICTIONARY_SCHEMA = (
    "column_name string, category_value string, code int, row_count bigint"
)

# Columns within these cardinality and value length limits are encoded without a join.
MAX_INLINE_VALUES = 256
MAX_INLINE_LENGTH = 4096


def string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


@dataclass(frozen=True)
class CategoryDictionary:
    """Maps each category to its 0-based rank within its column, in code point order.

    ``entries`` has ``column_name``, ``category_value``, ``code`` and ``row_count``. It is kept as a
    DataFrame, so there is no limit on column cardinality.
    """

    entries: DataFrame

    @classmethod
    def fit(cls, *dfs: DataFrame) -> "CategoryDictionary":
        """Build a dictionary from the value counts of all string columns, in one pass per DataFrame."""
        values_df = reduce(
            DataFrame.unionByName,
            (
                df.unpivot(
                    [],
                    list(map(column, string_columns(df))),
                    "column_name",
                    "category_value",
                )
                for df in dfs
            ),
        )
        counts_df = (
            values_df.where(F.col("category_value").isNotNull())
            .groupBy("column_name", "category_value")
            .agg(F.count("*").alias("row_count"))
        )
        ranked_df = number_rows(counts_df, "column_name", ["category_value"], "code")
        return cls(
            ranked_df.select(
                "column_name", "category_value", F.col("code").cast("int"), "row_count"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryDictionary":
        return cls(
            spark.read.schema(_DICTIONARY_SCHEMA).parquet(
                resolve_published_path(spark, path)
            )
        )

    def save(self, path: str) -> "CategoryDictionary":
        """Publish the dictionary at ``path`` and return the stored copy."""
        return CategoryDictionary(publish_table(self.entries, path))

    def encode(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Encode the given string columns (all by default). Null and unseen values become -1."""
        columns = string_columns(df) if columns is None else list(columns)
        inline_values = self._short_value_lists(columns)
        codes = {}
        for name in columns:
            if name in inline_values:
                values = F.lit(inline_values[name]).cast("array<string>")
                codes[name] = F.array_position(values, column(name)).cast("int") - 1
            else:
                lookup_df = self.entries.where(F.col("column_name") == name).select(
                    F.col("category_value").alias(name), F.col("code").alias("_code")
                )
                df, codes[name] = lookup_replace(df, lookup_df, name, "_code"), column(
                    name
                )
        unknown_code = F.lit(MISSING_VALUE)
        return df.withColumns(
            {name: F.coalesce(code, unknown_code) for name, code in codes.items()}
        )

    def _short_value_lists(self, columns: Sequence[str]) -> dict[str, list[str]]:
        """Return the values, ordered by code, of each column that is small enough to inline."""
        code = F.col("code")
        value = F.col("category_value")
        inline_value = F.when(
            (code < MAX_INLINE_VALUES) & (F.length(value) <= MAX_INLINE_LENGTH), value
        )
        candidates_df = self.entries.where(
            F.col("column_name").isin(columns) & (code <= MAX_INLINE_VALUES)
        )
        values_by_col = defaultdict(list)
        for name, _, category in sorted(
            candidates_df.select("column_name", code, inline_value).collect()
        ):
            values_by_col[name].append(category)
        return {
            name: values_by_col[name]
            for name in columns
            if None not in values_by_col[name]
        }
