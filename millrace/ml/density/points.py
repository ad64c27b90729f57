"""Deduplication of a DataFrame's vectors into points weighted by row count."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ColumnOrName, column
from millrace.operators.joins import lookup_join
from millrace.storage.scratch import materialize_with_count

FINGERPRINT_COLUMNS = ("_fingerprint_1", "_fingerprint_2")


def is_valid_vector(vector: ColumnOrName, width: int) -> Column:
    """Return true if the vector has exactly ``width`` finite entries, and false or null otherwise."""
    vector = column(vector)
    # array_contains returns null when there is no match and the array contains a null.
    return (
        (F.size(vector) == width)
        & ~F.array_contains(vector, math.nan)
        & (F.array_min(vector) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )


@dataclass(frozen=True)
class PointSet:
    """Distinct vectors with their row counts.

    Duplicates are aggregated before the shuffle, so even a very frequent vector costs only one point.

    Attributes:
        rows: the input rows that have a valid vector, with its 128-bit fingerprint.
        points: ``point`` (the smallest row id), ``weight``, ``vector`` and the fingerprint.
        size: the number of points.
        width: the length of every vector.
    """

    rows: DataFrame
    points: DataFrame
    size: int
    width: int

    @classmethod
    def of(cls, df: DataFrame, row_id: str, vector: str, width: int) -> "PointSet":
        """Drop invalid vectors and deduplicate the rest. ``row_id`` must be a unique integer column."""
        double_vector = column(vector).cast("array<double>")
        hashes = {
            name: F.xxhash64(F.lit(seed), double_vector)
            for seed, name in enumerate(FINGERPRINT_COLUMNS)
        }
        # Keep float32 vectors as they are until a task compares them, which halves the size of every shuffle.
        is_float32 = dict(df.dtypes)[vector] == "array<float>"
        valid_df = df.where(is_valid_vector(vector, width)).withColumns(hashes)
        points, num_points = materialize_with_count(
            valid_df.groupBy(*FINGERPRINT_COLUMNS).agg(
                F.min(column(row_id)).cast("bigint").alias("point"),
                F.count("*").alias("weight"),
                F.any_value(column(vector) if is_float32 else double_vector).alias(
                    "vector"
                ),
            )
        )
        return cls(valid_df, points, num_points, width)

    def spread_to_rows(self, per_point_df: DataFrame) -> DataFrame:
        """Left-join the rows with ``per_point_df``, which must include the fingerprint as the join key."""
        key_counts = self.points.withColumnRenamed("weight", "key_rows")
        return lookup_join(
            self.rows, per_point_df, FINGERPRINT_COLUMNS, "left", key_counts
        ).drop(*FINGERPRINT_COLUMNS)
