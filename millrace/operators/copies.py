"""Deterministic surrogate keys that do not depend on row order or file layout."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.storage.scratch import (
    checkpoint_reliably,
    materialize_with_metrics,
    scratch_scope,
)

COPY_NO = "copy_no"
ROW_KEY = "row_key"
MAX_ROWS_PER_PARTITION = 500_000
_COPIES_PER_CHUNK = 1024


def row_hash(*cols: Column, seed: int = 0) -> Column:
    """Return a seeded 64-bit hash. Includes null positions, since ``xxhash64`` alone skips nulls."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *cols, *map(F.isnull, cols))


def number_duplicates(df: DataFrame, work_per_row: int = 1) -> tuple[DataFrame, int]:
    """Add a 0-based ``copy_no`` that makes duplicate rows unique. Return the result and its row count.

    Duplicates are counted before the shuffle and then distributed in small chunks, so partitions
    stay balanced however often a row repeats. The same input rows always produce the same
    partitioning and order, which makes downstream seeded sampling reproducible. A higher
    ``work_per_row`` gives a small table more partitions.
    """
    cols = [column(name) for name in df.columns]
    counts_df, metrics = materialize_with_metrics(
        df.groupBy(*cols).agg(F.count("*").alias("_copies")), total=F.sum("_copies")
    )
    row_count = metrics["total"] or 0
    last_index = F.col("_copies") - 1
    chunk_start = F.col("_run_start")
    chunks_df = (
        counts_df.withColumn(
            "_run_start",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK))),
        )
        .withColumn("_run", row_hash(*cols, chunk_start))
        .repartition(_partition_count(row_count, work_per_row), "_run")
        .sortWithinPartitions("_run")
    )
    copy_no = F.explode(
        F.sequence(
            chunk_start, F.least(chunk_start + (_COPIES_PER_CHUNK - 1), last_index)
        )
    )
    return chunks_df.select(*cols, copy_no.alias(COPY_NO)), row_count


def checkpoint_with_row_key(
    df: DataFrame, key_cols: Sequence[str] | None = None, work_per_row: int = 1
) -> tuple[DataFrame, int]:
    """Add a 64-bit ``row_key`` and checkpoint with deterministic partitioning and order.

    Returns the checkpointed DataFrame and its row count. Splits, samples and learners can share it
    without another shuffle or copy. With a unique key in ``key_cols`` this takes one shuffle and one
    write; without one, it takes two of each.
    """
    if key_cols:
        count = df.count()
        row_key = row_hash(*map(column, key_cols))
        keyed_df = df.withColumn(ROW_KEY, row_key).repartition(
            _partition_count(count, work_per_row), ROW_KEY
        )
        return checkpoint_reliably(keyed_df.sortWithinPartitions(ROW_KEY)), count
    with scratch_scope(df.sparkSession):
        numbered_df, count = number_duplicates(df, work_per_row)
        row_key = row_hash(*map(column, numbered_df.columns))
        return (
            checkpoint_reliably(numbered_df.withColumn(ROW_KEY, row_key).drop(COPY_NO)),
            count,
        )


def _partition_count(row_count: int, work_per_row: int) -> int:
    """Scale the partition count with the square root of the work, then linearly at the row limit."""
    return max(
        math.isqrt(row_count * work_per_row // 12_000),
        row_count // MAX_ROWS_PER_PARTITION + 1,
    )
