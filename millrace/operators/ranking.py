"""Distributed row numbering that avoids processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.storage.scratch import materialize, materialize_with_count

ROWS_PER_TASK = 1_000_000


def number_rows(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``output_col``, a 0-based row number per ``group_col`` value, ordered by ``order_by``.

    Tables larger than ``rows_per_task`` are range-partitioned. Each partition is numbered separately
    and offset by the group's row count in preceding partitions. ``group_col`` must not be null.
    """
    df, row_count = materialize_with_count(df)
    if row_count <= rows_per_task:
        row_number = F.row_number().over(
            Window.partitionBy(group_col).orderBy(*order_by)
        )
        return df.withColumn(output_col, row_number.cast("bigint") - 1)
    # Range boundaries are sampled, so materialize to give both join sides the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(
            -(-row_count // rows_per_task), group_col, *order_by
        ).withColumn("_range", F.spark_partition_id())
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .count()
        .select(
            group_col, "_range", (cumulative_count - F.col("count")).alias("_offset")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, [group_col, "_range"]).select(
        *df.columns, (F.col("_offset") + row_number - 1).alias(output_col)
    )
