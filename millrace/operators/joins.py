"""Lookup joins that handle skewed join keys.

A table is broadcast only if its source files or its measured size are within the broadcast threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.storage.scratch import materialize_with_metrics

BROADCAST_BYTES = 64 << 20

# Salt the most frequent keys with at least this many rows; adaptive query execution handles the rest.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized DataFrame and whether its measured size is small enough to broadcast.

    Use this for a small table derived from a large one. Otherwise the planner estimates its size from
    the source and starts shuffling the other side of the join before finding that it could broadcast.
    """

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, max_bytes: int | None = None) -> "MeasuredTable":
        df, metrics = materialize_with_metrics(
            rows, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
        )
        return cls(
            df,
            (metrics["size"] or 0)
            <= (BROADCAST_BYTES if max_bytes is None else max_bytes),
        )

    def where(self, condition: Column) -> "MeasuredTable":
        return replace(self, rows=self.rows.where(condition))


def broadcast_if_small(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialize ``rows`` via :class:`MeasuredTable` and add a broadcast hint if it is small enough."""
    table = MeasuredTable.of(rows, max_bytes)
    return F.broadcast(table.rows) if table.is_small else table.rows


def estimate_key_counts(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Estimate the row count (``key_rows``) of each join key found in a small sample."""
    fraction = min(100 / HOT_KEY_ROWS, 1.0)
    sample_df = rows.select(*map(column, on)).sample(fraction, seed=0)
    return sample_df.groupBy(*map(column, on)).agg(
        (F.count("*") / fraction).alias("key_rows")
    )


def build_hot_key_predicate(
    rows: DataFrame, on: Sequence[str], key_counts: DataFrame | None = None
) -> Column | None:
    """Return a predicate matching the hot keys of ``rows``, or ``None`` if there are none."""
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(column(name).try_cast(dtypes[name]) for name in on))
    counts_df = estimate_key_counts(rows, on) if key_counts is None else key_counts
    hot_keys_df = counts_df.where(F.col("key_rows") >= HOT_KEY_ROWS).orderBy(
        F.desc("key_rows")
    )
    hot_hashes = [
        row[0] for row in hot_keys_df.limit(MAX_HOT_KEYS).select(key_hash).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def lookup_join(
    rows: DataFrame,
    table: DataFrame | MeasuredTable,
    on: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, spreading hot keys across tasks.

    If neither side is small enough to broadcast, hot keys are salted and their lookup rows are
    replicated for every salt. Spark's built-in skew handling is insufficient because it uses compressed
    sizes and so misses heavily duplicated rows. Pass ``key_counts`` to skip :func:`estimate_key_counts`
    when ``rows`` is streaming or expensive to compute; it never affects the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps or filters rows, so it cannot be a {how} join"
        )
    if isinstance(table, MeasuredTable):
        if table.is_small:
            return rows.join(F.broadcast(table.rows), list(on), how)
        table = table.rows
    elif _is_broadcastable(table):
        return rows.join(table, list(on), how)
    # Force a sort-merge join: the planner scales compressed sizes by the selected columns and would
    # otherwise broadcast millions of keys.
    table = table.hint("merge")
    skip_skew_detection = (
        key_counts is None if rows.isStreaming else _is_broadcastable(rows)
    )
    is_hot = (
        None if skip_skew_detection else build_hot_key_predicate(rows, on, key_counts)
    )
    return (
        rows.join(table, list(on), how)
        if is_hot is None
        else _salted_join(rows, table, on, how, is_hot)
    )


def size_aware_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Materialize a derived ``table`` and measure its size, then run :func:`lookup_join`.

    This lets a small aggregate of a large table be broadcast, avoiding a shuffle of ``rows``.
    """
    return lookup_join(
        rows, MeasuredTable.of(table, _broadcast_threshold(rows)), on, how, key_counts
    )


def natural_left_join(
    left: DataFrame, right: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Run a left :func:`lookup_join` on all shared columns, preserving the left column order."""
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("the tables share no column to join on")
    new_cols = [name for name in right.columns if name not in join_keys]
    return lookup_join(left, right, join_keys, "left", key_counts).select(
        *map(column, left.columns + new_cols)
    )


def lookup_replace(
    rows: DataFrame,
    table: DataFrame,
    name: str,
    replacement_col: str,
    matched_col: str | None = None,
) -> DataFrame:
    """Replace column ``name`` with ``replacement_col`` from its exact match in ``table``, or null.

    ``table`` must have one row per value of ``name``. If given, ``matched_col`` adds a boolean column
    that distinguishes an unmatched row from a match whose replacement is null.
    """
    entry = F.struct(column(replacement_col).alias("value")).alias("_entry")
    output_cols = {name: F.col("_entry.value")}
    if matched_col:
        output_cols[matched_col] = F.col("_entry").isNotNull()
    joined_df = natural_left_join(rows, table.select(column(name), entry))
    return joined_df.withColumns(output_cols).drop("_entry")


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    num_salts = min(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    # Salt by input partition ID: it separates duplicates and, unlike a random salt, is stable on retry.
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    replicated_df = table.withColumn("_salt", all_salts)
    return (
        rows.withColumn("_salt", salt)
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the session's broadcast threshold."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return total_bytes <= _broadcast_threshold(rows)


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
