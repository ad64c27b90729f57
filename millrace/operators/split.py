"""Deterministic train/test splits based on row keys and a seed, independent of partitioning.

Each split function adds a ``split`` column containing ``train`` or ``test``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.operators.copies import ROW_KEY, checkpoint_with_row_key, row_hash

TRAIN, TEST = "train", "test"
DEFAULT_SEED = 42

_BITS_PER_PASS = 10
_MAX_CANDIDATES = 10_000


@dataclass(frozen=True)
class ExactSplit:
    rows: DataFrame
    train_rows: int
    test_rows: int


def get_training_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == TRAIN)


def get_test_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == TEST)


def split_by_predicate(rows: DataFrame, is_train: Column) -> DataFrame:
    """Assign rows to train if ``is_train`` is true and to test if false; drop them if it is null."""
    return _with_split(rows.where(is_train.isNotNull()), is_train)


def split_bernoulli(
    rows: DataFrame,
    key: Sequence[str],
    train_fraction: float = 0.7,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each key to train with probability ``train_fraction``; stable as the table grows."""
    _check_fraction(train_fraction)
    key_hash = F.shiftrightunsigned(row_hash(*map(column, key), seed=seed), 11)
    return _with_split(rows, key_hash < int(train_fraction * 2**53))


def split_exact(
    rows: DataFrame,
    key: Sequence[str] | None = None,
    train_fraction: float = 0.75,
    seed: int = DEFAULT_SEED,
) -> ExactSplit:
    """Assign exactly the ``floor(train_fraction * n)`` rows with the smallest key hashes to train.

    The threshold is found by counting hash prefixes, so the table is neither sorted nor shuffled.
    ``key`` must be unique. If omitted, rows are identified by their values and a duplicate index.
    """
    _check_fraction(train_fraction)
    if key is None:
        split = split_exact(
            checkpoint_with_row_key(rows)[0], [ROW_KEY], train_fraction, seed
        )
        return ExactSplit(split.rows.drop(ROW_KEY), split.train_rows, split.test_rows)
    key_hash = row_hash(*map(column, key), seed=seed)
    hashes_df = rows.select(key_hash.alias("draw"))
    histogram = _count_by_prefix(hashes_df, 64 - _BITS_PER_PASS)
    total_count = sum(count for _, count in histogram)
    train_count = math.floor(Fraction(str(train_fraction)) * total_count)
    is_train = (
        key_hash <= _find_kth_smallest(hashes_df, histogram, train_count)
        if train_count
        else F.lit(False)
    )
    return ExactSplit(
        _with_split(rows, is_train), train_count, total_count - train_count
    )


def _find_kth_smallest(
    hashes_df: DataFrame, histogram: list[tuple[int, int]], rank: int
) -> int:
    """Return an inclusive threshold for the ``rank`` smallest hashes, using radix selection."""
    shift = 64 - _BITS_PER_PASS
    while True:
        for prefix, count in histogram:
            if rank <= count:
                break
            rank -= count
        if rank == count:
            return ((prefix + 1) << shift) - 1
        if shift == 0:
            raise ValueError("an exact split needs a unique key")
        hashes_df = hashes_df.where(F.shiftright("draw", shift) == prefix)
        shift = 0 if count <= _MAX_CANDIDATES else max(shift - _BITS_PER_PASS, 0)
        histogram = _count_by_prefix(hashes_df, shift)


def _count_by_prefix(hashes_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(hashes_df.groupBy(F.shiftright("draw", shift)).count().collect())


def _with_split(rows: DataFrame, is_train: Column) -> DataFrame:
    return rows.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the training fraction must lie between 0 and 1, not {fraction}"
        )
