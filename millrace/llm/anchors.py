"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor-points algorithm.

The anchors are the codewords of a covering code: every word is *indexed* at a home anchor within the
covering radius. A fingerprint *probes* every anchor within that radius plus the threshold, so by the
triangle inequality it probes the home anchor of each of its neighbors. Each anchor then compares its
indexed fingerprints with its probes (Afrati et al., ICDT 2014).

A single code over all 64 bits would replicate each fingerprint tens of thousands of times at distance 4.
But two fingerprints that close differ in at most 2 bits of their first half or at most 1 of their second.
So each half is covered separately by the perfect Hamming code of length 31 (2**26 anchors, radius 1),
which gives a replication factor of about 172 with no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.components import merge_sets
from millrace.operators.joins import size_aware_lookup_join
from millrace.storage.scratch import materialize_with_count

PARITY_BITS = 5
CODE_BITS = 2**PARITY_BITS - 1
COVERING_RADIUS = 1
MAX_DISTANCE = 7

# Skewed anchors that exceed either limit are split into cells that separate tasks can process.
MAX_INDEXED_PER_CELL = 1 << 12
MAX_PROBES_PER_CELL = 1 << 18

_SAMPLES_PER_CELL = 16
_PAIRS_PER_BATCH = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    cell_homes: int = MAX_INDEXED_PER_CELL,
    cell_visitors: int = MAX_PROBES_PER_CELL,
) -> DataFrame:
    """Return ``src``/``dst`` edges spanning the connected components of pairs within ``max_distance`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. Each task reduces the pairs it finds to one edge
    per fingerprint, so the edge count of a dense component is linear in its size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE} bits")
    return (
        cells(fingerprints, max_distance, cell_homes, cell_visitors)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_compare_fingerprints, max_distance), "src bigint, dst bigint"
        )
    )


def assign_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return an (``anchor``, ``fingerprint``, ``is_home``) row for every anchor a fingerprint probes."""

    def assign_half(half: int, threshold: int) -> DataFrame:
        word = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(
            2**CODE_BITS - 1
        )
        flip_masks = F.get(
            _flips_by_syndrome(COVERING_RADIUS + threshold), _syndrome(word)
        )
        return fingerprints.select(
            "fingerprint", F.explode(flip_masks).alias("flips")
        ).select(
            (word.bitwiseXOR(F.col("flips")) * 2 + half).alias("anchor"),
            "fingerprint",
            (F.bit_count("flips") <= COVERING_RADIUS).alias("is_home"),
        )

    first_half_df = assign_half(0, max_distance // 2)
    return (
        first_half_df.union(assign_half(1, (max_distance - 1) // 2))
        if max_distance
        else first_half_df
    )


def cells(
    fingerprints: DataFrame, max_distance: int, cell_homes: int, cell_visitors: int
) -> DataFrame:
    """Key the rows of :func:`assign_to_anchors` by ``cell``: an anchor, or one tile of a skewed anchor.

    Skew is detected by sampling, which only affects where a pair is compared, never whether it is.
    """
    sample_step = max(min(cell_homes, cell_visitors) // _SAMPLES_PER_CELL, 1)
    skewed_df, skewed_count = materialize_with_count(
        assign_to_anchors(
            fingerprints.where(F.xxhash64("fingerprint") % sample_step == 0),
            max_distance,
        )
        .groupBy("anchor")
        .agg(
            (F.floor(F.count_if("is_home") * sample_step / cell_homes) + 1).alias(
                "rows"
            ),
            (F.floor(F.count("*") * sample_step / cell_visitors) + 1).alias("columns"),
            (F.count("*") * sample_step).alias("key_rows"),
        )
        .where(F.col("rows") * F.col("columns") > 1)
    )
    # Repartition explicitly: each row is about to be exploded, so input size understates a task's work.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    assignments_df = assign_to_anchors(
        fingerprints.repartition(num_partitions, "fingerprint"), max_distance
    )
    if not skewed_count:
        return assignments_df.withColumnRenamed("anchor", "cell")
    # Replicate indexed fingerprints across a grid row and probes down a column, so every pair shares a tile.
    num_rows = F.coalesce("rows", F.lit(1))
    num_cols = F.coalesce("columns", F.lit(1))
    row_start = F.pmod(F.xxhash64(F.lit("row"), "fingerprint"), num_rows) * num_cols
    col_index = F.pmod(F.xxhash64(F.lit("column"), "fingerprint"), num_cols)
    probe_tiles = F.sequence(col_index, num_rows * num_cols - 1, num_cols)
    index_and_probe_tiles = F.array_union(
        probe_tiles, F.sequence(row_start, row_start + num_cols - 1)
    )
    return (
        size_aware_lookup_join(
            assignments_df, skewed_df, ["anchor"], key_counts=skewed_df
        )
        .withColumn(
            "tile",
            F.explode(
                F.when(F.col("is_home"), index_and_probe_tiles).otherwise(probe_tiles)
            ),
        )
        .select(
            (F.shiftleft("tile", 32) + F.col("anchor")).alias("cell"),
            "fingerprint",
            (
                F.col("is_home")
                & F.col("tile").between(row_start, row_start + num_cols - 1)
            ).alias("is_home"),
        )
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits (0 for an anchor)."""
    parity_masks = (
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(PARITY_BITS)
    )
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**check
        for check, mask in enumerate(parity_masks)
    )


def _flips_by_syndrome(max_flips: int) -> Column:
    """Return, for each syndrome, all XOR masks of up to ``max_flips`` bits that map a word to an anchor."""
    masks_by_syndrome: list[list[str]] = [[] for _ in range(CODE_BITS + 1)]
    for num_flips in range(max_flips + 1):
        for positions in combinations(range(1, CODE_BITS + 1), num_flips):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                str(sum(1 << (pos - 1) for pos in positions))
            )
    return F.array(
        *(F.expr(f"array({', '.join(masks)})") for masks in masks_by_syndrome)
    )


def _compare_fingerprints(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_pairs, pair_count = [], 0
    for indexed, probes in _iter_candidate_cells(batches):
        block_size = max(_PAIRS_PER_BATCH // len(probes), 1)
        for start in range(0, len(indexed), block_size):
            block = indexed[start : start + block_size, None]
            within_distance = np.bitwise_count(block ^ probes) <= max_distance
            # Neighbors probe each other's home anchors, so one direction is enough.
            left, right = np.nonzero(within_distance & (block < probes))
            if len(left):
                buffered_pairs.append(np.stack([block[left, 0], probes[right]]))
                pair_count += len(left)
            if pair_count > _PAIRS_PER_BATCH:
                yield _build_spanning_edges(buffered_pairs)
                buffered_pairs, pair_count = [], 0
    if buffered_pairs:
        yield _build_spanning_edges(buffered_pairs)


def _iter_candidate_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indexed and probe fingerprints per cell with candidate pairs. Input must be sorted by cell."""
    for table in _rebatch_by_cell(batches):
        cell_ids = table["cell"].to_numpy()
        is_home = table["is_home"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        indexed_cells = np.unique(cell_ids[is_home])
        for start, end in zip(
            cell_ids.searchsorted(indexed_cells),
            cell_ids.searchsorted(indexed_cells, "right"),
        ):
            if end - start > 1:
                yield fingerprints[start:end][is_home[start:end]], fingerprints[
                    start:end
                ]


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        cell_ids = batch["cell"].to_numpy()
        if last_cell_start := cell_ids.searchsorted(cell_ids[-1]):
            yield pa.Table.from_batches([*buffered_batches, batch[:last_cell_start]])
            buffered_batches = []
        buffered_batches.append(batch[last_cell_start:])
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _build_spanning_edges(pairs: list[np.ndarray]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.hstack(pairs).view(np.int64), return_inverse=True)
    roots = nodes[merge_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch({"src": roots[roots != nodes], "dst": nodes[roots != nodes]})
