"""Quantile binning of training rows into compact blocks, which Spark caches across training passes."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.ml.arrays import as_matrix
from millrace.operators.copies import ROW_KEY

# Sample size for computing bin edges, as in Spark ML. All rows are then assigned to these bins.
EDGE_SAMPLE_ROWS = 10_000

_PIECE_ROWS, _PIECES_PER_BLOCK = 10_000, 6
BLOCK_ROWS = _PIECE_ROWS * _PIECES_PER_BLOCK
_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 2_500_000
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)

Block = tuple[np.ndarray, ...]
"""Arrays whose last axis indexes the same rows. The first holds bin indices, with shape (features, rows)."""


class Bins:
    """The upper bin ``edges`` for each feature. The last edge is always infinity.

    A cell is an entry in the flattened list of all features' bins. Each has a ``feature`` index, a bin
    ``number`` and a ``threshold``.
    """

    def __init__(self, edges: Sequence[np.ndarray]):
        self.edges = edges
        self.widths = [len(feature_edges) for feature_edges in edges]
        self.dtype = np.min_scalar_type(max(self.widths) - 1)
        self.feature = np.repeat(
            np.arange(len(edges), dtype=np.min_scalar_type(len(edges))), self.widths
        )
        self.number = np.concatenate(
            [np.arange(num_bins) for num_bins in self.widths]
        ).astype(self.dtype)
        self.threshold = np.concatenate(edges)

    @classmethod
    def of_quantiles(
        cls, columns: np.ndarray, max_bins: int, shift: float = 0.0
    ) -> "Bins":
        """Build up to ``max_bins`` roughly equal-frequency bins per feature, offset by ``shift`` of a bin."""
        return cls(
            [
                np.append(_compute_thresholds(values, max_bins, shift), np.inf)
                for values in columns
            ]
        )

    @classmethod
    def union(cls, binnings: Sequence["Bins"]) -> "Bins":
        """Merge edges to produce the widest bins that each lie within one bin of every input binning."""
        return cls(
            [
                np.unique(np.concatenate(edges))
                for edges in zip(*(bins.edges for bins in binnings))
            ]
        )

    def locate(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the bin index of each value, as one array per feature."""
        return [
            edges.searchsorted(values).astype(self.dtype)
            for edges, values in zip(self.edges, columns)
        ]


def sample_for_bin_edges(
    examples: DataFrame, fraction: float, num_features: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature columns and row keys of a random ``fraction`` of the examples."""
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}/edges"), ROW_KEY), 11)
    sample = (
        examples.where(sample_hash < int(min(fraction, 1) * 2**53))
        .select("features", ROW_KEY)
        .toArrow()
    )
    return as_matrix(sample["features"], num_features).T, sample[ROW_KEY].to_numpy()


def build_binned_blocks(examples: DataFrame, num_rows: int, bins: Bins) -> RDD:
    """Convert all ``num_rows`` examples to blocks of bin indices, labels and keys, partitioned evenly across cores."""
    num_features, dtype = len(bins.edges), bins.dtype

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PIECE_ROWS):
                chunk = batch.slice(start, _PIECE_ROWS)
                bin_indices = np.stack(
                    bins.locate(as_matrix(chunk["features"], num_features).T)
                )
                arrays = (
                    bin_indices,
                    chunk["label"].to_numpy(),
                    chunk[ROW_KEY].to_numpy(),
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in arrays], ["bins", "labels", "keys"]
                )

    def decode(chunk: Row) -> Block:
        bin_indices, labels, keys = map(
            np.frombuffer, chunk, (dtype, np.float64, np.int64)
        )
        return bin_indices.reshape(num_features, -1), labels, keys

    def merge_chunks(chunks: Iterator[Row]) -> Iterator[Block]:
        decoded = map(decode, chunks)
        while block_chunks := list(islice(decoded, _PIECES_PER_BLOCK)):
            yield concat_blocks(block_chunks)

    cores = examples.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = -(-num_rows // (cores * _MAX_TASK_ROWS))
    chunks = examples.mapInArrow(encode, "bins binary, labels binary, keys binary")
    return chunks.repartition(
        min(cores * tasks_per_core, -(-num_rows // _MIN_TASK_ROWS))
    ).rdd.mapPartitions(merge_chunks)


def cache_blocks(blocks: RDD) -> RDD:
    """Cache the blocks uncompressed, since they are read for every tree level."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def concat_blocks(blocks: Sequence[Block]) -> Block:
    return tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks))


def where(mask: np.ndarray, *block: np.ndarray) -> Block:
    indices = np.flatnonzero(mask)
    return (
        block
        if len(indices) == len(mask)
        else tuple(array.take(indices, axis=-1) for array in block)
    )


def generate_tree_seeds(spark: SparkSession, seed: int, num_trees: int) -> list[int]:
    seeds = spark.range(0, num_trees, 1, 1).select(
        F.xxhash64(F.concat(F.lit(f"{seed}/"), "id"))
    )
    return [tree_seed for (tree_seed,) in seeds.collect()]


def hash_keys(keys: np.ndarray, seed: int, num_bits: int) -> np.ndarray:
    """Return the top ``num_bits`` bits of each key's seeded XXH64 hash as a pseudorandom value."""
    prime1, prime2, prime3, prime4, _ = map(np.uint64, _XXH64_PRIMES)
    state = keys.view(np.uint64) * prime2
    state = (state << 31 | state >> 33) * prime1 ^ np.uint64(
        (seed + _XXH64_PRIMES[4] + 8) % 2**64
    )
    state = (state << 27 | state >> 37) * prime1 + prime4
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return ((state ^ state >> 32) >> (64 - num_bits)).view(np.int64)


def _compute_thresholds(values: np.ndarray, max_bins: int, shift: float) -> np.ndarray:
    """Choose thresholds at midpoints between distinct values. Colliding quantiles advance to the next midpoints."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > max_bins:
        steps = np.arange(1, max_bins)
        midranks = (counts.cumsum() - counts / 2)[1:]
        nearest = midranks.searchsorted(
            (steps + shift) * len(values) / max_bins, side="right"
        )
        split_indices = np.maximum.accumulate(nearest - steps) + steps
        midpoints = midpoints[split_indices[split_indices < len(midpoints)]]
    return np.unique(midpoints)
