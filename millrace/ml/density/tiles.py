"""Partition grid cells into tiles, which are units of work of bounded size.

Regular cells are packed together into tiles. An oversized cell is split into blocks, and each block pair
to compare gets its own tile. Clustering splits cells by hash; ``boxes`` splits them by position.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.ml.density.grid import Grid
from millrace.ml.density.points import PointSet
from millrace.storage.scratch import materialize_with_metrics

BLOCK_SIZE = 4096
MAX_BLOCK_VALUES = 1 << 23
_PACKED_SIZE = 1024


class Tiling:
    """Separates a point set's grid cells into regular and oversized (over ``crowded_above`` points).

    Attributes:
        largest_crowd: the size of the largest oversized cell, or 0 if there is none.
        crowd: the points in oversized cells, with a ``cell_size`` column.
    """

    def __init__(self, points: PointSet, radius: float, crowded_above: int):
        if not radius > 0:
            raise ValueError(f"the radius must be positive, not {radius}")
        self._width = points.width
        self._tile_count = points.size // _PACKED_SIZE + 1
        self._ordinary = points_df = Grid.choose(points, radius).place(points.points)
        self.largest_crowd, self.crowd = 0, None
        if points.size > crowded_above:
            cell_sizes_df = points_df.groupBy("cell").agg(
                F.count("*").alias("cell_size")
            )
            oversized_cells_df, metrics = materialize_with_metrics(
                cell_sizes_df.where(F.col("cell_size") > crowded_above),
                largest=F.max("cell_size"),
            )
            if metrics["largest"]:
                self.largest_crowd = metrics["largest"]
                self.crowd = points_df.join(oversized_cells_df, "cell")
                self._ordinary = points_df.join(oversized_cells_df, "cell", "left_anti")

    def ordinary_tiles(self) -> DataFrame:
        """Pack whole regular cells into tiles of about a thousand points each."""
        return assign_to_tiles(
            self._ordinary,
            F.pmod("cell", F.lit(self._tile_count)),
            F.lit(-1),
            F.lit(-1),
        )

    def pair_block_size(self, min_size: int) -> int:
        """Return the block size for :func:`build_block_pair_tiles`.

        Each point is replicated once per block of its cell, so blocks are as large as a task can hold
        while still producing enough pairs to fill the shuffle partitions.
        """
        num_partitions = int(
            self.crowd.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_size = math.ceil(
            self.largest_crowd / math.ceil(math.sqrt(2 * num_partitions))
        )
        return max(min(target_size, MAX_BLOCK_VALUES // self._width), min_size)


def build_block_pair_tiles(points_df: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that compare every point pair in an oversized cell once, unless both are ``settled``.

    ``points_df`` may have the columns ``settled`` and ``settled_size``, the number of settled points in
    the cell. The cost is then proportional to the cell size times the number of unsettled points.
    """
    if "settled" not in points_df.columns:
        points_df = points_df.withColumns(
            {"settled": F.lit(False), "settled_size": F.lit(0)}
        )
    is_settled = F.col("settled")
    point_hash = F.xxhash64("point")
    num_unsettled_blocks = F.ceil(
        (F.col("cell_size") - F.col("settled_size")) / block_size
    )
    num_settled_blocks = F.ceil(F.col("settled_size") / block_size)
    block = F.when(
        is_settled, num_unsettled_blocks + F.pmod(point_hash, num_settled_blocks)
    ).otherwise(F.pmod(point_hash, num_unsettled_blocks))
    num_pairs = F.when(is_settled, num_unsettled_blocks).otherwise(
        num_unsettled_blocks + num_settled_blocks
    )
    paired_df = (
        points_df.where(num_unsettled_blocks > 0)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_pairs - 1)))
    )
    return assign_to_tiles(paired_df, F.col("cell"), F.col("block"), F.col("other"))


def build_probe_tiles(points_df: DataFrame, block_size: int) -> DataFrame:
    """Hash each oversized cell into blocks twice, independently, and pair each block with itself."""
    num_blocks = F.ceil(F.col("cell_size") / block_size)
    block = F.col("cut") * num_blocks + F.pmod(F.xxhash64("cut", "point"), num_blocks)
    return assign_to_tiles(
        points_df.withColumn("cut", F.explode(F.lit([0, 1]))),
        F.col("cell"),
        block,
        block,
    )


def map_tiles(
    tiles_df: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    output_schema: pa.Schema,
) -> DataFrame:
    """Group the points by tile and apply ``kernel`` to each group."""
    return tiles_df.groupBy("tile", "low_block", "high_block").applyInArrow(
        kernel, from_arrow_schema(output_schema)
    )


def assign_to_tiles(
    points_df: DataFrame, tile: Column, block: Column, other_block: Column
) -> DataFrame:
    """Assign each point to the tile that compares its ``block`` with ``other_block``."""
    return points_df.select(
        tile.alias("tile"),
        F.least(block, other_block).cast("bigint").alias("low_block"),
        F.greatest(block, other_block).cast("bigint").alias("high_block"),
        (block > other_block).alias("second"),
        *("cell", "stepped", "point", "weight", "vector"),
    )
