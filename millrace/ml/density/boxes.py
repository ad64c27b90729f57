"""Spatial partitioning of dense cells into blocks, so that bounding boxes can prune most block pairs.

If two boxes are more than the radius apart, their blocks have no neighbor pairs. If they are entirely within
the radius of each other, all pairs are neighbors and are counted from block weights (Gray and Moore, NIPS 2000).
Points are compared only for the remaining box pairs and, to find nearest neighbors, in a thin margin where
two boxes touch. The lower a region's intrinsic dimensionality, the more work this saves.
"""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.ml.density.grid import ROUNDING_MARGIN
from millrace.ml.density.kernels import BOXES_SCHEMA, compute_bounding_box
from millrace.ml.density.tiles import assign_to_tiles, map_tiles
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ranking import number_rows
from millrace.storage.scratch import materialize, scratch_path, scratch_scope

_Z_ORDER_AXES = 6
_Z_ORDER_BITS = 8
_BLOCK_KEYS = ["cell", "block"]


class BlockPairs(NamedTuple):
    """The result of pruning the block pairs of dense cells.

    Attributes:
        tiles: tiles that need a full pairwise comparison.
        enclosed: per ``point``, the ``degree`` contributed by blocks entirely within the radius.
        borders: tiles whose pairs are counted in ``enclosed``, but may contain a point's nearest neighbor.
    """

    tiles: DataFrame
    enclosed: DataFrame
    borders: DataFrame


def prune_by_bounding_boxes(
    dense_df: DataFrame, width: int, radius: float, block_size: int
) -> BlockPairs:
    """Prune a ``Tiling``'s dense cells, covering each neighbor pair exactly once, in a tile or in a count."""
    blocks = _assign_z_order_blocks(dense_df, width, block_size)
    cell = F.col("cell")
    block = F.col("block")
    boxes = map_tiles(
        assign_to_tiles(blocks, cell, block, block),
        lambda tile: compute_bounding_box(tile, width, radius),
        BOXES_SCHEMA,
    )
    pairs = materialize(_find_neighbor_boxes(materialize(boxes), radius))
    enclosed_degrees = (
        pairs.where("is_enclosed")
        .groupBy(*_BLOCK_KEYS)
        .agg(F.sum("other_weight").alias("degree"))
    )
    candidates = blocks.join(pairs, _BLOCK_KEYS).where(
        "greatest(side.low - vector[side.axis], vector[side.axis] - side.high) <= margin"
    )
    return BlockPairs(
        tiles=assign_to_tiles(
            candidates.where("NOT is_enclosed"), cell, block, F.col("other")
        ),
        enclosed=blocks.join(enclosed_degrees, _BLOCK_KEYS).select("point", "degree"),
        borders=assign_to_tiles(
            candidates.where("is_enclosed"), cell, block, F.col("other")
        ),
    )


def _assign_z_order_blocks(
    dense_df: DataFrame, width: int, block_size: int
) -> DataFrame:
    """Add ``block``, numbered from 0 per cell: a range of the Z-order curve over the cell's widest axes.

    Each chunk of ``block_size`` points is split at the curve's largest jump, and a block spans two
    consecutive split points. This keeps the overlap between bounding boxes small.
    """
    z_value = F.col("curve")
    chunk = F.expr(f"position div {block_size}")
    min_z, max_z = (
        agg_fn(z_value).over(Window.partitionBy("cell", chunk))
        for agg_fn in (F.min, F.max)
    )
    block = chunk + (z_value.bitwiseXOR(min_z) > z_value.bitwiseXOR(max_z)).cast("int")
    stepped_prefix = F.shiftleft(
        F.col("stepped").cast("bigint"), _Z_ORDER_AXES * _Z_ORDER_BITS
    )
    output_path = scratch_path(dense_df.sparkSession, "blocks")
    with scratch_scope(dense_df.sparkSession):
        z_order_df = size_aware_lookup_join(
            dense_df, _find_widest_axes(dense_df), ["cell"]
        ).select(
            "cell",
            "point",
            (stepped_prefix + _z_order(min(width, _Z_ORDER_AXES))).alias("curve"),
        )
        ranked_df = number_rows(z_order_df, "cell", ["curve", "point"], "position")
        assignments = ranked_df.select(
            "cell", "point", F.coalesce(block, chunk).alias("block")
        )
        return materialize(dense_df.join(assignments, ["cell", "point"]), output_path)


def _find_widest_axes(dense_df: DataFrame) -> DataFrame:
    """Return each cell's widest ``axes`` as structs of ``span``, ``axis`` and lower bound ``low``."""
    vector = array_to_vector(F.col("vector"))
    low, high = (
        vector_to_array(agg_fn(vector)) for agg_fn in (Summarizer.min, Summarizer.max)
    )
    axes = F.expr(
        "transform(low, (x, at) -> named_struct('span', high[at] - x, 'axis', at, 'low', x))"
    )
    return (
        dense_df.groupBy("cell")
        .agg(low.alias("low"), high.alias("high"))
        .select(
            "cell",
            F.slice(F.sort_array(axes, asc=False), 1, _Z_ORDER_AXES).alias("axes"),
        )
    )


def _z_order(num_axes: int) -> Column:
    """Compute a point's Z-order value by interleaving its coordinate bits, scaled by the widest span."""
    max_coord = 2**_Z_ORDER_BITS - 1
    quantized_coords = (
        f"floor({max_coord} * try_divide(vector[axes[{i}].axis] - axes[{i}].low, axes[0].span))"
        for i in range(num_axes)
    )
    bits = (
        f"shiftleft({coord} & {1 << bit}, {bit * (num_axes - 1) + num_axes - 1 - i})"
        for i, coord in enumerate(quantized_coords)
        for bit in range(_Z_ORDER_BITS)
    )
    return F.expr(" | ".join(bits))


def _find_neighbor_boxes(boxes: DataFrame, radius: float) -> DataFrame:
    """Pair each block with every ``other`` block that may contain a neighbor.

    Only points within ``margin`` of the other block's box need to be compared with it. ``side`` is that
    box's range along the most selective axis.
    """

    def box_distance(left_bound: str, right_bound: str) -> Column:
        """Return the Euclidean norm of the larger bound difference along each axis, clamped at 0."""
        difference = f"greatest(own.{left_bound}[at] - that.{right_bound}[at], that.{left_bound}[at] - own.{right_bound}[at], 0D)"
        squares = f"transform(own.low, (x, at) -> pow({difference}, 2))"
        return F.expr(
            f"sqrt(aggregate({squares}, 0D, (total, square) -> total + square))"
        )

    overlap = "least(own.high[at], that.high[at]) - greatest(own.low[at], that.low[at])"
    overlap_ratio = f"coalesce(try_divide({overlap}, own.high[at] - own.low[at]), 1)"
    side = f"named_struct('share', {overlap_ratio}, 'axis', at, 'low', that.low[at], 'high', that.high[at])"
    owns_all_pairs = F.expr("block != other AND own.any_step & that.any_step = 0")
    margin = F.when(
        F.col("is_enclosed"), F.greatest("own.reach", "that.reach")
    ).otherwise(radius)
    return (
        _build_box_pairs(boxes)
        .where("own.every_step & that.every_step = 0")
        .where(box_distance("low", "high") <= radius * ROUNDING_MARGIN)
        .withColumn(
            "is_enclosed",
            owns_all_pairs & (box_distance("high", "low") * ROUNDING_MARGIN <= radius),
        )
        .select(
            *(*_BLOCK_KEYS, "other", "is_enclosed"),
            F.col("that.weight").alias("other_weight"),
            (margin * ROUNDING_MARGIN).alias("margin"),
            F.expr(f"array_min(transform(own.low, (x, at) -> {side}))").alias("side"),
        )
    )


def _build_box_pairs(boxes: DataFrame) -> DataFrame:
    """Self-join boxes within each cell as ``own`` and ``that``, including each block paired with itself."""
    box = F.struct("low", "high", "weight", "any_step", "every_step", "reach")
    last_blocks = boxes.groupBy("cell").agg(F.max("block").alias("last_block"))
    left_df = size_aware_lookup_join(boxes, last_blocks, ["cell"]).select(
        *_BLOCK_KEYS,
        box.alias("own"),
        F.explode(F.sequence(F.lit(0), "last_block")).alias("other"),
    )
    return left_df.join(
        boxes.select("cell", F.col("block").alias("other"), box.alias("that")),
        ["cell", "other"],
    )
