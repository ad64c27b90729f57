"""Exact local density: each row's neighbor count and nearest neighbor within a radius."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.ml.density.boxes import prune_by_bounding_boxes
from millrace.ml.density.kernels import DENSITIES_SCHEMA, find_densities
from millrace.ml.density.points import FINGERPRINT_COLUMNS, PointSet
from millrace.ml.density.tiles import BLOCK_SIZE, Tiling, map_tiles


def count_neighbors(
    points: PointSet, row_id: str, radius: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each row's ``neighbors`` count (including itself), ``nearest_row_id`` and ``nearest_distance``.

    The nearest neighbor is the closest other row within the radius, with ties broken by smallest id.
    Both nearest-neighbor columns are null if there is none.
    """
    candidate = F.when(F.isnotnull("nearest"), F.struct("distance", "nearest"))
    neighbor_stats = (
        _compute_partial_densities(points, radius, block_size)
        .groupBy("point")
        .agg(F.sum("degree").alias("degree"), F.min(candidate).alias("best"))
    )
    id_col = column(row_id)
    has_duplicates = F.col("weight") > 1
    distinct_points = points.points.drop("vector")
    second_row_ids = (
        points.spread_to_rows(
            distinct_points.where(has_duplicates).select(*FINGERPRINT_COLUMNS, "point")
        )
        .where(id_col != F.col("point"))
        .groupBy("point")
        .agg(F.min(id_col).alias("second_row"))
    )
    point_stats = distinct_points.join(neighbor_stats, "point", "left").join(
        second_row_ids, "point", "left"
    )
    duplicate_id = F.when(id_col == F.col("point"), F.col("second_row")).otherwise(
        F.col("point")
    )
    return points.spread_to_rows(point_stats).select(
        id_col,
        (F.col("weight") + F.coalesce("degree", F.lit(0))).alias("neighbors"),
        F.when(has_duplicates, duplicate_id)
        .otherwise(F.col("best.nearest"))
        .alias("nearest_row_id"),
        F.when(has_duplicates, 0.0)
        .otherwise(F.col("best.distance"))
        .alias("nearest_distance"),
    )


def _compute_partial_densities(
    points: PointSet, radius: float, block_size: int
) -> DataFrame:
    """Return partial ``degree`` counts per point. Rows from a tile also give the ``nearest`` point in it."""
    tiling = Tiling(points, radius, crowded_above=block_size)
    width = points.width

    def search_tiles(tiles: DataFrame) -> DataFrame:
        return map_tiles(
            tiles, lambda tile: find_densities(tile, width, radius), DENSITIES_SCHEMA
        )

    if tiling.crowd is None:
        return search_tiles(tiling.ordinary_tiles())
    tiles, enclosed_degrees, border_tiles = prune_by_bounding_boxes(
        tiling.crowd, width, radius, block_size
    )
    return (
        search_tiles(tiling.ordinary_tiles().unionByName(tiles))
        .unionByName(
            search_tiles(border_tiles).drop("degree"), allowMissingColumns=True
        )
        .unionByName(enclosed_degrees, allowMissingColumns=True)
    )
