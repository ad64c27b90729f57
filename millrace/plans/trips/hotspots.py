"""Pickup hotspot detection using density-based clustering on a fine grid."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.density.dbscan import NOISE
from millrace.operators.components import connected_components
from millrace.operators.ranking import number_rows
from millrace.plans.trips.features import filter_valid_trips
from millrace.plans.trips.reports import grid_cell_columns
from millrace.storage.scratch import materialize, materialize_with_metrics

# Cell ids are lat_cell * _GRID_ROW_STRIDE + lon_cell, which sorts by latitude and then by longitude.
_GRID_ROW_STRIDE = 1 << 32
_NEIGHBOR_OFFSETS = [
    dlat * _GRID_ROW_STRIDE + dlon for dlat in (-1, 0, 1) for dlon in (-1, 0, 1)
]


def find_hotspots(
    trips: DataFrame, step: float = 0.001, min_trips: int = 5, min_share: float = 0.002
) -> DataFrame:
    """Label each grid cell that has a valid pickup with ``is_core`` and ``hotspot_id`` (-1 for noise).

    A cell is core if its 3x3 neighborhood contains at least ``min_trips`` trips and ``min_share`` of
    all trips. Adjacent core cells form a hotspot, and border cells take the lowest adjacent hotspot id.
    Trips are aggregated per cell first, so later steps scale with the number of cells, not trips.
    """
    cells, metrics = materialize_with_metrics(
        filter_valid_trips(trips)
        .groupBy(*grid_cell_columns("pickup", step=step))
        .agg(F.count("*").alias("trip_count"))
        .withColumn(
            "cell", F.col("lat_cell") * F.lit(_GRID_ROW_STRIDE) + F.col("lon_cell")
        ),
        trips=F.sum("trip_count"),
    )
    core_threshold = max(
        min_trips, math.ceil(Fraction(str(min_share)) * (metrics["trips"] or 0))
    )
    neighbor_id = F.explode(
        F.array(*(F.col("cell") + offset for offset in _NEIGHBOR_OFFSETS))
    )
    neighbors = cells.select("cell", "trip_count", neighbor_id.alias("node"))
    includes_self = F.max(F.col("cell") == F.col("node"))
    core_cells = materialize(
        neighbors.groupBy("node")
        .agg(
            F.sum("trip_count").alias("trips_around"), includes_self.alias("has_trips")
        )
        .where(F.col("has_trips") & (F.col("trips_around") >= core_threshold))
        .select(F.lit(0).alias("graph"), "node")
    )
    assignments = (
        neighbors.join(_assign_hotspot_ids(core_cells, neighbors), "node")
        .groupBy("cell")
        .agg(includes_self.alias("is_core"), F.min("hotspot_id").alias("hotspot_id"))
    )
    noise_defaults = {"is_core": False, "hotspot_id": NOISE}
    return cells.join(assignments, "cell", "left").fillna(noise_defaults).drop("cell")


def _assign_hotspot_ids(core_cells: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Assign each core cell a ``hotspot_id``, numbering connected components by minimum cell id."""
    edges = (
        neighbors.join(core_cells, "node")
        .join(core_cells.select(F.col("node").alias("cell")), "cell", "left_semi")
        .withColumnsRenamed({"cell": "src", "node": "dst"})
    )
    members = core_cells.join(
        connected_components(edges), ["graph", "node"], "left"
    ).withColumn("component", F.coalesce("component", "node"))
    component_roots = members.where(F.col("node") == F.col("component")).drop("node")
    hotspot_ids = number_rows(component_roots, "graph", ["component"], "hotspot_id")
    return members.join(hotspot_ids, ["graph", "component"]).select(
        "node", "hotspot_id"
    )
