"""DBSCAN (Ester, Kriegel, Sander and Xu, KDD 1996) with Euclidean distance."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.density.kernels import LINKS_SCHEMA, find_links
from millrace.ml.density.points import FINGERPRINT_COLUMNS, PointSet
from millrace.ml.density.tiles import (
    BLOCK_SIZE,
    Tiling,
    build_block_pair_tiles,
    build_probe_tiles,
    map_tiles,
)
from millrace.operators.components import LOCAL_EDGE_THRESHOLD, connected_components
from millrace.operators.joins import lookup_join, estimate_key_counts
from millrace.storage.scratch import materialize

NOISE = -1

# Probing compares each point in two blocks, so in exact mode it only pays off above this many blocks.
_PROBE_THRESHOLD_BLOCKS = 4
_NODE = ["graph", "point"]
_PARTNER = ["graph", "partner"]


@dataclass(frozen=True)
class Dbscan:
    """Density-based clustering.

    A core point has at least ``min_samples`` points, including itself, within ``radius`` (inclusive).
    Connected core points form a cluster, identified by its smallest core point id. Any other point gets
    the smallest cluster id among its core neighbors, or is noise (-1).

    A ``tolerance`` above 0, supported only when ``min_samples`` is 2, trades accuracy for speed: clusters
    may be split but are never merged, and at most that fraction of the links connecting them is missed.
    Dense regions are then sampled instead of searched exhaustively wherever that bound can be proven.
    """

    radius: float = 3.0
    min_samples: int = 2
    tolerance: float = 0.0
    block_size: int = BLOCK_SIZE
    finish_edges: int = LOCAL_EDGE_THRESHOLD

    def __post_init__(self):
        if self.min_samples < 1 or not 0 <= self.tolerance < 1:
            raise ValueError(
                "min_samples must be at least 1, and tolerance from 0 to below 1"
            )
        if self.tolerance and self.min_samples != 2:
            raise ValueError("a tolerance can only be guaranteed for min_samples of 2")

    def cluster(self, points: PointSet) -> DataFrame:
        """Return the point set's rows with ``cluster_id`` and ``is_core`` added."""
        labels = self.label_points(points)
        return points.spread_to_rows(
            labels.select(*FINGERPRINT_COLUMNS, "cluster_id", "is_core")
        )

    def label_points(
        self, points: PointSet, radii: Sequence[float] | None = None
    ) -> DataFrame:
        """Return the distinct points with ``cluster_id`` and ``is_core`` added.

        Multiple ascending ``radii`` share one search unless a region is very dense. ``graph`` is the
        index of each row's radius. Raises ``ConvergenceError`` if the connected components do not converge.
        """
        radii = [self.radius] if radii is None else list(radii)
        if not radii or radii[0] <= 0 or radii != sorted(radii):
            raise ValueError(f"radii must be positive and ascending, not {radii}")
        nodes = _explode_by_radius(points.points, radii)
        links, probe_links = self._links(points, radii)
        if self.min_samples <= 2:
            clusters = self._components(links, *probe_links)
            is_core = F.col("component").isNotNull() | (
                F.col("weight") >= self.min_samples
            )
            labelled_df = nodes.join(clusters, _NODE, "left").withColumn(
                "is_core", is_core
            )
            cluster_id = F.when(F.col("is_core"), F.coalesce("component", "point"))
        else:
            labelled_df = nodes.join(
                self._cores_and_borders(nodes, materialize(links), probe_links),
                _NODE,
                "left",
            )
            labelled_df = labelled_df.fillna({"is_core": False})
            cluster_id = F.col("component")
        return labelled_df.withColumn(
            "cluster_id", F.coalesce(cluster_id, F.lit(NOISE))
        ).drop("component")

    def _cores_and_borders(
        self, nodes: DataFrame, links: DataFrame, probe_links: list[DataFrame]
    ) -> DataFrame:
        """Label core and border points with their component.

        A dense region's ``probe_links`` all share one partner, so they are kept out of joins on that
        key to avoid skew.
        """
        degrees = [
            nodes.select(*_NODE, F.col("weight").alias("degree")),
            links.drop("partner"),
            *(
                df.select(*_NODE, F.lit(self.min_samples).alias("degree"))
                for df in probe_links
            ),
        ]
        core_points = materialize(
            reduce(DataFrame.unionByName, degrees)
            .groupBy(*_NODE)
            .agg(F.sum("degree").alias("degree"))
            .where(F.col("degree") >= self.min_samples)
            .select(*_NODE)
        )
        links = links.where(F.col("point") != F.col("partner"))

        def join_on_partner(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
            partners = lookup_df.withColumnRenamed("point", "partner")
            return lookup_join(
                df, partners, _PARTNER, how, estimate_key_counts(links, _PARTNER)
            )

        core_links = join_on_partner(
            links.join(core_points, _NODE, "left_semi"), core_points, "left_semi"
        )
        core_labels = core_points.join(
            self._components(core_links, *probe_links), _NODE, "left"
        ).withColumn("component", F.coalesce("component", "point"))
        border_labels = (
            join_on_partner(
                links.join(core_points, _NODE, "left_anti"), core_labels, "inner"
            )
            .groupBy(*_NODE)
            .agg(F.min("component").alias("component"))
        )
        return core_labels.withColumn("is_core", F.lit(True)).unionByName(
            border_labels.withColumn("is_core", F.lit(False))
        )

    def _links(
        self, points: PointSet, radii: list[float]
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the links from the tile search, and DataFrames of core-to-core links found by probing."""
        probe_size = max(self.block_size // 8, 2) if self.tolerance else self.block_size
        tiling = Tiling(points, radii[-1], crowded_above=probe_size)
        tiles = tiling.ordinary_tiles()
        dense_df = tiling.crowd
        probe_links = []
        if dense_df is not None:
            if (
                self.tolerance
                or tiling.largest_crowd > _PROBE_THRESHOLD_BLOCKS * self.block_size
            ):
                if len(radii) > 1:
                    return self._links_radius_by_radius(points, radii)
                # Probing only checks connectivity, so a pair may be compared in any cell.
                probe_tiles = build_probe_tiles(
                    dense_df.withColumn("stepped", F.lit(0)), probe_size
                )
                components = self._components(
                    self._search(probe_tiles, points.width, radii).where(
                        F.col("degree") > 0
                    )
                )
                dense_df = self._left_to_search(dense_df, components)
                probe_links.append(components.withColumnRenamed("component", "partner"))
            tiles = tiles.unionByName(
                build_block_pair_tiles(
                    dense_df, tiling.pair_block_size(self.block_size)
                )
            )
        return self._search(tiles, points.width, radii), probe_links

    def _links_radius_by_radius(
        self, points: PointSet, radii: list[float]
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Find links with a separate grid and probe per radius, as a region may be dense only at larger radii."""
        links, probe_links = [], []
        for radius_idx, radius in enumerate(radii):
            radius_links, radius_probe_links = self._links(points, [radius])
            links.append(radius_links.withColumn("graph", F.lit(radius_idx)))
            probe_links += [
                df.withColumn("graph", F.lit(radius_idx)) for df in radius_probe_links
            ]
        return reduce(DataFrame.unionByName, links), probe_links

    def _left_to_search(self, dense_df: DataFrame, components: DataFrame) -> DataFrame:
        """Return the dense cells still to search, marking each one's largest known cluster as ``settled``.

        Settled points are already core and connected, so comparing them with each other is redundant. In
        a dense region this skips nearly all pairs. A cell with g remaining groups can be missing at most
        g - 1 links; it is dropped if that is within tolerance, given the links among its non-replica points.
        """
        members = dense_df.join(components.drop("graph"), "point", "left")
        group_sizes = members.groupBy(
            "cell", F.coalesce("component", "point").alias("group")
        ).agg(
            F.count("component").alias("size"),
            F.count_if(F.col("stepped") == 0).alias("own"),
        )
        cell_stats = group_sizes.groupBy("cell").agg(
            F.max("size").alias("settled_size"),
            F.max_by("group", "size").alias("largest"),
            (F.count("*") - 1).alias("hidden"),
            F.sum(F.greatest(F.col("own") - 1, F.lit(0))).alias("found"),
        )
        exceeds_tolerance = F.col("hidden") > self.tolerance * (
            F.col("hidden") + F.col("found")
        )
        return members.join(
            materialize(cell_stats.where(exceeds_tolerance)), "cell"
        ).withColumn("settled", F.col("component").eqNullSafe(F.col("largest")))

    def _search(self, tiles: DataFrame, width: int, radii: list[float]) -> DataFrame:
        min_samples = self.min_samples
        return map_tiles(
            tiles,
            lambda tile: find_links(tile, width, radii, min_samples),
            LINKS_SCHEMA,
        )

    def _components(self, *links: DataFrame) -> DataFrame:
        edge_exprs = "graph", "point AS src", "partner AS dst"
        edges = reduce(DataFrame.union, (df.selectExpr(*edge_exprs) for df in links))
        return connected_components(edges, self.finish_edges).withColumnRenamed(
            "node", "point"
        )


def _explode_by_radius(df: DataFrame, radii: list[float]) -> DataFrame:
    return df.withColumn("graph", F.explode(F.lit(list(range(len(radii))))))
