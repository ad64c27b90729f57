"""Test radius search and clustering against brute force, with settings that force every code path."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.ml.density.boxes import prune_by_bounding_boxes
from millrace.ml.density.dbscan import Dbscan
from millrace.ml.density.grid import Grid
from millrace.ml.density.neighbors import count_neighbors
from millrace.ml.density.points import PointSet
from millrace.ml.density.tiles import Tiling, build_block_pair_tiles
from millrace.operators.components import ConvergenceError, connected_components
from millrace.plans.clusters import queries
from millrace.plans.clusters.matrix import sweep_radii
from millrace.plans.files.queries import matrix_scan
from millrace.storage.scratch import materialize
from tests.support import assert_same_rows


def make_point_set(spark, vectors):
    df = spark.createDataFrame(
        enumerate(np.asarray(vectors, float).tolist()), "id long, v array<double>"
    )
    return PointSet.of(df, "id", "v", len(vectors[0]))


def distances(vectors):
    with np.errstate(over="ignore"):
        return np.sqrt([((vectors - vector) ** 2).sum(axis=1) for vector in vectors])


def brute_force_dbscan(vectors, radius, min_samples):
    adjacency = distances(vectors) <= radius
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(vectors), -1)
    for seed in np.flatnonzero(is_core):
        frontier = [seed] if labels[seed] < 0 else []
        while len(frontier):
            reached = adjacency[frontier].any(axis=0) & (labels < 0)
            labels[reached] = seed
            frontier = np.flatnonzero(reached & is_core)
    return list(zip(range(len(vectors)), labels.tolist(), is_core.tolist()))


@pytest.fixture(scope="module")
def vectors():
    """Generate two dense blobs, sparse lattice points, a chain spaced exactly 3 apart and duplicates."""
    rng = np.random.default_rng(3)
    parts = [
        np.round(rng.normal(0, 0.5, (500, 4)), 2),
        np.round(rng.normal(0, 0.3, (100, 4)), 2) + [0, 0, 0, 9],
        rng.integers(-14, 14, (900, 4)),
        [[20 + 3 * step, 0, 0, 0] for step in range(60)],
        [[7, 7, 7, 50]] * 40,
        [
            [0, 0, 0, 1e9],
            [0, 0, 0, 1e9 + 3],
            [0, 0, 0, 1e200],
            [1, 0, 0, 1e200],
            [-1e300, 0, 0, 0],
        ],
    ]
    return rng.permutation(np.concatenate(parts))


@pytest.fixture(scope="module")
def points(spark, vectors):
    return make_point_set(spark, vectors)


@pytest.fixture
def narrow_grid(monkeypatch):
    """Force narrow grid cells so that most points are replicated along several axes."""
    monkeypatch.setattr(
        Grid, "choose", lambda _, radius: Grid((0, 1, 2), 2.5 * radius, radius)
    )


def test_labels_core_border_and_noise_points(spark):
    clustered_df = (
        Dbscan(1, 3).cluster(make_point_set(spark, [[0], [1], [2], [10]])).drop("v")
    )
    assert_same_rows(
        clustered_df, [(0, 1, False), (1, 1, True), (2, 1, False), (3, -1, False)]
    )


@pytest.mark.parametrize("min_samples", [1, 2, 4])
def test_dbscan_matches_brute_force_on_default_grid(points, vectors, min_samples):
    assert Grid.choose(points, 3.0).axes
    clustered_df = Dbscan(3, min_samples).cluster(points).drop("v")
    assert_same_rows(clustered_df, brute_force_dbscan(vectors, 3, min_samples))


@pytest.mark.parametrize(
    ("min_samples", "block_size"), [(2, 40), (4, 40), (60, 40), (4, 200)]
)
def test_dbscan_matches_brute_force_with_dense_cells(
    points, vectors, narrow_grid, min_samples, block_size
):
    clustered_df = (
        Dbscan(3, min_samples, block_size=block_size).cluster(points).drop("v")
    )
    assert_same_rows(clustered_df, brute_force_dbscan(vectors, 3, min_samples))


def test_grid_keeps_sparse_points_in_small_cells_on_skewed_data(spark):
    coordinates_sql = ", ".join(
        f"IF(id % 3 = 0, 1, 3000) * rand({seed})" for seed in range(0, 800, 100)
    )
    df = materialize(
        spark.range(150_000).selectExpr("id", f"array({coordinates_sql}) AS v")
    )
    points = PointSet.of(df, "id", "v", 8)
    cell_counts_df = (
        Grid.choose(points, 3.0).place(points.points).groupBy("cell").count()
    )
    sizes = sorted(row["count"] for row in cell_counts_df.collect())
    assert sizes[-2] < 300
    assert sum(sizes) < 1.3 * points.size


def test_dense_cell_tiles_are_limited_to_about_two_blocks(points, narrow_grid):
    tiling = Tiling(points, 3, crowded_above=50)
    tile_sizes_df = (
        build_block_pair_tiles(tiling.crowd, 50)
        .groupBy("tile", "low_block", "high_block")
        .count()
    )
    assert tiling.largest_crowd > 500
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 150


def test_unpartitionable_vectors_have_bounded_replication_and_keep_float_type(spark):
    coordinates_sql = ", ".join(
        f"float(randn({seed}) / 8)" for seed in range(0, 6400, 100)
    )
    df = materialize(
        spark.range(30_000).selectExpr("id", f"array({coordinates_sql}) AS v")
    )
    tiling = Tiling(PointSet.of(df, "id", "v", 64), 1.13, crowded_above=4096)
    tiles_df = build_block_pair_tiles(tiling.crowd, tiling.pair_block_size(4096))
    assert (dict(tiles_df.dtypes)["vector"], tiles_df.count()) == (
        "array<float>",
        4 * 30_000,
    )


def test_counts_neighbors_when_tile_needs_multiple_matrix_products(spark):
    chain = np.random.default_rng(0).permutation(9000)[:, None] * [1.0]
    with patch.object(Grid, "choose", lambda _, radius: Grid((), 2 * radius, radius)):
        counts_df = count_neighbors(
            make_point_set(spark, chain), "id", 2, block_size=5000
        )
    assert_same_rows(
        counts_df.groupBy("neighbors").count(), [(3, 2), (4, 2), (5, 8996)]
    )


def brute_force_neighbors(vectors):
    expected = []
    for row_id, row_distances in enumerate(distances(vectors)):
        neighbors = [
            (row_distances[other_id], other_id)
            for other_id in np.flatnonzero(row_distances <= 3)
            if other_id != row_id
        ]
        distance, nearest_id = min(neighbors, default=(None, None))
        expected.append((row_id, len(neighbors) + 1, nearest_id, distance))
    return expected


@pytest.mark.parametrize("block_size", [100, 4096])
def test_neighbor_counts_match_brute_force(points, vectors, narrow_grid, block_size):
    assert_same_rows(
        count_neighbors(points, "id", 3, block_size), brute_force_neighbors(vectors)
    )


def test_bounding_boxes_prune_most_pairs_in_dense_region(spark, narrow_grid):
    """Use a lattice with duplicates and tied distances, slightly wider than the radius and crossing a cell boundary."""
    vectors = np.random.default_rng(5).integers(0, 80, (4000, 3)) * [1 / 32, 1 / 32, 0]
    points = make_point_set(spark, vectors)
    assert_same_rows(
        count_neighbors(points, "id", 3, 60), brute_force_neighbors(vectors)
    )
    dense_df = Tiling(points, 3, crowded_above=60).crowd
    tiles_df, _, borders_df = prune_by_bounding_boxes(dense_df, 3, 3, 60)
    assert (
        tiles_df.count() + borders_df.count()
        < build_block_pair_tiles(dense_df, 60).count() / 4
    )


def test_multi_radius_search_matches_brute_force(points, vectors, narrow_grid):
    radii = [0.5, 3.0]
    labels = Dbscan(min_samples=3, block_size=40).label_points(points, radii).collect()
    for graph_id, radius in enumerate(radii):
        expected = brute_force_dbscan(vectors, radius, 3)
        actual = [
            (row.point, row.cluster_id, row.is_core)
            for row in labels
            if row.graph == graph_id
        ]
        assert len(actual) == points.size
        assert actual == [expected[point] for point, _, _ in actual]


def test_sweep_returns_all_radii_for_empty_input(spark):
    empty_points = PointSet.of(
        spark.createDataFrame([(1, None)], "id long, v array<double>"), "id", "v", 2
    )
    assert_same_rows(
        sweep_radii(empty_points, [1, 2]), [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]
    )


def assert_within_tolerance(approx, exact, num_distinct_points, tolerance):
    approx, exact = (
        {row_id: row_id if label < 0 else label for row_id, label in rows}
        for rows in (approx, exact)
    )
    assert approx.keys() == exact.keys()
    assert all(
        exact[row_id] == exact[cluster] and cluster <= row_id
        for row_id, cluster in approx.items()
    )
    approx_links, exact_links = (
        num_distinct_points - len(set(labels.values())) for labels in (approx, exact)
    )
    assert approx_links >= (1 - tolerance) * exact_links
    return approx_links < exact_links


def test_approximate_dbscan_keeps_missed_links_within_tolerance(spark):
    blob = np.random.default_rng(0).normal(0, 0.01, (800, 10))
    # Each outer point connects to the blob through a single link, which sampling is likely to miss.
    vectors = np.concatenate([blob, 0.9 * np.eye(10), 1.8 * np.eye(10)])
    points = make_point_set(spark, vectors)
    exact = [row[:2] for row in brute_force_dbscan(vectors, 1, 2)]
    has_missed_links = []
    for tolerance in (0.001, 0.05):
        approx_df = (
            Dbscan(1, tolerance=tolerance, block_size=400)
            .cluster(points)
            .drop("v", "is_core")
        )
        has_missed_links.append(
            assert_within_tolerance(approx_df.collect(), exact, points.size, tolerance)
        )
    assert has_missed_links == [False, True]


def test_approximate_dbscan_on_loan_matrix_is_within_tolerance(spark, odd_dir):
    exact_df = queries.dbscan(spark, odd_dir).drop("is_core")
    matrix_df = spark.read.parquet(f"{odd_dir}/loan_matrix.parquet").join(
        exact_df, "row_id"
    )
    num_distinct_points = matrix_df.select("features").distinct().count()
    approx = queries.dbscan_approximate(spark, odd_dir).collect()
    assert_within_tolerance(approx, exact_df.collect(), num_distinct_points, 0.05)


def test_matrix_clustering_matches_brute_force(spark, odd_dir):
    rows = queries.matrix_clustering(spark, odd_dir).collect()
    complete_df = (
        matrix_scan(spark, odd_dir).where("missing_values = 0").select("features")
    )
    assert_same_rows([(row.features,) for row in rows], complete_df)
    expected = brute_force_dbscan(np.array([row.features for row in rows]), 3, 2)
    sizes = Counter(cluster for _, cluster, _ in expected if cluster >= 0)
    cluster_id_map = {-1: -1}
    for row, (_, cluster, is_core) in zip(rows, expected):
        assert (row.cluster_size, row.is_core) == (sizes[cluster], is_core)
        assert cluster_id_map.setdefault(cluster, row.cluster_id) == row.cluster_id
    assert len(set(cluster_id_map.values())) == len(cluster_id_map)


def test_connected_components_handles_long_chains_and_hubs(spark):
    node_ids = (np.random.default_rng(0).permutation(600) - 300).tolist()
    chain_edges = [(0, src, dst) for src, dst in zip(node_ids, node_ids[1:])]
    hub_edges = [(1, 500, leaf) for leaf in range(5, 300)]
    rows = [*chain_edges, *hub_edges, (1, 1, 2), (1, 2, 1), (1, 3, 3)]
    edges_df = spark.createDataFrame(rows, "graph int, src long, dst long")
    expected = [(0, node, -300) for node in node_ids] + [
        (1, node, 5) for node in [*range(5, 300), 500]
    ]
    components_df = connected_components(edges_df, finish_edges=20)
    assert_same_rows(components_df, [*expected, (1, 1, 1), (1, 2, 1)])
    with pytest.raises(ConvergenceError):
        connected_components(edges_df, finish_edges=20, max_steps=1)
