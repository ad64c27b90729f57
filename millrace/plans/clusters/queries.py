"""Density-based clustering queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.ml.density.dbscan import Dbscan
from millrace.ml.density.neighbors import count_neighbors
from millrace.ml.density.points import PointSet
from millrace.plans.clusters.matrix import (
    describe_clusters,
    run_matrix_clustering,
    sweep_radii,
)
from millrace.sources.tables import read_line_table, read_table
from millrace.storage.scratch import scratch_path


def matrix_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster matrix rows with no missing values and return them with their published labels."""
    files = read_line_table(spark, data_dir, "matrix_file_lines")
    return run_matrix_clustering(spark, files, scratch_path(spark, "clusters")).rows


def dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the loan matrix with radius 3 and ``min_samples=2``."""
    return (
        Dbscan()
        .cluster(_read_loan_points(spark, data_dir))
        .select("row_id", "cluster_id", "is_core")
    )


def dbscan_border_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the loan matrix with ``min_samples=5`` to distinguish core, border and noise points."""
    clustered_df = Dbscan(min_samples=5).cluster(_read_loan_points(spark, data_dir))
    return clustered_df.select("row_id", "cluster_id", "is_core")


def dbscan_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the loan matrix using a cheaper, approximate neighbor search with at least 95% recall."""
    return (
        Dbscan(tolerance=0.05)
        .cluster(_read_loan_points(spark, data_dir))
        .select("row_id", "cluster_id")
    )


def dbscan_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clustering statistics for the loan matrix at radii 1 through 4."""
    return sweep_radii(_read_loan_points(spark, data_dir), [1, 2, 3, 4])


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, centroid and spread of each cluster in the loan matrix."""
    return describe_clusters(Dbscan().label_points(_read_loan_points(spark, data_dir)))


def radius_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbor count and nearest neighbor within radius 3 for each loan matrix row."""
    return count_neighbors(_read_loan_points(spark, data_dir), "row_id", radius=3.0)


def embedding_dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense 64-dimensional embeddings with radius 1.13 and ``min_samples=3``."""
    points = PointSet.of(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64
    )
    return (
        Dbscan(1.13, min_samples=3)
        .cluster(points)
        .select("vec_id", "cluster_id", "is_core")
    )


def _read_loan_points(spark: SparkSession, data_dir: str) -> PointSet:
    return PointSet.of(
        read_table(spark, data_dir, "loan_matrix"), "row_id", "features", 128
    )
