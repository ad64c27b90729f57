"""Cluster a matrix read from text files and compute cluster statistics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml.density.dbscan import NOISE, Dbscan
from millrace.ml.density.points import FINGERPRINT_COLUMNS, PointSet
from millrace.operators.joins import lookup_join
from millrace.operators.profile import RowCounter
from millrace.sources.matrix import header_width, read_matrix
from millrace.sources.text import Source, open_files
from millrace.storage.commits import publish_table
from millrace.storage.scratch import materialize_with_count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatrixClustering:
    """The published ``features``, ``cluster_id``, ``cluster_size`` and ``is_core`` of each point."""

    rows: DataFrame
    points: int
    lines_left_out: int


def run_matrix_clustering(
    spark: SparkSession,
    data: Source,
    output: str,
    columns: int | None = 128,
    radius: float = 3.0,
    min_samples: int = 2,
) -> MatrixClustering:
    """Run DBSCAN on matrix rows with no missing values and publish them with their cluster labels.

    Features are not scaled. If ``columns`` is ``None``, the width is inferred from the headers.
    """
    files = open_files(spark, data)
    width = header_width(files) if columns is None else columns
    line_counter = RowCounter()
    # Input lines have no IDs. Generate them and materialize so that recomputation cannot change them.
    valid_df, valid_count = materialize_with_count(
        line_counter.watch(read_matrix(files, width))
        .where(F.col("missing_values") == 0)
        .select(F.monotonically_increasing_id().alias("row_id"), "features")
    )
    log.info(
        "clustering %d points; %d incomplete lines left out",
        valid_count,
        line_counter.count - valid_count,
    )
    points = PointSet.of(valid_df, "row_id", "features", width)
    labels_df = Dbscan(radius, min_samples).label_points(points)
    sizes_df = (
        _filter_noise(labels_df)
        .groupBy("cluster_id")
        .agg(F.sum("weight").alias("cluster_size"))
    )
    enriched_df = lookup_join(labels_df, sizes_df, ["cluster_id"]).fillna(
        {"cluster_size": 0}
    )
    result_df = points.spread_to_rows(
        enriched_df.select(
            *FINGERPRINT_COLUMNS, "cluster_id", "cluster_size", "is_core"
        )
    )
    return MatrixClustering(
        publish_table(result_df.drop("row_id"), output),
        valid_count,
        line_counter.count - valid_count,
    )


def sweep_radii(
    points: PointSet, radii: Sequence[float], min_samples: int = 2
) -> DataFrame:
    """Return the cluster count, noise count and largest cluster size for each radius.

    The neighbor search runs only once, at the largest radius.
    """
    labels_df = Dbscan(min_samples=min_samples).label_points(points, radii)
    size = F.col("size")
    is_noise = F.col("cluster_id") == NOISE
    counts_df = (
        labels_df.groupBy("graph", "cluster_id")
        .agg(F.sum("weight").alias("size"))
        .groupBy("graph")
        .agg(
            F.sum(size).alias("points"),
            F.count_if(~is_noise).alias("clusters"),
            F.sum(F.when(is_noise, size)).alias("noise_points"),
            F.max(F.when(~is_noise, size)).alias("largest_cluster"),
        )
    )
    radii_df = labels_df.sparkSession.tvf.posexplode(F.lit(list(radii))).toDF(
        "graph", "radius"
    )
    return radii_df.join(counts_df, "graph", "left").drop("graph").fillna(0)


def describe_clusters(labels_df: DataFrame) -> DataFrame:
    """Compute the size, ``centroid`` and ``spread`` of each cluster from ``Dbscan.label_points``.

    The spread is the root mean squared distance from the centroid. Running moments are merged
    across tasks, so there is no limit on cluster size.
    """
    weight = F.col("weight").cast("double")
    moments = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(F.col("vector")), weight
    )
    # Summarizer returns the weighted sample variance; this factor converts it to population variance.
    population_factor = 1 - F.col("squared_weights") / F.pow("points", 2)
    variance = F.aggregate(
        vector_to_array(F.col("moments.variance")), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        _filter_noise(labels_df)
        .groupBy("cluster_id")
        .agg(
            F.sum("weight").alias("points"),
            F.count("*").alias("distinct_points"),
            F.sum(weight * weight).alias("squared_weights"),
            moments.alias("moments"),
        )
        .select(
            "cluster_id",
            "points",
            "distinct_points",
            vector_to_array(F.col("moments.mean")).alias("centroid"),
            F.sqrt(variance * population_factor).alias("spread"),
        )
    )


def _filter_noise(labels_df: DataFrame) -> DataFrame:
    return labels_df.where(F.col("cluster_id") != NOISE)
