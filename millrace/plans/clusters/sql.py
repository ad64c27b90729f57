"""Brute-force DuckDB reference queries for validating clustering results on small tables."""


def _neighbors_sql(
    table: str, row_id: str, vector_col: str, width: int, radius: float
) -> str:
    return f"""
    points AS MATERIALIZED (
        SELECT {row_id} AS id, {vector_col}::DOUBLE[] AS v FROM {table}
        WHERE len({vector_col}) = {width} AND len([x FOR x IN {vector_col} IF isfinite(x)]) = {width}),
    near AS MATERIALIZED (
        SELECT a.id, b.id AS other, list_distance(a.v, b.v) AS distance
        FROM points a JOIN points b ON list_distance(a.v, b.v) <= {radius})"""


def _dbscan_sql(
    table: str,
    row_id: str,
    vector_col: str,
    width: int,
    radius: float,
    min_samples: int,
) -> str:
    return f"""
    WITH RECURSIVE {_neighbors_sql(table, row_id, vector_col, width, radius)},
    cores AS MATERIALIZED (SELECT id FROM near GROUP BY id HAVING count(*) >= {min_samples}),
    reach(id, root) AS (
        SELECT id, id FROM cores
        UNION SELECT other, root FROM reach JOIN near USING (id)
        WHERE other > root AND other IN (FROM cores)),
    clusters AS (SELECT id AS other, min(root) AS root FROM reach GROUP BY id)
    SELECT id AS {row_id}, coalesce(min(root), -1) AS cluster_id, id IN (FROM cores) AS is_core
    FROM near LEFT JOIN clusters USING (other) GROUP BY id"""


def _cluster_counts_sql(radius: int) -> str:
    return f"""
    SELECT {radius} AS radius, coalesce(sum(n), 0)::BIGINT AS points,
           count(*) FILTER (is_core) AS clusters,
           coalesce(sum(n) FILTER (NOT is_core), 0)::BIGINT AS noise_points,
           coalesce(max(n) FILTER (is_core), 0) AS largest_cluster
    FROM (SELECT cluster_id, is_core, count(*) AS n FROM ({_dbscan_sql(*_LOAN_MATRIX, radius, 2)})
          GROUP BY ALL)"""


_LOAN_MATRIX = "loan_matrix", "row_id", "features", 128

DBSCAN = _dbscan_sql(*_LOAN_MATRIX, 3, 2)

DBSCAN_BORDER_POINTS = _dbscan_sql(*_LOAN_MATRIX, 3, 5)

EMBEDDING_DBSCAN = _dbscan_sql("embeddings", "vec_id", "embedding", 64, 1.13, 3)

DBSCAN_RADIUS_SWEEP = " UNION ALL ".join(map(_cluster_counts_sql, (1, 2, 3, 4)))

RADIUS_NEIGHBOR_COUNTS = f"""
WITH {_neighbors_sql(*_LOAN_MATRIX, 3)}
SELECT id AS row_id, count(*) AS neighbors,
       first(other ORDER BY distance, other) FILTER (other <> id) AS nearest_row_id,
       min(distance) FILTER (other <> id) AS nearest_distance
FROM near GROUP BY id"""

CLUSTER_PROFILES = f"""
WITH members AS MATERIALIZED (FROM ({DBSCAN}) JOIN loan_matrix USING (row_id) WHERE is_core),
moments AS (
    SELECT cluster_id, axis, avg(x) AS center, var_pop(x) AS squared_spread
    FROM (SELECT cluster_id, generate_subscripts(features, 1) AS axis, unnest(features) AS x
          FROM members) GROUP BY ALL)
SELECT * FROM (
    SELECT cluster_id, count(*) AS points, count(DISTINCT features) AS distinct_points
    FROM members GROUP BY cluster_id)
JOIN (
    SELECT cluster_id, list(center ORDER BY axis) AS centroid, sqrt(sum(squared_spread)) AS spread
    FROM moments GROUP BY cluster_id) USING (cluster_id)"""
