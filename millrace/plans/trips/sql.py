"""DuckDB SQL reference queries that the tests compare the trip results against."""

from millrace.plans.files.sql import CONFORMED_TRIPS_WITH_FILE, TRIP_TYPED_SCAN
from millrace.plans.trips.features import COORDINATES

# Check NaN explicitly: Parquet statistics exclude it, and DuckDB uses them to skip range comparisons.
IS_VALID = f"""
    fare_amount > 0 AND fare_amount < 500 AND passenger_count > 0 AND passenger_count < 6
    AND pickup_longitude > -75 AND pickup_longitude < -73
    AND dropoff_longitude > -75 AND dropoff_longitude < -73
    AND pickup_latitude > 40 AND pickup_latitude < 42
    AND dropoff_latitude > 40 AND dropoff_latitude < 42
    AND {" AND ".join(f"NOT isnan({name})" for name in ("fare_amount", *COORDINATES))}"""

CALENDAR_FIELDS = """
    hour(pickup_datetime)::INT AS "hour", year(pickup_datetime)::INT AS "year",
    month(pickup_datetime)::INT AS "month", day(pickup_datetime)::INT AS "day" """

SNAPPED_COORDINATES = ", ".join(
    f"TRY_CAST(trunc({name} / 1e-2) AS BIGINT) / 1e2 AS {name}_r"
    for name in COORDINATES
)

WEEKDAY = "((isodow(pickup_datetime) + 1) % 7)::INT"

MILLISECONDS = "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000"

KILOMETERS = f"""
    CASE WHEN isfinite({" + ".join(COORDINATES)}) THEN 2 * 6371 * asin(sqrt(least(1, greatest(0,
        sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2) ** 2
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2) ** 2)))) END"""


def _export_sql(trips: str) -> str:
    return f"""
    SELECT passenger_count, if(isnan(trip_distance), NULL, trip_distance) AS trip_distance, rate_code,
           fare_amount, {CALENDAR_FIELDS}, {SNAPPED_COORDINATES}
    FROM {trips} WHERE {IS_VALID}"""


def _rule_counts_sql(rule_name: str, value: str, predicate: str) -> str:
    is_missing = f"coalesce(isnan({value}), true)"
    return f"""
    SELECT '{rule_name}' AS rule_name, count(*) AS total_rows, count(*) FILTER ({is_missing}) AS missing_rows,
           count(*) FILTER (NOT {is_missing} AND NOT ({predicate})) AS outside_rows,
           count(*) FILTER ({predicate}) AS passed_rows
    FROM trips"""


def _interval_counts_sql(name: str, low: int, high: int) -> str:
    return _rule_counts_sql(name, name, f"{name} > {low} AND {name} < {high}")


FILTER_OUTLIERS = f"""
SELECT trip_id, pickup_datetime, dropoff_datetime, passenger_count,
       if(isnan(trip_distance), NULL, trip_distance) AS trip_distance, pickup_longitude, pickup_latitude,
       rate_code, dropoff_longitude, dropoff_latitude, fare_amount
FROM trips WHERE {IS_VALID}"""

DATED_TRIPS = f"{FILTER_OUTLIERS} AND pickup_datetime IS NOT NULL"

HEAD_ROWS = f"{FILTER_OUTLIERS} ORDER BY trip_id LIMIT 5"

_SIX_VALUES = " + ".join(
    f"abs({name})" for name in ("fare_amount", "passenger_count", *COORDINATES)
)

TRIP_FILTER_COUNTS = " UNION ALL ".join(
    [
        _interval_counts_sql("fare_amount", 0, 500),
        _interval_counts_sql("passenger_count", 0, 6),
        _interval_counts_sql("pickup_longitude", -75, -73),
        _interval_counts_sql("dropoff_longitude", -75, -73),
        _interval_counts_sql("pickup_latitude", 40, 42),
        _interval_counts_sql("dropoff_latitude", 40, 42),
        _rule_counts_sql("all", _SIX_VALUES, IS_VALID),
    ]
)

TRIP_FEATURES_BASIC = f"""
SELECT * EXCLUDE (pickup_datetime, dropoff_datetime), {CALENDAR_FIELDS}, {SNAPPED_COORDINATES}
FROM ({FILTER_OUTLIERS})"""

TRIP_FEATURES_FULL = f"""
SELECT * EXCLUDE (pickup_datetime, dropoff_datetime), {CALENDAR_FIELDS}, {MILLISECONDS} AS diff,
       {SNAPPED_COORDINATES}, ({KILOMETERS})::FLOAT AS h_distance, {WEEKDAY}::FLOAT AS day_of_week,
       (isodow(pickup_datetime) > 5)::INT AS is_weekend
FROM ({FILTER_OUTLIERS})"""

WEEKDAY_BOTH_RULES = f"""
SELECT trip_id, {WEEKDAY} AS day_of_week, (day_of_week < 2)::INT AS is_weekend,
       ((("day" + 13 * m // 5 + y + floor(y / 4)::INT) % 7 + 7) % 7)::INT AS legacy_day_of_week,
       (legacy_day_of_week < 2)::INT AS legacy_is_weekend
FROM (SELECT trip_id, pickup_datetime, {CALENDAR_FIELDS},
             if("month" < 3, 2 * "month", "month") + 1 AS m, "year" - if("month" < 3, 2001, 2000) AS y
      FROM trips)"""

MEAN_FARE_BY_HOUR = f"""
SELECT hour(pickup_datetime)::INT AS "hour", count(*) AS trip_count, avg(fare_amount) AS mean_fare
FROM ({DATED_TRIPS}) GROUP BY 1 ORDER BY 1"""

PICKUP_CELL_DEMAND = f"""
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY is_weekend, "hour") AS share
FROM (SELECT trunc(pickup_latitude / 1e-2)::INT AS lat_cell,
             trunc(pickup_longitude / 1e-2)::INT AS lon_cell,
             (isodow(pickup_datetime) > 5)::INT AS is_weekend, hour(pickup_datetime)::INT AS "hour",
             count(*) AS trip_count, avg(fare_amount) AS mean_fare
      FROM ({DATED_TRIPS}) GROUP BY ALL)"""

CELL_ROUTE_FARES = f"""
SELECT trunc(pickup_latitude / 1e-2)::INT AS pickup_lat_cell,
       trunc(pickup_longitude / 1e-2)::INT AS pickup_lon_cell,
       trunc(dropoff_latitude / 1e-2)::INT AS dropoff_lat_cell,
       trunc(dropoff_longitude / 1e-2)::INT AS dropoff_lon_cell,
       count(*) AS trip_count, avg(fare_amount) AS mean_fare, avg({KILOMETERS}) AS mean_km,
       avg(epoch(dropoff_datetime - pickup_datetime)) FILTER (dropoff_datetime > pickup_datetime)
           AS mean_seconds
FROM ({FILTER_OUTLIERS}) GROUP BY ALL"""

PICKUP_HOTSPOTS = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY lat_cell, lon_cell) AS id
    FROM (SELECT trunc(pickup_latitude / 1e-3)::INT AS lat_cell,
                 trunc(pickup_longitude / 1e-3)::INT AS lon_cell, count(*) AS trip_count
          FROM ({FILTER_OUTLIERS}) GROUP BY ALL)),
touching AS MATERIALIZED (
    SELECT a.id, b.id AS other, b.trip_count FROM cells a JOIN cells b
    ON b.lat_cell BETWEEN a.lat_cell - 1 AND a.lat_cell + 1 AND abs(a.lon_cell - b.lon_cell) <= 1),
cores AS MATERIALIZED (
    SELECT id FROM touching GROUP BY id
    HAVING sum(trip_count) >= 5 AND 500 * sum(trip_count) >= (SELECT sum(trip_count) FROM cells)),
reach(id, root) AS (
    SELECT id, id FROM cores
    UNION SELECT other, root FROM reach JOIN touching USING (id)
    WHERE other > root AND other IN (FROM cores)),
hotspots AS (
    SELECT id AS other, dense_rank() OVER (ORDER BY min(root)) - 1 AS hotspot FROM reach GROUP BY id)
SELECT lat_cell, lon_cell, c.trip_count, c.id IN (FROM cores) AS is_core,
       coalesce(min(hotspot), -1) AS hotspot_id
FROM cells c JOIN touching USING (id) LEFT JOIN hotspots USING (other)
GROUP BY lat_cell, lon_cell, c.trip_count, c.id"""

CSV_SINK = _export_sql("trips")

TRIP_ETL = _export_sql(f"({TRIP_TYPED_SCAN})")

TRIP_ARCHIVE_LOAD = f"""
SELECT file_path, coalesce(strftime(pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month,
       count(*) AS trip_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ({CONFORMED_TRIPS_WITH_FILE}) GROUP BY ALL"""

SPLIT_BY_DAY = """
SELECT trip_id, if(day(pickup_datetime) < 25, 'train', 'test') AS split
FROM trips WHERE pickup_datetime IS NOT NULL"""

ASSEMBLE_FEATURES = f"""
SELECT trip_id, split, fare_amount AS label,
       [coalesce(x, -1) FOR x IN [
           "day"::DOUBLE, day_of_week, diff, dropoff_latitude, dropoff_latitude_r,
           dropoff_longitude, dropoff_longitude_r, h_distance, "hour", is_weekend, "month",
           passenger_count, pickup_latitude, pickup_latitude_r, pickup_longitude,
           pickup_longitude_r, rate_code, trip_distance, "year"]] AS features
FROM ({TRIP_FEATURES_FULL}) JOIN ({SPLIT_BY_DAY}) USING (trip_id)"""

_HOURLY_MEAN_ERRORS = f"""
SELECT *, fare_amount - coalesce(
    avg(fare_amount) FILTER (split = 'train') OVER (PARTITION BY hour(pickup_datetime)),
    avg(fare_amount) FILTER (split = 'train') OVER ()) AS miss
FROM ({DATED_TRIPS}) JOIN ({SPLIT_BY_DAY}) USING (trip_id) QUALIFY miss IS NOT NULL"""

_R2 = "if(count(DISTINCT fare_amount) > 1, 1 - avg(miss ** 2) / var_pop(fare_amount), NULL)"

FARE_BASELINE_METRICS = f"""
SELECT split, count(*) AS trip_count, sqrt(avg(miss ** 2)) AS rmse, {_R2} AS r2
FROM ({_HOURLY_MEAN_ERRORS}) GROUP BY split"""

BASELINE_R2_BY_MONTH = f"""
SELECT date_trunc('month', pickup_datetime)::DATE AS "month", {_R2} AS r2
FROM ({_HOURLY_MEAN_ERRORS}) GROUP BY 1"""

BASELINE_RMSE_BY_RATE_CODE = f"""
SELECT rate_code, sqrt(avg(miss ** 2)) AS rmse FROM ({_HOURLY_MEAN_ERRORS}) GROUP BY rate_code"""
