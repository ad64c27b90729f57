"""Usage examples for the three Python UDF operators.

The production jobs use native column expressions for these steps, which are several times faster.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.functions.geo import EARTH_RADIUS_KM
from millrace.functions.numbers import MISSING_VALUE
from millrace.operators import udf
from millrace.operators.cleaning import Bounds
from millrace.plans.trips.features import COORDINATES, PICKUP, TRIP_BOUNDS
from millrace.sources.tables import read_table


def apply_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's hourly time bin with a single-column vectorized UDF."""
    hour_bin = udf.apply_elementwise("ts", _hour_number, "bigint", vectorized=True)
    return read_table(spark, data_dir, "flows").select(
        "uid", "ts", hour_bin.alias("hour_time_bin")
    )


def apply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's distance and weekday with one UDF that takes five columns and a constant."""
    output_schema = {"h_distance": "float", "day_of_week": "float"}
    trips = udf.apply_rows(
        read_table(spark, data_dir, "trips"),
        _distance_and_weekday,
        inputs=[PICKUP, *COORDINATES],
        outputs=output_schema,
        constants={"radius": EARTH_RADIUS_KM},
        vectorized=True,
    )
    return trips.select("trip_id", *output_schema)


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast trips to 32-bit columns and drop invalid rows, one pandas batch at a time."""
    schema = {"trip_id": "bigint", **schemas.CONFORMED_TRIP}
    trips = read_table(spark, data_dir, "trips").select(*schema)
    return udf.map_batches(
        trips, _downcast_and_filter, schema, TRIP_BOUNDS, fill=MISSING_VALUE
    )


def _hour_number(seconds: pd.Series) -> pd.Series:
    hours = np.floor(seconds / 3600)
    return hours.where(hours.between(-(2.0**63), 2.0**63, inclusive="left")).astype(
        "Int64"
    )


def _distance_and_weekday(
    pickup_datetime: pd.Series, radius: float, **degrees: pd.Series
) -> dict:
    start, end = np.radians([degrees[name] for name in COORDINATES]).reshape(2, 2, -1)
    with np.errstate(invalid="ignore"):
        hav_lat, hav_lon = np.sin((end - start) / 2) ** 2
        haversine = np.clip(hav_lat + np.cos(start[0]) * np.cos(end[0]) * hav_lon, 0, 1)
    return {
        "h_distance": 2 * radius * np.arcsin(np.sqrt(haversine)),
        "day_of_week": (pickup_datetime.dt.dayofweek + 2) % 7,
    }


def _downcast_and_filter(
    piece: pd.DataFrame, bounds: Bounds, fill: int
) -> pd.DataFrame:
    piece = piece.astype(dict.fromkeys(piece.select_dtypes("float64"), "float32"))
    piece = piece.fillna(dict.fromkeys(piece.select_dtypes("number"), fill))
    masks = [
        piece[name].between(*interval, inclusive="neither")
        for name, interval in bounds.items()
    ]
    return piece[np.all(np.array(masks, dtype=bool), axis=0)]
