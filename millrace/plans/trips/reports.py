"""Fare and demand aggregations by hour and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import calendar
from millrace.functions.geo import grid_cell
from millrace.plans.trips.features import (
    DROPOFF,
    FARE_COL,
    PICKUP,
    straight_line_km,
    filter_valid_trips,
)


def fare_aggs() -> list[Column]:
    return [F.count("*").alias("trip_count"), F.avg(FARE_COL).alias("mean_fare")]


def hourly_fares(trips: DataFrame) -> DataFrame:
    """Compute the count and mean fare of valid trips per pickup hour, sorted by hour."""
    valid_trips = filter_valid_trips(trips).dropna(subset=PICKUP)
    return (
        valid_trips.groupBy(F.hour(PICKUP).alias("hour"))
        .agg(*fare_aggs())
        .orderBy("hour")
    )


def aggregate_cell_demand(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean fare and share of hourly demand per pickup cell, weekend flag and hour.

    The coordinate bounds of valid trips allow at most 40,000 cells, which caps the window partition size.
    """
    is_weekend = calendar.is_weekend(calendar.day_of_week(PICKUP))
    hourly_total = F.sum("trip_count").over(Window.partitionBy("is_weekend", "hour"))
    return (
        filter_valid_trips(trips)
        .dropna(subset=PICKUP)
        .groupBy(
            *grid_cell_columns("pickup"),
            is_weekend.alias("is_weekend"),
            F.hour(PICKUP).alias("hour"),
        )
        .agg(*fare_aggs())
        .withColumn("share", F.col("trip_count") / hourly_total)
    )


def aggregate_route_fares(trips: DataFrame) -> DataFrame:
    """Compute mean fare, haversine distance and travel time per pair of pickup and drop-off cells."""
    duration_micros = calendar.elapsed(PICKUP, DROPOFF, "microsecond")
    return (
        filter_valid_trips(trips)
        .groupBy(
            *grid_cell_columns("pickup", "pickup_"),
            *grid_cell_columns("dropoff", "dropoff_"),
        )
        .agg(
            *fare_aggs(),
            F.avg(straight_line_km()).alias("mean_km"),
            F.avg(F.when(duration_micros > 0, duration_micros / 1e6)).alias(
                "mean_seconds"
            ),
        )
    )


def grid_cell_columns(
    endpoint: str, prefix: str = "", step: float = 0.01
) -> list[Column]:
    """Return ``lat_cell`` and ``lon_cell`` for the ``pickup`` or ``dropoff`` endpoint of a valid trip."""
    return [
        grid_cell(f"{endpoint}_latitude", step).cast("int").alias(f"{prefix}lat_cell"),
        grid_cell(f"{endpoint}_longitude", step).cast("int").alias(f"{prefix}lon_cell"),
    ]
