"""Trip cleaning and feature engineering. All transforms are row-wise, so they also run on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions import calendar, geo
from millrace.ml.features import assemble_features
from millrace.operators.cleaning import Bounds, filter_outliers, require_columns
from millrace.operators.split import split_by_predicate

FARE_COL = "fare_amount"
PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"
COORDINATES = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
CORE_COLUMNS = tuple(schemas.CONFORMED_TRIP)

# Exclusive lower and upper bounds for a valid trip.
TRIP_BOUNDS: Bounds = {
    "fare_amount": (0, 500),
    "passenger_count": (0, 6),
    "pickup_longitude": (-75, -73),
    "dropoff_longitude": (-75, -73),
    "pickup_latitude": (40, 42),
    "dropoff_latitude": (40, 42),
}

# Schema of the monthly export.
EXPORT_SCHEMA: schemas.Schema = {
    "passenger_count": "int",
    "trip_distance": "double",
    "rate_code": "int",
    "fare_amount": "double",
    **dict.fromkeys(("hour", "year", "month", "day"), "int"),
    **{f"{name}_r": "double" for name in COORDINATES},
}

EXPORT_FEATURES = tuple(name for name in EXPORT_SCHEMA if name != FARE_COL)

# Feature columns of the fare models, sorted by name.
FARE_FEATURES = tuple(
    sorted(
        {
            *EXPORT_SCHEMA,
            *COORDINATES,
            "diff",
            "h_distance",
            "day_of_week",
            "is_weekend",
        }
        - {FARE_COL}
    )
)

# Trips on or after this day of the month are held out for testing.
FIRST_TEST_DAY = 25


def filter_valid_trips(
    trips: DataFrame, rules: Bounds | str = TRIP_BOUNDS
) -> DataFrame:
    """Return the trips that pass ``rules``, by default the fare, passenger count and coordinate bounds."""
    return filter_outliers(trips, rules)


def straight_line_km() -> Column:
    return geo.haversine_km(*COORDINATES)


def add_basic_features(trips: DataFrame) -> DataFrame:
    """Add pickup date parts and the coordinates snapped to a 0.01-degree grid."""
    return trips.withColumns(calendar.date_parts(PICKUP) | _snap_coordinates())


def add_full_features(trips: DataFrame, legacy_weekday: bool = False) -> DataFrame:
    """Add date parts, duration in milliseconds, grid cells, distance, weekday and a weekend flag.

    ``legacy_weekday`` reproduces older feature tables, whose weekday is wrong in January and
    February.
    """
    require_columns(trips, [PICKUP, DROPOFF, *COORDINATES])
    weekday = (calendar.legacy_day_of_week if legacy_weekday else calendar.day_of_week)(
        PICKUP
    )
    return trips.withColumns(
        {
            **calendar.date_parts(PICKUP),
            "diff": calendar.elapsed(PICKUP, DROPOFF),
            **_snap_coordinates(),
            "h_distance": straight_line_km().cast("float"),
            "day_of_week": weekday.cast("float"),
            "is_weekend": calendar.is_weekend(weekday),
        }
    )


def export_features(trips: DataFrame) -> DataFrame:
    """Return the valid trips in the export schema, which omits raw coordinates and timestamps."""
    return add_basic_features(filter_valid_trips(trips)).select(*EXPORT_SCHEMA)


def split_by_day_of_month(trips: DataFrame) -> DataFrame:
    """Add a train/test ``split`` column by day of month. Trips without a pickup time are dropped."""
    return split_by_predicate(trips, F.day(PICKUP) < FIRST_TEST_DAY)


def build_fare_examples(trips: DataFrame) -> DataFrame:
    """Filter to valid trips with a pickup time and add all features and the ``split`` column."""
    return split_by_day_of_month(add_full_features(filter_valid_trips(trips)))


def build_fare_matrix(trips: DataFrame) -> DataFrame:
    """Return ``trip_id``, ``split``, ``label`` and a ``features`` array from :func:`build_fare_examples`."""
    return assemble_features(
        build_fare_examples(trips), FARE_COL, FARE_FEATURES, keep=["trip_id", "split"]
    )


def _snap_coordinates() -> dict[str, Column]:
    return {f"{name}_r": geo.snap_to_grid(name) for name in COORDINATES}
