"""Distances and grid cells for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.names import ColumnOrName, column
from millrace.functions.numbers import finite_or_null

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Compute the great-circle distance in double precision; null if any coordinate is null or non-finite."""
    lat1, lon1, lat2, lon2 = (
        F.radians(column(degrees).cast("double"))
        for degrees in (from_latitude, from_longitude, to_latitude, to_longitude)
    )
    haversine = _haversine(lat2 - lat1) + (
        F.cos(lat1) * F.cos(lat2) * _haversine(lon2 - lon1)
    )
    # Rounding can push the value outside asin's domain. least and greatest skip nulls, hence the guard.
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    has_finite_coords = finite_or_null(lat1 + lon1 + lat2 + lon2).isNotNull()
    return F.when(has_finite_coords, 2 * radius * F.asin(F.sqrt(clamped)))


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)


def grid_cell(degrees: ColumnOrName, step: float = 0.01, floor: bool = False) -> Column:
    """Return the grid cell index: ``degrees / step`` truncated toward zero, or rounded down with ``floor``.

    The division uses double-precision floating point, so 40.73 falls in cell 4072.
    """
    quotient = column(degrees).cast("double") / step
    truncated = quotient.try_cast("bigint")
    return truncated - (quotient < truncated).cast("int") if floor else truncated


def snap_to_grid(
    degrees: ColumnOrName, cells_per_degree: int = 100, floor: bool = False
) -> Column:
    """Snap a coordinate to the edge of its :func:`grid_cell`, e.g. -73.987 becomes -73.98."""
    return grid_cell(degrees, 1 / cells_per_degree, floor) / float(cells_per_degree)
