"""Geospatial distance functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, nanvl, pi, radians, sin, sqrt

from cardvigil.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the great-circle distance between two points given in degrees, or null if any coordinate is null."""
    lat_term = _haversine(as_column(to_lat) - as_column(from_lat))
    lon_term = _haversine(as_column(to_lon) - as_column(from_lon))
    half_chord = sqrt(
        lat_term + cos(radians(from_lat)) * cos(radians(to_lat)) * lon_term
    )
    # For antipodal points, floating-point error can push the half chord just above 1.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(half_chord), pi() / 2)


def to_cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert a position to Earth-centred `x`, `y` and `z`, avoiding edge cases at the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
