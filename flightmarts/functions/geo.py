"""Geospatial column expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName, to_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return whether latitude and longitude are both within their valid ranges."""
    return to_column(latitude).between(-90, 90) & to_column(longitude).between(
        -180, 180
    )


def great_circle_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the haversine distance in km between points in degrees; null if any input is null."""
    sin_half_dlat = F.sin(F.radians(to_column(to_lat) - to_column(from_lat)) / 2)
    sin_half_dlon = F.sin(F.radians(to_column(to_lon) - to_column(from_lon)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * sin_half_dlon**2
    )
    # For antipodal points, floating-point error can push the sine above 1, where asin returns NaN.
    half_angle = F.nanvl(F.asin(F.sqrt(F.abs(haversine))), F.pi() / 2)
    return 2 * EARTH_RADIUS_KM * half_angle
