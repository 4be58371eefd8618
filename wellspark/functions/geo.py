"""Geospatial functions. A *point* is a struct of ``longitude`` and ``latitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions import ColumnOrName, as_column
from wellspark.functions.text import regexp_extract_full

EARTH_RADIUS_M = 6_371_000.0

# A decimal without an exponent, limited in length so that it cannot overflow a double.
_DECIMAL_PATTERN = r"(-?[0-9]{1,308}(?:\.[0-9]+)?)"
_WKT_POINT_PATTERN = rf"POINT \({_DECIMAL_PATTERN} {_DECIMAL_PATTERN}\)"


def make_point(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    return F.struct(
        as_column(longitude).alias("longitude"), as_column(latitude).alias("latitude")
    )


def parse_point(shape: ColumnOrName) -> Column:
    """Parse a WKT ``POINT (longitude latitude)``. Both fields are null for any other input."""
    return make_point(
        *(
            regexp_extract_full(shape, _WKT_POINT_PATTERN, group).try_cast("double")
            for group in (1, 2)
        )
    )


def is_valid_point(point: ColumnOrName) -> Column:
    """Check that a point's coordinates are in range and are not the placeholder (0, 0)."""
    longitude = as_column(point)["longitude"]
    latitude = as_column(point)["latitude"]
    in_range = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
    return in_range & ((longitude != 0) | (latitude != 0))


def distance_m(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the great-circle (haversine) distance between two points in metres."""
    start, end = as_column(start), as_column(end)
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_product * (sin_half_dlon * sin_half_dlon)
    )
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def to_cartesian(point: ColumnOrName) -> dict[str, Column]:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    A grid over these has no discontinuity at the antimeridian and no distortion at the poles.
    Euclidean distance never exceeds great-circle distance, and ranks points in the same order.
    """
    longitude = F.radians(as_column(point)["longitude"])
    latitude = F.radians(as_column(point)["latitude"])
    return {
        "x": EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_M * F.sin(latitude),
    }
