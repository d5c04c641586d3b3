"""Station coordinate parsing and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Matches a well-known text (WKT) point: longitude, then latitude.
_WKT_POINT_PATTERN = (
    r"(?U)POINT\s*\(\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s+([+-]?[0-9]+(?:\.[0-9]+)?)\s*\)"
)


def parse_position(text: Column) -> Column:
    """Parse a WKT point into a struct of latitude and longitude. Both are null if the text contains no point."""
    return F.struct(
        F.regexp_extract(text, _WKT_POINT_PATTERN, 2)
        .try_cast("double")
        .alias("latitude"),
        F.regexp_extract(text, _WKT_POINT_PATTERN, 1)
        .try_cast("double")
        .alias("longitude"),
    )


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two positions, or null if either is missing."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(destination[axis] - origin[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    hav_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    # Floating-point error can push `hav_angle` just outside [0, 1], where the square roots would be NaN.
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(hav_angle)), F.sqrt(F.abs(1 - hav_angle)))
    )
