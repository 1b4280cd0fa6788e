"""Coordinate and distance calculations on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sin

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are in range. The cleaning step does not validate this."""
    return expr(
        "latitude >= -90 AND latitude <= 90 AND longitude >= -180 AND longitude <= 180"
    )


def unit_vector() -> dict[str, Column]:
    """Convert coordinates to x, y and z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": expr("cos(radians(latitude)) * cos(radians(longitude))"),
        "y": expr("cos(radians(latitude)) * sin(radians(longitude))"),
        "z": expr("sin(radians(latitude))"),
    }


def chord_length(km: float) -> float:
    """Convert a great-circle distance in km to the Euclidean distance between the two unit vectors."""
    return 2 * math.sin(km / (2 * EARTH_RADIUS_KM))


def squared_chord_length(km: Column | float) -> Column:
    """Return the square of ``chord_length`` as a column."""
    return F.pow(2 * sin(lit(km) / (2 * EARTH_RADIUS_KM)), 2)


def great_circle_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the haversine distance in km between two points given in degrees."""
    return f"""{2 * EARTH_RADIUS_KM}D * asin(sqrt(least(1D,
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in km between two points. The arguments name columns holding degrees."""
    return expr(great_circle_sql(lat_a, lon_a, lat_b, lon_b))
