"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, struct

EARTH_RADIUS_KM = 6371.0
MAX_LAT = 90.0
MAX_LON = 180.0

Vector = tuple[float, float, float]


def has_valid_coordinates(lat: str, lon: str) -> Column:
    """Return whether both coordinates are in range. Null and NaN are invalid."""
    return expr(f"(abs({lat}) <= {MAX_LAT}d AND abs({lon}) <= {MAX_LON}d) IS TRUE")


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle (haversine) distance between two positions, or null if any coordinate is null."""
    lat_term = f"pow(sin((radians({lat_b}) - radians({lat_a})) / 2), 2)"
    lon_term = f"pow(sin((radians({lon_b}) - radians({lon_a})) / 2), 2)"
    return chord_to_km(
        f"2 * sqrt({lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term})"
    )


def unit_vector(
    lat: str = "lat", lon: str = "lon", prefix: str = ""
) -> dict[str, Column]:
    """Convert a position to unit-sphere columns ``x``, ``y`` and ``z``, with ``prefix`` prepended to each name.

    The chord length (Euclidean distance) between two such points increases with their great-circle distance.
    Comparing chord lengths needs no trigonometry and no special cases at the poles or the antimeridian.
    """
    return {
        f"{prefix}x": expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        f"{prefix}y": expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        f"{prefix}z": expr(f"sin(radians({lat}))"),
    }


def grid_cell(cell_size: float, lat: str = "lat", lon: str = "lon") -> Column:
    """Return the 3D grid cell containing a position's unit vector, as a struct of three indices."""
    return struct(
        *(
            floor(value / cell_size).alias(axis)
            for axis, value in unit_vector(lat, lon).items()
        )
    )


def chord_to_km(chord: str) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometers."""
    # For antipodal points, rounding can push the chord length slightly above 2, where the arcsine is undefined.
    return expr(f"2 * {EARTH_RADIUS_KM}d * nanvl(asin(({chord}) / 2), pi() / 2)")


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in kilometers to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def lat_lon_to_vector(lat: float, lon: float) -> Vector:
    """Compute ``unit_vector`` in plain Python for a position known at planning time."""
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def vector_to_lat_lon(vector: Vector) -> tuple[float, float]:
    """Convert a vector, which need not be normalized, to latitude and longitude."""
    x, y, z = vector
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
