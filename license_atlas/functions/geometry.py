"""Geospatial functions. Latitude and longitude are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from license_atlas.functions.text import ColumnOrName, as_column
from license_atlas.profiles import STATES, BoundingBox

EARTH_RADIUS_M = 6_371_000.0

_CURVE_STEPS = 2**31 - 1


def in_bbox(bbox: BoundingBox) -> Column:
    """Check whether `lat` and `lon` are within the bounding box, inclusive."""
    within_lat = F.col("lat").between(bbox.lat_min, bbox.lat_max)
    return within_lat & F.col("lon").between(bbox.lon_min, bbox.lon_max)


def in_state_bbox(state: ColumnOrName) -> Column:
    """Check whether `lat` and `lon` are within the bounding box of the row's `state`."""
    state = as_column(state)
    return F.coalesce(
        *[F.when(state == code, in_bbox(p.box)) for code, p in STATES.items()]
    )


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance in meters using the haversine formula."""
    lat_sin = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    lon_sin = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        lat_sin * lat_sin
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_sin * lon_sin
    )
    return chord_to_meters(2 * F.sqrt(haversine))


def unit_vector() -> dict[str, Column]:
    """Convert `lat` and `lon` to x, y, z on the unit sphere, so distances need no trigonometry."""
    return {
        "x": F.expr("cos(radians(lat)) * cos(radians(lon))"),
        "y": F.expr("cos(radians(lat)) * sin(radians(lon))"),
        "z": F.expr("sin(radians(lat))"),
    }


def meters_to_chord(meters: float) -> float:
    """Convert a great-circle distance in meters to a chord length on the unit sphere."""
    return 2 * math.sin(min(meters / EARTH_RADIUS_M, math.pi) / 2)


def chord_to_meters(chord: ColumnOrName) -> Column:
    """Convert a unit-sphere chord length to meters. The inverse of `meters_to_chord`."""
    return 2 * EARTH_RADIUS_M * F.asin(F.least(as_column(chord) / 2, F.lit(1.0)))


def z_order() -> Column:
    """Compute the Z-order (Morton) index of `lat` and `lon`, which preserves spatial locality."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit before each one.
        return F.conv(F.bin(F.floor(fraction * _CURVE_STEPS)), 4, 10).cast("long")

    return 2 * spread_bits((F.col("lat") + 180) / 360) + spread_bits(
        (F.col("lon") + 180) / 360
    )


def mercator_tile(zoom: int) -> dict[str, Column]:
    """Return `tile_x` and `tile_y` of the Web Mercator tile containing `lat` and `lon`."""
    tiles_per_axis = 2**zoom
    northing = F.asinh(F.tan(F.radians("lat"))) / math.pi
    return {
        "tile_x": F.floor(tiles_per_axis * (F.col("lon") + 180) / 360).cast("int"),
        "tile_y": F.floor(tiles_per_axis * (1 - northing) / 2).cast("int"),
    }
