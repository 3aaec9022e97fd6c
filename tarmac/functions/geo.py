"""Geospatial expressions. A *position* is a struct of longitude and latitude in radians."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def position(longitude: Column, latitude: Column) -> Column:
    """Build a position from coordinates in degrees; null if either is missing or out of range."""
    is_valid = longitude.between(-180, 180) & latitude.between(-90, 90)
    in_radians = F.struct(
        F.radians(longitude.cast("double")).alias("longitude"),
        F.radians(latitude.cast("double")).alias("latitude"),
    )
    return F.when(is_valid, in_radians)


def distance_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance in km between two positions, or null if either is null."""

    def haversine(angle: Column) -> Column:
        return F.pow(F.sin(angle / 2), 2)

    lat_term = haversine(end["latitude"] - start["latitude"])
    lon_term = haversine(end["longitude"] - start["longitude"])
    total = lat_term + F.cos(start["latitude"]) * F.cos(end["latitude"]) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(total > 1, 1.0).otherwise(total)))


def grid_cell(point: Column, size_km: Column) -> Column:
    """Return a position's (x, y, z) cell index in a 3D grid with cells ``size_km`` wide.

    Positions within ``size_km`` of each other fall in the same or adjacent cells. Unlike a
    latitude/longitude grid, this needs no special handling at the poles or the antimeridian.
    """
    longitude = point["longitude"]
    latitude = point["latitude"]
    unit_vector = {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }
    scale = EARTH_RADIUS_KM / size_km
    return F.struct(
        *[F.floor(value * scale).alias(axis) for axis, value in unit_vector.items()]
    )
