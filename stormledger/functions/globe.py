"""Geospatial helpers for a spherical Earth model. Coordinate columns are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat, lng, other_lat, other_lng = map(F.radians, (lat, lng, other_lat, other_lng))
    haversine = (
        F.sin((lat - other_lat) / 2) ** 2
        + F.cos(lat) * F.cos(other_lat) * F.sin((lng - other_lng) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0))))


def to_cartesian_km(lat: str, lng: str) -> list[Column]:
    """Convert a point to 3D Cartesian coordinates, which avoid edge cases at the poles and the antimeridian."""
    lat, lng = F.radians(lat), F.radians(lng)
    return [
        EARTH_RADIUS_KM * coord
        for coord in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    ]
