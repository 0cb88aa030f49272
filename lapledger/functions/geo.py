"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance between two points given in degrees; null on null input."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lng_term = F.sin(F.radians(lng_b - lng_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term
    # Rounding can push the haversine just outside [0, 1], making a square root undefined.
    half_angle = F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    return 2 * EARTH_RADIUS_KM * half_angle
