"""Great-circle distance between a trip's start and end stations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def _radians(degrees: Column) -> Column:
    # degrees * pi / 180, multiplied first and divided second
    return degrees * F.lit(math.pi) / F.lit(180.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Unrounded haversine distance in kilometres.

    ``h = sin²(Δlat/2) + sin²(Δlon/2)·cos(lat1)·cos(lat2)`` and
    ``km = 6371·2·atan2(√h, √(1−h))``.  NULL when a coordinate is NULL or ``h``
    falls outside [0, 1] (NaN or out-of-range input), so the result is never NaN.
    """
    half_dlat = _radians(lat2 - lat1) / 2
    half_dlon = _radians(lon2 - lon1) / 2
    s_lat = F.sin(half_dlat)
    s_lon = F.sin(half_dlon)
    h = s_lat * s_lat + s_lon * s_lon * F.cos(_radians(lat1)) * F.cos(_radians(lat2))
    km = F.lit(float(EARTH_RADIUS_KM)) * (F.lit(2.0) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h)))
    return F.when((h >= 0) & (h <= 1), km)


def trip_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance rounded half-even to three decimals (whole metres)."""
    return F.bround(haversine_km(lat1, lon1, lat2, lon2), 3)


def distance_metres(tripdistance: Column) -> Column:
    """A rounded distance in km as an exact whole number of metres (bigint)."""
    return F.round(tripdistance * 1000).cast("long")
