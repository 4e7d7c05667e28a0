"""Spatial grid keys.

A cell is a coordinate pair rounded half away from zero on the exact decimal value:
2 decimals (about 1.1 km) for alert hotspots, 4 decimals (about 11 m) for density
and deceleration cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.rounding import round_half_up


def cell(col: str | Column, decimals: int) -> Column:
    """Grid coordinate of ``col`` at ``decimals`` places."""
    return round_half_up(col, decimals)


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance in km between two positions on a sphere of radius 6371 km (haversine)."""
    north, east = F.radians(F.col(lat_b) - F.col(lat_a)), F.radians(F.col(lon_b) - F.col(lon_a))
    bow = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(east / 2), 2)
    return F.asin(F.sqrt(F.least(bow, F.lit(1.0)))) * (2 * 6371.0)


def tile(col: str | Column, size_deg: float) -> Column:
    """Integer tile index of a coordinate for tiles ``size_deg`` degrees wide."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(size_deg)).cast("long")
