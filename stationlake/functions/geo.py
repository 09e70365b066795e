"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.measures import METRES_PER_FOOT, nan_to_null

EARTH_RADIUS_KM = 6371.0


def has_coordinates() -> Column:
    """Return whether both ``latitude`` and ``longitude`` are non-null."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance between two points from coordinate columns in degrees."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def cartesian_km(latitude: str, longitude: str) -> tuple[Column, Column, Column]:
    """Return Earth-centred x, y and z, avoiding grid discontinuities at longitude 180 and poles."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    axis_distance = EARTH_RADIUS_KM * F.cos(lat)
    return (
        axis_distance * F.cos(lon),
        axis_distance * F.sin(lon),
        EARTH_RADIUS_KM * F.sin(lat),
    )


def floor_to_grid(coordinate: str, degrees: int) -> Column:
    """Round a coordinate down to a multiple of ``degrees``."""
    return (F.floor(F.col(coordinate) / degrees) * degrees).cast("int")


def reconcile_coordinate(first: Column, second: Column) -> Column:
    """Return the smaller of two feeds' values for a coordinate, or null if both are missing."""
    return F.least(nan_to_null(first), nan_to_null(second))


def elevation_difference_m() -> Column:
    """Return the sub-daily ``elevation_ft`` minus the daily ``elevation``, in metres."""
    return F.col("elevation_ft") * METRES_PER_FOOT - F.col("elevation")
