"""Great-circle distances as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6371.0) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a`` is capped at 1 so that rounding near antipodes cannot give NaN.  The
    cap is a ``when`` rather than ``least`` because ``least`` skips nulls and
    would turn a missing previous point into a half-circumference.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.radians(lat2 - lat1) / 2.0
    half_dlam = F.radians(lon2 - lon1) / 2.0
    a = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlam), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def center_km(latitude: Column, longitude: Column, cfg: FleetConfig = DEFAULT) -> Column:
    """Distance of a point from the configured city centre, in km."""
    return haversine_km(
        F.lit(cfg.center_lat), F.lit(cfg.center_lon), latitude, longitude, cfg.earth_radius_km
    )
