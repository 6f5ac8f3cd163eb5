"""Great-circle geometry on column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees.

    Evaluated as 2·asin(√(sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2))) · R with
    the operations in this order, so that results agree bit for bit with the
    same formula evaluated elsewhere.
    """
    phi1, lam1 = F.radians(lat1), F.radians(lon1)
    phi2, lam2 = F.radians(lat2), F.radians(lon2)
    dphi = phi2 - phi1
    dlam = lam2 - lam1
    a = (F.pow(F.sin(dphi / 2), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2))
    return F.lit(2.0) * F.asin(F.sqrt(a)) * F.lit(EARTH_RADIUS_KM)
