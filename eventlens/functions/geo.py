"""Great-circle distance and point tests as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.config import EARTH_RADIUS_MILES


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def great_circle_miles(lat1, lon1, lat2, lon2) -> Column:
    """Spherical law of cosines in miles.

    The cosine is clamped to [-1, 1] so rounding never yields NaN, equal points give exactly
    0, and a NULL coordinate gives NULL (``least``/``greatest`` would skip NULLs instead).
    """
    la1, lo1, la2, lo2 = (F.radians(_c(v)) for v in (lat1, lon1, lat2, lon2))
    cosine = F.sin(la1) * F.sin(la2) + F.cos(la1) * F.cos(la2) * F.cos(lo2 - lo1)
    clamped = F.when(cosine > 1.0, F.lit(1.0)).when(cosine < -1.0, F.lit(-1.0)).otherwise(cosine)
    same = (_c(lat1) == _c(lat2)) & (_c(lon1) == _c(lon2))
    return F.when(same, F.lit(0.0)).otherwise(F.lit(EARTH_RADIUS_MILES) * F.acos(clamped))


def in_box(lat, lon, west: float, south: float, east: float, north: float) -> Column:
    """Point inside a west/south/east/north box, bounds included; NULL points fail."""
    lat, lon = _c(lat), _c(lon)
    inside = lon.between(west, east) & lat.between(south, north)
    return F.coalesce(inside, F.lit(False))
