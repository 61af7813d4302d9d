"""WGS 84 points and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for haversine distances.
EARTH_RADIUS_M = 6371008.8


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_lon_lat(lon, lat) -> Column:
    lo, la = _c(lon), _c(lat)
    return (lo.isNotNull() & la.isNotNull() & ~F.isnan(lo) & ~F.isnan(la)
            & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0))


def geo_point(lon, lat) -> Column:
    """``struct<lon, lat>`` for a valid coordinate pair, else NULL."""
    lo, la = _c(lon).cast("double"), _c(lat).cast("double")
    return F.when(valid_lon_lat(lo, la), F.struct(lo.alias("lon"), la.alias("lat")))


def point_wkt(point) -> Column:
    """``POINT(<lon> <lat>)`` text for a point struct; NULL for NULL."""
    p = _c(point)
    return F.when(p.isNotNull(), F.concat(F.lit("POINT("), p["lon"].cast("string"), F.lit(" "),
                                           p["lat"].cast("string"), F.lit(")")))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``; NULL if a coordinate is."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.when(a > 1.0, F.lit(1.0)).otherwise(F.sqrt(a)))
