"""Grid cells, great-circle distance and the transit pressure index."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used by every distance in the jobs.
EARTH_RADIUS_M = 6_371_000.0


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude / longitude rectangle in degrees."""

    lat_min: float
    lat_max: float
    lng_min: float
    lng_max: float

    def padded(self, pad: float) -> "BoundingBox":
        return BoundingBox(self.lat_min - pad, self.lat_max + pad,
                           self.lng_min - pad, self.lng_max + pad)

    def clamped(self, outer: "BoundingBox") -> "BoundingBox":
        return BoundingBox(max(self.lat_min, outer.lat_min), min(self.lat_max, outer.lat_max),
                           max(self.lng_min, outer.lng_min), min(self.lng_max, outer.lng_max))


# Service area of the bike network: latitude 40.45..41.05, longitude -74.35..-73.55.
SERVICE_BOX = BoundingBox(40.45, 41.05, -74.35, -73.55)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_box(lat, lng, box: BoundingBox = SERVICE_BOX) -> Column:
    """True when the point lies inside the box, bounds included; null positions give false."""
    lat, lng = _col(lat), _col(lng)
    inside = lat.between(box.lat_min, box.lat_max) & lng.between(box.lng_min, box.lng_max)
    return F.coalesce(inside, F.lit(False))


def snap(x, size: float = 0.01) -> Column:
    """Nearest multiple of ``size``; exact halves go to the even multiple."""
    return F.rint(_col(x) / F.lit(size)) * F.lit(size)


def grid_decimals(size: float) -> int:
    """Decimals needed to print a multiple of ``size`` without merging cells."""
    decimals = 0
    while decimals < 12 and abs(round(size * 10 ** decimals) - size * 10 ** decimals) > 1e-9:
        decimals += 1
    return max(decimals, 2)


def grid_id(lat, lng, size: float = 0.01) -> Column:
    """Cell key such as ``40.76_-73.98`` of the snapped point.

    Decimals print the same digits as ``format_string`` in less than half the time; it is left with what they can't
    print: missing and endless values, and the sign of -0.00.
    """
    d = grid_decimals(size)
    lat, lng = snap(lat, size), snap(lng, size)
    plain = F.abs(lat).between(size / 2, 1e5) & F.abs(lng).between(size / 2, 1e5)
    digits = [c.cast(f"decimal({d + 6},{d})").cast("string") for c in (lat, lng)]
    return F.when(plain, F.concat_ws("_", *digits)).otherwise(F.format_string(f"%.{d}f_%.{d}f", lat, lng))


def grid_center_lat(cell) -> Column:
    return F.split(_col(cell), "_").getItem(0).cast("double")


def grid_center_lng(cell) -> Column:
    return F.split(_col(cell), "_").getItem(1).cast("double")


def haversine_m(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in metres (haversine form)."""
    lat1, lng1, lat2, lng2 = map(_col, (lat1, lng1, lat2, lng2))
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def haversine_py(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    """Plain-Python twin of :func:`haversine_m`, for bounds and tests."""
    dlat = math.radians(lat2 - lat1)
    dlng = math.radians(lng2 - lng1)
    a = math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlng / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(a))


def transit_index(nearest_m, count_500m, count_1000m) -> Column:
    """Transit pressure: 1.5 per station within 500 m, 0.5 per station within 1 km,
    plus 1000 / max(distance to the nearest station, 100)."""
    return (F.lit(1.5) * _col(count_500m) + F.lit(0.5) * _col(count_1000m)
            + F.lit(1000.0) / F.greatest(_col(nearest_m), F.lit(100.0)))
