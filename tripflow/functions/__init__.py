"""Scalar Column expressions used across the jobs."""

from tripflow.functions.geo import (EARTH_RADIUS_M, SERVICE_BOX, BoundingBox, grid_center_lat,
                                    grid_center_lng, grid_id, haversine_m, in_box, snap,
                                    transit_index)
from tripflow.functions.calendar import (calendar_features, cyclic_features, floor_hour,
                                         parse_ntz, RUSH_HOURS)

__all__ = ["EARTH_RADIUS_M", "SERVICE_BOX", "BoundingBox", "grid_center_lat", "grid_center_lng",
           "grid_id", "haversine_m", "in_box", "snap", "transit_index", "calendar_features",
           "cyclic_features", "floor_hour", "parse_ntz", "RUSH_HOURS"]
