"""Column expressions: distances on the sphere and the ellipsoid, and text layers."""

from wakeline.functions.geo import (
    EARTH_RADIUS_M,
    haversine_m,
    point_segment_m,
    spheroid_m,
    track_point_m,
)

__all__ = ["EARTH_RADIUS_M", "haversine_m", "point_segment_m", "spheroid_m", "track_point_m"]
