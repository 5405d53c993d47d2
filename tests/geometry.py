"""Simple, unoptimized reference implementations for testing the library's geometry functions."""

from fractions import Fraction

import numpy as np

RADII = np.array([6378137.0, 6378137.0, 6356752.314245179])


def trace_geodesics(lon, lat, azimuth, distance_m, steps=4000):
    """Return the ``(lon, lat)`` endpoints of geodesics on the WGS84 ellipsoid, computed by numerical integration."""
    start, east, north = _compute_local_frame(lon, lat)
    azimuth_rad = np.radians(azimuth)[:, None]
    end = _integrate_geodesic(
        start,
        np.sin(azimuth_rad) * east + np.cos(azimuth_rad) * north,
        np.asarray(distance_m),
        steps,
    )
    normal = end / RADII**2
    return np.degrees(np.arctan2(end[:, 1], end[:, 0])), np.degrees(
        np.arctan2(normal[:, 2], np.hypot(*normal[:, :2].T))
    )


def _compute_local_frame(lon, lat):
    lon, lat = np.radians(lon), np.radians(lat)
    up = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    east = np.stack([-np.sin(lon), np.cos(lon), 0 * lon], axis=1)
    return (
        up * RADII**2 / np.linalg.norm(up * RADII, axis=1, keepdims=True),
        east,
        np.cross(up, east),
    )


def _integrate_geodesic(position, direction, distance_m, steps):
    def derivative(state):
        normal = state[0] / RADII**2
        normal_scale = (state[1] ** 2 / RADII**2).sum(axis=1, keepdims=True) / (
            normal**2
        ).sum(axis=1, keepdims=True)
        return np.stack([state[1], -normal_scale * normal])

    state, step_size = np.stack([position, direction]), distance_m[:, None] / steps
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + step_size / 2 * k1)
        k3 = derivative(state + step_size / 2 * k2)
        state = state + step_size / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step_size * k3)
        )
    return state[0]


def is_within(point, polygons):
    """Return whether a point is strictly inside any polygon, using winding numbers and exact rational arithmetic."""
    return any(
        _classify_point_in_ring(point, exterior) == "inside"
        and all(_classify_point_in_ring(point, hole) == "outside" for hole in holes)
        for exterior, *holes in polygons
    )


def _classify_point_in_ring(point, ring):
    vertices = [
        (Fraction(x) - Fraction(point[0]), Fraction(y) - Fraction(point[1]))
        for x, y in ring
    ]
    winding = 0
    for (ax, ay), (bx, by) in zip(vertices, vertices[1:]):
        cross = ax * by - ay * bx
        if cross == 0 and ax * bx + ay * by <= 0:
            return "border"
        winding += (ay <= 0 < by and cross > 0) - (by <= 0 < ay and cross < 0)
    return "inside" if winding else "outside"
