"""Points and distances on the WGS84 ellipsoid. Arguments are SQL expressions, in degrees and metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 defining constants and derived radii.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
MEAN_RADIUS = (2 * EQUATORIAL_RADIUS + POLAR_RADIUS) / 3
MIN_CURVATURE_RADIUS = POLAR_RADIUS**2 / EQUATORIAL_RADIUS
MAX_CURVATURE_RADIUS = EQUATORIAL_RADIUS**2 / POLAR_RADIUS

# Up to this chord length, a circular arc approximates the geodesic to within two micrometres.
_SHORT_LINE_METRES = 5000
_BISECTION_ITERATIONS = 28

_WKT_POINT_PATTERN = r"(?i)^\s*POINT\s*\(\s*(\S+)\s+([^\s)]+)\s*\)\s*\z"


def make_point(lon: str, lat: str) -> Column:
    """Build a ``(lon, lat)`` struct, or return null if either coordinate is null or out of range."""
    return F.expr(
        f"IF(abs({lon}) <= 180 AND abs({lat}) <= 90, named_struct('lon', {lon}, 'lat', {lat}), NULL)"
    )


def point_from_wkt(wkt: str) -> Column:
    """Parse a WKT point such as ``POINT(37.6 55.7)``, longitude first. Return null for any other input."""
    return make_point(
        *(
            f"try_cast(regexp_extract({wkt}, r'{_WKT_POINT_PATTERN}', {group}) AS double)"
            for group in (1, 2)
        )
    )


def point_as_wkt(point: str) -> Column:
    """Format a point as WKT with 0.1 mm precision. This is the inverse of :func:`point_from_wkt`."""
    lon, lat = (f"CAST({point}.{axis} AS decimal(12,9))" for axis in ("lon", "lat"))
    return F.expr(f"concat('POINT(', {lon}, ' ', {lat}, ')')")


def to_ecef(lon: str, lat: str) -> str:
    """Convert to ECEF ``(x, y, z)`` coordinates, which need no special handling at the antimeridian or the poles."""
    eccentricity_sq = FLATTENING * (2 - FLATTENING)
    prime_vertical_radius = f"{EQUATORIAL_RADIUS}D / sqrt(1 - {eccentricity_sq}D * pow(sin(radians({lat})), 2))"
    return f"""named_struct(
        'x', {prime_vertical_radius} * cos(radians({lat})) * cos(radians({lon})),
        'y', {prime_vertical_radius} * cos(radians({lat})) * sin(radians({lon})),
        'z', {prime_vertical_radius} * {1 - eccentricity_sq}D * sin(radians({lat})))"""


def chord_distance(a: str, b: str) -> str:
    """Return the Euclidean distance between two ECEF positions."""
    return (
        "sqrt(" + " + ".join(f"pow({a}.{axis} - {b}.{axis}, 2)" for axis in "xyz") + ")"
    )


def max_surface_distance(chord_length: str) -> str:
    """Return an upper bound on the surface distance between two points with the given chord length."""
    diameter = 2 * MIN_CURVATURE_RADIUS
    arc = f"{diameter}D * asin({chord_length} / {diameter}D)"
    return (
        f"IF({chord_length} < {0.9999 * diameter}D, {arc}, pi() * {EQUATORIAL_RADIUS}D)"
    )


def max_chord_length(surface_distance: str) -> str:
    """Return an upper bound on the chord length between two points within the given surface distance."""
    diameter = 2 * MAX_CURVATURE_RADIUS
    return f"({diameter}D * sin(({surface_distance}) / {diameter}D))"


def distance(a: str, b: str) -> Column:
    """Return the geodesic distance between two ECEF position columns. Antipodal points are supported."""
    chord = chord_distance(a, b)
    spherical_arc = f"{2 * MEAN_RADIUS}D * asin({chord} / {2 * MEAN_RADIUS}D)"
    return F.expr(
        f"IF({chord} > {_SHORT_LINE_METRES}, {_geodesic_distance(a, b)}, {spherical_arc})"
    )


def _geodesic_distance(a: str, b: str) -> str:
    """Solve for the initial azimuth of the geodesic between two points and return the geodesic's length.

    Start from the point farther from the equator, reflected into the southern hemisphere. The longitude at which a
    geodesic reaches the other point's latitude then increases monotonically with the azimuth (Karney, "Algorithms for
    geodesics", 2013), so bisection always converges, unlike the usual fixed-point iteration. The last term corrects
    for the residual longitude error.
    """
    lat_a, lat_b = (
        f"atan2({p}.z / {1 - FLATTENING}D, hypot({p}.x, {p}.y))" for p in (a, b)
    )
    endpoints = f"""named_struct(
        'far', greatest(abs({lat_a}), abs({lat_b})),
        'near', least(abs({lat_a}), abs({lat_b})) * IF({a}.z * {b}.z > 0, -1, 1),
        'span', abs(atan2({a}.x * {b}.y - {a}.y * {b}.x, {a}.x * {b}.x + {a}.y * {b}.y)))"""
    undershoots = _bind(
        "arc", _auxiliary_arc("azimuth"), f"{_longitude_difference()} < ends.span"
    )
    length = _bind(
        "arc",
        _auxiliary_arc("azimuth"),
        f"{_arc_length()} + (ends.span - {_longitude_difference()}) * {EQUATORIAL_RADIUS}D * arc.heading",
    )
    bisection = f"""aggregate(sequence(2, {_BISECTION_ITERATIONS}), pi() / 2,
        (azimuth, step) -> azimuth + IF({undershoots}, pi(), -pi()) / shiftleft(1, step),
        azimuth -> {length})"""
    return _bind("ends", endpoints, bisection)


def _bind(name: str, value: str, body: str) -> str:
    """Emulate a let binding: evaluate ``value`` once and expose it to ``body`` as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _auxiliary_arc(azimuth: str) -> str:
    """Build a struct describing the geodesic with initial ``azimuth`` on the auxiliary sphere.

    ``heading`` is the sine of its azimuth at the equator, ``south`` and ``north`` are the arc lengths before and after
    the equator crossing, and ``turn`` is the longitude difference on the sphere.
    """
    sin_alpha = f"sin({azimuth}) * cos(ends.far)"
    northing_far = f"cos({azimuth}) * cos(ends.far)"
    northing_near = f"sqrt(pow({northing_far}, 2) + sin(ends.far - ends.near) * sin(ends.far + ends.near))"
    return f"""named_struct(
        'heading', {sin_alpha},
        'south', atan2(sin(ends.far), {northing_far}),
        'north', atan2(sin(ends.near), {northing_near}),
        'turn', atan2({sin_alpha} * sin(ends.far), {northing_far})
              + atan2({sin_alpha} * sin(ends.near), {northing_near}))"""


# The series expansions below map an arc from the auxiliary sphere to the ellipsoid (Vincenty, 1975).
_SIGMA = "(arc.south + arc.north)"
_COS_MID = "cos(arc.north - arc.south)"
_COS_SQ_ALPHA = "(1 - arc.heading * arc.heading)"


def _longitude_difference() -> str:
    c = f"({FLATTENING / 16}D * {_COS_SQ_ALPHA} * (4 + {FLATTENING}D * (4 - 3 * {_COS_SQ_ALPHA})))"
    series = f"{_SIGMA} + {c} * sin({_SIGMA}) * ({_COS_MID} + {c} * cos({_SIGMA}) * (2 * pow({_COS_MID}, 2) - 1))"
    return f"(arc.turn - (1 - {c}) * {FLATTENING}D * arc.heading * ({series}))"


def _arc_length() -> str:
    u2 = f"({_COS_SQ_ALPHA} * {EQUATORIAL_RADIUS**2 / POLAR_RADIUS**2 - 1}D)"
    a = f"(1 + {u2} / 16384 * (4096 + {u2} * (-768 + {u2} * (320 - 175 * {u2}))))"
    b = f"({u2} / 1024 * (256 + {u2} * (-128 + {u2} * (74 - 47 * {u2}))))"
    third_term = f"{b} / 6 * {_COS_MID} * (4 * pow(sin({_SIGMA}), 2) - 3) * (4 * pow({_COS_MID}, 2) - 3)"
    second_term = (
        f"{b} / 4 * (cos({_SIGMA}) * (2 * pow({_COS_MID}, 2) - 1) - {third_term})"
    )
    return f"{POLAR_RADIUS}D * {a} * ({_SIGMA} - {b} * sin({_SIGMA}) * ({_COS_MID} + {second_term}))"
