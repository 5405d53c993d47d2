"""Point-in-polygon spatial joins, treating longitude and latitude as planar coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.schema import quoted
from tallyloom.sources.scratch import snapshot

STRIP_DEGREES = 0.002
SECTOR_DEGREES = 10.0

# Cross product: positive if the point is west of the edge directed from its low to its high end, zero if collinear.
_SIDE = "(e.high.lon - e.low.lon) * (latitude - e.low.lat) - (e.high.lat - e.low.lat) * (longitude - e.low.lon)"

_ON_BOUNDARY = f"""exists(_edges, e -> latitude >= e.low.lat AND latitude <= e.high.lat
    AND longitude >= least(e.low.lon, e.high.lon) AND longitude <= greatest(e.low.lon, e.high.lon) AND {_SIDE} = 0)"""

# Ray casting: a ring encloses the point if an eastward ray crosses it an odd number of times.
_ENCLOSING_RINGS = f"""aggregate(
    filter(_edges, e -> latitude >= e.low.lat AND latitude < e.high.lat AND {_SIDE} > 0),
    CAST(array() AS array<int>),
    (rings, e) -> IF(array_contains(rings, e.ring), array_remove(rings, e.ring), array_append(rings, e.ring)))"""

_WITHIN = f"""_point_strip = _strip AND _point_sector = _sector AND longitude > _west AND longitude < _east
    AND {_ENCLOSING_RINGS} = array(0) AND NOT {_ON_BOUNDARY}"""


def join_within(
    points_df: DataFrame,
    areas_df: DataFrame,
    geometry_col: str,
    how: str = "inner",
    strip_degrees: float = STRIP_DEGREES,
    sector_degrees: float = SECTOR_DEGREES,
) -> DataFrame:
    """Return distinct pairs of a point and an area that strictly contains it. ``how="left"`` keeps unmatched points.

    Points have ``longitude`` and ``latitude`` columns. ``geometry_col`` holds an area's polygons, each an array of
    closed rings of ``(lon, lat)`` vertices: the exterior ring, then the holes. Boundaries, including those of holes,
    are excluded, and a geometry containing a null matches nothing. The result has all columns except ``geometry_col``.

    Polygons are split into thin latitude strips. Each point is equi-joined to its strip and tested against only the
    few edges that intersect it, regardless of the polygon's vertex count. Choose ``strip_degrees`` so that a typical
    area spans a few dozen strips; it affects only performance.
    """
    labels = [name for name in areas_df.columns if name != geometry_col]
    binned_points_df = points_df.selectExpr(
        "*",
        f"floor(latitude / {strip_degrees}D) AS _point_strip",
        f"floor(longitude / {sector_degrees}D) AS _point_sector",
    )
    strips_df = _split_polygons_into_strips(
        areas_df, quoted(geometry_col), [quoted(name) for name in labels], strip_degrees
    )
    sectors_sql = (
        f"explode({_cell_range_sql('_west', '_east', 180, sector_degrees)}) AS _sector"
    )
    # Spark cannot estimate the strips per area. Materialize them so they are broadcast only if they are actually small.
    joined_df = binned_points_df.join(
        snapshot(strips_df.selectExpr("*", sectors_sql), "strips"), F.expr(_WITHIN), how
    )
    return joined_df.select(*points_df.columns, *labels).distinct()


def _split_polygons_into_strips(
    areas_df: DataFrame, geometry_col: str, labels: list[str], strip_degrees: float
) -> DataFrame:
    """Return one row per polygon and strip, with the edges that intersect the strip and their longitude bounds."""
    valid_df = areas_df.filter(
        f"forall(flatten(flatten({geometry_col})), c -> c.lon IS NOT NULL AND c.lat IS NOT NULL)"
    )
    polygons_df = valid_df.selectExpr(*labels, f"explode({geometry_col}) AS _rings")
    # The hash only needs to distinguish polygons with the same labels. collect_set deduplicates identical ones.
    polygon_hash_sql = (
        "xxhash64(_rings, transform(_rings, ring -> size(ring))) AS _polygon"
    )
    rings_df = polygons_df.selectExpr("*", polygon_hash_sql).selectExpr(
        *labels, "_polygon", "posexplode(_rings) AS (_ring, _corners)"
    )
    next_vertices_sql = (
        "concat(slice(_corners, 2, size(_corners)), slice(_corners, 1, 1)) AS _next"
    )
    segments_df = rings_df.selectExpr("*", next_vertices_sql).selectExpr(
        *labels,
        "_polygon",
        "_ring",
        "posexplode(arrays_zip(_corners, _next)) AS (_number, _side)",
    )
    endpoints_sql = ", ".join(
        f"struct(_side.{field}.lat, _side.{field}.lon)"
        for field in ("_corners", "_next")
    )
    edge_sql = f"struct(_ring AS ring, _number AS number, least({endpoints_sql}) AS low, greatest({endpoints_sql}) AS high) AS _edge"
    edges_df = segments_df.selectExpr(*labels, "_polygon", edge_sql)
    return (
        edges_df.selectExpr(
            "*",
            f"explode({_cell_range_sql('_edge.low.lat', '_edge.high.lat', 90, strip_degrees)}) AS _strip",
        )
        .groupBy(*labels, "_polygon", "_strip")
        .agg(
            F.expr("collect_set(_edge) AS _edges"),
            F.expr("min(least(_edge.low.lon, _edge.high.lon)) AS _west"),
            F.expr("max(greatest(_edge.low.lon, _edge.high.lon)) AS _east"),
        )
    )


def _cell_range_sql(low: str, high: str, limit: int, cell_size: float) -> str:
    """Build the SQL for the grid cells that a degree range overlaps, clamping the range to ``[-limit, limit]``."""
    first, last = (
        f"floor(least(greatest({bound}, -{limit}), {limit}) / {cell_size}D)"
        for bound in (low, high)
    )
    return f"sequence({first}, {last})"
