"""Exact geodesic nearest-neighbour search without a cross join.

1. Sort places along a space-filling curve. The distance to an adjacent competitor in that order gives an upper bound
   on each place's search radius (``reach``).
2. Probe the few grid cells that overlap each search radius. The grid is hierarchical and each place uses the level
   that matches its radius, which keeps candidate counts low in both dense and sparse areas.
3. Split hot cells to limit skew. A cell is hot if it has very many targets (e.g. a remote place's radius covers a
   whole town), or a moderate number of targets and many probes (e.g. a town served by a single chain). Each place
   keeps only the subcells that could still contain its nearest neighbour.
4. Prune candidates by chord distance and compute the surface distance only for the few that remain.

Distances equal to the nearest millimetre are ties, broken by the smallest label.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import geodesy
from tallyloom.operators.joins import join_aggregate
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.sources.scratch import snapshot

CROWDED_PROBES = 256
CROWDED_TARGETS = 16
MAX_TARGETS = 1024

_TIE_METRES = 0.0011
_EARTH_WIDTH = 2.01 * geodesy.EQUATORIAL_RADIUS
_FINEST_LEVEL = -16
_PLACE = ["kind", "label", "longitude", "latitude"]
_CUBE = ["kind", "level", "cube_x", "cube_y", "cube_z"]


def find_nearest_competitors(
    places: DataFrame, kind: str, name: str, crowded_probes: int = CROWDED_PROBES
) -> DataFrame:
    """Add ``rival_name`` and ``distance_m`` for each place's nearest neighbour of the same kind but a different name.

    ``places`` must contain distinct, non-null rows of kind, name, ``longitude`` and ``latitude``. Both new columns are
    null for places with no competitor.
    """
    points_df = _with_search_radius(
        places.selectExpr(
            f"{kind} AS kind", f"{name} AS label", "longitude", "latitude"
        )
    )
    return points_df.join(
        _find_nearest_in_radius(points_df, crowded_probes), _PLACE, "left"
    ).selectExpr(
        f"label AS {name}",
        f"kind AS {kind}",
        "longitude",
        "latitude",
        "rival AS rival_name",
        "distance_m",
    )


def closest_pair(places: DataFrame, kind: str, name: str) -> DataFrame:
    """Return the closest pair of places of the same kind as ``name_1``, ``name_2``, their kind and ``distance_m``.

    The two places may share a name. Ties are broken by names and then kind, ascending.
    """
    label_sql = f"struct({name} AS name, longitude, latitude) AS label"
    points_df = _with_search_radius(
        places.selectExpr(f"{kind} AS kind", label_sql, "longitude", "latitude")
    )
    min_radius = points_df.agg(F.min("reach")).first()[0] or _EARTH_WIDTH
    pairs_df = _find_nearest_in_radius(
        points_df.withColumn("reach", F.lit(min_radius)), CROWDED_PROBES
    ).selectExpr(
        "least(label.name, rival.name) AS name_1",
        "greatest(label.name, rival.name) AS name_2",
        f"kind AS {kind}",
        "distance_m",
    )
    return pairs_df.orderBy(
        F.expr(_to_millimetres_sql("distance_m")),
        "name_1",
        "name_2",
        kind,
        "distance_m",
    ).limit(1)


def _with_search_radius(places: DataFrame) -> DataFrame:
    """Add each place's ECEF position (``spot``) and a radius (``reach``) that must contain its nearest competitor."""
    # Parsing binary digits as base 4 spaces out the bits, so the sum interleaves both coordinates into a Z-order key.
    lon_bits, lat_bits = (
        f"bigint(conv(bin(floor(({c} + 180) * {2**22})), 4, 10))"
        for c in ("longitude", "latitude")
    )
    sort_cols = ["curve", "longitude", "latitude", "label"]
    partitioned_df = (
        places.selectExpr("*", f"2 * {lon_bits} + {lat_bits} AS curve")
        .repartitionByRange("kind", *sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS stretch",
            f"{geodesy.to_ecef('longitude', 'latitude')} AS spot",
        )
    )
    window_sql = f"PARTITION BY stretch, kind ORDER BY {', '.join(sort_cols)}"
    neighbours_df = partitioned_df.selectExpr(
        "*",
        f"IF(lag(label) OVER ({window_sql}) != label, lag(spot) OVER ({window_sql}), NULL) AS before_run",
        f"IF(lead(label) OVER ({window_sql}) != label, lead(spot) OVER ({window_sql}), NULL) AS ahead",
    ).selectExpr(
        "*",
        f"last(before_run, true) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS behind",
    )
    bound_sql = f"least({geodesy.chord_distance('spot', 'behind')}, {geodesy.chord_distance('spot', 'ahead')}, {_EARTH_WIDTH}D)"
    bounds_df = neighbours_df.selectExpr(*_PLACE, "spot", f"{bound_sql} AS known")
    return snapshot(
        bounds_df.selectExpr(
            *_PLACE, "spot", f"{_search_radius_sql('known')} AS reach"
        ),
        "places",
    )


def _find_nearest_in_radius(points_df: DataFrame, crowded_probes: int) -> DataFrame:
    """Return the nearest competitor (``rival``) and ``distance_m`` for each place with one in its search radius."""
    # Among co-located places, only the two smallest labels can be selected as any place's nearest competitor.
    targets_df = top_n_per_group(
        points_df, ["kind", "longitude", "latitude"], ["label"], 2
    )
    targets_df = targets_df.selectExpr("kind", "label AS rival", "spot AS rival_spot")
    candidates_df = (
        _join_probes_to_targets(_build_probes(points_df), targets_df, crowded_probes)
        .selectExpr(
            *_PLACE,
            "spot",
            "reach",
            "rival",
            "rival_spot",
            f"{geodesy.chord_distance('spot', 'rival_spot')} AS chord",
        )
        .filter("chord <= reach AND rival != label")
    )
    candidates_df = snapshot(candidates_df, "candidates")
    min_chord_df = candidates_df.groupBy(*_PLACE).agg(F.expr("min(chord) AS shortest"))
    pruned_df = join_aggregate(candidates_df, min_chord_df, _PLACE).filter(
        f"chord <= {_search_radius_sql('shortest')}"
    )
    return (
        pruned_df.select(
            *_PLACE, "rival", geodesy.distance("spot", "rival_spot").alias("distance_m")
        )
        .groupBy(*_PLACE)
        .agg(
            F.expr(
                f"min(struct({_to_millimetres_sql('distance_m')}, rival, distance_m)) AS best"
            )
        )
        .selectExpr(*_PLACE, "best.rival", "best.distance_m")
    )


def _build_probes(points_df: DataFrame) -> DataFrame:
    """Return one row per place and grid cell overlapping its search radius.

    Cells are at least twice as wide as the radius, so each place probes at most eight.
    """
    probes = points_df.selectExpr("*", "int(ceil(log(4, 2 * reach))) AS level")
    for axis in "xyz":
        first_cell, last_cell = (
            _cell_index_sql(f"spot.{axis} {sign} reach", "level") for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cube_{axis}"
        )
    return probes


def _join_probes_to_targets(
    probes: DataFrame, targets_df: DataFrame, crowded_probes: int
) -> DataFrame:
    """Join probes to targets by grid cell. Hot cells are excluded from each join and split until none remain."""
    joined_dfs = []
    while True:
        probe_counts_df = probes.groupBy(*_CUBE).agg(F.count("*").alias("probes"))
        indexed_df = _assign_to_cells(
            targets_df,
            sorted(row.level for row in probes.select("level").distinct().collect()),
        )
        hot_cells_df = _find_hot_cells(probe_counts_df, indexed_df, crowded_probes)
        if hot_cells_df.isEmpty():
            return reduce(DataFrame.unionByName, joined_dfs, _meet(probes, indexed_df))
        joined_dfs.append(
            _meet(
                probes.join(hot_cells_df, _CUBE, "left_anti"),
                indexed_df.join(hot_cells_df, _CUBE, "left_anti"),
            )
        )
        refined_df = _split_cells(
            probes.join(hot_cells_df, _CUBE, "left_semi"),
            indexed_df.join(hot_cells_df, _CUBE, "left_semi"),
        )
        probes = snapshot(refined_df, "probes")


def _meet(probes: DataFrame, filed: DataFrame) -> DataFrame:
    """Sort-merge join probes to indexed targets by grid cell.

    Both sides are exploded to several rows per place, which Spark's size estimates miss, so neither is safe to
    broadcast.
    """
    return probes.join(filed.hint("merge"), _CUBE)


def _find_hot_cells(
    probe_counts_df: DataFrame, filed: DataFrame, crowded_probes: int
) -> DataFrame:
    dense_df = (
        filed.groupBy(*_CUBE)
        .count()
        .filter(f"count > {CROWDED_TARGETS} AND level > {_FINEST_LEVEL}")
    )
    hot_cells_df = dense_df.join(probe_counts_df, _CUBE, "left").filter(
        f"probes > {crowded_probes} OR count > {MAX_TARGETS}"
    )
    return snapshot(hot_cells_df.select(*_CUBE), "crowded-cubes")


def _assign_to_cells(targets_df: DataFrame, levels: list[int]) -> DataFrame:
    """Return one row per target and grid level, with the index of the cell containing the target."""
    exploded_df = targets_df.selectExpr(
        "*",
        f"explode(CAST(array({', '.join(map(str, levels))}) AS array<int>)) AS level",
    )
    return exploded_df.selectExpr(
        "*",
        *(
            f"{_cell_index_sql(f'rival_spot.{axis}', 'level')} AS cube_{axis}"
            for axis in "xyz"
        ),
    )


def _split_cells(probes: DataFrame, filed: DataFrame) -> DataFrame:
    """Move probes to the next finer grid level, pruning subcells that rank behind the best candidate so far."""
    subcells_df = filed.groupBy(
        *_CUBE,
        *(
            F.expr(
                f"{_cell_index_sql(f'rival_spot.{axis}', 'level - 1')} AS piece_{axis}"
            )
            for axis in "xyz"
        ),
    ).agg(
        *(
            F.expr(f"{agg}(struct(rival, rival_spot AS spot)) AS {agg}_member")
            for agg in ("min", "max")
        ),
        *(
            F.expr(f"{agg}(rival_spot.{axis}) AS {agg}_{axis}")
            for agg in ("min", "max")
            for axis in "xyz"
        ),
    )
    bbox_dist_sq = " + ".join(
        f"pow(greatest(min_{axis} - spot.{axis}, spot.{axis} - max_{axis}, 0), 2)"
        for axis in "xyz"
    )
    candidates_df = (
        probes.join(subcells_df, _CUBE)
        .selectExpr(
            "*",
            "IF(min_member.rival = label, max_member, min_member) AS member",
            f"sqrt({bbox_dist_sq}) AS gap",
        )
        .filter("member.rival != label AND gap <= reach")
        .selectExpr("*", f"{geodesy.chord_distance('spot', 'member.spot')} AS chord")
    )
    window = Window.partitionBy(*_PLACE)
    upper_bound = f"struct({_to_millimetres_sql(geodesy.max_surface_distance('chord'))} AS millimetres, member.rival)"
    return (
        candidates_df.withColumns(
            {
                "shortest": F.min("chord").over(window),
                "best": F.min(F.expr(upper_bound)).over(window),
            }
        )
        .withColumn("reach", F.expr(f"least(reach, {_search_radius_sql('shortest')})"))
        .filter(
            f"gap <= reach AND struct({_to_millimetres_sql('gap')} AS millimetres, min_member.rival) <= best"
        )
        .selectExpr(
            *_PLACE,
            "spot",
            "reach",
            "level - 1 AS level",
            *(f"piece_{c} AS cube_{c}" for c in "xyz"),
        )
    )


def _search_radius_sql(known_chord: str) -> str:
    """Return SQL for the longest chord at which a competitor could be closer than, or tie, one at ``known_chord``."""
    return geodesy.max_chord_length(
        f"{geodesy.max_surface_distance(known_chord)} + {_TIE_METRES}D"
    )


def _cell_index_sql(coordinate: str, level: str) -> str:
    return f"floor(({coordinate}) / pow(4, {level}))"


def _to_millimetres_sql(metres: str) -> str:
    return f"floor({metres} * 1000 + 0.5D)"
