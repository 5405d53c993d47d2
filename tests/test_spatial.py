"""Check distances, containment and nearest neighbours against brute-force results."""

import math
import random
from itertools import product

import numpy as np
import pytest

from tallyloom.functions import geodesy
from tallyloom.operators import nearest
from tallyloom.operators.containment import join_within
from tallyloom.operators.nearest import closest_pair, find_nearest_competitors
from tallyloom.plans.cafes import queries as cafes
from tallyloom.plans.recipes.computing import cafe_moves
from tests.geometry import is_within, trace_geodesics
from tests.support import sort_rows, collect_sorted_rows, run_sql, table

PLACES_SCHEMA = "name string, kind string, longitude double, latitude double"
AREAS_SCHEMA = "area string, shape array<array<array<struct<lon:double,lat:double>>>>"
HALF_MERIDIAN = 20003931.4586


def compute_distances(spark, segments):
    """Return ``geodesy.distance`` in metres for each ``(lon, lat, lon, lat)`` segment."""
    endpoints_df = table(
        spark,
        "n int, x1 double, y1 double, x2 double, y2 double",
        [(n, *segment) for n, segment in enumerate(segments)],
    )
    ecef_df = endpoints_df.selectExpr(
        "n",
        f"{geodesy.to_ecef('x1', 'y1')} AS a",
        f"{geodesy.to_ecef('x2', 'y2')} AS b",
    )
    return [
        metres
        for _, metres in collect_sorted_rows(
            ecef_df.repartition(8).select("n", geodesy.distance("a", "b"))
        )
    ]


def compute_pairwise_distances(spark, places):
    """Return each ordered pair of distinct places of the same kind, with its distance in millimetres and metres."""
    pairs = [(a, b) for a, b in product(places, places) if a != b and a[1] == b[1]]
    distances = compute_distances(spark, [(*a[2:], *b[2:]) for a, b in pairs])
    return [
        (a, b, math.floor(metres * 1000 + 0.5), metres)
        for (a, b), metres in zip(pairs, distances)
    ]


def assert_nearest_neighbours(spark, result_df, places):
    nearest_by_place = {}
    for a, b, millimetres, metres in compute_pairwise_distances(spark, places):
        if a[0] != b[0]:
            nearest_by_place[a] = min(
                nearest_by_place.get(a, (math.inf,)), (millimetres, b[0], metres)
            )
    assert collect_sorted_rows(result_df) == sort_rows(
        (*place, *nearest_by_place.get(place, (None,) * 3)[1:]) for place in places
    )


def assert_closest_pair(spark, result_df, places):
    expected = min(
        (mm, *sorted([a[0], b[0]]), a[1], metres)
        for a, b, mm, metres in compute_pairwise_distances(spark, places)
    )
    assert collect_sorted_rows(result_df) == [expected[1:]]


def test_distance_matches_geodesic_length(spark):
    rng = np.random.default_rng(5)
    lon, lat, azimuth = (rng.uniform(-limit, limit, 300) for limit in (180, 90, 180))
    metres = np.concatenate(
        [10 ** rng.uniform(-2, 7.25, 250), rng.uniform(19.9e6, 19.96e6, 50)]
    )
    lat[:20], azimuth[:10] = rng.uniform(-1e-7, 1e-7, 20), 90
    segments = np.stack(
        [lon, lat, *trace_geodesics(lon, lat, azimuth, metres)], axis=1
    ).tolist()
    assert compute_distances(spark, segments) == pytest.approx(
        metres, rel=2e-11, abs=5e-6
    )


def test_distance_along_equator_and_between_antipodes(spark):
    expected_distances = {
        (0, 0, 1, 0): 111319.4908,
        (179.5, 0, -179.5, 0): 111319.4908,
        (0, 0, 179, 0): 179 * 111319.49079327,
        (0, 0, 180, 0): HALF_MERIDIAN,
        (10, 90, 50, -90): HALF_MERIDIAN,
        (-30, 40, 150, -40): HALF_MERIDIAN,
        (0, 0, 77, 90): HALF_MERIDIAN / 2,
        (180, 12, -180, 12): 0,
    }
    assert compute_distances(spark, expected_distances) == pytest.approx(
        list(expected_distances.values()), abs=1e-3
    )


def test_wkt_point_parsing_and_round_trip(spark):
    expected_points = {
        "POINT(37.5 -55)": (37.5, -55.0),
        " point ( 1e1  2 ) ": (10.0, 2.0),
        "POINT(1 91)": None,
        "POINT(1)": None,
    }
    points_df = table(
        spark, "text string", [(wkt,) for wkt in expected_points]
    ).withColumn("at", geodesy.point_from_wkt("text"))
    assert dict(points_df.collect()) == expected_points
    round_trip_df = points_df.withColumn("text", geodesy.point_as_wkt("at")).select(
        "at", geodesy.point_from_wkt("text")
    )
    assert all(before == after for before, after in round_trip_df.collect())


@pytest.mark.parametrize("strip_degrees", [0.3, 50.0])
def test_containment_on_grid_including_edges_and_vertices(spark, strip_degrees):
    def make_ring(*vertices):
        return [*vertices, vertices[0]]

    def make_box(west, south, east, north):
        return make_ring((west, south), (east, south), (east, north), (west, north))

    shapes = {
        "overlapping holes": [
            [
                make_box(-4, -4, 4, 4),
                make_box(-3, -3, 1, 1),
                make_box(-1, -1, 3, 3)[::-1],
            ]
        ],
        "island in a hole": [
            [make_box(-4, -4, 4, 4), make_box(-3, -3, 3, 3)],
            [make_box(-1, -1, 1, 1)],
        ],
        "overlapping parts": [
            [make_box(0, 0, 2, 2)],
            [make_box(1, 1, 3, 3)],
            [make_box(1, 1, 3, 3)],
        ],
        "comb": [
            [
                make_ring(
                    (-5, 0),
                    (-3, 4),
                    (-2, 0),
                    (0, 4),
                    (1, 1),
                    (2, 1),
                    (3, 4),
                    (5, 0),
                    (0, -5),
                )
            ]
        ],
    }
    invalid_shapes = {
        "blank corner": [
            [make_box(-4, -4, 4, 4)],
            [make_ring((0, 0), (1, None), (1, 1))],
        ],
        "blank ring": [[make_box(0, 0, 2, 2), None]],
    }
    empty_shapes = {
        "no shape": None,
        "no parts": [],
        "no rings": [[]],
        "no corners": [[[]]],
    }
    grid_points = [(x / 2, y / 2) for x, y in product(range(-11, 12), repeat=2)]
    points_df = table(
        spark, "longitude double, latitude double", [*grid_points, (None, 1)]
    )
    areas_df = table(
        spark,
        AREAS_SCHEMA,
        [
            *shapes.items(),
            *shapes.items(),
            *invalid_shapes.items(),
            *empty_shapes.items(),
        ],
    )
    expected = [
        (*point, name)
        for point, name in product(grid_points, shapes)
        if is_within(point, shapes[name])
    ]
    result_df = join_within(
        points_df, areas_df, "shape", strip_degrees=strip_degrees, sector_degrees=3.0
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def generate_places():
    """Generate clusters of varying density (including antimeridian and polar), outliers, chains and co-located places."""
    rng = random.Random(11)
    places = {
        ("alone", "kiosk", 3.0, 3.0),
        ("chain", "stall", 0.0, 0.0),
        ("chain", "stall", 0.0, 1.0),
    }
    places |= {
        ("here", "inn", 10.0, 20.0),
        ("antipode", "inn", -170.0, -20.0),
        ("here", "inn", 10.1, 20.1),
    }
    places |= {(name, "bar", 50.0, 50.0) for name in "dcba"} | {
        ("west", "bar", -0.5, 0.0),
        ("mid", "bar", 0.0, 0.0),
        ("east", "bar", 0.5, 0.0),
    }
    for lon, lat, spread in [
        (37, 55, 1e-4),
        (37, 55, 0.1),
        (180, -31, 0.01),
        (0, 90, 0.01),
        (0, 0, 90),
    ]:
        for _ in range(20):
            x = (
                lon + rng.uniform(-1, 1) * (180 if lat == 90 else 2 * spread) + 180
            ) % 360 - 180
            places.add(
                (
                    f"cafe {rng.randrange(8)}",
                    rng.choice(["pub", "deli"]),
                    x,
                    lat - rng.uniform(0, spread),
                )
            )
    return sorted(places)


def test_nearest_competitors_match_brute_force(spark, as_if_large):
    places = generate_places()
    assert_nearest_neighbours(
        spark,
        find_nearest_competitors(table(spark, PLACES_SCHEMA, places), "kind", "name"),
        places,
    )


def test_single_chain_cluster_finds_competitors_in_adjacent_cluster(spark):
    rng = random.Random(2)
    chain_places = [
        ("chain", "bar", 30 + rng.random() / 100, 50 + rng.random() / 100)
        for _ in range(30)
    ]
    competitors = [
        (f"bar {n}", "bar", 30.1 + rng.random() / 100, 50 + rng.random() / 100)
        for n in range(60)
    ]
    result_df = find_nearest_competitors(
        table(spark, PLACES_SCHEMA, chain_places + competitors),
        "kind",
        "name",
        crowded_probes=10,
    )
    assert_nearest_neighbours(spark, result_df, chain_places + competitors)


def test_outlier_search_respects_max_targets_per_grid_cell(spark, monkeypatch):
    rng = random.Random(3)
    places = [
        (f"n{n}", "bar", 30 + rng.random(), 50 + rng.random()) for n in range(120)
    ]
    places.append(("outpost", "bar", 179.9, 0.0))
    cell_counts, original_join = [], nearest._meet

    def spy_on_join(probes_df, targets_df):
        cell_counts.extend(
            row["count"]
            for row in targets_df.groupBy("level", "cube_x", "cube_y", "cube_z")
            .count()
            .collect()
        )
        return original_join(probes_df, targets_df)

    monkeypatch.setattr(nearest, "MAX_TARGETS", 60)
    monkeypatch.setattr(nearest, "_meet", spy_on_join)
    places_df = table(
        spark, "name string, kind string, longitude double, latitude double", places
    )
    assert_nearest_neighbours(
        spark, find_nearest_competitors(places_df, "kind", "name"), places
    )
    assert max(cell_counts) <= 60


def test_closest_pair_matches_brute_force(spark, as_if_large):
    sparse_places = [
        place for place in generate_places() if place[1] in ("inn", "stall", "kiosk")
    ]
    for places in (generate_places(), sparse_places):
        assert_closest_pair(
            spark,
            closest_pair(table(spark, PLACES_SCHEMA, places), "kind", "name"),
            places,
        )


def test_closest_pair_is_empty_when_no_places_share_kind(spark):
    assert (
        closest_pair(
            table(spark, PLACES_SCHEMA, [("a", "bar", 0, 0), ("b", "inn", 0, 0)]),
            "kind",
            "name",
        ).collect()
        == []
    )


def test_restaurant_neighbours_match_brute_force(spark, medium_dir):
    places = collect_sorted_rows(cafes.read_restaurants(spark, medium_dir))
    assert_nearest_neighbours(
        spark, cafes.nearest_competitors(spark, medium_dir), places
    )
    assert_closest_pair(spark, cafes.closest_pair(spark, medium_dir), places)


def test_cafe_moves_measures_distance_from_first_to_last_position(spark, data_dir):
    endpoints = run_sql(
        """SELECT cafe_name, min([epoch(report_date), longitude, latitude])[2:]
                             || max([epoch(report_date), longitude, latitude])[2:]
           FROM cafe_reports
           WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90
           GROUP BY 1""",
        data_dir,
    )
    names, segments = endpoints.to_pydict().values()
    assert dict(cafe_moves(spark, data_dir).collect()) == pytest.approx(
        dict(zip(names, compute_distances(spark, segments)))
    )
