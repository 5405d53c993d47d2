"""Test that the Voronoi join matches a brute-force search and prunes candidates on clustered data."""

import math
from operator import mul

import numpy as np
import pytest

from tallyloom.llm.queries import nearest_embeddings
from tallyloom.llm.voronoi_search import TilingConfig, assign_tiles, top_inner_products
from tests.support import collect_sorted_rows, table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
SMALL_TILES = TilingConfig(pivots=32, queries_per_tile=5, candidates_per_tile=40)


def brute_force_knn(queries, candidates, k):
    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def make_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = 1000 * np.eye(8, dtype=int)[np.arange(400) % 8]
    return list(enumerate((centroids + rng.integers(-2, 3, (400, 8))).tolist()))


def make_scattered_vectors():
    rng = np.random.default_rng(2)
    rows = list(
        enumerate(
            (rng.integers(-3, 4, (300, 3)) * rng.integers(0, 4, (300, 1))).tolist()
        )
    )
    return (
        rows
        + [(vec_id, [9, 9, 9]) for vec_id in range(300, 450)]
        + [rows[0], rows[0], (451, []), (462, [1, 2, 3, 4, 5])]
    )


@pytest.mark.parametrize(
    "rows",
    [make_clustered_vectors(), make_scattered_vectors()],
    ids=["clustered", "ties, zeros and repeats"],
)
def test_results_match_brute_force(spark, rows):
    invalid_rows = [(None, [1]), (0, None), (0, [None])]
    vectors_df = table(spark, VECTORS_SCHEMA, rows + invalid_rows).selectExpr(
        "*", "1 AS cell", "2 AS row"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 11 = 0"), vectors_df, 4, SMALL_TILES
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        [row for row in rows if row[0] % 11 == 0], rows, 4
    )


def test_prunes_candidates_from_other_clusters(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, make_clustered_vectors())
    candidate_tiles_df = assign_tiles(
        vectors_df.filter("vec_id < 40"), vectors_df, 4, SMALL_TILES
    ).filter("NOT is_query")
    assert candidate_tiles_df.count() < 0.3 * 400 * 8


def test_quantizes_embeddings_and_drops_invalid_rows(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [2.0**20, 0.004]),
        (2, [math.nan, 0.0]),
        (3, [math.inf, 0.0]),
        (4, None),
    ]
    rows += [(50, [2.0**20, 0.004]), (100, [1.0, None])]
    table(spark, "vec_id bigint, embedding array<float>", rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = [
        (0, 1, 1, 2**35 - 1),
        (0, 2, 50, 2**35 - 1),
        (50, 1, 1, 2**56 + 1),
        (50, 2, 0, 2**35 - 1),
    ]
    assert collect_sorted_rows(nearest_embeddings(spark, str(tmp_path))) == expected


def test_empty_queries_or_candidates_return_no_matches(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    for queries_df, candidates_df in [
        (vectors_df, empty_df),
        (empty_df, vectors_df),
        (empty_df, empty_df),
    ]:
        assert top_inner_products(queries_df, candidates_df, 3).isEmpty()
