"""Exact top-k inner product search using a Voronoi kNN join (based on Lu, Shen, Chen and Ooi, VLDB 2012).

Vectors are projected onto a unit sphere with one extra dimension, where a larger inner product means a smaller
distance. Each vector is assigned to the cell of its nearest pivot. Per-cell statistics bound the search radius of each
query group, and the triangle inequality prunes candidates outside it. On clustered data, most candidates are pruned.
Data without cluster structure cannot be pruned and is compared exhaustively, in tiles of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyloom.llm.corpus import bounded_sample, store
from tallyloom.llm.words import expand_counts

# Exceeds the rounding error of the few distances in a bound, so tied candidates are never pruned.
_TOLERANCE = 1e-6
_QUERIES_PER_PRODUCT = 128
_RESULT_SCHEMA = "row bigint, query_id bigint, vec_id bigint, score bigint"
_ROUTE_SCHEMA = (
    "cell int, group int, min_distance double, query_parts int, candidate_parts int"
)


@dataclass(frozen=True)
class TilingConfig:
    """Performance settings that never affect results. The broadcast plan has at most ``pivots`` squared rows."""

    pivots: int = 256
    queries_per_tile: int = 2048
    candidates_per_tile: int = 8192


@dataclass(frozen=True)
class _SphereProjection:
    dimensions: int
    radius: float

    def lift_candidates(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions) / self.radius
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions + 1).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and candidates with the
    query's own id are excluded. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded,
    duplicate rows count separately, and scores are clamped to the 64-bit range. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    results = assign_tiles(queries, candidates, k, tiling).groupBy(
        "group", "query_part", "candidate_part"
    )
    results = results.applyInArrow(lambda tile: _search_tile(tile, k), _RESULT_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def assign_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, tiling: TilingConfig
) -> DataFrame:
    """Replicate each query group and its unpruned candidates to the tiles where they are compared."""
    spark = queries.sparkSession
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    dimensions, radius = (
        queries.union(candidates).agg(F.max(F.size("vector")), F.max(norm)).first()
    )
    projection = _SphereProjection(dimensions or 0, radius or 1.0)
    sample = bounded_sample(candidates, tiling.pivots, "vec_id").toArrow()
    pivots = projection.lift_candidates(sample["vector"].combine_chunks())
    pivots = (
        np.unique(pivots, axis=0)
        if len(pivots)
        else np.zeros((1, projection.dimensions + 1))
    )

    queries = store(_assign_cells(queries, projection.lift_queries, pivots), "queries")
    candidates = store(
        _assign_cells(candidates, projection.lift_candidates, pivots), "candidates"
    )
    query_routes, candidate_routes = _plan_routes(
        _collect_cell_stats(queries),
        _collect_cell_stats(candidates),
        _collect_nearest_to_pivots(candidates, k + 1),
        pivots,
        k,
        tiling,
    )

    def route_to_tiles(
        vectors: DataFrame, routes: list[tuple], side: str, other_side: str
    ) -> DataFrame:
        routed = vectors.join(
            F.broadcast(spark.createDataFrame(routes, _ROUTE_SCHEMA)), "cell"
        )
        return routed.filter("distance >= min_distance").selectExpr(
            "group",
            f"pmod(hash(row), {side}_parts) AS {side}_part",
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
            f"{side == 'query'} AS is_query",
            "row",
            "vec_id",
            "vector",
        )

    return route_to_tiles(queries, query_routes, "query", "candidate").unionByName(
        route_to_tiles(candidates, candidate_routes, "candidate", "query")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_vectors.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(vector AS array<bigint>)"
    )


def _assign_cells(
    vectors: DataFrame, project: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    @F.arrow_udf("struct<cell: int, distance: double>")
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        points = project(batch)
        cells = (points @ pivots.T).argmax(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [cells, np.linalg.norm(points - pivots[cells], axis=1)],
            ["cell", "distance"],
        )

    assigned = vectors.withColumn("place", find_nearest_pivot("vector"))
    return assigned.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "vector", "place.*"
    )


def _collect_cell_stats(vectors: DataFrame) -> dict[int, Row]:
    cell_stats = vectors.groupBy("cell").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )
    return {row.cell: row for row in sorted(cell_stats.collect())}


def _collect_nearest_to_pivots(candidates: DataFrame, count: int) -> list[Row]:
    """Collect the ``count`` candidates in each cell that are nearest to its pivot, deduplicated by id."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = candidates.select(
        "vec_id", "cell", "distance", rank.alias("place")
    ).filter(F.col("place") <= count)
    return list({row.vec_id: row for row in nearest.collect()}.values())


def _plan_routes(
    query_stats: dict[int, Row],
    candidate_stats: dict[int, Row],
    nearest: list[Row],
    pivots: np.ndarray,
    k: int,
    tiling: TilingConfig,
) -> tuple[list[tuple], list[tuple]]:
    """Return routes from query cells to their groups, and from candidate cells to the groups that may need them."""
    pivot_distances = np.stack(
        [np.linalg.norm(pivots - pivot, axis=1) for pivot in pivots]
    )
    nearest_cells = [row.cell for row in nearest]
    nearest_distances = [row.distance for row in nearest]

    def compute_search_radius(cell: int) -> float:
        """Return an upper bound on the distance from the cell's pivot to any top-k result of its queries."""
        # One of the nearest candidates may be the query itself, so the bound uses k + 1 of them.
        upper_bounds = np.sort(pivot_distances[cell, nearest_cells] + nearest_distances)
        return (
            2 * query_stats[cell].radius + upper_bounds[k] + _TOLERANCE
            if len(upper_bounds) > k
            else math.inf
        )

    query_routes, candidate_routes = [], []
    for group, cells in enumerate(
        _group_query_cells(query_stats, pivot_distances, tiling.queries_per_tile)
    ):
        # A candidate closer than this to its own pivot is outside the search radius of every cell in the group.
        min_distances = np.min(
            [pivot_distances[cell] - compute_search_radius(cell) for cell in cells],
            axis=0,
        ).tolist()
        probe_cells = [
            cell
            for cell, stats in candidate_stats.items()
            if stats.radius >= min_distances[cell]
        ]
        query_parts = math.ceil(
            sum(query_stats[cell].size for cell in cells) / tiling.queries_per_tile
        )
        candidate_parts = max(
            1,
            math.ceil(
                sum(candidate_stats[cell].size for cell in probe_cells)
                / tiling.candidates_per_tile
            ),
        )
        query_routes += [
            (cell, group, 0.0, query_parts, candidate_parts) for cell in cells
        ]
        candidate_routes += [
            (cell, group, min_distances[cell], query_parts, candidate_parts)
            for cell in probe_cells
        ]
    return query_routes, candidate_routes


def _group_query_cells(
    query_stats: dict[int, Row], pivot_distances: np.ndarray, max_size: int
) -> Iterator[list[int]]:
    """Pack neighboring query cells into groups of up to ``max_size`` queries. A larger cell forms its own group."""
    remaining = list(query_stats)
    while remaining:
        remaining.sort(key=pivot_distances[remaining[0]].__getitem__)
        num_cells = max(
            1,
            np.cumsum([query_stats[cell].size for cell in remaining]).searchsorted(
                max_size, "right"
            ),
        )
        yield remaining[:num_cells]
        remaining = remaining[num_cells:]


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query within one tile."""
    tile = tile.sort_by("vec_id")
    row_ids, vec_ids, is_query = (
        tile[name].to_numpy() for name in ("row", "vec_id", "is_query")
    )
    list_array = tile["vector"].combine_chunks()
    vectors = _to_matrix(list_array, int(list_array.value_lengths().to_numpy().max()))
    # Doubles represent integers exactly up to 2**53. Fall back to Python integers for larger values.
    vectors = vectors.astype(
        float if np.square(vectors.astype(float)).sum(axis=1).max() < 2**52 else object
    )
    query_indices = np.flatnonzero(is_query)
    candidate_ids = vec_ids[~is_query]
    candidates = vectors[~is_query].T

    matches = []
    for start in range(0, len(query_indices), _QUERIES_PER_PRODUCT):
        batch_indices = query_indices[start : start + _QUERIES_PER_PRODUCT]
        scores = np.clip(vectors[batch_indices] @ candidates, -(2**63), 2**63 - 1)
        scores[vec_ids[batch_indices, None] == candidate_ids] = -math.inf
        for _ in range(min(k, len(candidate_ids))):
            # Candidates are sorted by id and argmax returns the first maximum, so ties go to the smaller id.
            best = np.arange(len(batch_indices)), scores.argmax(axis=1)
            matches += zip(
                row_ids[batch_indices],
                vec_ids[batch_indices],
                candidate_ids[best[1]],
                scores[best],
            )
            scores[best] = -math.inf
    results = np.array(
        [(*ids, int(score)) for *ids, score in matches if score > -math.inf], np.int64
    )
    return pa.table(
        list(results.reshape(-1, 4).T), ["row", "query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[expand_counts(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix
