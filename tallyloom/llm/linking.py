"""Cluster similar items within candidate groups, without materializing pairs or capping the group size.

Group members are compared in *tiles* of bounded size. A task skips members that it has already connected, and emits
one edge per member. A skewed group is first clustered block by block, which resolves a large set of near-duplicates in
linear time. Only *unmatched* members, those left outside the group's main cluster, are then compared with all others.
That is also linear while they are few. A group with many can be deferred, for the caller to split it by another key.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import gathered, releasing_shuffles, store
from tallyloom.llm.expressions import uniform
from tallyloom.llm.words import split_batches
from tallyloom.operators.components import contract_graph, apply_merges

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes two index arrays and returns whether each pair of payloads is similar."""

MatcherFactory = Callable[[pa.Array], PairPredicate]
"""Builds a pair predicate for a batch of payloads."""

BLOCK_MEMBERS = 512
BLOCK_BYTES = 2**21
MAX_STRAY_BLOCKS = 2
LINKS_PER_TASK = 500_000

_PAIRS_PER_STEP = 2**15


def cluster_within_groups(members: DataFrame, judge: MatcherFactory) -> DataFrame:
    """Cluster the members that share a ``group`` and whose ``payload`` is similar according to ``judge``.

    ``members`` is read several times, so it should come directly from a stored table. Returns each ``node`` that has
    an edge, with a new ``group`` that identifies its connected component. The clusters do not depend on the tiling.
    """
    return _cluster_members(members, judge, math.inf)[0]


def cluster_or_defer(
    members: DataFrame, judge: MatcherFactory
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`cluster_within_groups` in linear time. Also returns ``group`` and ``node`` of the deferred groups."""
    return _cluster_members(members, judge, MAX_STRAY_BLOCKS)


def merge_clusters(*clusters: DataFrame) -> DataFrame:
    """Combine DataFrames of ``node`` and ``group`` into one clustering, merging groups that share a node."""
    return _find_connected_components(
        reduce(DataFrame.union, clusters).toDF("a", "b")
    ).toDF("node", "group")


def hamming_judge(sketches: pa.Array, max_bits: int) -> PairPredicate:
    """Build a predicate for Hamming distance <= ``max_bits``. Sketches must have equal length in whole 64-bit words."""
    fixed_width = sketches.cast(pa.binary(len(sketches[0].as_py())))
    lanes = np.ndarray(
        (len(fixed_width), fixed_width.type.byte_width // 8),
        np.uint64,
        fixed_width.buffers()[1],
    )
    return (
        lambda left, right: np.bitwise_count(lanes[left] ^ lanes[right]).sum(axis=1)
        <= max_bits
    )


def _cluster_members(
    members: DataFrame, judge: MatcherFactory, max_unmatched_blocks: float
) -> tuple[DataFrame, DataFrame]:
    load = F.greatest(F.lit(1 / BLOCK_MEMBERS), F.octet_length("payload") / BLOCK_BYTES)
    members = members.select(
        "group", "node", "payload", F.least(load, F.lit(1.0)).alias("load")
    )
    skewed_groups = store(_find_skewed_groups(members), "crowded-groups")
    clusters = _find_connected_components(
        _links(_assign_initial_tiles(members, skewed_groups), judge)
    )
    deferred = members.filter("false")
    if not skewed_groups.isEmpty():
        skewed_members = members.join(skewed_groups, "group", "left_semi").withColumn(
            "label", F.col("node")
        )
        skewed_members = store(apply_merges(skewed_members, "label", clusters), "crowd")
        unresolved = store(_find_unresolved_groups(skewed_members), "unsettled-groups")
        within_limit = F.col("stray_blocks") <= max_unmatched_blocks
        deferred = skewed_members.join(
            unresolved.filter(~within_limit), "group", "left_semi"
        )
        if not unresolved.filter(within_limit).isEmpty():
            clusters = _find_connected_components(
                _links(
                    _assign_unmatched_tiles(
                        skewed_members, unresolved.filter(within_limit)
                    ),
                    judge,
                ).union(clusters)
            )
    return clusters.toDF("node", "group"), deferred.select("group", "node")


def _find_skewed_groups(members: DataFrame, samples_per_block: int = 32) -> DataFrame:
    """Find groups that span multiple ``blocks``. The count only affects tiling, so a sampled estimate is enough."""
    sample = members.filter(
        uniform("group", "node", "payload") < F.col("load") * samples_per_block
    )
    num_blocks = F.ceil(F.sum(F.greatest("load", F.lit(1 / samples_per_block))))
    return sample.groupBy("group").agg(num_blocks.alias("blocks")).filter("blocks > 1")


def _assign_initial_tiles(members: DataFrame, skewed_groups: DataFrame) -> DataFrame:
    """Assign one tile per group, but split skewed groups twice, so that each split connects the other's blocks."""
    blocks = [
        F.floor(uniform("node", "payload", F.lit(seed)) * F.col("blocks"))
        for seed in (0, 1)
    ]
    salted_tiles = [
        F.xxhash64("group", F.lit(seed), block) for seed, block in enumerate(blocks)
    ]
    tiles = F.when(F.col("blocks").isNull(), F.array("group")).otherwise(
        F.array(*salted_tiles)
    )
    return members.join(skewed_groups, "group", "left").select(
        F.explode(tiles).alias("tile"), "node", "payload"
    )


def _find_unresolved_groups(skewed_members: DataFrame) -> DataFrame:
    """Find groups that still have several clusters, with the ``main`` cluster and unmatched and main block counts."""
    cluster_loads = skewed_members.groupBy("group", "label").agg(
        F.sum("load").alias("load")
    )
    groups = cluster_loads.groupBy("group").agg(
        F.expr("max_by(label, load) AS main"),
        F.expr("ceil(sum(load) - max(load)) AS stray_blocks"),
        F.expr("ceil(max(load)) AS main_blocks"),
    )
    return groups.filter("stray_blocks > 0")


def _assign_unmatched_tiles(
    skewed_members: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Pair each unmatched block with every block in its group. Pairs of main cluster blocks need no comparison."""
    block_pairs = (
        skewed_members.join(unresolved, "group")
        .withColumn("lot", F.xxhash64("node", "payload"))
        .selectExpr(
            "*",
            "IF(label = main, stray_blocks + pmod(lot, main_blocks), pmod(lot, stray_blocks)) AS own",
            "explode(sequence(0, stray_blocks + IF(label = main, 0, main_blocks) - 1)) AS other",
        )
    )
    tile = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.select(tile.alias("tile"), "node", "label", "payload")


def _links(tiles: DataFrame, judge: MatcherFactory) -> DataFrame:
    return gathered(tiles, "tile").mapInArrow(
        partial(_link_tiles, judge=judge), "a bigint, b bigint"
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    def solve_in_single_task(edges: DataFrame) -> DataFrame:
        return edges.coalesce(1).mapInArrow(
            _find_component_roots, "node bigint, target bigint"
        )

    with releasing_shuffles(links.sparkSession):
        return contract_graph(links, solve_in_single_task, LINKS_PER_TASK)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], judge: MatcherFactory
) -> Iterator[pa.RecordBatch]:
    for tiles in _rebatch_by_tile(batches):
        _, sizes = np.unique(tiles["tile"].to_numpy(), return_counts=True)
        if (sizes > 1).any():
            yield _find_spanning_edges(
                tiles.filter(np.repeat(sizes > 1, sizes)), sizes[sizes > 1], judge
            )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches, never splitting a tile across batches."""
    pending = None
    for batch in split_batches(batches, "payload"):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(tiles.searchsorted(tiles[-1]))
        yield rows[:last_tile_start]
        pending = rows[last_tile_start:]
    if pending is not None:
        yield pending


def _find_spanning_edges(
    tiles: pa.RecordBatch, sizes: np.ndarray, judge: MatcherFactory
) -> pa.RecordBatch:
    """Compare the rows of each tile at distance 1, then 2 and so on, skipping pairs that are already connected.

    Most edges are found early, so larger distances are processed several at a time.
    """
    labels, label_indices = np.unique(
        tiles["label" if "label" in tiles.schema.names else "node"], return_inverse=True
    )
    payloads = tiles["payload"].dictionary_encode()
    is_similar = judge(payloads.dictionary)
    payload_indices = payloads.indices.to_numpy()
    roots = np.arange(len(labels))
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    rows = np.arange(len(tiles))
    distance = 1
    while len(rows := rows[rows + distance < tile_ends[rows]]):
        window_size = 1 + min(distance // 4, _PAIRS_PER_STEP // len(rows))
        neighbors = rows[:, None] + np.arange(distance, distance + window_size)
        clusters = roots[label_indices]
        row, col = np.nonzero(
            (neighbors < tile_ends[rows, None])
            & (clusters.take(neighbors, mode="clip") != clusters[rows, None])
        )
        if len(row):
            left, right = rows[row], neighbors[row, col]
            is_match = is_similar(payload_indices[left], payload_indices[right])
            roots = _union_find(
                roots, label_indices[left[is_match]], label_indices[right[is_match]]
            )
        distance += window_size
    is_merged = labels != labels[roots]
    return pa.record_batch({"a": labels[is_merged], "b": labels[roots[is_merged]]})


def _find_component_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    yield pa.record_batch(
        {"node": nodes, "target": nodes[_union_find(np.arange(len(nodes)), *endpoints)]}
    )


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorized union-find: attach higher roots to lower ones and compress paths until each pair shares a root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
