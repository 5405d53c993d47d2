"""Connected components by iterative graph contraction."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.scratch import snapshot

_STEPS_PER_PASS = 3


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary representative node."""
    return apply_merges(
        nodes_df.selectExpr("node", "node AS component"),
        "component",
        contract_graph(edges_df),
    )


def contract_graph(
    edges_df: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    finalize_threshold: int = 0,
) -> DataFrame:
    """Map each ``node`` that has an edge to ``target``, the representative of its component.

    ``edges_df`` has the non-null columns ``a`` and ``b``. Each pass merges every node towards its minimum-hash
    neighbour and relabels the edges with the merged nodes. Hashing gives a pseudo-random order, so even a long chain
    shrinks by a constant factor per pass: the number of passes is logarithmic and each is cheaper than the last.
    Adjacency lists are never collected, so there is no limit on node degree.

    If given, ``finalize`` contracts the remaining graph in one step once at most ``finalize_threshold`` edges are left.
    """
    merge_dfs = []
    edges_df = _materialize_edges(edges_df)
    while edge_count := edges_df.count():
        if finalize and edge_count <= finalize_threshold:
            merge_dfs.append(snapshot(finalize(edges_df), "merges"))
            break
        merge_dfs.append(snapshot(_find_merge_targets(edges_df), "merges"))
        edges_df = _materialize_edges(
            apply_merges(apply_merges(edges_df, "a", merge_dfs[-1]), "b", merge_dfs[-1])
        )

    if not merge_dfs:
        return edges_df.toDF("node", "target")
    # Compose the mappings in reverse so that each is joined only once, smallest first.
    composed_df = merge_dfs.pop()
    for previous_df in reversed(merge_dfs):
        composed_df = apply_merges(previous_df, "target", composed_df)
    return composed_df


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    return snapshot(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _find_merge_targets(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``target`` reached by a few hops, each to the minimum-hash neighbour (self included)."""
    min_endpoint_sql = "least(struct(xxhash64(a) AS hash, a AS node), struct(xxhash64(b) AS hash, b AS node))"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS offer"
    )
    one_hop_df = candidates_df.groupBy("node").agg(F.expr("min(offer).node AS target"))
    targets_df = one_hop_df
    for _ in range(_STEPS_PER_PASS - 1):
        targets_df = apply_merges(targets_df, "target", one_hop_df)
    return targets_df


def apply_merges(df: DataFrame, column: str, merges_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    mapping_df = merges_df.selectExpr("node AS _from", "target AS _to")
    joined_df = df.join(mapping_df, F.expr(f"{column} = _from"), "left")
    return joined_df.withColumn(column, F.expr(f"coalesce(_to, {column})")).drop(
        "_from", "_to"
    )
