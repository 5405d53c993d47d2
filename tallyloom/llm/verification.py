"""Cluster similar texts within candidate groups: screen by sketch, then fetch full text only for remaining candidates.

Boilerplate can put many dissimilar texts into one group, where comparing all pairs would be quadratic. Such oversized
groups are split by a secondary blocking key that preserves every match: each member's rarest tokens within the group.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.corpus import store, store_result
from tallyloom.llm.linking import (
    MatcherFactory,
    cluster_or_defer,
    cluster_within_groups,
    merge_clusters,
)
from tallyloom.llm.words import STRIDE, Bags, make_text_udf, expand_counts
from tallyloom.operators.joins import join_aggregate, prefilter


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria: ``screen`` filters sketches with no false negatives, and ``judge`` verifies the full texts.

    The ``bags`` (token multisets) of similar texts must overlap by at least ``share_of_larger`` of the larger bag and
    ``share_of_smaller`` of the smaller one.
    """

    screen: MatcherFactory
    judge: MatcherFactory
    bags: Callable[[pa.Array], Bags]
    share_of_larger: float
    share_of_smaller: float


def find_similar_clusters(
    batches: list[DataFrame],
    fetch_texts: Callable[[DataFrame], DataFrame],
    config: SimilarityConfig,
) -> DataFrame:
    """Return each ``node`` that matches another in any of its groups, with its connected component as ``group``.

    Each batch contains complete groups: ``group``, ``node`` and a sketch as ``payload``. Only one batch is on disk at
    a time. ``fetch_texts`` takes a DataFrame of nodes and returns each ``node`` with its text as ``payload``.
    """
    results = [
        store_result(partial(_screen_candidates, batch, config.screen), "screened")
        for batch in batches
    ]
    screened = reduce(DataFrame.union, results)
    candidates, deferred = (
        screened.filter(condition).drop("postponed")
        for condition in ("NOT postponed", "postponed")
    )
    if len(batches) > 1:
        candidates = merge_clusters(candidates)
    texts = store(
        fetch_texts(store(screened.select("node").distinct(), "suspect-nodes")),
        "suspect-texts",
    )
    clusters, newly_deferred = cluster_or_defer(
        store(candidates.join(texts, "node"), "suspects"), config.judge
    )
    deferred = deferred.union(newly_deferred)
    if deferred.isEmpty():
        return clusters
    texts = store(
        prefilter(
            texts, "node", store(deferred.select("node").distinct(), "throng-nodes")
        ),
        "throng-texts",
    )
    labeled = deferred.join(
        clusters.withColumnRenamed("group", "label"), "node", "left"
    )
    labeled = store(
        labeled.withColumn("label", F.coalesce("label", "node")).join(texts, "node"),
        "throngs",
    )
    subgroups = (
        _regroup_by_rare_tokens(labeled, config)
        .join(texts, "node")
        .selectExpr("group", "label AS node", "payload")
    )
    return merge_clusters(
        clusters, cluster_within_groups(store(subgroups, "split-throngs"), config.judge)
    )


def _screen_candidates(members: DataFrame, screen: MatcherFactory) -> DataFrame:
    candidates, deferred = cluster_or_defer(
        store(members, "sketched-members", dictionaries=False), screen
    )
    return deferred.withColumn("postponed", F.lit(True)).unionByName(
        candidates.withColumn("postponed", F.lit(False))
    )


def _regroup_by_rare_tokens(
    oversized_groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split oversized groups so that any two similar members share a subgroup, unless they already share a ``label``.

    Uses prefix filtering: if two bags must share n tokens, the rarest of those is not among the n - 1 most frequent
    tokens of either. The smaller bag must share a larger fraction of its tokens, so its prefix is even shorter (PPJoin).
    """

    def hash_token_occurrences(texts: pa.Array) -> pa.Array:
        bags = config.bags(texts)
        element, occurrence = expand_counts(bags.counts)
        tokens = bags.elements[element] + occurrence.view(np.uint64) * STRIDE
        return pa.ListArray.from_arrays(
            np.cumulative_sum(bags.sizes(), include_initial=True), tokens.view(np.int64)
        )

    tokenized = oversized_groups.withColumn(
        "tokens", make_text_udf(hash_token_occurrences, "array<bigint>")("payload")
    )
    postings = tokenized.withColumn("size", F.size("tokens")).select(
        "group", "node", "label", "size", F.explode("tokens")
    )
    postings = postings.withColumn("token", F.xxhash64("group", "col")).drop("col")
    has_mixed_labels = (F.min("label") != F.max("label")).alias("mixed")
    shared = (
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"), has_mixed_labels)
        .filter("mixed")
        .drop("mixed")
    )
    rank = F.row_number().over(
        Window.partitionBy("group", "node").orderBy(F.desc("holders"), "token")
    )
    ranked = postings.join(store(shared, "shared-tokens"), "token").withColumn(
        "share", rank / F.col("size") + 1e-9
    )
    rare_tokens = store(
        ranked.filter(F.col("share") >= config.share_of_larger).drop("group"),
        "rare-tokens",
    )

    # Derive the group id from its members so texts that share many rare tokens are not compared once per token.
    groups = rare_tokens.groupBy("token").agg(
        F.expr("bit_xor(xxhash64(node)) AS group"),
        F.max("share").alias("most"),
        has_mixed_labels,
    )
    candidate_groups = groups.filter(
        F.col("mixed") & (F.col("most") >= config.share_of_smaller)
    )
    return (
        join_aggregate(rare_tokens, candidate_groups, ["token"])
        .select("group", "node", "label")
        .distinct()
    )
