"""Test that tiled linking finds the same connected components as an all-pairs comparison."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import linking
from tallyloom.llm.fuzzy_lines import find_repeated_lines
from tallyloom.llm.near_duplicates import find_near_duplicates
from tests.llm.support import find_connected_components, documents, generate_text
from tests.support import table

MEMBERS_SCHEMA = "group bigint, node bigint, payload binary"


def collect_linked_components(members_df, judge):
    components_df = (
        linking.cluster_within_groups(members_df, judge)
        .groupBy("group")
        .agg(F.collect_list("node"))
    )
    return sorted(sorted(nodes) for _, nodes in components_df.collect())


@pytest.mark.parametrize(
    ("block_members", "links_per_task"), [(512, 500_000), (16, 20)]
)
def test_components_are_independent_of_tiling(
    spark, monkeypatch, configure, block_members, links_per_task
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", block_members)
    monkeypatch.setattr(linking, "LINKS_PER_TASK", links_per_task)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(10) for _ in range(300)]
    groups = [{node % 3 // 2, 2 + rng.randrange(40)} for node in range(300)]
    rows = [
        (group, node, fingerprints[node].to_bytes(8))
        for node in range(300)
        for group in groups[node]
    ]
    expected = find_connected_components(
        range(300),
        lambda a, b: groups[a] & groups[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 1,
    )
    actual = collect_linked_components(
        table(spark, MEMBERS_SCHEMA, rows), partial(linking.hamming_judge, max_bits=1)
    )
    assert actual == [nodes for nodes in expected if len(nodes) > 1]


def test_comparison_count_is_linear_when_all_members_match(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 32)
    comparisons = spark.sparkContext.accumulator(0)

    def match_all(left, right):
        comparisons.add(len(left))
        return np.ones(len(left), bool)

    members_df = table(spark, MEMBERS_SCHEMA, [(0, node, b"") for node in range(3000)])
    assert collect_linked_components(members_df, lambda payloads: match_all) == [
        list(range(3000))
    ]
    assert comparisons.value < 3 * 3000


@pytest.mark.parametrize(
    ("survivors", "own_words"),
    [
        (lambda docs_df: find_near_duplicates(docs_df).survivors(), 12),
        (lambda docs_df: find_repeated_lines(docs_df).remaining(), 20),
    ],
    ids=["documents", "lines"],
)
def test_tile_rows_scale_linearly_for_documents_sharing_boilerplate(
    spark, monkeypatch, survivors, own_words
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    original_links, row_counts = linking._links, []
    monkeypatch.setattr(
        linking,
        "_links",
        lambda tiles, judge: row_counts.append(tiles.count())
        or original_links(tiles, judge),
    )

    def count_tile_rows(num_docs):
        row_counts.clear()
        rows = [
            (doc_id, f"{generate_text('stock', 60)} {generate_text(doc_id, own_words)}")
            for doc_id in range(num_docs)
        ]
        assert survivors(documents(spark, rows)).count() == num_docs
        return sum(row_counts)

    assert count_tile_rows(1500) < 6 * count_tile_rows(300)
