"""Test data mixing targets, exact shard quotas, and the sampling distribution of the quota-splitting tree."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.mixing import (
    ShardingConfig,
    sample_hypergeometric,
    plan_mix,
    split_quotas,
    plan_standard_mix,
)
from tests.llm.support import assert_no_python, documents, generate_text
from tests.support import recorded_plans, collect_sorted_rows, table


def redistribute_capped_shares(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in capped)
        scale = remaining_budget / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        over_cap = {i for i, size in enumerate(sizes) if scale * weights[i] > 2 * size}
        if over_cap <= capped:
            return [
                min(2 * size, scale * weight) for size, weight in zip(sizes, weights)
            ]
        capped |= over_cap


def test_draws_follow_hypergeometric_distribution(spark):
    population, successes, draws = (
        F.lit(value).cast("bigint") for value in (20, 14, 9)
    )
    histogram = dict(
        spark.range(20_000)
        .groupBy(sample_hypergeometric(population, successes, draws, F.col("id")))
        .count()
        .collect()
    )
    assert histogram.keys() == set(range(3, 10))
    for hits, count in histogram.items():
        probability = math.comb(14, hits) * math.comb(6, 9 - hits) / math.comb(20, 9)
        assert count / 20_000 == pytest.approx(probability, abs=0.01)


def test_split_quotas_assigns_each_draw_once_across_balanced_shards(spark):
    blocks = {"a": 7000, "b": 2999, None: 3, "empty": 0}
    quotas = split_quotas(
        table(spark, "source string, blocks bigint", blocks.items()), shards=5, seed=1
    ).collect()
    assigned = Counter(
        (row.source, draw)
        for row in quotas
        for draw in range(row.first, row.first + row["count"])
    )
    assert assigned == Counter(
        (source, draw) for source, count in blocks.items() for draw in range(count)
    )
    assert {
        sum(row["count"] for row in quotas if row.shard == shard) for shard in range(5)
    } == {2000, 2001}
    assert all(abs(row["count"] - 1400) < 80 for row in quotas if row.source == "a")


def test_each_source_meets_target_word_count(spark):
    sources = ["B", "a", "b", "c", "é", None]
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20 + doc_id * 7 % 300),
            sources[min(doc_id % 8, 5)],
        )
        for doc_id in range(80)
    ]
    rows += [
        (80, None, "a"),
        (81, " ", "b"),
        (None, generate_text(82, 9), "c"),
        rows[0],
    ]
    sizes = [
        sum(
            len((text or "").split())
            for _, text, doc_source in rows
            if doc_source == source
        )
        for source in sources
    ]
    targets = dict(zip(sizes, redistribute_capped_shares(sizes, [5, 2, 1] * 2)))
    docs_df = documents(spark, rows)
    with recorded_plans(spark) as plans:
        mix = plan_standard_mix(docs_df)
        allocations = mix.accounts().collect()
        mixed_rows = mix.documents().collect()
    assert_no_python(plans)
    assert len(allocations) == len(rows) and all(
        row.taken <= 2 * row.size for row in allocations
    )
    assert {row.source_size: row.target for row in allocations} == pytest.approx(
        targets
    )
    for source, size in zip(sources, sizes):
        assert sum(
            row.taken for row in allocations if row.source_size == size
        ) == pytest.approx(targets[size], abs=0.5)
        word_count = sum(
            len(row.text.split()) for row in mixed_rows if row.source == source
        )
        assert word_count == pytest.approx(targets[size], abs=0.5)
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    assert mix.documents().columns == docs_df.columns and all(
        text_by_id[row.doc_id].startswith(row.text) for row in mixed_rows
    )
    assert plan_standard_mix(docs_df.repartition(5)).documents().collect() == mixed_rows


def test_supports_distinct_source_per_document(spark):
    sizes = [1 + doc_id * 7 % 40 for doc_id in range(150_000)]
    docs_df = spark.range(len(sizes)).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id * 7 % 40)) AS text",
        "format_string('host-%06d', id) AS source",
    )
    mix = plan_standard_mix(docs_df)
    allocations = mix.accounts().toArrow().sort_by("doc_id")
    targets = redistribute_capped_shares(sizes, [5, 2, 1] * (len(sizes) // 3))
    assert np.allclose(allocations["target"], targets) and np.allclose(
        allocations["taken"], targets, rtol=0, atol=0.5
    )
    shard_sizes = [count for _, count in mix.draws.groupBy("shard").count().collect()]
    assert len(shard_sizes) == mix.shards and max(shard_sizes) < 1.05 * min(shard_sizes)


def test_whole_mix_is_within_half_a_document_of_target_without_truncation(spark):
    rows = [
        (doc_id, generate_text(doc_id, 20 + doc_id * 7 % 60), f"host-{doc_id // 3:02}")
        for doc_id in range(90)
    ]
    mix = plan_standard_mix(documents(spark, rows)).whole()
    assert set(collect_sorted_rows(mix.documents(), "doc_id", "text", "source")) <= set(
        rows
    )
    allocations = collect_sorted_rows(
        mix.accounts(), "doc_id", "size", "target", "taken"
    )
    for _, sizes, targets, sampled_words in (
        zip(*allocations[start : start + 3]) for start in range(0, 90, 3)
    ):
        assert abs(sum(sampled_words) - targets[0]) <= (max(sizes) + 1) / 2


def test_skips_zero_and_null_weight_sources_and_enforces_max_epochs(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 100_000), "a"),
            (2, "two words", "b"),
            (3, "two more", "c"),
        ],
    )
    weight = F.when(F.col("source") == "a", 1).when(F.col("source") == "b", 0)
    mix = plan_mix(
        docs_df, weight, volume=9, max_epochs=3, sharding=ShardingConfig(min_shards=1)
    )
    assert collect_sorted_rows(mix.accounts(), "doc_id", "taken", "copies") == [
        (1, 300_000, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_handles_empty_input(spark):
    mix = plan_standard_mix(documents(spark, []))
    assert mix.accounts().isEmpty() and mix.documents().isEmpty()
