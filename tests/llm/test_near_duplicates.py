"""Test that DartMinHash estimates weighted Jaccard similarity and that clusters match a brute-force search."""

from collections import Counter

import numpy as np
import pytest

from tallyloom.llm import linking
from tallyloom.llm.dart_minhash import dart_signatures
from tallyloom.llm.near_duplicates import find_near_duplicates
from tests.llm.support import (
    find_connected_components,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import recorded_shuffles, collect_sorted_rows


def shingles(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1), (5, 0.01), (40, 3), (40, 900), (5000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    weights = rng.exponential(scale, (2, size)) * [[1], [2]]
    elements = np.tile(rng.integers(0, 2**44, size, np.uint64), 2)
    signature_a, signature_b = dart_signatures(
        elements, weights.ravel(), np.array([0, size, 2 * size]), 4000
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert (
        signature_a
        == dart_signatures(elements[:size], weights[0], np.array([0, size]), 4000)
    ).all()


@pytest.mark.parametrize("block_members", [512, 4])
def test_clusters_match_brute_force_near_threshold(spark, monkeypatch, block_members):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", block_members)
    texts = [
        replace_random_words(generate_text(n % 4, 150), n, n % 7) for n in range(140)
    ]
    texts += [
        f"{generate_text('shared', 60)} {generate_text(n, 12)}" for n in range(200, 230)
    ]
    texts += [
        " ".join([generate_text("chorus", 10)] * repeats) for repeats in (2, 10, 11)
    ]
    shingle_counts = list(map(shingles, texts))

    def is_near_duplicate(a, b):
        return (
            5 * (shingle_counts[a] & shingle_counts[b]).total()
            >= 4 * (shingle_counts[a] | shingle_counts[b]).total()
        )

    expected = find_connected_components(range(len(texts)), is_near_duplicate)
    result = find_near_duplicates(documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(result.classes()) == sorted(
        (doc_id, cluster[0], len(cluster)) for cluster in expected for doc_id in cluster
    )
    assert collect_sorted_rows(result.survivors(), "doc_id") == [
        (cluster[0],) for cluster in expected
    ]


def test_only_candidate_texts_are_shuffled(spark, as_if_large):
    texts = [generate_text(n, 500) for n in range(400)]
    docs_df = documents(
        spark, list(enumerate([*texts, replace_random_words(texts[0], 1, 2)]))
    )
    with recorded_shuffles(spark) as shuffle_bytes:
        result = find_near_duplicates(docs_df)
    assert collect_sorted_rows(result.classes().filter("class_size > 1")) == [
        (0, 0, 2),
        (400, 0, 2),
    ]
    assert 0 < sum(shuffle_bytes) < 0.5 * sum(map(len, texts))


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 50)
    long_text = generate_text(2, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "A\tb "),
        (6, "a b c"),
        (None, text),
        (7, text),
        (7, text),
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            (8, long_text),
            (9, f"{long_text} end"),
            (10, long_text[: len(long_text) // 2]),
        ],
    )
    result = find_near_duplicates(docs_df)
    expected = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, None: 7, 7: 7, 8: 8, 9: 8, 10: 10}
    assert dict(collect_sorted_rows(result.classes(), "doc_id", "class_id")) == expected
    assert result.survivors().columns == docs_df.columns
    assert collect_sorted_rows(result.survivors(), "doc_id", "node") == [
        (doc_id, "node") for doc_id in (1, 4, 6, 7, 8, 10)
    ]


def test_handles_empty_input(spark):
    result = find_near_duplicates(documents(spark, []))
    assert result.classes().isEmpty() and result.survivors().isEmpty()
