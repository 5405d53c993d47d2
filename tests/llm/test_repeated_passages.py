"""Test substring deduplication against a reference that indexes every sliding window in a dictionary."""

import math
import random

import numpy as np
import pytest

from tallyloom.llm import repeated_passages
from tallyloom.llm.repeated_passages import find_repeated_passages
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import sort_rows, collect_sorted_rows


def get_expected_words(rows, width):
    def extract_windows(text):
        words = (text or "").split()
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        duplicate_starts = [
            start
            for start, window in enumerate(extract_windows(text))
            if first_doc_by_window.setdefault(window, doc_id) != doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for i, word in enumerate((text or "").split())
                    if i not in removed_positions
                ],
                len(removed_positions),
            )
        )
    return sort_rows(results)


def get_actual_words(spark, rows, width):
    report_df = find_repeated_passages(
        documents(spark, rows).repartition(3), width
    ).report()
    return sort_rows(
        (row.doc_id, (row.text or "").split(), row.n_removed)
        for row in report_df.collect()
    )


@pytest.mark.parametrize("width", [1, 4, 12])
def test_matches_reference_on_small_vocabulary(spark, configure, width):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    rng = random.Random(width)
    rows = [
        (rng.randrange(-9, 40), " ".join(rng.choices("aA", k=rng.randrange(90))))
        for _ in range(60)
    ]
    assert get_actual_words(spark, rows, width) == get_expected_words(rows, width)


def make_corpus_with_duplicates(size):
    passage = generate_text("passage", 70)
    texts = [
        f"{generate_text(n, n % 60)} {passage} {generate_text(-n - size, n % 45)}"
        for n in range(size)
    ]
    return list(
        enumerate(
            texts
            + [
                replace_random_words(generate_text("copied", 200), n, n % 3)
                for n in range(size)
            ]
        )
    )


@pytest.mark.parametrize("bucket_rows", [1024, 8])
def test_splitting_skewed_buckets_preserves_results(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(repeated_passages, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(repeated_passages, "PROBE_EVERY", 2)
    assert get_actual_words(
        spark, make_corpus_with_duplicates(150), 50
    ) == get_expected_words(make_corpus_with_duplicates(150), 50)


def test_shuffle_volume_and_bucket_size_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_ROWS", 50)
    monkeypatch.setattr(repeated_passages, "PROBE_EVERY", 2)
    original_gathered = repeated_passages.gathered
    shuffle_inputs = []
    monkeypatch.setattr(
        repeated_passages,
        "gathered",
        lambda df, key: shuffle_inputs.append(df) or original_gathered(df, key),
    )
    rows = make_corpus_with_duplicates(1500)
    find_repeated_passages(documents(spark, rows))
    shuffled_table = shuffle_inputs[0].toArrow()
    assert sum(map(len, shuffled_table["words"].to_pylist())) < 3.5 * sum(
        len(text) for _, text in rows
    )
    assert np.unique(shuffled_table["bucket"], return_counts=True)[1].max() < 100


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(2, 400_000)
    repetitive_text = "la " * 20_000
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (4, f" a\n{passage}\n\nb\tc "),
    ]
    rows += [
        (5, passage.title()),
        (6, passage.rsplit(" ", 1)[0]),
        (7, long_text),
        (8, f"new {long_text} end"),
    ]
    rows += [
        (9, repetitive_text),
        (10, repetitive_text),
        (10, repetitive_text),
        (11, passage.replace(" ", "\r\n")),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "1 AS removed", "2 AS end", "3 AS bucket"
    )
    result = find_repeated_passages(docs_df)
    trimmed_texts = {None: "", 4: " a\nb\tc ", 8: "new end", 10: "", 11: ""}
    assert collect_sorted_rows(result.trimmed(), "doc_id", "text") == [
        (doc_id, trimmed_texts.get(doc_id, text)) for doc_id, text in rows
    ]
    assert result.trimmed().dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        result.report().filter("doc_id = 8"), "removed.start", "removed.end"
    ) == [([1], [400_001])]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            find_repeated_passages(documents(spark, rows)).trimmed(), "doc_id", "text"
        )
        == rows
    )
