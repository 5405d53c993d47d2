"""Test quality metrics against a plain Python reference, and boilerplate detection on synthetic hosts."""

import random
import re
from collections import Counter

from tallyloom.llm.quality import QualityThresholds, review_quality
from tests.llm.support import assert_no_python, documents, generate_text
from tests.support import recorded_plans, collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "\x0b", "\r\n", " ", "😀 ", "<#> "]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    texts += [
        None,
        "ab c d e f a bc d e f",
        "x " * 6,
        "x\n" * 100_000,
        generate_text(1, 100_000),
    ]
    verdicts_df = review_quality(documents(spark, list(enumerate(texts)))).verdicts()
    assert collect_sorted_rows(verdicts_df, *METRIC_COLUMNS) == [
        (doc_id, *compute_expected_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_boilerplate_is_counted_per_host_and_duplicates_count_once(spark):
    bodies = {doc_id: generate_text(doc_id, 30) for doc_id in range(12)}
    rows = [
        (doc_id, f"Visitor  number {doc_id}\n{bodies[doc_id]}\n", None)
        for doc_id in range(5)
    ]
    rows += [
        (5, f"VISITOR number 77\n{generate_text(5, 8)}", None),
        (6, f"visitor number 6\n{bodies[6]}", "other"),
    ]
    rows += [(doc_id, bodies[7], None) for doc_id in (None, 7, 7, 8, 9, 10, 11)]
    docs_df = documents(spark, rows)
    with recorded_plans(spark) as plans:
        review = review_quality(docs_df)
        retained_rows = collect_sorted_rows(review.kept(), "doc_id", "text")
    assert_no_python(plans)
    assert Counter(retained_rows) == Counter(
        [(doc_id, f"{bodies[doc_id]}\n") for doc_id in range(5)]
        + [row[:2] for row in rows[6:]]
    )
    assert review.kept().columns == docs_df.columns
    assert collect_sorted_rows(
        review.verdicts().filter("NOT kept"), "doc_id", "base_failed", "removed_words"
    ) == [(5, False, 3)]
    assert (
        review_quality(docs_df, limits=QualityThresholds(line_share=0.9))
        .verdicts()
        .filter("removed_lines > 0")
        .isEmpty()
    )


def test_frequent_line_is_boilerplate_regardless_of_host_size(spark):
    shared_line_expr = f"CASE WHEN id < 101 THEN '{generate_text(1, 30)}' WHEN id < 201 THEN '{generate_text(2, 30)}' END"
    text_expr = f"concat_ws('\\n', translate(string(id), '0123456789', 'abcdefghij'), {shared_line_expr})"
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "'web' AS source"
    )
    verdicts_df = review_quality(docs_df).verdicts()
    actual = collect_sorted_rows(
        verdicts_df.filter("NOT base_failed"), "doc_id", "removed_lines", "kept"
    )
    assert actual == [
        (doc_id, int(doc_id < 101), doc_id >= 101) for doc_id in range(201)
    ]


def test_handles_empty_input(spark):
    review = review_quality(documents(spark, []))
    assert review.verdicts().isEmpty() and review.kept().isEmpty()
