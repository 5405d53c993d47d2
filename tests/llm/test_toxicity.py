"""Test the likelihood ratio against two full Kneser-Ney models, and check accuracy on held-out documents."""

import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.llm import toxicity
from tallyloom.llm.corpus import read_corpus
from tallyloom.llm.queries import toxicity_scores
from tallyloom.llm.toxicity import (
    DISCOUNT,
    MAX_BROADCAST_TERMS,
    ORDER,
    NgramThresholds,
    fit_likelihood_ratio,
    train_toxicity_model,
)
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows, table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def extract_char_ngrams(words):
    return [
        f"{' ' * (ORDER - 1)}{word} "[i : i + ORDER]
        for word in words
        for i in range(len(word) + 1)
    ]


def kneser_ney(ngram, counts):
    """Return the standard interpolated Kneser-Ney probability of ``ngram``, given the highest-order ``counts``."""
    if not ngram:
        return 1 / len({observed[-1] for observed in counts})
    order_counts = (
        counts
        if len(ngram) == ORDER
        else Counter(
            suffix[1:]
            for suffix in {observed[-len(ngram) - 1 :] for observed in counts}
        )
    )
    context_counts = [
        count for observed, count in order_counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return kneser_ney(ngram[1:], counts)
    return (
        max(order_counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(context_counts) * kneser_ney(ngram[1:], counts)
    ) / sum(context_counts)


def test_log_ratio_matches_full_models_via_lookup_and_join(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abé𐐨", k=rng.randint(1, 7))) for _ in range(300)]
    toxic = Counter(extract_char_ngrams(words[:80] + ["bébéba"] * 20))
    non_toxic = Counter(extract_char_ngrams(words[80:]))
    pooled = toxic + non_toxic
    counts_df = table(
        spark,
        "gram string, toxic bigint, ordinary bigint",
        [(ngram, toxic[ngram], non_toxic[ngram]) for ngram in pooled],
    )
    ratio_model = fit_likelihood_ratio(counts_df, NgramThresholds())
    distinctive_ngrams = [
        ngram for ngram, _ in ratio_model.terms.collect() if len(ngram) == ORDER
    ]
    assert " bébéb" in distinctive_ngrams and len(distinctive_ngrams) < 10

    def log_likelihood(text, class_counts):
        scaled = {
            ngram: max(
                class_counts[ngram] * pooled.total() / class_counts.total(), DISCOUNT
            )
            for ngram in distinctive_ngrams
        }
        return sum(
            math.log(kneser_ney(ngram, Counter({**pooled, **scaled})))
            for ngram in extract_char_ngrams(text.split())
        )

    texts = ["bébéba a", "bébé𐐨 unseen béa", " ".join(words[:12])]
    expected = [
        (log_likelihood(text, toxic) - log_likelihood(text, non_toxic))
        / len(text.split())
        for text in texts
    ]
    docs_df = documents(
        spark, [(None, None), *enumerate(texts), (2, texts[2]), (3, ""), (4, "?!")]
    )
    for max_broadcast_terms in (MAX_BROADCAST_TERMS, 0):
        scored_df = ratio_model.rate(docs_df, max_broadcast_terms)
        assert scored_df.columns == [*docs_df.columns, "log_ratio"]
        actual = [
            log_ratio
            for _, log_ratio in collect_sorted_rows(scored_df, "doc_id", "log_ratio")
        ]
        assert actual == pytest.approx([0, *expected, expected[2], 0, 0])
        assert ratio_model.rate(documents(spark, []), max_broadcast_terms).isEmpty()


def test_retains_all_distinctive_ngrams_above_broadcast_limit(spark):
    ngrams_per_class = MAX_BROADCAST_TERMS + 1
    counts_df = spark.range(2 * ngrams_per_class).selectExpr(
        f"lpad(string(id), {ORDER}, '0') AS gram",
        "id % 2 * 50 AS toxic",
        "(1 - id % 2) * 50 AS ordinary",
    )
    ratio_model = fit_likelihood_ratio(counts_df, NgramThresholds())
    assert (
        ratio_model.terms.filter(f"length(piece) = {ORDER} AND term > 0").count()
        == ngrams_per_class
    )
    docs_df = documents(
        spark,
        [
            (doc_id, f"{doc_id:0{ORDER}}")
            for doc_id in (1, 2, 2 * ngrams_per_class - 2, 2 * ngrams_per_class - 1)
        ],
    )
    assert collect_sorted_rows(
        ratio_model.rate(docs_df).filter("log_ratio > 0"), "doc_id"
    ) == [(1,), (2 * ngrams_per_class - 1,)]


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).join(
        read_corpus(spark, large_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        collect_sorted_rows(scored_df.filter("held_out"), "toxic", "predicted")
    )
    assert (
        confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


def test_scores_are_independent_of_held_out_labels_and_join_strategy(
    spark, medium_dir, inputs, monkeypatch
):
    expected = collect_sorted_rows(
        toxicity_scores(spark, medium_dir), "doc_id", "held_out", "score"
    )
    held_out_ids = {doc_id for doc_id, is_held_out, _ in expected if is_held_out}
    labels = pq.read_table(f"{medium_dir}/labels.parquet")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels.to_pylist()
    ]
    inputs.add("labels", pa.Table.from_pylist(flipped_labels, labels.schema))
    inputs.add("documents", pq.read_table(f"{medium_dir}/documents.parquet"))
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_LABELS", 0)
    actual = collect_sorted_rows(
        toxicity_scores(spark, inputs.path), "doc_id", "held_out", "score"
    )
    assert held_out_ids and actual == [
        (doc_id, is_held_out, pytest.approx(score))
        for doc_id, is_held_out, score in expected
    ]


def test_handles_edge_case_rows(spark):
    # "Zorkwax" is a placeholder for a toxic word.
    rows = [
        (doc_id, generate_text(doc_id, 30) + " Zorkwax!" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    long_text = generate_text(0, 200_000) + " zorkwax" * 9000
    edge_cases = [
        (200, None),
        (201, ""),
        (None, "zorkwaxes"),
        (202, "x" * 300_000),
        (203, long_text),
    ]
    docs_df = documents(spark, [*rows, rows[0], *edge_cases])
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (None, 1),
        (200, 0),
        (201, None),
        (202, 0),
    ]
    scored_rows = collect_sorted_rows(
        train_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels)).score(
            docs_df
        ),
        "doc_id",
        "score",
    )
    assert len(scored_rows) == docs_df.count() and all(
        0 < score < 1 for _, score in scored_rows
    )
    assert {doc_id for doc_id, score in scored_rows if score > 0.5} == {
        None,
        203,
        *range(0, 200, 4),
    }


@pytest.mark.parametrize(
    "labels",
    [[], [(doc_id, 0) for doc_id in range(40)]],
    ids=["no labels", "one class"],
)
def test_scores_are_low_without_positive_labels(spark, labels):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(40)]
    )
    model = train_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels))
    assert all(0 < row.score < 0.3 for row in model.score(docs_df).collect())
    assert model.score(documents(spark, [])).isEmpty()
