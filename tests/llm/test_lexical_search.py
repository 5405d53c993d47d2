"""Compare the reverse BM25 search with a plain Python reference that scores every item-document pair."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tallyloom.llm.lexical_search import INDEX_BYTES, BM25Config, search_documents
from tests.llm.support import documents, generate_text
from tests.support import sort_rows, recorded_plans, collect_sorted_rows, table

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    return [
        term.encode().lower()
        for term in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]


def get_expected_top_documents(items, docs, top=10):
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    doc_frequencies = Counter(term for _, counts in doc_term_counts for term in counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def idf(term):
        return math.floor(
            1000
            * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_frequencies[term] + 1))
        )

    def score(query_terms, counts):
        length_norm = 8 * (
            10 + 90 * counts.total() * len(doc_term_counts) // total_length
        )
        return sum(
            idf(term) * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in query_terms
        )

    results = []
    for item_id, query_terms in terms_by_item.items():
        ranked = sorted(
            (-score(query_terms, counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:top], 1)
            if neg_score
        ]
    return sort_rows(results)


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 1000])
def test_ranking_is_independent_of_blocks_and_partitions(spark, index_bytes):
    rng = random.Random(1)
    vocabulary = generate_text(0, 40).split()
    docs = [(i - 50, " ".join(rng.choices(vocabulary, k=i % 30))) for i in range(200)]
    docs += [(doc_id, " ".join(vocabulary[:3])) for doc_id in range(260, 200, -1)]
    items = [
        (item_id, " ".join(rng.choices(vocabulary, k=item_id % 9)))
        for item_id in range(30)
    ]
    result_df = search_documents(
        table(spark, ITEMS_SCHEMA, items),
        documents(spark, docs).repartition(5),
        index_bytes=index_bytes,
    )
    assert collect_sorted_rows(result_df) == get_expected_top_documents(items, docs)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 400_000)
    docs = [
        (None, "Twice"),
        (1, None),
        (2, ""),
        (3, "--"),
        (4, "twice"),
        (4, "twice"),
        (5, f"{long_text} needle"),
    ]
    docs += [(6, "ÉCOLE snake_case"), (7, "école x y 😀\x00b2"), (None, "twice!")]
    items = [
        (None, "TWICE"),
        (1, None),
        (2, "absent"),
        (3, "École"),
        (3, "😀"),
        (4, "needle"),
        (4, "needle"),
    ]
    items += [(5, "case x B2"), (6, long_text[:50_000])]
    items_df = table(spark, ITEMS_SCHEMA, items).selectExpr(
        "*", "1 AS term", "2 AS block", "3 AS doc_id"
    )
    actual = collect_sorted_rows(
        search_documents(items_df, documents(spark, docs), BM25Config(top=3))
    )
    assert actual == get_expected_top_documents(items, docs, top=3)
    assert [doc_id for item_id, _, doc_id, _ in actual if item_id is None] == [
        4,
        4,
        None,
    ]


def test_document_text_is_not_shuffled(spark):
    with recorded_plans(spark) as plans:
        search_documents(
            table(spark, ITEMS_SCHEMA, [(1, "word")]), documents(spark, [(1, "word")])
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+]: (.*)", "\n".join(plans))
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "text" in columns
    ]


@pytest.mark.parametrize(
    ("items", "docs"),
    [([], [(1, "word")]), ([(1, "word")], []), ([(1, "word")], [(1, None)])],
)
def test_empty_or_null_input_returns_no_matches(spark, items, docs):
    assert search_documents(
        table(spark, ITEMS_SCHEMA, items), documents(spark, docs)
    ).isEmpty()
