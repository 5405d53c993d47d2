"""Reverse BM25 search: build an inverted index of the query items and stream the documents against it.

Document texts and terms are never shuffled. Each task keeps a top-k heap of documents per item, and only those heaps
are merged.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import store
from tallyloom.llm.offsets import assign_shuffled_offsets
from tallyloom.llm.words import (
    Words,
    from_string_bytes,
    make_text_udf,
    split_batches,
    to_string_bytes,
    expand_counts,
)
from tallyloom.operators.joins import join_aggregate
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.sources.literals import from_rows

INDEX_BYTES = 2**23

_RESULT_COLUMNS = {
    "item_id": "bigint",
    "rank": "int",
    "doc_id": "bigint",
    "score": "bigint",
}

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps everything else to a space.
_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class BM25Config:
    """Parameters for fixed-point BM25, which keeps scores and ties reproducible across machines.

    ``saturation_tenths`` is k1 in tenths, ``length_percent`` is b as a percentage, and ``top`` is the maximum number
    of documents returned per item.
    """

    top: int = 10
    saturation_tenths: int = 8
    length_percent: int = 90


class _Index(NamedTuple):
    """Inverted index. The postings of ``terms[i]`` are ``items[offsets[i]:offsets[i + 1]]``, indexing ``item_ids``."""

    item_ids: pa.Array
    terms: pa.Array
    offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def invert(cls, postings: pa.Table) -> "_Index":
        items, terms = (
            column.combine_chunks().dictionary_encode("encode")
            for column in postings.columns
        )
        term_indices = terms.indices.to_numpy()
        offsets = np.cumulative_sum(np.bincount(term_indices), include_initial=True)
        return cls(
            items.dictionary,
            terms.dictionary,
            offsets,
            items.indices.to_numpy()[term_indices.argsort()],
        )

    def count(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of document index, term index and frequency for indexed terms, sorted by document."""
        term_indices = pc.index_in(words.spellings, self.terms).fill_null(-1).to_numpy()
        doc_indices = np.repeat(np.arange(len(words.lengths)), words.lengths)
        pair_keys, counts = np.unique(
            (doc_indices * len(self.terms) + term_indices)[term_indices >= 0],
            return_counts=True,
        )
        return *np.divmod(pair_keys, len(self.terms)), counts

    def spread(self, term_indices: np.ndarray, term_scores: np.ndarray) -> np.ndarray:
        """Score each item by summing ``term_scores`` over the terms in ``term_indices`` that it contains."""
        starts = self.offsets[term_indices]
        term_positions, posting_offsets = expand_counts(
            self.offsets[term_indices + 1] - starts
        )
        scores = np.zeros(len(self.item_ids), np.int64)
        np.add.at(
            scores,
            self.items[starts[term_positions] + posting_offsets],
            term_scores[term_positions],
        )
        return scores


class _CorpusStatistics(NamedTuple):
    """The number of ``documents`` with any terms, their total ``length``, and the IDF ``weights`` of indexed terms."""

    documents: int
    length: int
    weights: np.ndarray


class _TopKHeaps:
    """A min-heap of the top-k documents for each item. Scores below an item's current threshold are skipped."""

    def __init__(self, num_items: int, size: int) -> None:
        self._heaps: list[list[tuple]] = [[] for _ in range(num_items)]
        self._floors = np.ones(num_items, np.int64)
        self._size = size

    def offer(self, doc_id: int | None, scores: np.ndarray) -> None:
        tiebreaker = (0, 0) if doc_id is None else (1, -doc_id)
        for item_idx in np.flatnonzero(scores >= self._floors).tolist():
            heap = self._heaps[item_idx]
            push = heapq.heappush if len(heap) < self._size else heapq.heappushpop
            push(heap, (int(scores[item_idx]), tiebreaker, doc_id))
            if len(heap) == self._size:
                self._floors[item_idx] = heap[0][0]

    def entries(self) -> list[tuple[int, int | None, int]]:
        return [
            (item_idx, doc_id, score)
            for item_idx, heap in enumerate(self._heaps)
            for score, _, doc_id in heap
        ]


def search_documents(
    items: DataFrame,
    docs: DataFrame,
    ranking: BM25Config = BM25Config(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find the top-ranked ``docs`` (``doc_id``, ``text``) for each item in ``items`` (``item_id``, ``text``).

    Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score`` for matches with a positive score. A term is a run
    of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Terms are deduplicated per item, and
    statistics are computed over the full corpus. To bound the broadcast size, items are indexed in blocks of at most
    ``index_bytes`` plus one item. Each block scans the documents twice: once for statistics and once for scoring.

    Null and empty texts have no terms and never match. Ties are broken by ascending ``doc_id``, nulls last, and
    duplicate rows count as separate documents. Rows sharing an ``item_id``, including null, are merged into one item
    with the union of their terms. Texts are never truncated, other columns are ignored, and empty input yields no rows.
    """
    if ranking.top < 1:
        raise ValueError(f"top must be at least 1, not {ranking.top}")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    block_results = (
        _search_block(index, texts, ranking)
        for index in _build_indexes(items, index_bytes)
    )
    return reduce(
        DataFrame.union,
        block_results,
        from_rows(docs.sparkSession, [], _RESULT_COLUMNS),
    )


def _build_indexes(items: DataFrame, index_bytes: int) -> Iterator[_Index]:
    def extract_terms(texts: pa.Array) -> pa.Array:
        terms = _tokenize(texts)
        return pa.ListArray.from_arrays(terms.offsets, terms.spellings)

    term = F.explode(make_text_udf(extract_terms, "array<string>")("text")).alias(
        "term"
    )
    postings = store(
        items.select(F.col("item_id").cast("bigint"), term).distinct(), "postings"
    )
    item_sizes = postings.groupBy(F.lit(0).alias("all"), "item_id").agg(
        F.sum(F.octet_length("term") + 16).alias("bytes")
    )
    item_offsets = assign_shuffled_offsets(
        store(item_sizes, "item-sizes"), "all", "bytes", ["item_id"], seed=0
    )
    blocks = store(
        item_offsets.selectExpr("item_id", f"start div {index_bytes} AS block"),
        "item-blocks",
    )
    for (block,) in sorted(blocks.select("block").distinct().collect()):
        yield _Index.invert(
            join_aggregate(
                postings, blocks.filter(f"block = {block}"), ["item_id"], "semi"
            ).toArrow()
        )


def _search_block(index: _Index, texts: DataFrame, ranking: BM25Config) -> DataFrame:
    # Broadcast a plain tuple so executors can deserialize the index without this package installed.
    shared = texts.sparkSession.sparkContext.broadcast(tuple(index))
    score_partition = partial(
        _find_top_documents,
        shared=shared,
        statistics=_compute_corpus_statistics(texts, shared),
        ranking=ranking,
    )
    candidates = texts.mapInArrow(
        score_partition, "item_id bigint, doc_id bigint, score bigint"
    )
    ranked = top_n_per_group(
        candidates,
        ["item_id"],
        [F.desc("score"), F.asc_nulls_last("doc_id")],
        ranking.top,
    )
    top_docs = store(
        ranked.withColumnRenamed("place", "rank").select(*_RESULT_COLUMNS),
        "best-documents",
    )
    shared.destroy()
    return top_docs


def _compute_corpus_statistics(
    texts: DataFrame, shared: Broadcast
) -> _CorpusStatistics:
    """Compute BM25 statistics from one document frequency counter per indexed term and two corpus-wide counters."""
    num_counters = len(_Index(*shared.value).terms) + 2

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(*shared.value)
        counters = np.zeros(num_counters, np.int64)
        for docs in split_batches(batches, "text"):
            words = _tokenize(docs["text"])
            counters += np.bincount(index.count(words)[1], minlength=num_counters)
            counters[-2:] += np.count_nonzero(words.lengths), words.lengths.sum()
        yield pa.record_batch(
            {"counter": np.flatnonzero(counters), "amount": counters[counters > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "counter bigint, amount bigint"
    )
    counter_indices, counter_sums = (
        partial_counts.groupBy("counter").sum("amount").toArrow().columns
    )
    totals = np.zeros(num_counters, np.int64)
    totals[counter_indices.to_numpy()] = counter_sums.to_numpy()
    num_docs, total_length = totals[-2:].tolist()
    idf_weights = np.floor(1000 * np.log((2 * num_docs + 2) / (2 * totals[:-2] + 1)))
    return _CorpusStatistics(num_docs, total_length, idf_weights.astype(np.int64))


def _find_top_documents(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    statistics: _CorpusStatistics,
    ranking: BM25Config,
) -> Iterator[pa.RecordBatch]:
    index = _Index(*shared.value)
    b_percent = ranking.length_percent
    heaps = _TopKHeaps(len(index.item_ids), ranking.top)
    for docs in split_batches(batches, "text"):
        words = _tokenize(docs["text"])
        doc_indices, term_indices, tf = index.count(words)
        # Use arbitrary-precision Python ints because this product overflows int64 on a large corpus.
        relative_lengths = (
            b_percent
            * statistics.documents
            * words.lengths.astype(object)
            // max(statistics.length, 1)
        )
        length_norms = ranking.saturation_tenths * (
            100 - b_percent + relative_lengths.astype(np.int64)
        )
        term_scores = statistics.weights[term_indices] * (
            10**9 * tf // (1000 * tf + length_norms[doc_indices])
        )
        bounds = pairwise(doc_indices.searchsorted(np.arange(len(docs) + 1)).tolist())
        for doc_id, (start, end) in zip(docs["doc_id"].to_pylist(), bounds):
            heaps.offer(
                doc_id, index.spread(term_indices[start:end], term_scores[start:end])
            )
    if entries := heaps.entries():
        item_indices, doc_id, score = (
            pa.array(column, pa.int64()) for column in zip(*entries)
        )
        yield pa.record_batch(
            {
                "item_id": index.item_ids.take(item_indices),
                "doc_id": doc_id,
                "score": score,
            }
        )


def _tokenize(texts: pa.Array) -> Words:
    def normalize(texts: pa.Array) -> pa.Array:
        data, offsets = to_string_bytes(texts)
        return from_string_bytes(data.translate(_ASCII_NORMALIZATION_TABLE), offsets)

    return Words.split(texts, normalize)
