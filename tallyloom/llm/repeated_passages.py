"""Cross-document passage deduplication, using the super-k-mer partitioning of genomic k-mer counters.

A *window* is a sequence of consecutive words, and its *minimiser* is the smallest hash of the k-mers (short word
n-grams) it contains. Identical windows share a minimiser, as do most adjacent windows. Adjacent windows are therefore
shuffled to their minimiser's bucket as one packed string, a *super-k-mer*: with 50-word windows, each word is shuffled
about three times instead of fifty. Within a bucket, windows are unpacked and sorted as text, so hash collisions cannot
cause false matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import gathered, row_key, store, unpack_documents
from tallyloom.llm.expressions import NON_SPACE, SPACE, let, uniform
from tallyloom.llm.words import (
    Words,
    splitmix64,
    split_batches,
    expand_counts,
    rolling_hashes,
)
from tallyloom.operators.joins import join_aggregate

MINIMISER_WORDS = 5
# Salt buckets expected to exceed BUCKET_ROWS super-k-mers. Sizes are estimated by sampling 1 in PROBE_EVERY documents.
BUCKET_ROWS = 1024
PROBE_EVERY = 64

_CELL_BITS = 22
_PLACE = "key struct<doc_id: bigint, digest: bigint>, start int"


@dataclass(frozen=True)
class RepeatedPassages:
    """Duplicate passages in ``docs``. ``spans`` lists them in ``removed`` as 0-based ``[start, end)`` word ranges."""

    docs: DataFrame
    spans: DataFrame

    def trimmed(self) -> DataFrame:
        """Return all rows and columns with ``text`` deduplicated. Words are removed with their trailing whitespace."""
        return unpack_documents(self._with_spans(), text=_deduplicated_text())

    def report(self) -> DataFrame:
        """Return ``doc_id``, the deduplicated ``text``, the ``removed`` spans and ``n_removed`` for each input row."""
        n_removed = F.expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        )
        return self._with_spans().select(
            "key.doc_id", _deduplicated_text().alias("text"), "removed", n_removed
        )

    def _with_spans(self) -> DataFrame:
        # The spans table grows with the corpus, so always use a sort-merge join and never broadcast it.
        docs = self.docs.select(_key(self.docs), F.struct("*").alias("doc"))
        joined = docs.join(self.spans.hint("merge"), "key", "left")
        return joined.withColumn("removed", F.coalesce("removed", F.array()))


def find_repeated_passages(docs: DataFrame, window_words: int = 50) -> RepeatedPassages:
    """Find the spans of ``docs`` (``doc_id``, ``text``) covered by windows that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input rather than the trimmed output, and passages repeated only within one document are retained.

    Very common passages would skew their buckets. To limit skew, frequent k-mers are used as minimisers only when a
    window has no alternative, and their buckets are salted. Each salted bucket is deduplicated locally, leaving only
    one document's occurrences of each window for a second, global pass.

    Null and empty texts, and texts shorter than a window, are unchanged. Rows with the same id are not deduplicated
    against each other, so duplicate rows get identical results. Null ids sort last. Texts are never truncated, other
    columns are preserved, and empty input produces an empty result.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, not {window_words}")
    keyed_docs = docs.select(_key(docs), "text")
    extract_super_kmers = partial(
        _extract_super_kmers,
        width=window_words,
        crowding=_estimate_bucket_splits(
            keyed_docs, min(MINIMISER_WORDS, window_words)
        ),
    )
    super_kmers = keyed_docs.mapInArrow(
        extract_super_kmers, f"{_PLACE}, bucket bigint, dealt boolean, words string"
    )
    find_duplicates = partial(_find_duplicates_in_buckets, width=window_words)
    local_results = store(
        gathered(super_kmers, "bucket").mapInArrow(
            find_duplicates, f"{_PLACE}, end int, window string"
        ),
        "judged-windows",
    )

    unresolved = local_results.filter("window IS NOT NULL")
    min_doc_ids = unresolved.groupBy("window").agg(F.min("key.doc_id").alias("owner"))
    global_duplicates = (
        join_aggregate(unresolved, min_doc_ids, ["window"])
        .filter("NOT key.doc_id <=> owner")
        .drop("owner")
    )
    spans = (
        local_results.filter("window IS NULL")
        .union(global_duplicates)
        .groupBy("key")
        .agg(_merged_spans().alias("removed"))
    )
    return RepeatedPassages(docs, store(spans, "repeated-spans"))


def _key(docs: DataFrame) -> Column:
    return row_key(docs).cast("struct<doc_id: bigint, digest: bigint>").alias("key")


def _estimate_bucket_splits(keyed_docs: DataFrame, kmer_size: int) -> np.ndarray:
    """Build a fixed-size lookup table from k-mer hash to the number of salt bits its bucket needs.

    The table affects only partitioning, not correctness, so a sampled estimate is sufficient.
    """

    def count_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in split_batches(batches, "text"):
            cells, counts = np.unique(
                _hash_table_index(_hash_kmers(Words.split(docs["text"]), kmer_size)),
                return_counts=True,
            )
            yield pa.record_batch({"cell": cells, "runs": counts})

    sample_counts = keyed_docs.filter(uniform("key") * PROBE_EVERY < 1).mapInArrow(
        count_kmers, "cell bigint, runs bigint"
    )
    totals = (
        sample_counts.groupBy("cell")
        .agg((F.sum("runs") * PROBE_EVERY).alias("runs"))
        .filter(f"runs > {BUCKET_ROWS}")
    )
    cells, counts = (column.to_numpy() for column in totals.toArrow().columns)
    # In a large corpus, rare k-mers alone fill every cell, so only counts well above the mean indicate a hot k-mer.
    is_hot = counts > 4 * counts.sum() / 2**_CELL_BITS
    salt_bits = np.zeros(2**_CELL_BITS, np.uint8)
    salt_bits[cells[is_hot]] = np.ceil(np.log2(counts[is_hot] / BUCKET_ROWS))
    return salt_bits


def _extract_super_kmers(
    batches: Iterator[pa.RecordBatch], width: int, crowding: np.ndarray
) -> Iterator[pa.RecordBatch]:
    kmer_size = min(MINIMISER_WORDS, width)
    for docs in split_batches(batches, "text"):
        words = Words.split(docs["text"])
        hashes = _hash_kmers(words, kmer_size)
        # Store the salt bit count in the most significant byte so that hot k-mers sort after all others.
        ranks = (
            crowding[_hash_table_index(hashes)].astype(np.uint64) << 56 | hashes >> 8
        )
        doc_idx, start = expand_counts(np.maximum(words.lengths - width + 1, 0))
        minimisers = _sliding_minima(ranks, width - kmer_size + 1)[
            words.offsets[doc_idx] + start
        ]

        # Split runs of more than `width` windows with the same minimiser. These occur only in repetitive text.
        _, run_lengths = _run_starts_and_lengths(
            (start == 0) | (minimisers != np.roll(minimisers, 1))
        )
        first, window_counts = _run_starts_and_lengths(
            expand_counts(run_lengths)[1] % width == 0
        )
        doc_idx = doc_idx[first]
        start = start[first]
        minimisers = minimisers[first]
        keys = docs["key"].take(doc_idx)
        salt_bits = minimisers >> 56
        salt = keys.field("digest").to_numpy().view(np.uint64) % 2**salt_bits
        yield pa.record_batch(
            {
                "key": keys,
                "start": start.astype(np.int32),
                "bucket": (minimisers + salt).view(np.int64),
                "dealt": salt_bits > 0,
                "words": words.runs(
                    words.offsets[doc_idx] + start, window_counts + width - 1
                ),
            }
        )


def _find_duplicates_in_buckets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans that duplicate an earlier document, plus unresolved windows with their text for the global pass.

    Unresolved windows have no local match in an earlier document, but belong to a bucket that is salted or may cross a
    batch boundary. Deferring them means that no bucket has to fit in memory.
    """
    for super_kmers in split_batches(batches, "words"):
        buckets = super_kmers["bucket"].to_numpy()
        is_partial = super_kmers["dealt"].to_numpy(zero_copy_only=False) | np.isin(
            buckets, buckets[[0, -1]]
        )
        is_candidate = (
            is_partial
            | (buckets == np.roll(buckets, 1))
            | (buckets == np.roll(buckets, -1))
        )
        super_kmers = super_kmers.filter(is_candidate)
        is_partial = is_partial[is_candidate]

        words = Words.split(super_kmers["words"])
        row_idx, offset = expand_counts(words.lengths - width + 1)
        windows = words.runs(words.offsets[row_idx] + offset, width)
        window_ids = _dense_ranks(windows)
        doc_ranks = _dense_ranks(super_kmers["key"].field("doc_id"))[row_idx]
        min_doc_ranks = np.full(len(windows) + 1, len(super_kmers))
        np.minimum.at(min_doc_ranks, window_ids, doc_ranks)
        is_duplicate = doc_ranks > min_doc_ranks[window_ids]

        start = (super_kmers["start"].to_numpy()[row_idx] + offset).astype(np.int32)
        first, run_lengths = _run_starts_and_lengths(
            (offset == 0) | (is_duplicate != np.roll(is_duplicate, 1))
        )
        first, last = (
            first[is_duplicate[first]],
            (first + run_lengths - 1)[is_duplicate[first]],
        )
        unresolved = np.flatnonzero(is_partial[row_idx] & ~is_duplicate)
        texts = pa.concat_arrays(
            [pa.nulls(len(first), pa.string()), windows.take(unresolved)]
        )
        first = np.concatenate([first, unresolved])
        last = np.concatenate([last, unresolved])
        keys = super_kmers["key"].take(row_idx[first])
        yield pa.record_batch(
            {
                "key": keys,
                "start": start[first],
                "end": start[last] + width,
                "window": texts,
            }
        )


def _hash_kmers(words: Words, kmer_size: int) -> np.ndarray:
    return splitmix64(rolling_hashes(words.hashes, kmer_size))


def _hash_table_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (2**_CELL_BITS - 1)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by repeatedly doubling the covered range."""
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _run_starts_and_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a boolean mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def _dense_ranks(values: pa.Array) -> np.ndarray:
    """Return the 1-based dense rank of each value, with nulls last."""
    return pc.rank(values, tiebreaker="dense").to_numpy().view(np.int64)


def _merged_spans() -> Column:
    """Build an aggregate expression that merges overlapping and adjacent spans.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts = F.filter(
            bounds,
            lambda span, i: (i == 0) | (span["start"] > F.get(bounds, i - 1)["end"]),
        )
        ends = F.filter(
            bounds,
            lambda span, i: ~(F.get(bounds, i + 1)["start"] <= span["end"]).eqNullSafe(
                True
            ),
        )
        return F.arrays_zip(starts["start"].alias("start"), ends["end"].alias("end"))

    return let(
        F.arrays_zip(
            *(
                F.sort_array(F.collect_list(name)).alias(name)
                for name in ("start", "end")
            )
        ),
        merge,
    )


def _deduplicated_text() -> Column:
    def join_retained_words(words: Column) -> Column:
        starts = F.array_prepend("removed.end", 0)
        ends = F.array_append("removed.start", F.size(words))
        retained_ranges = F.zip_with(
            starts,
            ends,
            lambda start, end: F.when(start < end, F.sequence(start, end - 1)),
        )
        return F.array_join(
            F.transform(
                F.flatten(F.array_compact(retained_ranges)), lambda i: words[i]
            ),
            "",
        )

    words_with_whitespace = F.regexp_extract_all(
        "doc.text", F.lit(f"(?:^{SPACE}+)?{NON_SPACE}+{SPACE}*"), 0
    )
    return F.when(
        F.size("removed") > 0, let(words_with_whitespace, join_retained_words)
    ).otherwise(F.col("doc.text"))
