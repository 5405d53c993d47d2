"""Filters that prune the search for similar lines with no false negatives. This code runs on the executors.

They rely on one property: an edit breaks at most n of a line's word n-grams, and an insertion at most n - 1.
"""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import batched
from math import isqrt

import numpy as np
import pyarrow as pa

from tallyloom.llm.linking import PairPredicate
from tallyloom.llm.words import (
    HashedWords,
    PlainWords,
    slice_by_size,
    segment_sums,
    to_string_bytes,
    expand_counts,
)

_TABLE_BITS = 18
# Frequencies are stored as log2 of the occurrences per 2**20 words, so a probability of 1 maps to 20.
_CERTAIN = 20
_COMMONNESS_BITS = 6
_SIGNATURE_BITS = 44
_BITMAP_BITS = 1024
_WORDS_PER_STEP = 2**16


def max_edit_distance(max_lengths: np.ndarray, least: float) -> np.ndarray:
    """Return the most word edits that keep a similarity of ``least``, given the longer line's word count."""
    return np.floor(max_lengths * (1 - least) + 1e-9).astype(np.int64)


def count_ngrams(batches: Iterable[HashedWords]) -> np.ndarray:
    """Count unigrams and trigrams in two fixed-size hash tables. Partial results can be merged by addition."""
    counts = np.zeros((2, 2**_TABLE_BITS), np.int64)
    for words in batches:
        np.add.at(counts[0], _hash_table_index(words.hashes), 1)
        np.add.at(counts[1], _hash_table_index(words.grams(3)), 1)
    return counts


def frequencies_from_counts(counts: np.ndarray) -> np.ndarray:
    """Compute the log frequencies of words and frequent trigrams from the :func:`count_ngrams` tables."""
    word_counts, trigram_counts = counts
    # Many trigrams collide in each slot. Only counts far above that noise floor indicate a frequent phrase.
    p16, median = np.percentile(trigram_counts, [16, 50])
    phrase_counts = np.where(
        trigram_counts >= median + 6 * (median - p16) + 3, trigram_counts - median, 0
    )
    return np.ceil(
        np.log2(
            np.stack([word_counts, phrase_counts])
            * (2**_CERTAIN / max(trigram_counts.sum(), 1))
            + 1
        )
    ).astype(np.uint8)


def batch_frequencies(words: HashedWords) -> np.ndarray:
    """Compute the log frequencies of words and frequent trigrams within one batch of texts."""
    return frequencies_from_counts(count_ngrams([words]))


def signatures(words: HashedWords, frequencies: np.ndarray, least: float) -> pa.Array:
    """Return each line's rarest trigrams, one more than the allowed edits can break, so similar lines always share one.

    This prefix filter is correct under any global ordering: ``frequencies`` only reduces false positives. Lines are
    padded at both ends. Below a similarity of 2/3 every trigram may break, so bigrams are used instead, and below 1/2,
    unigrams. In a large corpus, far more unrelated lines share these shorter n-grams.
    """
    lengths = words.lengths
    n = 1 + (least >= 1 / 2) + (least >= 2 / 3)
    ngrams = words.grams(n)
    word_freqs = np.insert(
        frequencies[0][_hash_table_index(words.hashes)],
        np.repeat(words.offsets, n - 1),
        _CERTAIN,
    )
    ranks = sum(word_freqs[shift : shift + len(ngrams)] for shift in range(n))
    if n == 3:
        # A frequent phrase occurs far more often than its word frequencies suggest.
        phrase_freqs = frequencies[1][_hash_table_index(ngrams)]
        ranks = np.maximum(ranks, (phrase_freqs + 2 * _CERTAIN) * (phrase_freqs > 0))
    # Sort all n-grams at once on a composite key: line, then frequency, then hash.
    ngram_counts = lengths + n - 1
    hash_bits = _SIGNATURE_BITS - _COMMONNESS_BITS
    line_keys = np.arange(len(lengths) + 1, dtype=np.uint64) << _SIGNATURE_BITS
    sort_keys = (
        np.repeat(line_keys[:-1], ngram_counts)
        | ranks.astype(np.uint64) << hash_bits
        | ngrams >> (64 - hash_bits)
    )
    sort_keys.sort()

    exact_match_only = (lengths == 0) | (max_edit_distance(lengths + 1, least) == 0)
    prefix_sizes = np.where(
        exact_match_only,
        0,
        np.minimum(max_edit_distance(n * lengths, least) + 1, ngram_counts),
    )
    in_prefix = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([prefix_sizes, ngram_counts - prefix_sizes]).ravel(),
    )
    in_prefix[1:] &= sort_keys[1:] != sort_keys[:-1]
    prefix_keys = sort_keys[in_prefix]
    offsets = prefix_keys.searchsorted(line_keys).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, (prefix_keys & (2**_SIGNATURE_BITS - 1)).view(np.int64)
    )


def compute_sketches(words: HashedWords) -> pa.Array:
    """Encode each line as one byte per word. The edit distance of two sketches is a lower bound for their lines."""
    buffers = [words.offsets.astype(np.int32), words.hashes.astype(np.uint8)]
    return pa.Array.from_buffers(
        pa.binary(), len(words.lengths), [None, *map(pa.py_buffer, buffers)]
    )


def sketch_judge(lines: pa.Array, least: float) -> PairPredicate:
    """Build a predicate that accepts sketch pairs unless their lengths, byte bigrams or byte counts rule them out."""
    data, offsets = to_string_bytes(lines)
    codes = np.frombuffer(data, np.uint8)
    lengths = np.diff(offsets)
    bigrams = np.ndarray(len(data), "<u2", data + bytes(2), strides=1) % (
        _BITMAP_BITS - 1
    )
    # A line's last byte starts no bigram, so map it to a reserved bit that no bigram uses.
    bigrams[offsets[1:][lengths > 0] - 1] = _BITMAP_BITS - 1
    bits = np.zeros(len(lines) * _BITMAP_BITS, bool)
    bits[np.repeat(np.arange(len(lines)) * _BITMAP_BITS, lengths) + bigrams] = True
    bitmaps = np.packbits(bits).view(np.uint64).reshape(len(lines), -1)
    popcounts = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

    @cache
    def count_bytes(line: int) -> np.ndarray:
        return np.bincount(codes[offsets[line] : offsets[line + 1]], minlength=256)

    def may_be_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lengths = np.maximum(lengths[left], lengths[right])
        max_edits = max_edit_distance(max_lengths, least)
        mask = np.abs(lengths[left] - lengths[right]) <= max_edits
        left_indices = left[mask]
        right_indices = right[mask]
        shared_bits = np.bitwise_count(
            bitmaps[left_indices] & bitmaps[right_indices]
        ).sum(axis=1, dtype=np.int64)
        mask[mask] = (
            np.maximum(popcounts[left_indices], popcounts[right_indices]) - shared_bits
            <= 2 * max_edits[mask]
        )
        # The bitmaps of long lines are too saturated to tell them apart, so compare byte counts as well.
        for pair in np.flatnonzero(mask & (max_lengths > _BITMAP_BITS // 4)).tolist():
            mask[pair] = (
                np.minimum(count_bytes(left[pair]), count_bytes(right[pair])).sum()
                >= max_lengths[pair] - max_edits[pair]
            )
        return mask

    return may_be_similar


def edit_judge(lines: pa.Array, least: float) -> PairPredicate:
    """Build a predicate that matches lines by word edit distance, after pruning by length and bag-of-words overlap."""
    words = PlainWords.split(lines)
    bags, lengths = words.bags(), words.lengths
    shared_sizes = bags.shared_sizes()

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lengths = np.maximum(lengths[left], lengths[right])
        max_edits = max_edit_distance(max_lengths, least)
        mask = (
            max_lengths - np.minimum(shared_sizes[left], shared_sizes[right])
            <= max_edits
        )
        pairs = np.flatnonzero(mask)
        for chunk in (
            pairs[chunk_slice]
            for chunk_slice in slice_by_size(max_lengths[pairs], _WORDS_PER_STEP)
        ):
            mask[chunk] = (
                max_lengths[chunk] - bags.overlaps(left[chunk], right[chunk])
                <= max_edits[chunk]
            )
            if len(chunk := chunk[mask[chunk]]):
                for pair in chunk[
                    max_lengths[chunk]
                    - _count_aligned_words(words, left[chunk], right[chunk])
                    > max_edits[chunk]
                ].tolist():
                    mask[pair] = _are_close(
                        words.of(left[pair]),
                        words.of(right[pair]),
                        int(max_edits[pair]),
                    )
        return mask

    return is_similar


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether at most ``max_edits`` insertions, deletions and substitutions turn ``left`` into ``right``.

    Extends each diagonal of the edit matrix as far as one more edit allows (Ukkonen, 1985), so similar sequences are
    cheap to compare even when they are long.
    """
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        prev, furthest = furthest, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            end = min(len(left), len(right) - diagonal)
            row = max(
                prev.get(diagonal, -2) + 1,
                prev.get(diagonal + 1, -2) + 1,
                prev.get(diagonal - 1, -1),
            )
            while row < end and left[row] == right[row + diagonal]:
                row += 1
            furthest[diagonal] = min(row, end)
        if furthest.get(len(right) - len(left)) == len(left):
            return True
    return False


def count_edits(left: Sequence, right: Sequence, band: int = 2**13) -> int:
    """Compute the edit distance with Myers' algorithm, storing each column as bit vectors of its +1 and -1 deltas.

    The matrix is filled ``band`` rows at a time to bound memory. ``deltas`` holds the last row's horizontal deltas.
    """
    deltas = [1] * len(right)
    for rows in batched(left, band):
        match_masks = {}
        full_mask = (1 << len(rows)) - 1
        num_rows = len(rows)
        for row, code in enumerate(rows):
            match_masks[code] = match_masks.get(code, 0) | 1 << row
        v_pos, v_neg = full_mask, 0
        for column, (code, delta) in enumerate(zip(right, deltas)):
            matches = match_masks.get(code, 0) | v_neg | (delta < 0)
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
            h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | (delta > 0)
            h_neg = (v_pos & diag_zero) << 1 | (delta < 0)
            v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
            v_neg = h_pos & diag_zero & full_mask
            deltas[column] = (h_pos >> num_rows & 1) - (h_neg >> num_rows & 1)
    return len(left) + sum(deltas)


def _count_aligned_words(
    words: HashedWords, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count matching words per line pair, allowing only substitutions and one gap. This covers most near-duplicates."""
    # Words before the gap align from the start, and the others from the end.
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    sizes = np.minimum(ends[left] - starts[left], ends[right] - starts[right])
    (pair_ids, positions), offsets = expand_counts(sizes), np.cumulative_sum(
        sizes, include_initial=True
    )

    def match_words(left_starts: np.ndarray, right_starts: np.ndarray) -> np.ndarray:
        return (
            words.hashes[left_starts[pair_ids] + positions]
            == words.hashes[right_starts[pair_ids] + positions]
        )

    prefix_matches = match_words(starts[left], starts[right])
    suffix_matches = match_words(ends[left] - sizes, ends[right] - sizes)
    gains = np.cumulative_sum(
        np.subtract(prefix_matches, suffix_matches, dtype=np.int64),
        include_initial=True,
    )
    max_gains = np.maximum(np.maximum.reduceat(gains, offsets[:-1]), gains[offsets[1:]])
    return segment_sums(suffix_matches, offsets) + max_gains - gains[offsets[:-1]]


def _are_close(left_words: np.ndarray, right_words: np.ndarray, max_edits: int) -> bool:
    left = left_words.tolist()
    right = right_words.tolist()
    # Ukkonen's algorithm is faster for small distances, but its cost is quadratic in the number of edits.
    cutoff = min(max_edits, isqrt(len(left)) // 2 + len(left) // 50)
    return within_edit_distance(left, right, cutoff) or (
        cutoff < max_edits and count_edits(left, right) <= max_edits
    )


def _hash_table_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _TABLE_BITS)).view(np.int64)
