"""Vectorized tokenization, shingling and hashing for batches of texts. This code runs on executors."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**21
SLICE_ROWS = 2**12

# 2**64 divided by the golden ratio: its multiples are evenly distributed over the 64-bit range.
STRIDE = np.uint64(0x9E3779B97F4A7C15)

_ELEMENT_BITS = 44
_ASCII_PUNCTUATION = bytes(
    byte
    for byte in range(128)
    if not (bytes([byte]).isalnum() or bytes([byte]).isspace())
)
_IS_ASCII_PUNCTUATION = bytes(byte in _ASCII_PUNCTUATION for byte in range(256))
# 0xFF never occurs in UTF-8, so it is a safe terminator. It maps to 1 and whitespace to 0, both below any word byte.
_TEXT_END = b"\xff"
_BYTE_NORMALIZATION_TABLE = bytes.maketrans(
    b" \t\n\v\f\r" + _TEXT_END, bytes(6) + b"\x01"
).lower()


def slice_texts(texts: pa.Array, target_bytes: int | None = None) -> Iterator[slice]:
    """Split a batch into slices of whole texts, keeping intermediate arrays small regardless of batch size."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes or SLICE_BYTES
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose ``sizes``, excluding the first item, sum to less than ``target_size``."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = min(
            int(
                np.searchsorted(cumulative_sizes, cumulative_sizes[start] + target_size)
            ),
            start + SLICE_ROWS,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split a task's ``batches`` into smaller ones by applying :func:`slice_texts` to ``column``."""
    yield from (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts(batch[column], target_bytes)
    )
    _release_memory()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of texts. Nulls are passed as empty strings."""

    @F.arrow_udf(return_type)
    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filled = (texts.fill_null("") for texts in batches)
        yield from (
            pa.concat_arrays([func(texts[chunk]) for chunk in slice_texts(texts)])
            for texts in filled
        )
        _release_memory()

    return compute_slices


def _release_memory() -> None:
    """Return unused memory to the OS. A reused worker would otherwise retain peak memory that the executor needs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
    if TaskContext.get():
        _freeze_loaded_modules()


@cache
def _freeze_loaded_modules() -> None:
    """Exclude loaded modules from the worker's per-task GC, since scanning them takes longer than a short task."""
    gc.collect()
    gc.freeze()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer."""
    values = values + STRIDE
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, where group ``i`` has ``counts[i]`` items."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between consecutive ``offsets``."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` values, indexed by start position."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        hashes *= STRIDE
        hashes += values[shift : shift + num_windows]
    return hashes


def to_string_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the offsets that delimit each string."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[strings.offset :][
        : len(strings) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_string_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from concatenated ``data`` and its ``offsets``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, reading it in 8-byte blocks."""
    data, offsets = to_string_bytes(strings)
    return _hash_spans(data, offsets[:-1], offsets[1:])


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = data + bytes(8)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def hash_blocks(
        starts: np.ndarray, ends: np.ndarray, salts: np.ndarray | int
    ) -> np.ndarray:
        excess_bits = 8 * np.maximum(starts + 8 - ends, 0).astype(np.uint8)
        return splitmix64((uint64_view[starts] << excess_bits) + salts)

    # Most words fit in one 8-byte block, so only longer words are expanded into additional blocks.
    hashes = hash_blocks(starts, ends, 0)
    long_idx = np.flatnonzero(ends - starts > 8)
    starts, ends = starts[long_idx] + 8, ends[long_idx]
    block_counts = (ends - starts + 7) // 8
    span_idx, block_idx = expand_counts(block_counts)
    block_hashes = hash_blocks(
        starts[span_idx] + 8 * block_idx,
        ends[span_idx],
        (block_idx + 1).view(np.uint64) * STRIDE,
    )
    hashes[long_idx] += segment_sums(
        block_hashes, np.cumulative_sum(block_counts, include_initial=True)
    )
    return hashes


def letters_and_digits(texts: pa.Array) -> pa.Array:
    """Lowercase texts and strip punctuation and symbols."""
    # Regex replacement is slow when matches are frequent, so strip ASCII punctuation at the byte level first.
    data, offsets = to_string_bytes(pc.utf8_lower(texts))
    punct_idx = np.flatnonzero(
        np.frombuffer(data.translate(_IS_ASCII_PUNCTUATION), bool)
    )
    stripped = from_string_bytes(
        data.translate(None, _ASCII_PUNCTUATION),
        offsets - punct_idx.searchsorted(offsets),
    )
    return pc.replace_substring_regex(stripped, r"[^\p{L}\p{M}\p{N}\t-\r ]+", "")


@cache
def _build_unchanged_char_mask() -> np.ndarray:
    """Build a mask of the code points (up to three UTF-8 bytes) that :func:`letters_and_digits` leaves unchanged."""
    characters = pa.array(
        [chr(code_point).encode(errors="replace") for code_point in range(2**16)],
        pa.string(),
    )
    return pc.equal(letters_and_digits(characters), characters).to_numpy(
        zero_copy_only=False
    )


def _find_chars_to_normalize(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return offsets of non-ASCII characters that :func:`letters_and_digits` may change. Input must end in ASCII."""
    lead_offsets = np.flatnonzero(utf8_bytes >= 0xC0)
    first, second, third = (
        utf8_bytes[shift:].take(lead_offsets).astype(np.uint16) for shift in range(3)
    )
    code_points = (first & 31) << 6 | second & 63
    code_points = np.where(first < 0xE0, code_points, code_points << 6 | third & 63)
    return lead_offsets[
        (first >= 0xF0) | ~_build_unchanged_char_mask().take(code_points)
    ]


@dataclass(frozen=True)
class Bags:
    """One multiset per text, stored as sorted distinct ``elements`` and their ``counts``, delimited by ``offsets``."""

    elements: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def tally(cls, hashes: np.ndarray, lengths: np.ndarray) -> "Bags":
        """Count ``hashes`` per text with a single sort on (text index, hash). Text ``i`` has ``lengths[i]`` hashes."""
        prefixes = np.arange(len(lengths) + 1, dtype=np.uint64) << _ELEMENT_BITS
        keys, counts = np.unique(
            np.repeat(prefixes[:-1], lengths) | hashes >> (64 - _ELEMENT_BITS),
            return_counts=True,
        )
        return cls(
            keys & (2**_ELEMENT_BITS - 1), counts, np.searchsorted(keys, prefixes)
        )

    def sizes(self) -> np.ndarray:
        """Return the number of elements in each bag, including duplicates."""
        return segment_sums(self.counts, self.offsets)

    def shared_sizes(self) -> np.ndarray:
        """Count each bag's elements that also occur in another bag, an upper bound on any of its overlaps."""
        _, inverse, doc_freq = np.unique(
            self.elements, return_inverse=True, return_counts=True
        )
        return segment_sums(self.counts * (doc_freq[inverse] > 1), self.offsets)

    def overlap(self, left: int, right: int) -> int:
        """Return the intersection size of two non-empty bags."""
        left_span, right_span = (
            slice(self.offsets[bag], self.offsets[bag + 1]) for bag in (left, right)
        )
        idx = np.minimum(
            right_span.start
            + self.elements[right_span].searchsorted(self.elements[left_span]),
            right_span.stop - 1,
        )
        return int(
            np.minimum(self.counts[left_span], self.counts[idx])
            @ (self.elements[idx] == self.elements[left_span])
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of bags in one vectorized pass."""
        distinct_counts = self.offsets[left + 1] - self.offsets[left]
        pair_idx, positions = expand_counts(distinct_counts)
        left_idx = self.offsets[left][pair_idx] + positions
        probe_keys = (
            right.astype(np.uint64)[pair_idx] << _ELEMENT_BITS | self.elements[left_idx]
        )
        right_idx = np.minimum(self._keys.searchsorted(probe_keys), len(self._keys) - 1)
        shared_counts = np.minimum(self.counts[left_idx], self.counts[right_idx]) * (
            self._keys[right_idx] == probe_keys
        )
        return segment_sums(
            shared_counts, np.cumulative_sum(distinct_counts, include_initial=True)
        )

    @cached_property
    def _keys(self) -> np.ndarray:
        prefixes = np.arange(len(self.offsets) - 1, dtype=np.uint64) << _ELEMENT_BITS
        return np.repeat(prefixes, np.diff(self.offsets)) | self.elements


class HashedWords:
    """The 64-bit word ``hashes`` for a batch of texts, with ``offsets`` delimiting each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def pairs(self) -> np.ndarray:
        """The hash of each word bigram. Texts are padded at both ends, so n words produce n + 1 bigrams."""
        return self.grams(2)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def grams(self, width: int) -> np.ndarray:
        """Hash each n-gram of ``width`` words, with ``width - 1`` padding tokens at both ends of each text."""
        return rolling_hashes(
            np.insert(self.hashes, np.repeat(self.offsets, width - 1), STRIDE), width
        )

    def digests(self) -> np.ndarray:
        """Return a signed 64-bit hash of each text's word sequence."""
        _, positions = expand_counts(self.lengths)
        return segment_sums(
            splitmix64(self.hashes + positions.view(np.uint64) * STRIDE), self.offsets
        ).view(np.int64)

    def bags(self) -> Bags:
        """Return the bag of words for each text."""
        return Bags.tally(self.hashes, self.lengths)

    def shingles(self, width: int) -> Bags:
        """Count each text's shingles of ``width`` words. A shorter text yields one shingle, and an empty text none."""
        lengths = self.lengths
        pad_offsets = np.arange(len(lengths)) * width
        padded = np.zeros(len(self.hashes) + len(lengths) * width, np.uint64)
        padded[np.arange(len(self.hashes)) + np.repeat(pad_offsets, lengths)] = (
            self.hashes
        )
        counts = np.maximum(lengths - width + 1, lengths > 0)
        text_idx, positions = expand_counts(counts)
        return Bags.tally(
            splitmix64(
                rolling_hashes(padded, width)[
                    (self.offsets[:-1] + pad_offsets)[text_idx] + positions
                ]
            ),
            counts,
        )


@dataclass(frozen=True)
class Words(HashedWords):
    """A tokenized batch of texts: ``spellings`` holds the word strings and ``offsets`` delimits each text."""

    spellings: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        normalize: Callable[[pa.Array], pa.Array] = lambda texts: texts,
    ) -> "Words":
        """Normalize texts and split them on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(
            normalize(texts.cast(pa.string()).fill_null(""))
        )
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = np.cumulative_sum(is_word, include_initial=True)[
            token_lists.offsets.to_numpy()
        ]
        return cls(tokens.filter(is_word), offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.spellings)

    def runs(self, starts: np.ndarray, counts: np.ndarray | int) -> pa.Array:
        """Return the spans of ``counts`` words beginning at ``starts``, each joined by single spaces."""
        data, byte_offsets = to_string_bytes(
            pc.binary_join_element_wise(self.spellings, "", " ")
        )
        spans = zip(
            byte_offsets[starts].tolist(), byte_offsets[starts + counts].tolist()
        )
        return pa.array(
            [data[start : end - 1] for start, end in spans], pa.binary()
        ).view(pa.string())


@dataclass(frozen=True)
class PlainWords(HashedWords):
    """Words normalized as by :func:`letters_and_digits`, hashed in the byte buffer to avoid building strings."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "PlainWords":
        """Compute the same hashes and offsets as ``Words.split(texts, letters_and_digits)``, but faster."""
        terminated, _ = to_string_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", _TEXT_END
            )
        )
        data = (_TEXT_END + terminated).translate(
            _BYTE_NORMALIZATION_TABLE, _ASCII_PUNCTUATION
        )
        utf8_bytes = np.frombuffer(data, np.uint8)
        boundaries = np.flatnonzero(np.diff(utf8_bytes > 1))
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        hashes = _hash_spans(data, starts, ends)
        offsets = starts.searchsorted(np.flatnonzero(utf8_bytes == 1))

        # Build strings only for words with non-ASCII uppercase, punctuation or symbols. Normalizing may empty them.
        pending_idx = (
            starts.searchsorted(_find_chars_to_normalize(utf8_bytes), "right") - 1
        )
        if not len(pending_idx):
            return cls(hashes, offsets)
        pending_idx = pending_idx[np.diff(pending_idx, prepend=-1) > 0]
        words_and_gaps = from_string_bytes(
            data, np.column_stack([starts[pending_idx], ends[pending_idx]]).ravel()
        )
        normalized = pc.utf8_lower(
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        )
        if len(
            _find_chars_to_normalize(
                np.frombuffer(to_string_bytes(normalized)[0] + bytes(1), np.uint8)
            )
        ):
            normalized = letters_and_digits(normalized)
        hashes[pending_idx] = hash_strings(normalized)
        empty_idx = pending_idx[pc.binary_length(normalized).to_numpy() == 0]
        return cls(
            np.delete(hashes, empty_idx), offsets - empty_idx.searchsorted(offsets)
        )


def to_binary_array(matrix: np.ndarray, missing: np.ndarray) -> pa.Array:
    """Serialize each row of ``matrix`` to a binary value, or null where ``missing`` is true."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return pc.if_else(missing, None, rows.cast(pa.binary()))
