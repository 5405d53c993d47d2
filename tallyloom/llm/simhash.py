"""SimHash fingerprints (Charikar, 2002), split into blocks for a pigeonhole join. This code runs on executors."""

import numpy as np

from tallyloom.llm.words import slice_by_size, splitmix64, expand_counts

BITS = 128
BLOCK_BITS = 32
BLOCKS = BITS // BLOCK_BITS

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_BYTE_MAX = 255
# Sized so that a chunk of features stays in the CPU cache across all passes.
_FEATURES_PER_STEP = 2**15


def compute_simhashes(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute a fingerprint of ``BITS`` booleans for each text.

    ``features`` is concatenated in text order, and ``counts`` gives the number per text, which must be at least one.
    A bit is set if it is set in most of the text's hashed features, so similar texts have a small Hamming distance.
    """
    offsets = np.cumulative_sum(counts, include_initial=True)
    bits = np.empty((len(counts), BITS), bool)
    for chunk in slice_by_size(counts, _FEATURES_PER_STEP):
        bits[chunk] = _majority_bits(
            features[offsets[chunk.start] : offsets[chunk.stop]], counts[chunk]
        )
    return bits


def _majority_bits(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    # Each byte of a 64-bit sum is the counter for one bit position. Limit segments to 255 features to avoid overflow.
    segment_counts = -(-counts // _BYTE_MAX)
    text_idx, segment_idx = expand_counts(segment_counts)
    starts = (np.cumsum(counts) - counts)[text_idx] + segment_idx * _BYTE_MAX
    sums = []
    for _ in range(BITS // 64):
        features = splitmix64(features)
        sums += [
            np.add.reduceat(features >> bit & _LOWEST_BIT_OF_EACH_BYTE, starts)
            for bit in range(8)
        ]
    segment_votes = np.column_stack(sums).view(np.uint8)
    votes = segment_votes[segment_idx == 0].astype(np.int32)
    if (is_split := segment_counts > 1).any():
        votes[is_split] = np.add.reduceat(
            segment_votes[is_split[text_idx]],
            np.cumsum(segment_counts[is_split]) - segment_counts[is_split],
            dtype=np.int32,
        )
    return votes > counts.astype(np.int32)[:, None] // 2


def block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return one join key per block. Fingerprints with a Hamming distance below ``BLOCKS`` always share a key."""
    return (
        np.packbits(fingerprints, axis=1).view(f"u{BLOCK_BITS // 8}")
        | np.arange(BLOCKS) << BLOCK_BITS
    )
