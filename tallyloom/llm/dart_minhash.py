"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a quarter plane with *weight* and *rank* axes, on which hashing places pseudorandom points (*darts*) at
a density of one per unit area. A dart hits a set if it lies below its element's weight. Each dart maps to one signature
coordinate, which retains the hit with the lowest rank. Two sets then match in a coordinate with probability equal to
their weighted Jaccard similarity. Only the lowest-ranked darts matter, so the cost scales with set size plus signature
length, rather than with their product as in standard MinHash.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np

from tallyloom.llm.words import STRIDE, splitmix64, expand_counts

# Inverse CDF lookup table for Poisson(1): maps 16 bits of a cell's hash to its number of darts.
_DART_COUNTS = np.searchsorted(
    list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16))),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.int8)

_NO_DART = np.iinfo(np.uint64).max
_LOW_32_BITS_MASK = 2**32 - 1


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one row of 32-bit dart fingerprints per set. ``offsets`` delimit the sets; weights must be positive."""
    num_sets = len(offsets) - 1
    set_ids = np.repeat(np.arange(num_sets), np.diff(offsets))
    # This rank limit fills every coordinate for about 95% of sets. The rest are retried with the limit doubled.
    rank_limits = (
        num_hashes
        * (math.log(num_hashes) + 3)
        / np.bincount(set_ids, weights, num_sets)[set_ids]
    )
    min_entries = np.full((num_sets, num_hashes), _NO_DART, np.uint64)
    while len(elements):
        for element_idx, ranks, hashes in _generate_darts(
            elements, weights, rank_limits
        ):
            coordinate = ((hashes >> 32) * num_hashes >> 32).view(np.int64)
            # Positive floats sort like their bit patterns, so one minimum selects the lowest rank and its fingerprint.
            entries = (
                ranks.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                | hashes & _LOW_32_BITS_MASK
            )
            np.minimum.at(
                min_entries.reshape(-1),
                set_ids[element_idx] * num_hashes + coordinate,
                entries,
            )
        retry = (min_entries == _NO_DART).any(axis=1)[set_ids]
        elements = elements[retry]
        weights = weights[retry]
        set_ids = set_ids[retry]
        rank_limits = 2 * rank_limits[retry]
    return min_entries.astype(np.uint32)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the element indices, ranks and hashes of the darts below each element's weight and rank limit.

    Both axes are split into dyadic intervals. Each pair of intervals defines a grid of unit-area cells. A cell's darts
    are seeded by its own hash, so they are the same for every set.
    """
    for height, weight_idx in _dyadic_intervals(weights):
        for width, rank_idx in _dyadic_intervals(rank_limits[weight_idx]):
            active = weight_idx[rank_idx]
            num_rows = np.minimum(
                np.ceil((weights[active] - height + 1) * (width / height)), width
            ).astype(np.int64)
            num_columns = np.minimum(
                np.ceil((rank_limits[active] - width + 1) * (height / width)), height
            ).astype(np.int64)
            active_idx, cell_idx = expand_counts(num_rows * num_columns)
            row, column = np.divmod(cell_idx, num_columns[active_idx])
            region_id = height.bit_length() * 64 + width.bit_length()
            cell_keys = ((row * height + column) * 64**2 + region_id).view(np.uint64)
            seeds = splitmix64(elements[active][active_idx] + cell_keys * STRIDE)

            cell_idx, dart_idx = expand_counts(
                _DART_COUNTS[(seeds >> 48).view(np.int64)]
            )
            darts = splitmix64(seeds[cell_idx] + dart_idx.view(np.uint64))
            element_idx = active[active_idx[cell_idx]]
            weight = (
                height - 1 + (row[cell_idx] + (darts >> 32) / 2**32) * (height / width)
            )
            rank = (
                width
                - 1
                + (column[cell_idx] + (darts & _LOW_32_BITS_MASK) / 2**32)
                * (width / height)
            )
            hits = np.flatnonzero(
                (weight < weights[element_idx]) & (rank < rank_limits[element_idx])
            )
            yield element_idx[hits], rank[hits], splitmix64(darts[hits])


def _dyadic_intervals(upper_bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each interval [0, 1), [1, 3), [3, 7), ..., yield its length and the indices of the bounds above its start."""
    for power in count():
        indices = np.flatnonzero(upper_bounds > 2**power - 1)
        if not len(indices):
            return
        yield 2**power, indices
