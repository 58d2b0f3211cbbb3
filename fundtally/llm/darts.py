"""DartMinHash (Christiani, 2020): MinHash signatures of sparse weighted sets.

Each element's hash seeds pseudorandom points ("darts") in a weight-rank plane. A dart hits a set if it falls
below the weight of its element in that set. Each dart maps to one signature coordinate, and the signature keeps
the lowest-ranked hit per coordinate. Two sets agree in a coordinate with probability equal to their weighted
Jaccard similarity.

Only low-ranked darts can be selected, so only the regions containing them are generated. For k coordinates, the
running time is proportional to the total weight plus k log k, whereas standard MinHash takes their product.
"""

import math

import numpy as np

from fundtally.llm.arrays import GOLDEN_RATIO_64, splitmix64, concat_ranges

# The dart count of a unit-area region is Poisson distributed. This lookup table maps 16 random bits to a count.
_POISSON_LIMITS = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(12)]
)
_DARTS_IN_REGION = np.searchsorted(
    _POISSON_LIMITS, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

_ELEMENTS_AT_A_TIME = 1 << 17


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, hash and rank of each dart below its element's weight and rank limit."""
    columns = np.ceil(weights).astype(np.int64)
    rows = np.ceil(rank_limits).astype(np.int64)
    element_idx = np.repeat(np.arange(len(elements)), columns * rows)
    row, column = np.divmod(concat_ranges(0, columns * rows), columns[element_idx])
    region_hashes = splitmix64(
        elements[element_idx]
        + ((row << 32) + column + 1).view(np.uint64) * GOLDEN_RATIO_64
    )

    counts = _DARTS_IN_REGION[(region_hashes >> 48).view(np.int64)]
    region_idx = np.repeat(np.arange(len(region_hashes)), counts)
    darts = splitmix64(
        region_hashes[region_idx]
        + concat_ranges(1, counts).view(np.uint64) * GOLDEN_RATIO_64
    )
    element_idx = element_idx[region_idx]
    ranks = row[region_idx] + (darts >> 24) * 2.0**-40
    is_hit = (ranks < rank_limits[element_idx]) & (
        column[region_idx] + (darts & 0xFFFFFF) * 2.0**-24 < weights[element_idx]
    )
    return element_idx[is_hit], darts[is_hit], ranks[is_hit]


def compute_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    owner: np.ndarray,
    num_sets: int,
    size: int,
) -> np.ndarray:
    """Return `size` hashes per set, given each element's 64-bit hash, positive weight and set index (`owner`).

    Weights should be scaled like counts, with a total of at least about 1. An empty set gets an all-zero signature.
    """
    total_weights = np.bincount(owner, weights, num_sets)
    min_ranks = np.full(num_sets * size, np.inf)
    signatures = np.zeros(num_sets * size, np.uint64)
    # This many hits fill every coordinate for most sets. The rest are retried with twice as many.
    expected_hits = size * (math.log(size) + 2)
    is_incomplete = total_weights > 0
    while is_incomplete.any():
        for start in range(0, len(owner), _ELEMENTS_AT_A_TIME):
            pending = start + np.flatnonzero(
                is_incomplete[owner[start : start + _ELEMENTS_AT_A_TIME]]
            )
            element_idx, darts, ranks = _generate_darts(
                elements[pending],
                weights[pending],
                expected_hits / total_weights[owner[pending]],
            )
            slots = owner[pending[element_idx]] * size + (
                ((splitmix64(darts) >> 32) * np.uint64(size)) >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            is_min = ranks == min_ranks[slots]
            signatures[slots[is_min]] = darts[is_min]
        expected_hits = 2 * expected_hits
        is_incomplete = is_incomplete & np.isinf(min_ranks.reshape(num_sets, size)).any(
            axis=1
        )
    return signatures.reshape(num_sets, size)
