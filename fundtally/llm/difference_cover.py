"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), up to a given depth.

For any two positions there is a small common shift that moves both onto sampled positions. The sampled
suffixes are ranked once. Two suffixes with a long common prefix can then be compared in constant time,
so suffixes can be sorted one bucket at a time without holding the other buckets in memory.
"""

from collections.abc import Iterator

import numpy as np

from fundtally.llm.arrays import segment_ids, run_bounds

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 16
COVER = (0, 1, 2, 5, 8)
MIN_DEPTH = 2 * PERIOD

_BUCKET_SUFFIXES = 1 << 16


def _shift_into_cover(first: int, second: int) -> int:
    return next(
        shift
        for shift in range(PERIOD)
        if {(first + shift) % PERIOD, (second + shift) % PERIOD} <= {*COVER}
    )


_SHIFTS = np.array(
    [
        [_shift_into_cover(first, second) for second in range(PERIOD)]
        for first in range(PERIOD)
    ]
)
_COLUMNS = np.searchsorted(COVER, range(PERIOD))


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].reshape(keys.shape)


class SuffixSorter:
    """Sorts suffixes of `data` by their first `depth` bytes. Each suffix must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int):
        padded = np.concatenate([data, np.zeros(3 * PERIOD, np.uint8)])
        self._eight_bytes = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
        ranked_periods = (depth - PERIOD + 1) // PERIOD
        self._tail = [
            min(offset, depth - 8)
            for offset in range(ranked_periods * PERIOD, depth, 8)
        ]
        self._sample_ranks = self._rank_sample(len(data), ranked_periods)

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._eight_bytes[positions].astype(np.uint64)

    def _rank_sample(self, size: int, periods: int) -> np.ndarray:
        """Rank the sampled suffixes by their first `periods` periods, using prefix doubling."""
        positions = np.arange(0, size, PERIOD)[:, None] + COVER
        ranks = _dense_ranks(
            _dense_ranks(self._word(positions)) * positions.size
            + _dense_ranks(self._word(positions + 8))
        )
        ranked_periods = 1
        while ranked_periods < periods:
            step = min(ranked_periods, periods - ranked_periods)
            ranks = _dense_ranks(ranks * positions.size + np.roll(ranks, -step, axis=0))
            ranked_periods += step
        return ranks

    def _sample_rank(self, positions: np.ndarray) -> np.ndarray:
        return self._sample_ranks[positions // PERIOD, _COLUMNS[positions % PERIOD]]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first periods are equal, returning -1, 0 or 1 for each pair."""
        shift = _SHIFTS[left % PERIOD, right % PERIOD]
        result = np.sign(
            self._sample_rank(left + shift) - self._sample_rank(right + shift)
        )
        for offset in self._tail:
            tied = np.flatnonzero(result == 0)
            left_words = self._word(left[tied] + offset)
            right_words = self._word(right[tied] + offset)
            result[tied] = (left_words > right_words).astype(int) - (
                left_words < right_words
            )
        return result

    def _rank_bucket(self, starts: np.ndarray) -> np.ndarray:
        """Count the smaller suffixes in the bucket for each suffix. Sort by the first period, then quicksort ties."""
        prefix_keys = _dense_ranks(self._word(starts)) * len(starts) + _dense_ranks(
            self._word(starts + 8)
        )
        tied = np.argsort(prefix_keys)
        group_bounds = run_bounds(prefix_keys[tied])
        ranks = np.empty(len(starts), np.int64)
        ranks[tied] = group_bounds[segment_ids(group_bounds)]
        tied = tied[np.repeat(np.diff(group_bounds) > 1, np.diff(group_bounds))]
        while len(tied):
            group_bounds = run_bounds(ranks[tied])
            group_ids = segment_ids(group_bounds)
            pivots = tied[(group_bounds[:-1] + group_bounds[1:]) // 2]
            comparison = self._compare(starts[tied], starts[pivots][group_ids])
            num_less, num_equal = (
                np.bincount(group_ids[comparison == value], minlength=len(pivots))[
                    group_ids
                ]
                for value in (-1, 0)
            )
            ranks[tied] += num_less * (comparison >= 0) + num_equal * (comparison > 0)
            tied = tied[comparison != 0]
            tied = tied[np.argsort(ranks[tied])]
        return ranks

    def sorted_buckets(
        self, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array for the ascending positions in `starts`, one bucket at a time. The sort is stable.

        Each bucket is a pair: indices into `starts`, and a mask of the suffixes that equal their predecessor.
        """
        prefixes = self._word(starts)
        stride = 64
        splitters = np.unique(
            np.sort(prefixes[::stride])[:: _BUCKET_SUFFIXES // stride][1:]
        )
        bucket_ids = np.searchsorted(splitters, prefixes)
        for bucket_id in range(len(splitters) + 1):
            members = np.flatnonzero(bucket_ids == bucket_id)
            ranks = self._rank_bucket(starts[members])
            order = np.argsort(ranks, kind="stable")
            yield members[order], np.diff(ranks[order], prepend=-1) == 0
