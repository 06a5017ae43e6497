"""Sort the suffixes of one block of text, one bucket at a time, using a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting". For any two positions, some
shift smaller than ``PERIOD`` moves both into the difference cover sample. Once the sample is ranked,
suffixes that share their first ``PERIOD`` bytes can be ordered by comparing two ranks, regardless of the
length of their common prefix.
"""

from collections.abc import Iterator

import numpy as np

from gaugeline.llm.arrays import (
    sliding_uint64_view,
    run_start_mask,
    find_runs,
    stable_argsort,
)

# A minimum difference cover: its pairwise differences yield every residue modulo PERIOD.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_SAMPLED_AFTER = np.isin(
    np.add.outer(range(PERIOD), range(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_COMMON_SHIFT = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts the suffixes of a byte array lexicographically. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._loads = sliding_uint64_view(
            np.concatenate([text, np.zeros(PERIOD + 8, np.uint8)])
        )
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets. Equal 8-byte prefixes share a bucket."""
        prefixes = self._loads[positions].byteswap()
        samples_per_bucket = min(bucket_size, 64)
        sampled_prefixes = np.sort(prefixes[:: bucket_size // samples_per_bucket])
        buckets = sampled_prefixes[samples_per_bucket::samples_per_bucket].searchsorted(
            prefixes
        )
        order = stable_argsort(buckets)
        for start, length in zip(*find_runs(buckets[order])):
            sort_state = self._sorted_by_period(
                positions[order[start : start + length]]
            )
            while len(tied := sort_state.tied()):
                pivots = sort_state.pivots()
                shift = _COMMON_SHIFT[tied % PERIOD, pivots % PERIOD]
                sort_state.refine(
                    np.sign(self._ranks[tied + shift] - self._ranks[pivots + shift])
                )
            yield sort_state.positions

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes shares its first ``length`` bytes.

        ``length`` must be at least 8, and no suffix may be shorter than ``length``.
        """
        pairs = np.arange(len(left))
        for offset in (length - 8, *range(0, length - 8, 8)):
            pairs = pairs[
                self._loads[left[pairs] + offset] == self._loads[right[pairs] + offset]
            ]
        is_match = np.zeros(len(left), bool)
        is_match[pairs] = True
        return is_match

    def _sorted_by_period(self, positions: np.ndarray) -> "_Sorting":
        sort_state = _Sorting(positions)
        for offset in range(0, PERIOD, 8):
            sort_state.refine(self._loads[sort_state.tied() + offset].byteswap())
        return sort_state

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample by prefix doubling. Steps are multiples of the period, so they stay within the sample."""
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        sort_state = self._sorted_by_period(sample[sample < self._size])
        # Ranks decrease past the end of the text so that shorter suffixes sort first.
        ranks = (self._size - np.arange(self._size + PERIOD)).astype(np.int32)
        step = PERIOD
        while True:
            ranks[sort_state.positions] = sort_state.ranks()
            if not len(shifted := sort_state.tied() + step):
                return ranks
            sort_state.refine(
                np.where(
                    shifted < self._size,
                    ranks.take(shifted, mode="clip"),
                    self._size - shifted,
                )
            )
            step *= 2


class _Sorting:
    """Partially sorted positions. Positions that are still tied form a contiguous group."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions
        self._starts_group = np.zeros(len(positions) + 1, bool)
        self._starts_group[[0, -1]] = True
        self._open = np.arange(len(positions))

    def tied(self) -> np.ndarray:
        return self.positions[self._open]

    def ranks(self) -> np.ndarray:
        return np.cumsum(self._starts_group[:-1])

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied position: the middle element of its group."""
        starts = np.flatnonzero(self._starts_group[self._open])
        sizes = np.diff(starts, append=len(self._open))
        return np.repeat(self.positions[self._open[starts + sizes // 2]], sizes)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group by ``keys``, one per tied position. Groups whose keys are all equal are skipped."""
        tied_idx = self._open
        is_group_start = self._starts_group[tied_idx]
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(tied_idx) + 1, bool)
        needs_split[group_ids[run_start_mask(keys) & ~is_group_start]] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        order = by_key[stable_argsort(group_ids[by_key])]
        target_idx = tied_idx[to_sort]
        self.positions[target_idx] = self.positions[tied_idx[order]]
        self._starts_group[target_idx] |= run_start_mask(keys[order])
        self._open = tied_idx[
            ~(self._starts_group[:-1] & self._starts_group[1:])[tied_idx]
        ]
