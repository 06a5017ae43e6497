"""T-occurrence search in the inverted index of one block of sets.

DivideSkip is from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches". A set that appears in T of a query's posting lists still appears in at least T - L after excluding
the L longest. So only the short lists are merged, and the long ones are probed for the few resulting candidates.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from gaugeline.llm.arrays import find_sorted, lengths_to_parent_indices

# The paper's coefficient for the number of long lists.
_MU = 0.0085
# Batch sizes: set ids counted after each skip, and long lists probed between pruning steps.
_STRIDE = 1024
_PROBES = 32


class InvertedIndex:
    """Maps each token to a sorted posting list of set ids. Input sets must be sorted by ascending size."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._sizes = np.array(list(map(len, sets)))
        self._tokens, token_ids = np.unique(np.concatenate(sets), return_inverse=True)
        # All posting lists share one array, with each entry encoded as token_id * len(sets) + set_id.
        self._postings = np.sort(
            token_ids * len(sets) + lengths_to_parent_indices(self._sizes)
        )
        self._holders = self._postings % len(sets)

    def holders(self, tokens: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the sets that contain any of the tokens."""
        mask = np.zeros(len(self._sizes), bool)
        for _, start, end in zip(*self._lists(tokens, 0, len(mask))):
            mask[self._holders[start:end]] = True
        return mask

    def similar(
        self, query: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return the ids of the sets in ``mask`` whose Jaccard similarity to ``query`` is at least ``threshold``."""
        total = threshold.numerator + threshold.denominator
        required_overlap = -(-threshold.numerator * (len(query) + self._sizes) // total)
        is_eligible = mask & (required_overlap <= np.minimum(len(query), self._sizes))
        if not len(set_ids := np.flatnonzero(is_eligible)):
            return set_ids
        bases, starts, ends = self._lists(query, set_ids[0], set_ids[-1] + 1)
        min_overlap = int(required_overlap[set_ids[0]])
        if len(bases) < min_overlap:
            return set_ids[:0]

        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_MU * math.log2(ends[-1] - starts[-1]) + 1)),
        )
        n_short = len(bases) - n_long
        short_lists = [
            self._holders[a:b]
            for a, b in zip(starts[:n_short].tolist(), ends[:n_short].tolist())
        ]
        matches = [set_ids[:0]]
        for candidates, counts in merge_skip(short_lists, min_overlap - n_long):
            allowed_misses = counts + n_long - required_overlap[candidates]
            is_viable = is_eligible[candidates] & (allowed_misses >= 0)
            matches.append(
                self._probe(
                    bases[n_short:], candidates[is_viable], allowed_misses[is_viable]
                )
            )
        return np.concatenate(matches)

    def _lists(
        self, tokens: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Locate the tokens' non-empty posting lists for set ids in ``[low, high)``, shortest first."""
        token_ids, is_known = find_sorted(self._tokens, tokens)
        bases = token_ids[is_known] * len(self._sizes)
        starts = self._postings.searchsorted(bases + low)
        ends = self._postings.searchsorted(bases + high)
        order = np.argsort(ends - starts, kind="stable")[
            np.count_nonzero(starts == ends) :
        ]
        return bases[order], starts[order], ends[order]

    def _probe(
        self, bases: np.ndarray, candidates: np.ndarray, allowed_misses: np.ndarray
    ) -> np.ndarray:
        """Binary search the long lists and return the candidates missing from at most ``allowed_misses`` of them."""
        step = max(_PROBES, _STRIDE // max(len(candidates), 1))
        for start in range(0, len(bases), step):
            _, present = find_sorted(
                self._postings, bases[start : start + step, None] + candidates
            )
            allowed_misses = allowed_misses - np.count_nonzero(~present, axis=0)
            candidates = candidates[allowed_misses >= 0]
            allowed_misses = allowed_misses[allowed_misses >= 0]
        return candidates


def merge_skip(
    lists: Sequence[np.ndarray], min_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids that appear in at least ``min_count`` sorted lists, with their counts, one stride at a time.

    A heap holds the list heads. No id below the ``min_count``-th smallest head can qualify, so all lists skip to it.
    """
    heap = [(int(ids[0]), list_index) for list_index, ids in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        popped = [heapq.heappop(heap) for _ in range(min_count)]
        low = popped[-1][0]
        while heap and heap[0][0] < low + _STRIDE:
            popped.append(heapq.heappop(heap))
        stride_bounds = np.array([low, low + _STRIDE])
        segments = []
        for _, list_index in popped:
            start, end = lists[list_index].searchsorted(stride_bounds).tolist()
            segments.append(lists[list_index][start:end])
            if end < len(lists[list_index]):
                heapq.heappush(heap, (int(lists[list_index][end]), list_index))
        counts = np.bincount(np.concatenate(segments) - low)
        frequent = np.flatnonzero(counts >= min_count)
        yield low + frequent, counts[frequent]
