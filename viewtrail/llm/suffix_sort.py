"""Suffix mergesort that finds the longest common prefix (LCP) by binary search over prefix hashes instead of a scan.

All groups in a batch are sorted together, level by level, so that each step is a single vectorized NumPy call.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from viewtrail.llm.hashing import PrefixHashes
from viewtrail.llm.ragged import parent_indices


class SuffixArray(NamedTuple):
    """The ``rank`` of each suffix and the LCP array, ``shared``, which is indexed by rank and is -1 at group starts."""

    rank: np.ndarray
    shared: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id for each suffix, based on its group and its first ``length`` bytes."""
        return np.cumsum(self.shared < length)[self.rank]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group_bounds: np.ndarray
) -> SuffixArray:
    """Sort the strings ``data[start:end]`` within each group delimited by ``group_bounds``.

    The order and LCP lengths are then verified against the raw bytes. On a hash collision, the sort is
    rerun with bytewise comparisons, so the result is always exact.
    """
    suffixes = _HashedSuffixes(data, starts, ends)
    order, lcp = _mergesort(suffixes, group_bounds)
    if not suffixes.confirms(order, lcp):
        order, lcp = _mergesort(_Suffixes(data, starts, ends), group_bounds)
    return SuffixArray(np.argsort(order), lcp)


class _Suffixes:
    """Substrings of a single byte array, compared bytewise. Methods take arrays of string indices."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self._data = np.pad(data, (0, 1))
        self._starts = starts
        self._lengths = ends - starts

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        for i, (a, b, max_length) in enumerate(
            zip(self._starts[left], self._starts[right], lcp)
        ):
            lcp[i] = np.append(
                self._data[a : a + max_length] != self._data[b : b + max_length], True
            ).argmax()
        return lcp

    def difference(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare string pairs given their LCP lengths: negative if the left is smaller, zero if they are equal."""
        return self._byte_at(left, lcp) - self._byte_at(right, lcp)

    def confirms(self, order: np.ndarray, lcp: np.ndarray) -> bool:
        """Return whether adjacent strings in ``order`` share their first ``lcp`` bytes and are in ascending order."""
        ranks = np.flatnonzero(lcp >= 0)
        left = order[ranks - 1]
        right = order[ranks]
        lcp = lcp[ranks]
        data = self._data.tobytes()
        prefix_pairs = zip(
            self._starts[left].tolist(), self._starts[right].tolist(), lcp.tolist()
        )
        prefixes_match = all(
            data[a : a + length] == data[b : b + length]
            for a, b, length in prefix_pairs
        )
        return prefixes_match and bool((self.difference(left, right, lcp) <= 0).all())

    def _byte_at(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self._data[self._starts[indices] + offsets].astype(np.int16)
        return np.where(offsets < self._lengths[indices], values, -1)


class _HashedSuffixes(_Suffixes):
    """Computes LCP lengths by binary search. A hash collision can overestimate a length but never underestimate it."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        super().__init__(data, starts, ends)
        self._hashes = PrefixHashes(data)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = self._starts[left], self._starts[right]
        max_lengths = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros_like(max_lengths)
        for bit in reversed(range(int(max_lengths.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lengths)
            lcp = np.where(
                self._hashes.of(a, candidate_lcp) == self._hashes.of(b, candidate_lcp),
                candidate_lcp,
                lcp,
            )
        return lcp


def _mergesort(
    suffixes: _Suffixes, group_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string indices in sorted order and each string's LCP length with its predecessor."""
    sizes = np.diff(group_bounds)
    group_ids = parent_indices(sizes)
    order = np.arange(len(group_ids))
    for level in range(int(sizes.max() - 1).bit_length()):
        order = _merge_runs(
            suffixes,
            order,
            group_bounds[group_ids],
            group_bounds[group_ids + 1],
            1 << level,
        )
    lcp = suffixes.common_extension(np.roll(order, 1), order)
    lcp[group_bounds[:-1]] = -1
    return order, lcp


def _merge_runs(
    suffixes: _Suffixes,
    order: np.ndarray,
    group_start: np.ndarray,
    group_end: np.ndarray,
    width: int,
) -> np.ndarray:
    """Merge pairs of sorted runs of ``width`` strings, inserting each right run into the left by binary search."""
    positions = np.arange(len(order))
    run_ids = (positions - group_start) // width
    right_positions = np.flatnonzero(run_ids % 2 == 1)
    high = np.minimum(group_start + run_ids * width, group_end)[right_positions]
    low = high - width
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        left = order[middle]
        right = order[right_positions[active]]
        sorts_after = (
            suffixes.difference(left, right, suffixes.common_extension(left, right))
            <= 0
        )
        low[active[sorts_after]] = middle[sorts_after] + 1
        high[active[~sorts_after]] = middle[~sorts_after]
    sort_keys = 2 * positions + 1
    sort_keys[right_positions] = 2 * low
    return order[np.argsort(sort_keys, kind="stable")]
