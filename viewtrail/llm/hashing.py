"""Vectorised 64-bit hashing of words and token spans. All arithmetic wraps on overflow."""

from __future__ import annotations

import numpy as np

from viewtrail.llm.ragged import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``hashes``.

    Packing each index into the low bits of its hash and sorting directly is several times faster than an argsort.
    The final argsort is cheap because its input is already nearly sorted.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def approx_deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximately deduplicate the pairs of 64-bit values ``(left[i], right[i])``.

    Returns the indices of the retained pairs and, for every input pair, the index of an equal retained pair.
    Using a hash table avoids sorting, but collisions can leave a few duplicates.
    """
    indices = np.arange(len(left))
    table_bits = len(left).bit_length() + 1
    slots = (
        (left.view(np.uint64) * GOLDEN_GAMMA + right.view(np.uint64)) * GOLDEN_GAMMA
        >> 64 - table_bits
    ).view(np.int64)
    table = np.empty(1 << table_bits, np.min_scalar_type(len(left)))
    table[slots] = indices
    representatives = table[slots].astype(np.int64)
    collisions = np.flatnonzero(
        (left[representatives] != left) | (right[representatives] != right)
    )
    representatives[collisions] = collisions
    return np.flatnonzero(representatives == indices), representatives


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span of ``data``, reading eight bytes at a time."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    last_chunk = lengths_to_offsets(chunk_counts)[1:] - 1
    chunk_idx = concat_ranges(0, chunk_counts)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunks = uint64_view[np.repeat(starts, chunk_counts) + 8 * chunk_idx]
    chunks[last_chunk] &= _BYTE_MASKS[lengths - 8 * (chunk_counts - 1)]
    sums = np.cumsum(mix64(chunks + (chunk_idx + 1).view(np.uint64) * GOLDEN_GAMMA))[
        last_chunk
    ]
    return mix64(np.diff(sums, prepend=np.uint64(0)) + lengths.view(np.uint64))


class PrefixHashes:
    """Polynomial prefix hashes of a sequence, used to compute the hash of any span in constant time."""

    def __init__(self, tokens: np.ndarray, base: int = GOLDEN_GAMMA):
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * _powers(base, len(tokens) + 1)[1:], out=self._sums[1:])
        self._inverse_powers = _powers(pow(base, -1, 1 << 64), len(tokens) + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each span. Equal spans have equal hashes, even across sequences."""
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the rolling hash of every window of ``length`` tokens, in order."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverse_powers[
            :-length
        ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
