"""Check whether strings are within a given character-level Levenshtein distance."""

from __future__ import annotations

from itertools import repeat
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from viewtrail.llm.hashing import GOLDEN_GAMMA, PrefixHashes
from viewtrail.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges

CHARACTER_CLASSES = 128
GRAM_CHARACTERS = 5
# Long strings share most short n-grams by chance, so the prefilter uses longer ones in a bounded hash table.
FILTER_GRAM_CHARACTERS = 8
FILTER_TABLE_BITS = 23
FIRST_BAND_EDITS = 128
# Above this edit limit, trying narrow bands first saves more time than batching pairs.
MAX_LANE_EDITS = 510
BITS_PER_BATCH = 1 << 14

# Each lane's per-stride column counter must fit in one byte.
_MAX_STRIDE = 255


def code_points(strings: list[str]) -> np.ndarray:
    """Concatenate the strings into one array of Unicode code points."""
    return np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)


def within_edits(a: str, b: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance is at most ``max_edits``, trying cheaper, narrow bands first."""
    shorter, longer = sorted(_strip_common_affixes(a, b), key=len)
    if len(longer) <= max_edits:
        return True
    band_edits = FIRST_BAND_EDITS
    while band_edits < max_edits:
        if _within_band(shorter, longer, band_edits):
            return True
        band_edits *= 4
    return _within_band(shorter, longer, max_edits)


def _within_band(shorter: str, longer: str, max_edits: int) -> bool:
    len_diff = len(longer) - len(shorter)
    if len_diff > max_edits:
        return False
    padding = _lane_bits(max_edits) + _MAX_STRIDE
    lane = np.array(
        [padding, padding + len(shorter), len(shorter), len_diff, max_edits]
    )[:, None]
    return bool(
        _within_bands(np.pad(code_points([shorter, longer]), padding), *lane)[0]
    )


def verify_pairs_batched(
    strings: list[str], left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Check each pair ``left[i]``, ``right[i]`` against ``max_edits[i]``, batching pairs of similar band width.

    Return two boolean masks: pairs within the limit, and pairs deferred to `within_edits`.
    """
    unique_indices, inverse = np.unique(np.append(left, right), return_inverse=True)
    strings, (left, right) = [
        strings[index] for index in unique_indices.tolist()
    ], np.split(inverse, 2)
    lengths = np.array([len(string) for string in strings], np.int64)
    padding = _lane_bits(MAX_LANE_EDITS) + _MAX_STRIDE
    chars = code_points(["\0" * padding, *strings, "\0" * padding])
    offsets = lengths_to_offsets(lengths) + padding
    shorter, longer = np.where(
        lengths[left] <= lengths[right], [left, right], [right, left]
    )
    len_diff = lengths[longer] - lengths[shorter]
    lanes = np.array(
        [offsets[shorter], offsets[longer], lengths[shorter], len_diff, max_edits]
    )

    is_within = np.zeros(len(left), bool)
    is_deferred = (len_diff <= max_edits) & (max_edits > MAX_LANE_EDITS)
    batchable = np.flatnonzero((len_diff <= max_edits) & ~is_deferred)
    width_exponents = np.frexp(_lane_bits(max_edits[batchable]) - 1)[1]
    for exponent in np.unique(width_exponents).tolist():
        bucket = batchable[width_exponents == exponent]
        for batch in np.array_split(
            bucket, (len(bucket) << exponent) // BITS_PER_BATCH + 1
        ):
            is_within[batch] = _within_bands(chars, *lanes[:, batch])
    return is_within, is_deferred


def _within_bands(
    chars: np.ndarray,
    shorter: np.ndarray,
    longer: np.ndarray,
    num_cols: np.ndarray,
    len_diff: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Check the string pairs at offsets ``shorter`` and ``longer`` against ``max_edits`` in one banded pass.

    Each pair occupies a *lane* in shared bit vectors. Bit k represents row ``col - above + k``, and the top bit stays
    clear to block carries. ``vp`` and ``vn`` hold the positive and negative vertical deltas of the distance matrix.
    See Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances".
    """
    bits = int(_lane_bits(max_edits.max()))
    above = (bits - 2 - len_diff) // 2
    bit = np.arange(bits)
    stride = min(3 * bits, _MAX_STRIDE)
    texts, patterns = (
        sliding_window_view(chars, size) for size in (stride, stride + bits - 1)
    )
    in_band = np.tile(bit < bits - 1, (len(len_diff), 1))
    is_above = bit < above[:, None]
    state = np.packbits(
        [in_band, bit == (above + len_diff)[:, None], in_band ^ is_above, is_above],
        2,
        bitorder="little",
    )

    active = np.arange(len(len_diff))
    edit_budget = max_edits - len_diff
    col = 0
    while len(active):
        masks = _build_match_masks(
            texts[shorter[active] + col],
            patterns[longer[active] - above[active] + col],
            bits,
        )
        # Treat columns past the end of a string as matches so that its distance is unchanged.
        masks[col + np.arange(stride)[:, None] >= num_cols[active]] = 0xFF
        (band_mask, last_diagonal, vp, vn), d0_counts = _as_integers(state), 0
        for match_mask in _as_integers(masks):
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
            d0_counts += d0 & last_diagonal
            hp = vn | band_mask ^ (d0 | vp)
            d0_shifted = d0 >> 1 & band_mask
            vp = d0 & vp | band_mask ^ (d0_shifted | hp)
            vn = d0_shifted & hp

        size, counter_offsets = (
            state[0].size,
            np.arange(len(active)) * bits + above[active] + len_diff[active],
        )
        counts = np.ndarray(
            size, "<u2", d0_counts.to_bytes(size + 1, "little"), strides=(1,)
        )
        edit_budget[active] -= stride - (
            counts[counter_offsets >> 3] >> (counter_offsets & 7) & 0xFF
        )
        state[2:].flat = np.frombuffer(
            vp.to_bytes(size, "little") + vn.to_bytes(size, "little"), np.uint8
        )
        col += stride
        remaining = np.flatnonzero(
            (edit_budget[active] >= 0) & (num_cols[active] > col)
        )
        active = active[remaining]
        state = state.take(remaining, axis=1)
    return edit_budget >= 0


def _build_match_masks(
    texts: np.ndarray, patterns: np.ndarray, bits: int
) -> np.ndarray:
    """Build a bitmask per column and lane marking the band rows that match the column's character.

    Bands are narrow, so each row's comparison is vectorized across all columns and lanes.
    """
    (num_lanes, stride), itemsize = texts.shape, patterns.itemsize
    rows = np.ndarray(
        (bits, texts.size),
        patterns.dtype,
        patterns.T.ravel(),
        strides=(num_lanes * itemsize, itemsize),
    )
    is_equal = (rows == texts.T.ravel()).view(np.uint8)
    packed = is_equal[7::8].copy()
    for bit in reversed(range(7)):
        packed += packed
        packed += is_equal[bit::8]
    return packed.T.copy().reshape(stride, num_lanes, -1)


def _lane_bits(max_edits: np.ndarray | int) -> np.ndarray:
    """Return the byte-aligned width of a band plus a guard bit, at least 16 bits so lane counters don't overlap."""
    return np.maximum((max_edits + 9) // 8, 2) * 8


def _as_integers(rows: np.ndarray) -> list[int]:
    return list(
        map(
            int.from_bytes,
            rows.ravel().view(f"V{rows[0].size}").tolist(),
            repeat("little"),
        )
    )


def may_be_within_edits(
    strings: list[str], left: np.ndarray, right: np.ndarray, max_edits: np.ndarray | int
) -> np.ndarray:
    """Prefilter string pairs by character counts and return a candidate mask. ``max_edits`` is scalar or per pair.

    An edit increments at most one count and decrements at most one. This bounds the squared distance between count
    vectors, computed for all pairs by a matrix product. If many remain (high edit limits), n-grams are compared too.
    """
    lengths = np.array([len(string) for string in strings])
    chars = code_points(strings)
    classes = chars % CHARACTER_CLASSES
    counts = np.bincount(
        parent_indices(lengths) * CHARACTER_CLASSES + classes,
        minlength=len(strings) * CHARACTER_CLASSES,
    )
    counts = counts.reshape(len(strings), CHARACTER_CLASSES).astype(np.float64)
    sq_norms = (counts * counts).sum(axis=1)
    is_candidate = (
        sq_norms[left, None] + sq_norms[right] - 2 * counts[left] @ counts[right].T
        <= 2 * max_edits * max_edits
    )
    is_candidate &= abs(lengths[left, None] - lengths[right]) <= max_edits
    if is_candidate.sum() > 2 * len(strings):
        is_candidate &= (
            _count_missing_grams(chars, lengths, left, right)
            <= max_edits * FILTER_GRAM_CHARACTERS
        )
    return is_candidate


def _count_missing_grams(
    chars: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each pair, count the n-gram hash buckets unique to each string and return the larger count."""
    bits = min(
        int(lengths.max()).bit_length() + 2,
        FILTER_TABLE_BITS - (len(lengths) - 1).bit_length(),
    )
    num_grams = np.maximum(lengths - FILTER_GRAM_CHARACTERS + 1, 0)
    hashes = PrefixHashes(chars).of(
        concat_ranges(lengths_to_offsets(lengths)[:-1], num_grams),
        FILTER_GRAM_CHARACTERS,
    )
    has_bucket = np.zeros((len(lengths), 1 << bits), np.float32)
    has_bucket[parent_indices(num_grams), hashes >> 64 - bits] = 1
    bucket_counts = has_bucket.sum(axis=1)
    return (
        np.maximum(bucket_counts[left, None], bucket_counts[right])
        - has_bucket[left] @ has_bucket[right].T
    )


def gram_features(string: str, max_edits: int) -> tuple[np.ndarray, int]:
    """Return a string's distinct n-gram hashes and the maximum number that ``max_edits`` edits can remove.

    A zero sentinel is added so that strings too short to retain an n-gram still share a feature.
    """
    hashes = PrefixHashes(np.frombuffer(string.encode("utf-32-le"), np.uint32)).sliding(
        GRAM_CHARACTERS
    )
    return np.unique(np.append(hashes.view(np.int64), 0)), max_edits * GRAM_CHARACTERS


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    """Strip the common prefix and suffix and return both strings reversed. The edit distance is unchanged."""
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:][::-1], b[prefix_len:][::-1]
    suffix_len = len(commonprefix([a, b]))
    return a[suffix_len:], b[suffix_len:]
