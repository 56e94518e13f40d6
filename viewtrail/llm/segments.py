"""Segment-partition similarity join for lines whose edit distance threshold is proportional to their length.

Enumerating every segment length and shift would need a number of probes cubic in the edit threshold. Instead, line
lengths are grouped into *bands* with a fixed segment width, and positions into *zones*. A line that allows k edits is
split into k + 1 segments and indexed in every band that can contain a match no longer than itself. It probes its own
band with all its substrings of that width. These are hashed in the task that holds the index, so only text is shuffled.

In a large corpus most lines share some segment by chance. But if a line is treated as circular, some exactly matching
segment is followed by one with at most one edit, so half of that one also matches exactly. A candidate must therefore
match a segment and either half of the next; a *seed* packs the hashes of all three. See Qin and Xiao, "Pigeonring: A
Principle for Faster Thresholded Similarity Search" (2018).

Candidate pairs that only share a phrase still grow faster than the corpus, so they are pruned in the task that
generates them. The segment's shift, the length difference and the lines' *profiles* (character bigram counts) each give
a lower bound on the edit distance. If a seed has too many lines to filter pairwise, they all go into one bucket, so no
match is lost.

An index larger than `INDEX_SEGMENTS` is partitioned into `Blocks`, and each substring is routed to exactly one of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.frames import checkpoint_and_clean_shuffles
from viewtrail.llm.hashing import (
    GOLDEN_GAMMA,
    argsort_hashes,
    mix64,
    approx_deduplicate_pairs,
)
from viewtrail.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from viewtrail.llm.texts import Texts, map_texts, text_slices
from viewtrail.operators.relational import union_all
from viewtrail.session import get_shuffle_partitions

INDEX_SEGMENTS = 1 << 22
# Each band's minimum length exceeds the previous band's by about 1 / BAND_PARTS.
BAND_PARTS = 10
MARK_CHARACTERS = 5
# A pass shuffles at most 1.5 bytes per input character. Smaller inputs are budgeted as if they had this size.
PASS_BYTES = 1 << 26
# Maximum number of seeds to filter per substring. If most of an initial sample pass, all count as near-duplicates.
SCREENED_SEEDS = 512
FIRST_SEEDS = 8
PROFILE_CLASSES = 128
HELD_MEMBERS = 1 << 19
HELD_PROBE_BYTES = 1 << 26

_SLICE_BYTES = 1 << 21
_PAIRS_AT_ONCE = 1 << 17
_PLACES_AT_ONCE = 1 << 15
_PROFILES_AT_ONCE = 1 << 7
_TABLE_BITS = 25
_SEEN_BITS = 18
_SEVERAL = 1
_FIRST_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
# A seed packs a 32-bit segment hash, followed by this many bits for each half of the next segment.
_HALF_BITS = 16
_HALF_MASK = (1 << _HALF_BITS) - 1
_STEP = ["block", "is_probe"]
_ROUTED = "block int, is_probe boolean, pieces binary, content binary"
# A run of ``size`` consecutive segments or substrings of a line, beginning at number ``start``.
_PIECE = np.dtype(
    [
        ("line", "i8"),
        ("chars", "i4"),
        ("start", "i4"),
        ("size", "i4"),
        ("profile", "u1", PROFILE_CLASSES // 2),
    ]
)

Pieces = dict[str, np.ndarray]
Members = tuple[np.ndarray, np.ndarray]

_tag_table_pool: list[np.ndarray] = []


class Bands:
    """Length bands for pairs whose longer line has at least ``min_edits * chars_per_edit`` characters."""

    def __init__(self, chars_per_edit: int, min_edits: int):
        self.chars_per_edit = chars_per_edit
        self.indexed_from = chars_per_edit * min_edits
        starts = [self.indexed_from - min_edits]
        while starts[-1] < 1 << 31:
            starts.append(starts[-1] + starts[-1] // BAND_PARTS + 1)
        self.starts = np.array(starts)
        band_min_edits = np.maximum(self.starts // chars_per_edit, min_edits)
        self.widths = chars_per_edit * band_min_edits // (band_min_edits + 1)
        self.zone_chars = 2 * band_min_edits

    def of(self, lengths: np.ndarray) -> np.ndarray:
        """Return the band of each line length."""
        return np.searchsorted(self.starts, lengths, "right") - 1

    def entries(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input index, band and segment count for every band in which each line is indexed."""
        max_edits = lengths // self.chars_per_edit
        min_band = self.of(lengths - max_edits)
        num_bands = (self.of(lengths) - min_band + 1) * (lengths >= self.indexed_from)
        return (
            parent_indices(num_bands),
            concat_ranges(min_band, num_bands),
            np.repeat(max_edits + 1, num_bands),
        )


class Blocks:
    """Partitioning of every band's index into numbered blocks, given the line ``count`` for each of ``lengths``.

    A band is first range-partitioned into *stripes* of zones. If that gives too few blocks, each stripe is
    hash-partitioned into *shares* by the segments' minimizers (*marks*), their smallest n-gram hashes. Adjacent
    substrings usually have the same stripe and minimizer, so they are shuffled together as one *piece* of text, and the
    shuffle size per line is bounded regardless of the number of blocks.
    """

    def __init__(self, bands: Bands, lengths: np.ndarray, count: np.ndarray):
        self.bands, num_bands = bands, len(bands.starts)
        row, band, num_segments = bands.entries(lengths)
        # Each segment is indexed twice, once with each half of the next segment.
        index_sizes = 2 * np.bincount(
            band, count[row] * num_segments, num_bands
        ).astype(np.int64)
        min_blocks = index_sizes // INDEX_SEGMENTS + 1
        self._zones = np.maximum(bands.starts // bands.zone_chars, 1)
        self._stripes = np.minimum(min_blocks, self._zones)
        self._shares = -(-min_blocks // self._stripes)
        num_blocks = self._stripes * self._shares
        self._first = lengths_to_offsets(num_blocks)
        self.has_shares = bool(self._shares.max() > 1)
        self._gram = min(MARK_CHARACTERS, int(bands.widths[0]))
        self._grams = int(bands.widths[0]) - self._gram + 1

        num_lines, num_chars = (
            np.bincount(bands.of(lengths), w, num_bands)
            for w in (count, count * lengths)
        )
        num_pieces = num_lines * self._stripes + num_chars * 2 / (self._grams + 1) * (
            1 - 1 / self._shares
        )
        num_seeds = index_sizes / 2 * (1 + (self._stripes - 1) / self._zones)
        num_runs = np.where(
            self._shares > 1,
            num_seeds,
            np.bincount(band, count[row], num_bands) * self._stripes,
        )
        content_bytes = (
            num_chars + (2 * num_pieces - num_lines) * bands.widths + 8 * num_seeds
        )
        cum_bytes = np.cumsum(
            np.append(0, content_bytes + (num_pieces + num_runs) * _PIECE.itemsize)
        )
        # Each pass scans all the texts, so use as few passes as the shuffle budget allows.
        passes = int(cum_bytes[-1] / (1.5 * max(num_chars.sum(), PASS_BYTES))) + 1
        splits = (
            np.interp(
                cum_bytes[-1] * np.arange(1, passes) / passes, cum_bytes, self._first
            )
            .round()
            .astype(np.int64)
        )
        self.passes = [
            range(*bounds)
            for bounds in pairwise(sorted({0, *splits.tolist(), int(self._first[-1])}))
        ]

    def stripes(self, band: np.ndarray, wanted: range) -> tuple[np.ndarray, ...]:
        """Return the index into ``band``, first block and position range of each stripe with a ``wanted`` block."""
        row, stripe = parent_indices(self._stripes[band]), concat_ranges(
            0, self._stripes[band]
        )
        band = band[row]
        block = self._first[band] + stripe * self._shares[band]
        selected = np.flatnonzero(
            (block + self._shares[band] > wanted.start) & (block < wanted.stop)
        )
        band, stripe = band[selected], stripe[selected]
        num_stripes = self._stripes[band]
        num_zones = self._zones[band]
        zone_chars = self.bands.zone_chars[band]
        start, end = (
            -(-boundary * num_zones // num_stripes) * zone_chars
            for boundary in (stripe, stripe + 1)
        )
        end[stripe + 1 == num_stripes] = 1 << 31
        return row[selected], block[selected], start, end

    def share(self, band: np.ndarray, minimizers: np.ndarray) -> np.ndarray:
        """Return each substring's hash partition, as a block offset within its stripe."""
        return mix64(minimizers.astype(np.uint64)).view(np.int64) % self._shares[band]

    def band(self, block: int) -> int:
        """Return the band that contains ``block``."""
        return int(np.searchsorted(self._first, block, "right")) - 1

    def marks(self, hashes: _EndHashes, size: int) -> np.ndarray:
        """Return the minimizer of the substring at each of the first ``size`` positions."""
        ngram_hashes = (hashes.sliding(self._gram, 0, size + self._grams) >> 32).astype(
            np.uint32
        )
        return reduce(
            np.minimum,
            (ngram_hashes[start : start + size] for start in range(self._grams)),
        )


def find_shared_segments(
    lines_df: DataFrame, lengths_df: DataFrame, bands: Bands
) -> DataFrame:
    """Return ``(bucket, line)`` rows such that any two matching lines share a bucket.

    ``lines_df`` has ``text`` and its 64-bit hash in ``line``, and may contain duplicates. ``lengths_df`` has the
    ``chars`` and ``count`` of each distinct line. Blocks are joined in a few passes, each of which cleans up its
    shuffle files.
    """
    histogram = (
        lengths_df.filter(F.col("chars") >= int(bands.starts[0]))
        .groupBy("chars")
        .sum("count")
        .collect()
    )
    blocks = Blocks(bands, *np.array(histogram, np.int64).reshape(-1, 2).T)

    def join_blocks(wanted: range) -> DataFrame:
        min_length, last_band_start = (
            int(bands.starts[blocks.band(block)]) for block in (wanted[0], wanted[-1])
        )
        band_end = last_band_start + last_band_start // BAND_PARTS + 1
        is_too_short = (F.octet_length("text") < min_length) | _within_max_length(
            int(bands.starts[0]) - 1
        )
        pass_df = lines_df.filter(
            ~is_too_short
            & _within_max_length(band_end + band_end // (bands.chars_per_edit - 1))
        )
        routed_df = map_texts(
            pass_df,
            partial(_route_to_blocks, blocks=blocks, wanted=wanted),
            _ROUTED,
            _SLICE_BYTES,
        )
        num_partitions = min(get_shuffle_partitions(lines_df.sparkSession), len(wanted))
        sorted_df = routed_df.repartitionById(
            num_partitions, "block"
        ).sortWithinPartitions(*_STEP)
        return checkpoint_and_clean_shuffles(
            sorted_df.mapInArrow(
                partial(_hash_join_blocks, blocks=blocks), "bucket long, line long"
            )
        )

    return union_all(map(join_blocks, blocks.passes))


def _within_max_length(max_chars: int) -> Column:
    """Check that ``text`` has at most ``max_chars`` characters, counting only if its byte length is inconclusive."""
    num_bytes = F.octet_length("text")
    prefix = F.substring("text", 1, min(max_chars, (1 << 31) - 1))
    return (num_bytes <= max_chars) | (num_bytes <= 4 * max_chars) & (
        F.octet_length(prefix) == num_bytes
    )


def _route_to_blocks(
    batch: pa.RecordBatch, blocks: Blocks, wanted: range
) -> pa.RecordBatch:
    """Return a build-side row of seeds and a probe-side row of text pieces for each ``wanted`` block."""
    circular_lines = _CircularLines(batch, blocks, wanted)
    return pa.concat_batches([circular_lines.seeds(), circular_lines.probes()])


class _EndHashes:
    """Hashes of byte windows, computed from their first and last eight bytes. The high bits are the best mixed."""

    def __init__(self, data: np.ndarray):
        self._data = np.append(data, np.zeros(8, np.uint8))
        self._words = np.ndarray(len(data) + 1, "<u8", self._data, strides=(1,))

    def words_from(self, starts: np.ndarray, max_offset: int) -> np.ndarray:
        """Gather 8-byte words in one lookup. Row k, up to ``max_offset``, has the word at offset k from each start."""
        size = max_offset + 8
        windows = np.ndarray(
            max(len(self._words) - max_offset, 0), f"V{size}", self._data, strides=(1,)
        )[starts]
        return np.ndarray(
            (max_offset + 1, len(starts)), "<u8", windows, strides=(1, size)
        )

    def sliding(self, length: int, start: int, stop: int) -> np.ndarray:
        """Hash every window of ``length`` bytes that begins in ``[start, stop)``."""
        tail_offset = max(length - 8, 0)
        words = self._words[start : stop + tail_offset].copy()
        if length < 8:
            words &= _FIRST_BYTES[length]
        words *= GOLDEN_GAMMA
        hashes = words[: max(len(words) - tail_offset, 0)] * GOLDEN_GAMMA
        hashes += words[tail_offset:]
        return hashes


class _SegmentRuns(NamedTuple):
    """Runs of ``size`` segments or substrings of a ``line``, beginning at number ``start``, routed to a ``block``."""

    block: np.ndarray
    band: np.ndarray
    line: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def only(self, rows: np.ndarray) -> _SegmentRuns:
        """Return the runs selected by ``rows``."""
        return _SegmentRuns(*(column[rows] for column in self))


class _CircularLines:
    """Deduplicated, concatenated lines, each followed by its own prefix. Each character is reduced to its last byte."""

    def __init__(self, batch: pa.RecordBatch, blocks: Blocks, wanted: range):
        self._blocks = blocks
        self._bands = blocks.bands
        self._wanted = wanted
        self._ids, distinct_idx = np.unique(batch["line"].to_numpy(), return_index=True)
        texts = batch["text"].take(distinct_idx)
        overlap = blocks.bands.chars_per_edit
        self._chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._first = lengths_to_offsets(self._chars + overlap)
        data = Texts(texts).data
        char_bytes = data[np.append(data[1:] & 0xC0 != 0x80, True)]
        self._profiles = _profiles(char_bytes, self._chars)
        encoded = to_binary_array(char_bytes, lengths_to_offsets(self._chars))
        self._letters = Texts(
            pc.binary_join_element_wise(
                encoded, pc.binary_slice(encoded, 0, overlap), b""
            )
        ).data
        self._hashes = _EndHashes(self._letters)
        self._marks = (
            blocks.marks(self._hashes, len(self._letters) - overlap)
            if blocks.has_shares
            else None
        )

    def seeds(self) -> pa.RecordBatch:
        """Route the seed for each segment's suffix to the blocks of every zone that edits can shift it into.

        In a match that is no longer than the indexed line, a right shift costs twice as many edits.
        """
        line, band, num_segments = self._bands.entries(self._chars)
        entry, block, start, end = self._blocks.stripes(band, self._wanted)
        line, band, num_segments = line[entry], band[entry], num_segments[entry]
        lengths = self._chars[line]
        width = self._bands.widths[band]
        max_edits = num_segments - 1
        first, stop = (
            np.clip(-(-(offset + width) * num_segments // lengths), 1, num_segments + 1)
            for offset in (start - max_edits // 2, end + max_edits)
        )
        runs = _SegmentRuns(block, band, line, first, stop - first).only(first < stop)
        if self._blocks.has_shares:
            runs = self._in_shares(
                runs,
                parent_indices(runs.size),
                concat_ranges(0, runs.size),
                self._seed_places(runs),
            )
        runs = self._in_order(runs)

        positions = self._seed_places(runs)
        offsets = lengths_to_offsets(runs.size)
        widths = self._bands.widths[runs.band]
        seeds = np.empty(len(positions), np.uint64)
        for first, stop in pairwise(run_bounds(widths).tolist()):
            width_group = slice(offsets[first], offsets[stop])
            seeds[width_group] = _seeds(
                self._hashes, positions[width_group], int(widths[first])
            )
        return self._packed(runs, False, seeds, offsets)

    def probes(self) -> pa.RecordBatch:
        """Split lines into pieces whose substrings go to one block, with enough trailing text for the next segment."""
        band = self._bands.of(self._chars)
        line, block, start, end = self._blocks.stripes(band, self._wanted)
        stop = np.minimum(end, (self._chars - self._bands.widths[band] + 1)[line])
        runs = _SegmentRuns(block, band[line], line, start, stop - start).only(
            start < stop
        )
        if self._blocks.has_shares:
            first = self._first[runs.line] + runs.start
            is_split = np.append(False, self._marks[1:] != self._marks[:-1])
            is_split[first] = True
            splits = np.flatnonzero(is_split)
            lo, hi = np.searchsorted(splits, [first, first + runs.size])
            run, positions = parent_indices(hi - lo), splits[concat_ranges(lo, hi - lo)]
            runs = self._in_shares(runs, run, positions - first[run], positions)
        runs = self._in_order(runs)

        positions, lengths = (
            self._first[runs.line] + runs.start,
            runs.size + 2 * self._bands.widths[runs.band],
        )
        char_bytes = self._letters.tobytes()
        text = b"".join(
            [
                char_bytes[start:end]
                for start, end in zip(
                    positions.tolist(), (positions + lengths).tolist()
                )
            ]
        )
        return self._packed(
            runs, True, np.frombuffer(text, np.uint8), lengths_to_offsets(lengths)
        )

    def _seed_places(self, runs: _SegmentRuns) -> np.ndarray:
        """Return the start position of each segment's indexed suffix in the character buffer."""
        lengths = self._chars[runs.line]
        num_segments = lengths // self._bands.chars_per_edit + 1
        ends = (
            concat_ranges(runs.start, runs.size)
            * np.repeat(lengths, runs.size)
            // np.repeat(num_segments, runs.size)
        )
        return ends + np.repeat(
            self._first[runs.line] - self._bands.widths[runs.band], runs.size
        )

    def _in_shares(
        self,
        runs: _SegmentRuns,
        run: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
    ) -> _SegmentRuns:
        """Split runs where their hash partition changes, checking ``positions``, at ``offsets`` within each ``run``."""
        partition = self._blocks.share(runs.band[run], self._marks[positions])
        bounds = lengths_to_offsets(runs.size)
        splits = run_bounds(run, partition)[:-1]
        run, offsets, parents = run[splits], offsets[splits], runs.only(run[splits])
        sizes = np.diff(bounds[run] + offsets, append=bounds[-1])
        return parents._replace(
            block=parents.block + partition[splits],
            start=parents.start + offsets,
            size=sizes,
        )

    def _in_order(self, runs: _SegmentRuns) -> _SegmentRuns:
        """Filter runs to this pass's blocks and sort them by block."""
        selected = np.flatnonzero(
            (runs.block >= self._wanted.start) & (runs.block < self._wanted.stop)
        )
        blocks = runs.block[selected].astype(np.min_scalar_type(self._wanted.stop))
        return runs.only(selected[np.argsort(blocks, kind="stable")])

    def _packed(
        self,
        runs: _SegmentRuns,
        is_probe: bool,
        content: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.RecordBatch:
        """Serialize runs into one row per block. ``offsets`` delimits each run's slice of ``content``."""
        bounds, line = run_bounds(runs.block), runs.line
        columns = [
            self._ids[line],
            self._chars[line],
            runs.start,
            runs.size,
            self._profiles.take(line, 0),
        ]
        pieces = np.frombuffer(np.rec.fromarrays(columns, _PIECE).tobytes(), np.uint8)
        sort_keys = [
            runs.block[bounds[:-1]].astype(np.int32),
            np.full(len(bounds) - 1, is_probe),
        ]
        payload = [
            to_binary_array(pieces, bounds * _PIECE.itemsize),
            to_binary_array(content, offsets[bounds]),
        ]
        return pa.record_batch([*sort_keys, *payload], [*_STEP, "pieces", "content"])


def _hash_join_blocks(
    batches: Iterable[pa.RecordBatch], blocks: Blocks
) -> Iterator[pa.RecordBatch]:
    """Hash join each block: build a seed table from its leading rows, then stream its probe rows against it."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            run_bounds(*(np.asarray(batch[name]) for name in _STEP)).tolist()
        )
    )
    with _borrow_tag_table() as table:
        for block, block_runs in groupby(runs, lambda rows: rows["block"][0].as_py()):
            seed_table = None
            for is_probe, chunks in groupby(
                block_runs, lambda rows: rows["is_probe"][0].as_py()
            ):
                if not is_probe:
                    seed_table = _SeedTable(
                        pa.concat_batches(list(chunks)),
                        blocks.bands,
                        blocks.band(block),
                        table,
                    )
                elif seed_table:
                    slices = (
                        rows[span]
                        for rows in chunks
                        for span in text_slices(rows["content"], _SLICE_BYTES)
                    )
                    for probe_batch in _batch_probes(
                        map(seed_table.shared_substrings, slices)
                    ):
                        index = _SeedIndex(seed_table, probe_batch)
                        yield from _iter_member_batches(
                            (
                                members
                                for probes in probe_batch
                                for members in index.probe(probes)
                            ),
                            index,
                        )


@contextmanager
def _borrow_tag_table() -> Iterator[np.ndarray]:
    """Borrow a maximum-size tag table from a per-process pool. New pages cost far more than clearing used ones."""
    try:
        table = _tag_table_pool.pop()
    except IndexError:
        table = np.empty(1 << _TABLE_BITS, np.uint8)
    yield table
    _tag_table_pool.append(table)


class _Probes(NamedTuple):
    """Probe substrings of ``pieces``, each with its ``piece`` index, range of end positions in the line, and hashes.

    ``halves`` hashes the next segment's first half, and its second at three offsets, as an edit can shift it by one.
    """

    pieces: Pieces
    piece: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray
    segments: np.ndarray
    halves: np.ndarray


def _batch_probes(chunks: Iterable[_Probes]) -> Iterator[list[_Probes]]:
    """Group probes into batches, flushing once a batch exceeds `HELD_PROBE_BYTES`."""
    buffer, buffered_bytes = [], 0
    for probes in chunks:
        buffer.append(probes)
        buffered_bytes += sum(
            column.nbytes for column in (*probes.pieces.values(), *probes[1:])
        )
        if buffered_bytes > HELD_PROBE_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


class _SeedTable:
    """One block's seeds, with a table keyed by their high bits that holds a seed's tag or a collision marker."""

    def __init__(
        self, rows: pa.RecordBatch, bands: Bands, band: int, table: np.ndarray
    ):
        self._bands = bands
        self._width = int(bands.widths[band])
        pieces = _unpack_pieces(rows)
        is_distinct = np.zeros(len(pieces["line"]), bool)
        is_distinct[_distinct_pair_indices(pieces["line"], pieces["start"])] = True
        self._seeds = Texts(rows["content"]).data.view(np.uint64)[
            np.repeat(is_distinct, pieces["size"])
        ]
        self.pieces = {
            name: column.compress(is_distinct, 0) for name, column in pieces.items()
        }
        self.edits = self.pieces["chars"] // bands.chars_per_edit
        self.longest = max(int(pieces["chars"].max()), int(bands.starts[band + 1]))

        bits = min(len(self._seeds).bit_length() + 4, _TABLE_BITS)
        self._shift = 64 - bits
        self._tags = table[: 1 << bits]
        sorted_hashes = np.sort(_segment_words(self._seeds))
        slots = sorted_hashes >> 32 - bits
        self._tags.fill(0)
        self._tags[slots] = _segment_tags(sorted_hashes)
        self._tags[slots[1:][slots[1:] == slots[:-1]]] = _SEVERAL
        self._seen_lines = np.zeros(1 << _SEEN_BITS, np.int64)
        self._seen_starts = np.full(1 << _SEEN_BITS, -1)

    def shared_substrings(self, rows: pa.RecordBatch) -> _Probes:
        """Return probes for the substrings that may match a segment of another line.

        Repeated substrings in a piece are deduplicated into one probe if the halves that follow them hash the same.
        """
        pieces = _unpack_pieces(rows)
        hashes = _EndHashes(Texts(rows["content"]).data)
        bounds = lengths_to_offsets(pieces["size"] + 2 * self._width)
        tag_hits = []
        for start in range(0, bounds[-1], _PLACES_AT_ONCE):
            keys = hashes.sliding(self._width, start, start + _PLACES_AT_ONCE)
            tags = self._tags.take(self._slots(keys), mode="wrap")
            selected = np.flatnonzero(
                (tags == _SEVERAL) | (tags == _segment_tags(_segment_words(keys)))
            )
            tag_hits.append((start + selected, keys[selected], tags[selected]))
        positions, keys, tags = map(np.concatenate, zip(*tag_hits))

        piece = parent_indices(np.diff(np.searchsorted(positions, bounds)))
        offsets = positions - bounds[piece]
        lengths = pieces["chars"][piece]
        ends = pieces["start"][piece] + offsets + self._width
        num_segments = lengths // self._bands.chars_per_edit + 1
        is_self_match = (-ends * num_segments % lengths < num_segments) & (
            lengths >= self._bands.indexed_from
        )
        sizes = pieces["size"] * self._is_new(pieces["line"], pieces["start"])
        selected = np.flatnonzero(
            (offsets < sizes[piece]) & ((tags == _SEVERAL) | ~is_self_match)
        )
        positions, keys, piece, ends = (
            positions[selected],
            _segment_bits(keys[selected]),
            piece[selected],
            ends[selected],
        )

        halves = np.empty((len(positions), 4), np.uint16)
        next_words = hashes.words_from(
            positions + self._width - 1, self._width // 2 + 2
        )
        for column, (half, shift) in enumerate([(0, 0), (1, -1), (1, 0), (1, 1)]):
            halves[:, column] = _hash_half(next_words[1 + shift :], self._width, half)
        distinct_idx, canonical_idx = approx_deduplicate_pairs(
            keys | piece.view(np.uint64), halves.view(np.uint64).ravel()
        )
        earliest, latest = ends.copy(), ends.copy()
        np.minimum.at(earliest, canonical_idx, ends)
        np.maximum.at(latest, canonical_idx, ends)
        return _Probes(
            pieces,
            *(
                column.take(distinct_idx, 0)
                for column in (piece, earliest, latest, keys, halves)
            ),
        )

    def asked_for(
        self, probe_batch: list[_Probes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the seeds the probes may match, sorted by segment, with their piece indices and end positions."""
        is_probed = np.zeros(len(self._tags) >> 2, bool)
        for probes in probe_batch:
            is_probed[self._slots(probes.segments) >> 2] = True
        chunks = np.array_split(self._seeds, len(self._seeds) // _PLACES_AT_ONCE + 1)
        selected = np.flatnonzero(
            np.concatenate(
                [is_probed.take(self._slots(chunk) >> 2) for chunk in chunks]
            )
        )
        bounds = lengths_to_offsets(self.pieces["size"])
        piece = parent_indices(np.diff(np.searchsorted(selected, bounds)))
        seeds = self._seeds[selected]
        segment_number = selected + (self.pieces["start"] - bounds[:-1])[piece]
        ends = segment_number * self.pieces["chars"][piece] // (self.edits[piece] + 1)
        order = argsort_hashes(_segment_bits(seeds))
        return seeds[order], piece[order], ends.astype(np.int32)[order]

    def _is_new(self, lines: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Flag pieces missing from the seen cache, then add them. A duplicate of an evicted piece is probed again."""
        slots = (
            (lines + starts).view(np.uint64) * GOLDEN_GAMMA >> 64 - _SEEN_BITS
        ).view(np.int64)
        is_new = (self._seen_lines[slots] != lines) | (
            self._seen_starts[slots] != starts
        )
        self._seen_lines[slots], self._seen_starts[slots] = lines, starts
        return is_new

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)


class _SeedIndex:
    """Index of probed seeds, keyed by segment, either half of the next, and position. Most seeds are never probed."""

    def __init__(self, block: _SeedTable, probe_batch: list[_Probes]):
        self._pieces = block.pieces
        self._edits = block.edits
        self._most_edits = int(block.edits.max())
        seeds, piece, ends = block.asked_for(probe_batch)
        halves = [seeds >> shift & _HALF_MASK for shift in (_HALF_BITS, 0)]
        first_halves = halves[0].astype(np.int32)
        self._halves = [
            _Prefixes(
                _segment_bits(seeds), half, piece, ends, first_halves, block.longest
            )
            for half in halves
        ]

    def probe(self, probes: _Probes) -> Iterator[Members]:
        """Yield bucket memberships for the probing lines and their candidate matches."""
        checked_halves = np.full(len(probes.piece), -1, np.int32), probes.halves[
            :, 0
        ].astype(np.int32)
        for table, choices, checked in zip(
            self._halves, np.hsplit(probes.halves, [1]), checked_halves
        ):
            probe_idx, prefixes = table.screen(probes.segments, choices)
            earliest = probes.earliest[probe_idx]
            latest = probes.latest[probe_idx]
            hit, first, count = table.find(
                prefixes, earliest - self._most_edits, latest + self._most_edits
            )
            hits = _ProbeHits(
                first,
                count,
                probes.piece[probe_idx[hit]],
                earliest[hit],
                latest[hit],
                checked[probe_idx[hit]],
            )
            # Hits from the same piece mostly find the same lines, so filter them together.
            hits = hits.only(np.argsort(hits.piece.astype(np.uint16), kind="stable"))
            pair_offsets = lengths_to_offsets(
                np.where(hits.size > SCREENED_SEEDS, 1, hits.size)
            )[:-1]
            for start, end in pairwise(
                run_bounds(pair_offsets // _PAIRS_AT_ONCE).tolist()
            ):
                yield from self._screened(
                    table, hits.only(slice(start, end)), probes.pieces
                )

    def crowds(self) -> Iterator[Members]:
        """Yield the indexed lines that `probe` has bucketed without pairwise filtering since the last call."""
        for table in self._halves:
            buckets, piece = table.taken()
            yield buckets, self._pieces["line"][piece]

    def _screened(
        self, table: _Prefixes, hits: _ProbeHits, pieces: Pieces
    ) -> Iterator[Members]:
        """Yield a bucket for each hit, containing the probing line and its candidate matches.

        A bucket's ID is its smallest line ID, so near-duplicates share a few buckets instead of one per segment.
        Their hits also tend to start with the same line, so sampling one hit decides whether all are hot keys,
        which skip pairwise filtering.
        """
        lines = pieces["line"][hits.piece]
        is_hot = hits.size > SCREENED_SEEDS
        large_hits = np.flatnonzero((hits.size > FIRST_SEEDS) & ~is_hot)
        sample_idx, canonical_idx = approx_deduplicate_pairs(
            hits.piece[large_hits], table.pieces[hits.first[large_hits]]
        )
        sample = hits.only(large_hits[sample_idx]).middles(FIRST_SEEDS)
        hit, _ = self._may_match(
            table,
            sample,
            parent_indices(sample.size),
            concat_ranges(sample.first, sample.size),
            pieces,
        )
        is_hot[large_hits] = (
            2 * np.bincount(sample_idx[hit], minlength=len(large_hits))[canonical_idx]
            > FIRST_SEEDS
        )
        if is_hot.any():
            yield table.take(
                hits.first[is_hot], hits.size[is_hot], self._pieces["line"]
            ), lines[is_hot]

        pending_pairs = self._due(
            table, hits._replace(size=hits.size * ~is_hot), pieces
        )
        hit, candidate_lines = self._may_match(table, hits, *pending_pairs, pieces)
        buckets = lines.copy()
        matched = hit[run_bounds(hit)[:-1]]
        np.minimum.at(buckets, hit, candidate_lines)
        yield buckets[np.append(matched, hit)], np.append(
            lines[matched], candidate_lines
        )

    def _due(
        self, table: _Prefixes, hits: _ProbeHits, pieces: Pieces
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (hit, entry) pairs that are not checked elsewhere.

        The shorter line of a pair always finds the longer one, and an entry matching both halves is found by the first.
        """
        entries = concat_ranges(hits.first, hits.size)
        lengths = np.repeat(pieces["chars"][hits.piece], hits.size)
        is_unchecked = table.first_halves[entries] != np.repeat(hits.tried, hits.size)
        pending = np.flatnonzero(
            is_unchecked
            & (self._pieces["chars"].take(table.pieces[entries]) >= lengths)
        )
        return parent_indices(hits.size)[pending], entries[pending]

    def _may_match(
        self,
        table: _Prefixes,
        hits: _ProbeHits,
        hit: np.ndarray,
        entries: np.ndarray,
        pieces: Pieces,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hit index and line ID of each entry that passes the edit distance filters, excluding self-matches.

        Edits before the segment account for its shift, and edits after it for the remaining length difference. An edit
        changes at most four bigram counts by one, or three counts and the length. A pair of lines can share many seeds,
        but their profiles only need to be compared once.
        """
        probe_piece = hits.piece[hit]
        seed_piece = table.pieces[entries]
        ends = table.ends[entries]
        shift = (
            np.minimum(np.maximum(ends, hits.earliest[hit]), hits.latest[hit]) - ends
        )
        length_diff = pieces["chars"][probe_piece] - self._pieces["chars"][seed_piece]
        max_edits = self._edits[seed_piece]
        in_range = np.flatnonzero(abs(shift) + abs(length_diff - shift) <= max_edits)

        idx, canonical_idx = approx_deduplicate_pairs(
            probe_piece[in_range], seed_piece[in_range]
        )
        idx = idx[
            pieces["line"][probe_piece[in_range[idx]]]
            != self._pieces["line"][seed_piece[in_range[idx]]]
        ]
        pair = in_range[idx]
        is_similar = np.zeros(len(in_range), bool)
        distance = _changes(
            pieces["profile"].take(probe_piece[pair], 0),
            self._pieces["profile"].take(seed_piece[pair], 0),
        )
        is_similar[idx] = distance + abs(length_diff[pair]) <= 4 * max_edits[pair]
        selected = in_range[is_similar[canonical_idx]]
        return hit[selected], self._pieces["line"][seed_piece[selected]]


class _ProbeHits(NamedTuple):
    """Ranges of ``size`` index entries, each matched by a piece's substrings ending in ``[earliest, latest]``.

    Entries whose first-half hash equals ``tried`` have already been checked against those substrings.
    """

    first: np.ndarray
    size: np.ndarray
    piece: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray
    tried: np.ndarray

    def only(self, rows: np.ndarray | slice) -> _ProbeHits:
        """Return the hits selected by ``rows``."""
        return _ProbeHits(*(column[rows] for column in self))

    def middles(self, size: int) -> _ProbeHits:
        """Narrow each range to its middle ``size`` entries, where the segment's shift is smallest."""
        return self._replace(
            first=self.first + (self.size - size) // 2,
            size=np.full_like(self.size, size),
        )


class _Prefixes:
    """Seeds' ``pieces``, ``ends`` and ``first_halves``, sorted by a (segment, half) key prefix and then end position.

    The input is already sorted by segment, so only the seeds within each segment need reordering.
    """

    def __init__(
        self,
        segments: np.ndarray,
        halves: np.ndarray,
        pieces: np.ndarray,
        ends: np.ndarray,
        first_halves: np.ndarray,
        max_length: int,
    ):
        self._longest = max_length
        keys = segments | halves << _HALF_BITS | self._coarse(ends)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.pieces = pieces[order]
        self.ends = ends[order]
        self.first_halves = first_halves[order]
        self._buckets = np.zeros(len(keys), np.int64)
        self._taken_until = np.zeros(len(keys), np.int32)
        self._is_named = np.zeros(len(keys), bool)
        # Bitmap prefilter, keyed by the segments' high bits, with a bit set for each half that follows one of them.
        bits = len(keys).bit_length()
        self._shift = 64 - bits
        self._flags = np.zeros(1 << bits, np.uint32)
        np.bitwise_or.at(
            self._flags,
            (segments >> self._shift).view(np.int64),
            _half_bitmasks(halves),
        )

    def screen(
        self, segments: np.ndarray, choices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe index and key prefix of each (segment, half) that passes the prefilter, sorted by prefix."""
        flags = self._flags[(segments >> self._shift).view(np.int64)]
        selected = np.flatnonzero(
            np.column_stack(
                [flags & _half_bitmasks(halves) != 0 for halves in choices.T]
            )
        )
        probe_idx = selected // choices.shape[1]
        prefixes = (
            segments[probe_idx] | choices.take(selected).astype(np.uint64) << _HALF_BITS
        )
        order = argsort_hashes(prefixes)
        return probe_idx[order], prefixes[order]

    def find(
        self, prefixes: np.ndarray, earliest: np.ndarray, latest: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index, first entry and entry count of each prefix with entries that end within the bounds."""
        first = np.searchsorted(self.keys, prefixes | self._coarse(earliest))
        max_keys = prefixes | self._coarse(latest)
        hit = np.flatnonzero(
            (first < len(self.keys)) & (self.keys.take(first, mode="clip") <= max_keys)
        )
        return (
            hit,
            first[hit],
            np.searchsorted(self.keys, max_keys[hit], "right") - first[hit],
        )

    def take(
        self, first: np.ndarray, count: np.ndarray, lines: np.ndarray
    ) -> np.ndarray:
        """Assign entry ranges to their prefixes' buckets and return the bucket IDs (each prefix's smallest line ID)."""
        np.maximum.at(self._taken_until, first, (first + count).astype(np.int32))
        prefixes = np.unique(self.keys[first[~self._is_named[first]]] | _HALF_MASK)
        starts = np.searchsorted(self.keys, prefixes - _HALF_MASK)
        sizes = np.searchsorted(self.keys, prefixes, "right") - starts
        entries = concat_ranges(starts, sizes)
        min_line_ids = np.minimum.reduceat(
            lines[self.pieces[entries]], lengths_to_offsets(sizes)[:-1]
        )
        self._buckets[entries], self._is_named[entries] = (
            np.repeat(min_line_ids, sizes),
            True,
        )
        return self._buckets[first]

    def taken(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket IDs and piece indices of all entries passed to `take` since the last call."""
        assigned = np.flatnonzero(self._is_named)
        entries = assigned[
            np.maximum.accumulate(self._taken_until[assigned]) > assigned
        ]
        self._taken_until[assigned] = 0
        return self._buckets[entries], self.pieces[entries]

    def _coarse(self, ends: np.ndarray) -> np.ndarray:
        return (
            np.clip(ends, 0, self._longest) // (self._longest // _HALF_MASK + 1)
        ).astype(np.uint64)


def _iter_member_batches(
    chunks: Iterable[Members], index: _SeedIndex
) -> Iterator[pa.RecordBatch]:
    """Yield bucket memberships in bounded batches. Both lines of a pair share a batch, so it can relabel buckets."""
    buffer, buffer_size = [], 0
    for chunk in chunks:
        buffer.append(_distinct_members([chunk]))
        buffer_size += len(buffer[-1][0]) + 1
        if buffer_size > HELD_MEMBERS:
            yield _merge_overlapping_buckets(
                *_distinct_members([*buffer, *index.crowds()])
            )
            buffer, buffer_size = [], 0
    if buffer:
        yield _merge_overlapping_buckets(*_distinct_members([*buffer, *index.crowds()]))


def _merge_overlapping_buckets(
    buckets: np.ndarray, lines: np.ndarray
) -> pa.RecordBatch:
    """Merge each bucket into the one that is largest for a majority of its lines, and relabel by smallest line ID.

    Otherwise, the more near-duplicates a line has, the more buckets they would fill, each with nearly all of them.
    """
    while num_rows := len(lines):
        _, bucket_idx, sizes = np.unique(
            buckets, return_inverse=True, return_counts=True
        )
        line_idx = np.unique(lines, return_inverse=True)[1]
        largest_bucket = np.zeros(num_rows, np.int64)
        np.maximum.at(
            largest_bucket, line_idx, sizes[bucket_idx] * num_rows + bucket_idx
        )
        edges, votes = np.unique(
            bucket_idx * num_rows + largest_bucket[line_idx] % num_rows,
            return_counts=True,
        )
        source, target = np.divmod(
            edges[2 * votes > sizes[edges // num_rows]], num_rows
        )
        merge_map = np.arange(len(sizes))
        bucket_ids = np.full(len(sizes), lines.max())
        merge_map[source] = target
        np.minimum.at(bucket_ids, merge_map[bucket_idx], lines)
        buckets, lines = _distinct_members([(bucket_ids[merge_map[bucket_idx]], lines)])
        if len(lines) > 0.9 * num_rows:
            break
    return pa.record_batch({"bucket": buckets, "line": lines})


def _distinct_members(chunks: list[Members]) -> Members:
    buckets, lines = map(np.concatenate, zip(*chunks))
    distinct_idx = _distinct_pair_indices(buckets, lines)
    return buckets[distinct_idx], lines[distinct_idx]


def _distinct_pair_indices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    rows, _ = approx_deduplicate_pairs(left, right)
    order = rows[
        argsort_hashes(
            mix64(mix64(left[rows].view(np.uint64)) + right[rows].view(np.uint64))
        )
    ]
    return order[run_bounds(left[order], right[order])[:-1]]


def _profiles(char_bytes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each line's histogram of hashed character bigrams, packed into four bits per bin."""
    previous = np.roll(char_bytes, 1)
    offsets = lengths_to_offsets(lengths)
    previous[offsets[:-1]] = 0
    bins = 5 * previous + char_bytes & PROFILE_CLASSES - 1
    counts = np.empty((len(lengths), PROFILE_CLASSES), np.uint8)
    for start in range(0, len(lengths), _PROFILES_AT_ONCE):
        stop = min(start + _PROFILES_AT_ONCE, len(lengths))
        chunk_counts = counts[start:stop].reshape(-1)
        row_offsets = np.repeat(
            np.arange(0, len(chunk_counts), PROFILE_CLASSES, np.uint16),
            lengths[start:stop],
        )
        chunk_counts[:] = np.bincount(
            row_offsets + bins[offsets[start] : offsets[stop]],
            minlength=len(chunk_counts),
        )
    return counts[:, ::2] * 16 | counts[:, 1::2] & 0x0F


def _changes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a row-wise lower bound on the L1 distance between profiles. Counter overflow can only reduce it."""
    high = (left & 0xF0) - (right & 0xF0)
    low = (left - right) * 16
    return np.einsum(
        "ij->i",
        ((np.minimum(high, -high) >> 4) + (np.minimum(low, -low) >> 4)).astype(
            np.uint16
        ),
    )


def _segment_bits(keys: np.ndarray) -> np.ndarray:
    return keys & (1 << 64) - (1 << 2 * _HALF_BITS)


def _segment_words(keys: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the 32-bit segment hashes."""
    return keys.view("<u4")[1::2]


def _segment_tags(segments: np.ndarray) -> np.ndarray:
    """Return the low seven bits of `_segment_words` as a tag byte that is never zero or `_SEVERAL`."""
    return segments.astype(np.uint8) | 0x80


def _half_bitmasks(halves: np.ndarray) -> np.ndarray:
    """Map each half-segment hash to a 32-bit mask with one bit set."""
    return 1 << (halves.astype(np.uint32) & 31)


def _seeds(hashes: _EndHashes, positions: np.ndarray, width: int) -> np.ndarray:
    """Build the seed for the ``width`` characters at each position. Its segment hash matches `_EndHashes.sliding`."""
    words = hashes.words_from(positions, width + width // 2)
    segments = _word_hashes(words[0], width) * GOLDEN_GAMMA + _word_hashes(
        words[max(width - 8, 0)], width
    )
    return (
        _segment_bits(segments)
        | _hash_half(words[width:], width, 0) << _HALF_BITS
        | _hash_half(words[width:], width, 1)
    )


def _hash_half(words: np.ndarray, width: int, half: int) -> np.ndarray:
    """Return a short hash of half 0 or 1 of a ``width``-character segment, given the ``words`` from its start."""
    return (
        _word_hashes(words[half * (width // 2)], (width + half) // 2) >> 64 - _HALF_BITS
    )


def _word_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash at most the first ``length`` bytes of each word."""
    return (words & _FIRST_BYTES[min(length, 8)]) * GOLDEN_GAMMA


def _unpack_pieces(rows: pa.RecordBatch) -> Pieces:
    pieces = Texts(rows["pieces"]).data.view(_PIECE)
    return {
        name: pieces[name].astype(np.uint8 if name == "profile" else np.int64)
        for name in _PIECE.names
    }
