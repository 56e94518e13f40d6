"""Pack tokenised documents into fixed-capacity sequences: large pieces by greedy matching, small ones by best fit.

A sequence holds at most two pieces longer than a third of its capacity, so each of these is greedily paired with the
largest one that fits. The smaller pieces are then packed by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, whose size depends only
on the capacity. The result is the same as packing the whole corpus on a single machine. Each piece looks up its
placement in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.frames import numbered, uniform, with_exclusive_cumsum
from viewtrail.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from viewtrail.llm.texts import map_texts
from viewtrail.llm.tokens import get_encoder, broadcast_tokenizer

ENCODING_SLICE_BYTES = 2 << 20

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]


class Placement(NamedTuple):
    """Maps ``count`` equal-length pieces, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    count: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per piece.

    The output columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are
    split, and only their first piece may be shorter than that. ``start`` is the piece's token offset in the document,
    and ``ids`` holds its tokens as little-endian uint32. Pieces in a sequence are contiguous; sequence ids may have gaps.

    Null or empty text yields one piece containing only ``end_id``. Document ids are passed through, so they may be
    null or duplicated, and duplicate rows are each packed. Other columns are ignored. Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    kernel = partial(
        _tokenize_and_split, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    pieces = numbered(map_texts(texts, kernel, schema, ENCODING_SLICE_BYTES), "number")
    tokenizer.destroy()

    short_pieces = pieces.filter(F.col("length") < capacity)
    plan = PackingPlan(dict(short_pieces.groupBy("length").count().collect()), capacity)
    full_pieces = pieces.filter(F.col("length") == capacity).select(
        *_PIECE_COLUMNS,
        (F.col("number") + plan.sequences).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return full_pieces.unionByName(_apply_packing_plan(short_pieces, plan))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output per sequence into ``ids`` and the pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    count: int


class PackingPlan:
    """Bin-packing plan for a length histogram: the ``placements`` of the pieces and the number of ``sequences`` used.

    A run of sequences is split only when the pieces of a length are exhausted. This leaves a few runs per length and
    at most a few placements per run and length, regardless of the number of pieces.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._counts = counts
        self._left = dict(counts)
        self._runs: list[_SequenceRun] = []
        self._match_large(sorted(length for length in counts if 3 * length > capacity))
        for length in sorted(
            (length for length in counts if 3 * length <= capacity), reverse=True
        ):
            self._fit_small(length)

    def _match_large(self, lengths: list[int]) -> None:
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (self._left[longest] == 1)
            num_fitting = bisect_right(
                lengths, self._capacity - longest, hi=num_candidates
            )
            pair = [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            run = self._open(
                min(self._left[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                run = self._place(run, length, per_sequence=1)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._runs, run)

    def _fit_small(self, length: int) -> None:
        """Place pieces by best fit. A sequence stays the best fit after taking one, so it takes as many as it can."""
        while remaining := self._left[length]:
            best_fit_idx = bisect_left(self._runs, (length,))
            if best_fit_idx < len(self._runs):
                run = self._runs.pop(best_fit_idx)
            else:
                run = self._open(max(1, remaining // (self._capacity // length)))
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.count, remaining // per_sequence)
            insort(
                self._runs,
                self._place(run._replace(count=num_used), length, per_sequence),
            )
            if num_used < run.count:
                insort(
                    self._runs,
                    _SequenceRun(run.gap, run.first + num_used, run.count - num_used),
                )

    def _open(self, count: int) -> _SequenceRun:
        self.sequences += count
        return _SequenceRun(self._capacity, self.sequences - count, count)

    def _place(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_rank = self._counts[length] - self._left[length]
        count = run.count * per_sequence
        self.placements.append(
            Placement(
                length,
                first_rank,
                count,
                per_sequence,
                run.first,
                self._capacity - run.gap,
            )
        )
        self._left[length] -= count
        return run._replace(gap=run.gap - length * per_sequence)


def _apply_packing_plan(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    columns = np.array(plan.placements, np.int64).reshape(-1, len(Placement._fields)).T
    placements = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )
    ranked = with_exclusive_cumsum(
        pieces, "rank", F.lit(1), uniform("number"), groups=["length"], ties=["number"]
    )
    local_rank = F.col("rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(placements), "length").filter(
        (local_rank >= 0) & (local_rank < F.col("count"))
    )
    return placed.select(
        *_PIECE_COLUMNS,
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (
            F.col("first_offset") + local_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def _tokenize_and_split(
    docs: pa.RecordBatch, tokenizer: Broadcast, capacity: int, end_id: int
) -> dict:
    token_ids, offsets = get_encoder(tokenizer).encode(docs["text"])
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    row = parent_indices(piece_counts)
    piece = concat_ranges(0, piece_counts)
    ends = doc_lengths[row] - (piece_counts[row] - 1 - piece) * capacity
    starts = np.maximum(ends - capacity, 0)
    return {
        "doc_id": docs["doc_id"].take(row),
        "piece": piece.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": to_binary_array(
            np.insert(token_ids, offsets[1:], end_id), lengths_to_offsets(ends - starts)
        ),
    }
