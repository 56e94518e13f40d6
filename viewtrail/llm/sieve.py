"""An exact prefilter for repeated token windows, which lets the span operators skip most of a corpus.

Each window selects its n-gram with the smallest hash (the minimizer) as its *anchor*. Equal windows have equal anchors,
so a window whose anchor occurs once in the corpus is unique. Adjacent windows usually share an anchor, so there are few
anchors to count. Hash collisions can only cause false positives. See Schleimer et al., "Winnowing" (2003).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.frames import (
    checkpoint_and_clean_shuffles,
    numbered,
    left_join_as_struct,
)
from viewtrail.llm.hashing import PrefixHashes
from viewtrail.llm.ragged import to_list_array, run_bounds
from viewtrail.llm.texts import Texts, Tokens, map_texts, text_key
from viewtrail.operators.relational import join_aggregate

BLOCK_WINDOWS = 1 << 15
_POSITION_BITS = 32


class AnchorSites(NamedTuple):
    """Runs of consecutive windows that select the same n-gram. Positions are token offsets within the batch."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    position: np.ndarray
    anchor: np.ndarray

    def select(self, indexer: np.ndarray) -> AnchorSites:
        """Return the sites selected by a boolean mask or an index array."""
        return AnchorSites(*(field[indexer] for field in self))


@dataclass(frozen=True)
class AnchorSelector:
    """Selects an anchor for each window of ``window`` tokens from the n-grams at its first ``reach`` positions."""

    tokenize: Callable[[Texts], Tokens]
    window: int

    @property
    def reach(self) -> int:
        """N-grams per window. Each is about a third of it: long enough to be rare, short enough to be selected often."""
        return max(1, self.window * 16 // 25)

    def count_anchors(self, batch: pa.RecordBatch) -> dict:
        """Return each text's ``doc_id``, ``key``, distinct ``anchors`` and their ``counts``."""
        sites = self.sites(Texts(batch["text"]))
        sites = sites.select(np.lexsort((sites.anchor, sites.row)))
        runs = run_bounds(sites.row, sites.anchor)
        distinct = sites.select(runs[:-1])
        bounds = np.searchsorted(distinct.row, np.arange(len(batch) + 1))
        list_columns = {
            "anchors": to_list_array(distinct.anchor, bounds),
            "counts": to_list_array(np.diff(runs), bounds),
        }
        return {"doc_id": batch["doc_id"], "key": batch["key"], **list_columns}

    def repeated_sites(
        self, candidates: pa.RecordBatch, texts: Texts
    ) -> tuple[AnchorSites, np.ndarray]:
        """Return the repeated-anchor sites in a `find_candidate_texts` batch, and the total count of each one's anchor."""
        anchors, totals = (
            field.to_numpy() for field in candidates["repeated"].flatten().flatten()
        )
        anchors, first_indices = np.unique(anchors, return_index=True)
        sites = self.sites(texts)
        sites = sites.select(np.isin(sites.anchor, anchors))
        return sites, totals[first_indices[np.searchsorted(anchors, sites.anchor)]]

    def sites(self, texts: Texts) -> AnchorSites:
        """Return all anchor sites in order. Each window that lies within one text belongs to exactly one site."""
        tokens, bounds = self.tokenize(texts)
        num_windows = len(tokens) - self.window + 1
        if num_windows < 1:
            return AnchorSites(*np.zeros((len(AnchorSites._fields), 0), np.int64))
        blocks = [
            self._elect(tokens, start) for start in range(0, num_windows, BLOCK_WINDOWS)
        ]
        first, position, anchor = map(np.concatenate, zip(*blocks))
        runs = run_bounds(position)[:-1]
        first = first[runs]
        position = position[runs]
        anchor = anchor[runs]
        row = np.searchsorted(bounds, position, "right") - 1
        end = np.minimum(
            np.append(first[1:], num_windows), bounds[row + 1] - self.window + 1
        )
        sites = AnchorSites(row, np.maximum(first, bounds[row]), end, position, anchor)
        return sites.select(sites.first < sites.end)

    def _elect(
        self, tokens: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first window, position and hash of each anchor in a block. Ties select the leftmost n-gram."""
        block = tokens[start : start + BLOCK_WINDOWS + self.window - 1]
        ngram_hashes = (
            PrefixHashes(block).sliding(self.window - self.reach + 1).view(np.int64)
        )
        minimizers = (ngram_hashes & (-1 << _POSITION_BITS)) | np.arange(
            len(ngram_hashes)
        )
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        first = run_bounds(minimizers)[:-1]
        position = minimizers[first] & ((1 << _POSITION_BITS) - 1)
        return start + first, start + position, ngram_hashes[position]


def deduplicate_texts(docs: DataFrame, sieve: AnchorSelector) -> DataFrame:
    """Return one row per distinct text: its ``key``, compact ``text_id``, minimum ``doc_id``, ``copies`` and anchors."""
    keyed = docs.select(F.col("doc_id").cast("long"), text_key().alias("key"), "text")
    schema = "doc_id long, key binary, anchors array<long>, counts array<long>"
    texts = map_texts(keyed, sieve.count_anchors, schema).groupBy(
        "key", "anchors", "counts"
    )
    return numbered(
        texts.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "text_id",
    )


def find_candidate_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``text_id``, ``doc_id``, ``text`` and ``repeated`` for the distinct texts that contain a repeated anchor.

    ``repeated`` lists each such ``anchor`` with its ``total`` occurrence count across all distinct texts.
    """
    anchor_counts = texts.select(
        "text_id", F.inline(F.arrays_zip("anchors", "counts")).alias("anchor", "count")
    )
    totals = (
        anchor_counts.groupBy("anchor")
        .agg(F.sum("count").alias("total"))
        .filter(F.col("total") > 1)
    )
    repeated = (
        join_aggregate(anchor_counts, totals, ["anchor"])
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("anchor", "total")).alias("repeated"))
        .join(texts.select("text_id", "doc_id", "key"), "text_id")
    )
    join_keys = {"doc_id": F.col("doc_id"), "key": text_key()}
    joined, match_col = left_join_as_struct(
        docs.select("doc_id", "text"), repeated, join_keys
    )
    return (
        joined.filter(F.col(match_col).isNotNull())
        .select(f"{match_col}.*", "text")
        .drop("key")
    )


def with_spans(
    docs: DataFrame, texts: DataFrame, spans: DataFrame
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct of each text's minimum ``doc_id``, ``copies`` and ``spans``, plus its column name.

    ``texts`` comes from `deduplicate_texts`; ``spans`` has the columns ``text_id``, ``start`` and ``end``.
    """
    spans_by_text = spans.groupBy("text_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    duplicates = texts.join(spans_by_text, "text_id", "left").filter(
        F.col("spans").isNotNull() | (F.col("copies") > 1)
    )
    return left_join_as_struct(
        docs,
        checkpoint_and_clean_shuffles(
            duplicates.select("key", "doc_id", "copies", "spans")
        ),
        {"key": text_key()},
    )
