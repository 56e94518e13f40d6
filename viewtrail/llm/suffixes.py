"""Remove every long byte string that occurs more than once, using a distributed sparse suffix array.

`AnchorSelector` samples positions so that equal windows contain a sampled position at the same offset. Each position
with a repeated anchor becomes a *site*: the surrounding bytes (``context``), of which ``lead`` precede the position.
Sites are shuffled into buckets by anchor, and each bucket is sorted twice with a hash-based mergesort: by the
suffixes that start at the positions, and by the reversed prefixes that end there. A window that starts d bytes before
a position is repeated if and only if another site shares d bytes of prefix and the remaining window - d bytes of suffix.

Oversized buckets are deduplicated first. If a bucket is still too large, its windows are split by offset.
Windows with similar offsets overlap in more than the anchor, so keying on that longer overlap gives smaller buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.frames import checkpoint_and_clean_shuffles, map_groups
from viewtrail.llm.ragged import run_bounds
from viewtrail.llm.sieve import (
    AnchorSelector,
    AnchorSites,
    deduplicate_texts,
    find_candidate_texts,
    with_spans,
)
from viewtrail.llm.spans import remove_byte_spans
from viewtrail.llm.suffix_sort import sort_suffixes
from viewtrail.llm.texts import Texts, byte_tokens, map_texts
from viewtrail.operators.relational import join_aggregate

SPLIT_FACTOR = 16
SITES_PER_SORT = 2048

_SITE = ["bucket", "text_id", "start", "lead", "context"]


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, max_bucket_size: int = 1024
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs at any other position.

    All occurrences are removed, even if they overlap or are in the same document. Matches never cross documents and
    are evaluated on the original input. Adds ``kept_bytes`` (binary, as removal can split a character), ``n_bytes``,
    ``n_removed`` and ``removed_spans`` (maximal half-open byte ranges). ``max_bucket_size`` limits the number of sites
    in each sorted bucket and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_length`` are unchanged. Ids are ignored, so they may
    be null or non-unique; identical rows count as duplicates. Empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    selector = AnchorSelector(byte_tokens, min_length)
    texts = deduplicate_texts(docs, selector)
    schema = "bucket long, text_id long, start long, lead long, context binary, total long, echo_end long"
    sites = checkpoint_and_clean_shuffles(
        map_texts(
            find_candidate_texts(docs, texts),
            partial(_extract_sites, sieve=selector),
            schema,
        )
    )

    is_oversized = F.col("total") > max_bucket_size
    sortable = [sites.filter(~is_oversized).select(_SITE)]
    spans = [
        sites.filter(F.col("echo_end").isNotNull()).select(
            "text_id", "start", F.col("echo_end").alias("end")
        )
    ]
    for small_buckets, duplicate_spans in _refine_buckets(
        sites.filter(is_oversized).select(_SITE), selector, max_bucket_size
    ):
        sortable.append(small_buckets)
        spans.append(duplicate_spans)
    kernel = partial(_find_repeated_spans, window=min_length)
    schema = "text_id long, start long, end long"
    spans.append(
        checkpoint_and_clean_shuffles(
            map_groups(reduce(DataFrame.union, sortable), ["bucket"], kernel, schema)
        )
    )

    joined, match_col = with_spans(docs, texts, reduce(DataFrame.union, spans))
    match = F.col(match_col)
    deduplicated = joined.withColumn(
        match_col, remove_byte_spans(match["spans"], match["copies"] > 1, min_length)
    )
    output_columns = {
        "kept_bytes": match["kept"],
        "n_bytes": match["length"],
        "n_removed": match["removed"],
        "removed_spans": match["spans"],
    }
    return deduplicated.withColumns(output_columns).drop(match_col)


def _refine_buckets(
    sites: DataFrame, sieve: AnchorSelector, max_bucket_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split oversized buckets level by level, yielding the sites now in small buckets and the spans of duplicate sites.

    At the last level each bucket represents a single window, so only one of its sites remains after deduplication.
    """
    width = sieve.reach
    while not sites.isEmpty():
        distinct = sites.groupBy("bucket", "lead", "context").agg(
            F.count("*").alias("twins"),
            F.min(F.struct("text_id", "start")).alias("place"),
        )
        distinct = checkpoint_and_clean_shuffles(
            distinct.select("bucket", "place.*", "lead", "context", "twins")
        )
        duplicate_keys = (
            distinct.filter(F.col("twins") > 1)
            .select(_site_dedup_key())
            .hint("shuffle_hash")
        )
        spans = sites.select(
            "text_id",
            "start",
            (F.col("start") + F.length("context")).alias("end"),
            _site_dedup_key(),
        )
        bucket_sizes = distinct.groupBy("bucket").count().filter(F.col("count") > 1)
        candidates = checkpoint_and_clean_shuffles(
            join_aggregate(distinct, bucket_sizes, ["bucket"])
        )

        is_small = (F.col("count") <= max_bucket_size) | F.lit(width == 1)
        yield candidates.filter(is_small).select(_SITE), spans.join(
            duplicate_keys, "identity", "left_semi"
        ).drop("identity")
        width = -(-width // SPLIT_FACTOR)
        sites = _split_by_offset(candidates.filter(~is_small), sieve.window, width)


def _site_dedup_key() -> Column:
    return F.struct("bucket", "lead", F.unhex(F.sha2("context", 256))).alias("identity")


def _split_by_offset(sites: DataFrame, window: int, width: int) -> DataFrame:
    """Split each site into bands of ``width`` offsets, bucketed by the bytes that all windows in the band cover."""
    lead = F.col("lead")
    min_lead = lead - (F.length("context") - window)
    banded = sites.withColumn(
        "band", F.explode(F.sequence(min_lead - min_lead % width, lead, F.lit(width)))
    )
    band = F.col("band")
    max_offset = F.least(lead, band + width - 1)
    min_offset = F.greatest(min_lead, band)
    overlap = F.substring("context", lead - band + 1, window - width + 1)
    return banded.select(
        F.xxhash64("bucket", band, overlap).alias("bucket"),
        "text_id",
        (F.col("start") + lead - max_offset).alias("start"),
        max_offset.alias("lead"),
        F.substring(
            "context", lead - max_offset + 1, window + max_offset - min_offset
        ).alias("context"),
    )


def _extract_sites(candidates: pa.RecordBatch, sieve: AnchorSelector) -> dict:
    """Extract sites with repeated anchors, collapsing each run of duplicates to its first site and the run's end."""
    texts = Texts(candidates["text"])
    data = texts.data.tobytes()
    sites, totals = sieve.repeated_sites(candidates, texts)
    ends = sites.end + sieve.window - 1
    runs = np.flatnonzero(
        np.append(~_is_consecutive_duplicate(data, sites, ends), True)
    )
    first, last = runs[:-1], runs[1:] - 1
    sites = sites.select(first)
    text_starts = texts.bounds[sites.row]
    return {
        "bucket": sites.anchor,
        "text_id": candidates["text_id"].take(sites.row),
        "start": sites.first - text_starts,
        "lead": sites.position - sites.first,
        "context": pa.array(
            [data[a:b] for a, b in zip(sites.first.tolist(), ends[first].tolist())],
            pa.binary(),
        ),
        "total": totals[first],
        "echo_end": pa.array(ends[last] - text_starts, mask=first == last),
    }


def _is_consecutive_duplicate(
    data: bytes, sites: AnchorSites, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the sites that equal their predecessor. Text like ``=====`` has such a site at every byte."""
    is_duplicate = np.zeros(len(ends), bool)
    is_adjacent = (sites.first[1:] == sites.end[:-1]) & (
        sites.row[1:] == sites.row[:-1]
    )
    candidates = np.flatnonzero(is_adjacent & (sites.anchor[1:] == sites.anchor[:-1]))
    pairs = zip(
        sites.first[candidates],
        ends[candidates],
        sites.first[candidates + 1],
        ends[candidates + 1],
    )
    is_duplicate[candidates + 1] = [data[a:b] == data[c:d] for a, b, c, d in pairs]
    return is_duplicate


def _find_repeated_spans(
    sites: pa.RecordBatch, buckets: np.ndarray, window: int
) -> Iterator[dict]:
    for first, end in pairwise(run_bounds(buckets[:-1] // SITES_PER_SORT)):
        yield _sort_and_match(
            sites[buckets[first] : buckets[end]],
            buckets[first : end + 1] - buckets[first],
            window,
        )


def _sort_and_match(sites: pa.RecordBatch, buckets: np.ndarray, window: int) -> dict:
    """Return the span covered by each site's repeated windows, if any. It is contiguous, as all contain the anchor."""
    contexts = Texts(sites["context"])
    lead = sites["lead"].to_numpy()
    starts = contexts.bounds[:-1]
    ends = contexts.bounds[1:]
    size = len(contexts.data)
    suffixes = sort_suffixes(contexts.data, starts + lead, ends, buckets)
    prefixes = sort_suffixes(
        contexts.data[::-1], size - starts - lead, size - starts, buckets
    )

    min_lead = lead - (ends - starts - window)
    min_offset = np.full(len(sites), window)
    max_offset = np.full(len(sites), -1)
    for offset in range(min_lead.min(), lead.max() + 1):
        active = np.flatnonzero((min_lead <= offset) & (offset <= lead))
        window_keys = (
            prefixes.classes(offset) * (len(sites) + 1)
            + suffixes.classes(window - offset)
        )[active]
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        repeated = active[counts[inverse] > 1]
        min_offset[repeated], max_offset[repeated] = (
            np.minimum(min_offset[repeated], offset),
            offset,
        )

    position = sites["start"].to_numpy() + lead
    has_match = max_offset >= 0
    return {
        "text_id": sites["text_id"].filter(has_match),
        "start": (position - max_offset)[has_match],
        "end": (position - min_offset + window)[has_match],
    }
