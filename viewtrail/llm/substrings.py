"""Remove passages that also appear in an earlier document, by compacting a word-level De Bruijn graph.

1. Each candidate k-word window from `AnchorSelector` is an edge from its first k - 1 words to its last k - 1 words.
2. A repeated edge extends into another if exactly the same occurrences traverse both. A self-join of the edges
   finds where this does not hold: the endpoints of the nonbranching paths.
3. Any occurrence that enters such a path follows it to its end, so joining the endpoints to the occurrences compacts
   all paths at once, regardless of their length. See Minkin et al., "TwoPaCo" (2017).
4. The graph is built from hashes, which can collide. Each walk of a path is therefore read back from its source
   offsets, and is removed only if an earlier document has a walk with the same words.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.frames import checkpoint_and_clean_shuffles, numbered
from viewtrail.llm.hashing import PrefixHashes
from viewtrail.llm.ragged import merge_spans, parent_indices, concat_ranges
from viewtrail.llm.sieve import (
    AnchorSelector,
    deduplicate_texts,
    find_candidate_texts,
    with_spans,
)
from viewtrail.llm.spans import remove_word_spans
from viewtrail.llm.texts import Texts, map_texts, word_tokens
from viewtrail.operators.relational import join_aggregate

_EDGE_COLUMNS = ["source", "target"]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Adds ``kept_text`` (the remaining words, joined by single spaces), ``n_words``, ``n_removed`` and ``removed_spans``
    (half-open ranges of word indices). All windows are matched against the original input.

    Null texts have no words. Nothing is removed from texts shorter than the window, and repeats within a document are
    kept. Equal ids and null ids are unordered: duplicate rows get the same result, and a row with a null id neither
    has words removed nor causes removals from other rows. Empty input produces empty output.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    selector = AnchorSelector(word_tokens, window)
    texts = deduplicate_texts(docs, selector)
    schema = "text_id long, doc_id long, first_word long, text binary"
    passages = numbered(
        map_texts(
            find_candidate_texts(docs, texts),
            partial(_extract_candidate_passages, sieve=selector),
            schema,
        ),
        "passage",
    )
    walks = _hash_path_walks(_compact_paths(passages, window), passages, window)

    earliest = walks.groupBy("words").agg(F.min("doc_id").alias("earliest"))
    repeated_spans = join_aggregate(walks, earliest, ["words"]).filter(
        F.col("doc_id") > F.col("earliest")
    )
    joined, match_col = with_spans(docs, texts, repeated_spans)
    match = F.col(match_col)
    deduplicated = joined.withColumn(
        match_col,
        remove_word_spans(match["spans"], F.col("doc_id") > match["doc_id"], window),
    )
    output_columns = {
        "kept_text": match["kept"].cast("string"),
        "n_words": match["length"],
        "n_removed": match["removed"],
        "removed_spans": match["spans"],
    }
    return deduplicated.withColumns(output_columns).drop(match_col)


def _compact_paths(passages: DataFrame, window: int) -> DataFrame:
    """Return the positions of the first edges (``heads``) and last edges (``tails``) of each passage's paths."""
    schema = "source long, target long, passage long, position long"
    occurrences = map_texts(
        passages.select("passage", "text"), partial(_edges, window=window), schema
    )
    endpoints = occurrences.join(
        _find_path_endpoints(occurrences).hint("shuffle_hash"), _EDGE_COLUMNS
    )
    return endpoints.groupBy("passage").agg(
        F.sort_array(F.collect_list(F.when(F.col("is_head"), F.col("position")))).alias(
            "heads"
        ),
        F.sort_array(
            F.collect_list(F.when(~F.col("is_head"), F.col("position")))
        ).alias("tails"),
    )


def _find_path_endpoints(occurrences: DataFrame) -> DataFrame:
    """Return the repeated edges that start (``is_head``) or end a nonbranching path."""
    edges = occurrences.groupBy(*_EDGE_COLUMNS).agg(
        F.count("*").alias("count"),
        F.bit_xor(F.xxhash64("passage", "position")).alias("entered_by"),
        F.bit_xor(F.xxhash64("passage", F.col("position") + 1)).alias("left_by"),
    )
    repeated = checkpoint_and_clean_shuffles(
        edges.filter(F.col("count") > 1).drop("count")
    )
    edge = F.struct(*_EDGE_COLUMNS)
    outgoing = repeated.select(
        F.col("source").alias("node"),
        F.col("entered_by").alias("visits"),
        edge.alias("after"),
    )
    incoming = repeated.select(
        F.col("target").alias("node"),
        F.col("left_by").alias("visits"),
        edge.alias("before"),
    )
    transitions = outgoing.join(incoming, ["node", "visits"], "full")
    junctions = transitions.filter(F.col("before").isNull() | F.col("after").isNull())
    endpoints = junctions.select(
        F.coalesce("after", "before").alias("edge"),
        F.col("before").isNull().alias("is_head"),
    )
    return checkpoint_and_clean_shuffles(endpoints.select("edge.*", "is_head"))


def _hash_path_walks(paths: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Return each walk of a path with its source offsets and a SHA-256 of the actual ``words`` in that range."""
    schema = "text_id long, doc_id long, start long, end long, words binary"
    return checkpoint_and_clean_shuffles(
        map_texts(
            passages.join(paths, "passage"),
            partial(_extract_walks, window=window),
            schema,
        )
    )


def _extract_candidate_passages(
    candidates: pa.RecordBatch, sieve: AnchorSelector
) -> dict:
    """Extract the text covered by each maximal run of potentially repeated windows."""
    texts = Texts(candidates["text"])
    sites, _ = sieve.repeated_sites(candidates, texts)
    first, end = merge_spans(sites.first, sites.end)
    row = np.searchsorted(texts.words.bounds, first, "right") - 1
    byte_ranges = zip(
        texts.words.starts[first].tolist(),
        texts.words.ends[end + sieve.window - 2].tolist(),
    )
    return {
        "text_id": candidates["text_id"].take(row),
        "doc_id": candidates["doc_id"].take(row),
        "first_word": first - texts.words.bounds[row],
        "text": pa.array(
            [texts.data[start:stop].tobytes() for start, stop in byte_ranges],
            pa.binary(),
        ),
    }


def _edges(passages: pa.RecordBatch, window: int) -> dict:
    tokens, bounds = word_tokens(Texts(passages["text"]))
    nodes = PrefixHashes(tokens).sliding(window - 1).view(np.int64)
    window_counts = np.diff(bounds) - window + 1
    starts = concat_ranges(bounds[:-1], window_counts)
    return {
        "source": nodes[starts],
        "target": nodes[starts + 1],
        "passage": passages["passage"].take(parent_indices(window_counts)),
        "position": concat_ranges(0, window_counts),
    }


def _extract_walks(passages: pa.RecordBatch, window: int) -> dict:
    row = parent_indices(passages["heads"].value_lengths().to_numpy())
    starts = passages["heads"].flatten().to_numpy()
    ends = passages["tails"].flatten().to_numpy() + window
    words = [text.split() for text in passages["text"].cast(pa.binary()).to_pylist()]
    walks = zip(row.tolist(), starts.tolist(), ends.tolist(), strict=True)
    digests = [
        sha256(b" ".join(words[passage][start:end])).digest()
        for passage, start, end in walks
    ]
    first_word = passages["first_word"].to_numpy()[row]
    return {
        "text_id": passages["text_id"].take(row),
        "doc_id": passages["doc_id"].take(row),
        "start": first_word + starts,
        "end": first_word + ends,
        "words": pa.array(digests, pa.binary()),
    }
