"""Detect near-duplicate documents with circulant MinHash, LSH banding and exact Jaccard similarity.

An initial permutation randomizes the shingles. A second one, shifted by one position per hash, replaces the
independent permutations of classic MinHash, so a shingle's hash values are a contiguous slice of a table. See Li and
Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).

Exact duplicates are counted once. Full shingle sets are shuffled only for documents that share a band with another.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.frames import (
    checkpoint_and_clean_shuffles,
    numbered,
    left_join_as_struct,
)
from viewtrail.llm.hashing import GOLDEN_GAMMA, PrefixHashes, mix64
from viewtrail.llm.linking import LinkRule, linked_components, with_component_ids
from viewtrail.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from viewtrail.llm.texts import Texts, map_texts, text_key, word_tokens

# The two permutations have 2 ** 20 entries each, so the broadcast is 8 MB regardless of corpus size.
UNIVERSE_BITS = 20
SHINGLES_PER_BATCH = 512
COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability at most ``(1 - s ** band_rows) ** bands``. With the defaults,
    that is 5 in a million at the threshold and below 1e-13 at 0.9. ``block_docs`` bounds the comparisons per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    block_docs: int = 256
    seed: int = 0


def group_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` (whether the row has that id).

    A document's shingle set holds the 64-bit hashes of its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing; a shorter document is a single shingle. Documents are linked if the Jaccard similarity of their full
    sets meets the threshold.

    Null or blank text has an empty set and is never linked. A null id is never used as the ``component_id`` of a
    component that has a non-null id. Duplicate rows get the same result, and empty input gives empty output.
    """
    grouped, result_col = _with_duplicate_group(docs, settings)
    results = {
        name: F.col(result_col)[name] for name in ("n_shingles", "component_id", "kept")
    }
    return grouped.withColumns(results).drop(result_col)


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as ``kept``, deduplicated by id and text."""
    grouped, result_col = _with_duplicate_group(docs, settings)
    canonical_docs = grouped.filter(F.col(result_col)["kept"]).drop(result_col)
    ids_are_unique = docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty()
    return (
        canonical_docs
        if ids_are_unique
        else canonical_docs.dropDuplicates(["doc_id", "text"])
    )


def _with_duplicate_group(docs: DataFrame, settings: MinHash) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of deduplication results, and the name of that column."""
    keyed = docs.select(F.col("doc_id").cast("long"), text_key().alias("key"), "text")
    local_permutations = generate_permutations(
        settings.bands * settings.band_rows, settings.seed
    )
    permutations = docs.sparkSession.sparkContext.broadcast(local_permutations)
    kernel = partial(_compute_lsh_buckets, settings=settings, permutations=permutations)
    sketches = map_texts(
        keyed, kernel, "doc_id long, key binary, n_shingles long, buckets array<long>"
    )
    by_text = sketches.filter(F.col("n_shingles") > 0).groupBy(
        "key", "n_shingles", "buckets"
    )
    texts = numbered(by_text.agg(F.min("doc_id").alias("doc_id")), "node")
    permutations.destroy()

    def load_shingle_sets(nodes: DataFrame) -> DataFrame:
        requested = texts.join(nodes, "node").select("node", "doc_id", "key")
        joined, match_col = left_join_as_struct(
            keyed, requested, {"doc_id": F.col("doc_id"), "key": F.col("key")}
        )
        matched = (
            joined.filter(F.col(match_col).isNotNull())
            .select(F.col(match_col)["node"].alias("node"), "text")
            .distinct()
        )
        return map_texts(
            matched,
            partial(_serialize_shingle_sets, words=settings.shingle_words),
            "node long, payload binary",
        )

    screen, features = (
        partial(func, threshold=settings.threshold)
        for func in (similar_sets, _set_features)
    )
    rule = LinkRule(screen, features=features, seats=settings.block_docs)
    roots = linked_components(
        texts.select(F.explode("buckets").alias("bucket"), "node"),
        load_shingle_sets,
        rule,
    )
    components = checkpoint_and_clean_shuffles(
        with_component_ids(texts, roots, "doc_id").select(
            "key", "n_shingles", "component_id"
        )
    )

    joined, match_col = left_join_as_struct(docs, components, {"key": text_key()})
    component_id = F.coalesce(
        F.col(match_col)["component_id"], F.col("doc_id").cast("long")
    )
    result = F.struct(
        F.coalesce(F.col(match_col)["n_shingles"], F.lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
    return joined.withColumn(match_col, result), match_col


def generate_permutations(num_hashes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial and circulant permutations, the latter with wraparound padding to cover every shift."""
    rng = np.random.default_rng(seed)
    initial, circulant = (
        rng.permutation(1 << UNIVERSE_BITS).astype(np.int32) for _ in range(2)
    )
    return initial, np.concatenate([circulant, circulant[: num_hashes - 1]])


def compute_signatures(
    sets: list[np.ndarray], initial: np.ndarray, circulant: np.ndarray
) -> np.ndarray:
    """Return one signature row per set, where column k is its minimum shingle value under the k-th circular shift."""
    shifts = sliding_window_view(circulant, len(circulant) - len(initial) + 1)
    signatures = np.full((len(sets), shifts.shape[1]), len(initial), np.int32)
    for signature, shingles in zip(signatures, sets):
        indices = initial[(shingles >> (64 - UNIVERSE_BITS)).view(np.int64)]
        for start in range(0, len(indices), SHINGLES_PER_BATCH):
            np.minimum(
                signature,
                shifts[indices[start : start + SHINGLES_PER_BATCH]].min(axis=0),
                out=signature,
            )
    return signatures


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    tokens, offsets = word_tokens(Texts(pc.ascii_lower(column)))
    lengths = np.minimum(np.diff(offsets), words)
    counts = np.where(lengths > 0, np.diff(offsets) - lengths + 1, 0)
    shingles = mix64(
        PrefixHashes(tokens).of(
            concat_ranges(offsets[:-1], counts), np.repeat(lengths, counts)
        )
    )
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(counts).tolist())
    )
    return [values[run_bounds(values)[:-1]] for values in sorted_shingles]


def similar_sets(
    payloads: list[bytes], left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs of serialized sets whose Jaccard similarity is at least ``threshold``.

    The arithmetic is exact. Intersection sizes are computed as a product of incidence matrices over the shingles
    that occur in more than one set.
    """
    sizes = np.array([len(payload) // 8 for payload in payloads])
    shingles = np.frombuffer(b"".join(payloads), np.uint64)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_bounds(shingles[order]))
    row = parent_indices(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    column = parent_indices(doc_freqs[doc_freqs > 1])

    overlap = np.zeros((len(left), len(right)), np.int64)
    for start, end in pairwise(run_bounds(column // COLUMNS_PER_PRODUCT)):
        incidence = np.zeros(
            (len(payloads), column[end - 1] - column[start] + 1), np.float32
        )
        incidence[row[start:end], column[start:end] - column[start]] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    ratio = Fraction(threshold).limit_denominator()
    return (
        overlap * ratio.denominator
        >= (sizes[left, None] + sizes[right] - overlap) * ratio.numerator
    )


def _set_features(payload: bytes, threshold: float) -> tuple[np.ndarray, int]:
    """Return a serialized set's shingles and how many of them may be missing from a similar set."""
    shingles = np.frombuffer(payload, np.int64)
    return shingles, len(shingles) - int(threshold * len(shingles))


def _compute_lsh_buckets(
    docs: pa.RecordBatch, settings: MinHash, permutations: Broadcast
) -> dict:
    sets = shingle_sets(docs["text"], settings.shingle_words)
    signatures = compute_signatures(sets, *permutations.value).astype(np.uint64)
    salted_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    buckets = salted_hashes.reshape(-1, settings.band_rows).sum(axis=1).view(np.int64)
    return {
        "doc_id": docs["doc_id"],
        "key": docs["key"],
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "buckets": to_list_array(buckets, np.arange(len(docs) + 1) * settings.bands),
    }


def _serialize_shingle_sets(docs: pa.RecordBatch, words: int) -> dict:
    serialized = [shingles.tobytes() for shingles in shingle_sets(docs["text"], words)]
    return {"node": docs["node"], "payload": pa.array(serialized, pa.binary())}
