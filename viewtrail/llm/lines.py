"""Remove duplicate and near-duplicate lines using a partition-based edit distance join.

Each line is split into ``max_edits + 1`` segments. The edits must leave at least one segment intact, so a similar line
contains it at a nearby offset. Segments are indexed by line length and segment number. Each line probes the indexes
for its own and slightly shorter lengths with the few substrings that can match. Candidates are verified with banded
bit-parallel edit distance. See Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).

The join processes each distinct line once, using only hashes. Lines long enough to allow more than ``max_edits`` get
their candidates from `viewtrail.llm.segments`. Text is loaded only for lines that have a candidate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.edit_distance import (
    gram_features,
    may_be_within_edits,
    verify_pairs_batched,
    within_edits,
)
from viewtrail.llm.frames import (
    checkpoint_and_clean_shuffles,
    numbered,
    bloom_filter_rows,
    left_join_as_struct,
)
from viewtrail.llm.hashing import GOLDEN_GAMMA, PrefixHashes, mix64
from viewtrail.llm.linking import LinkRule, linked_components, with_root_self_links
from viewtrail.llm.ragged import to_list_array
from viewtrail.llm.segments import Bands, find_shared_segments
from viewtrail.llm.texts import Texts, map_texts
from viewtrail.operators.relational import join_aggregate

DIGEST_COLUMNS = ["high", "low"]
LINE_KEY_COLUMNS = ["doc_id", "text_hash", "line_no"]
WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class LineMatching:
    """Settings for near-duplicate line matching.

    Lines match if they are equal, or if both have at least ``min_chars`` characters and are within the edit limit.
    The limit is the greater of ``max_edits`` and one edit per ``chars_per_edit`` characters of the longer line. If
    ``max_edits`` is 0, only equal lines match. Lines shorter than ``min_chars`` must match exactly because small edits
    easily change their meaning. ``block_lines`` limits how many lines one task compares.
    """

    max_edits: int = 2
    min_chars: int = 20
    block_lines: int = 128
    chars_per_edit: int = 20

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_chars:
            raise ValueError("max_edits must be at least 0 and less than min_chars")
        if self.chars_per_edit < 2:
            raise ValueError("chars_per_edit must be at least 2")

    def edits(self, num_chars: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for a pair whose longer line has ``num_chars`` characters."""
        return np.maximum(
            self.max_edits, num_chars // self.chars_per_edit * (self.max_edits > 0)
        )

    def probes(self) -> list[tuple[int, int, int]]:
        """Return index probes as ``(length_diff, segment, shift)``, where the indexed line is ``length_diff`` shorter.

        At least one intact segment has no more edits than segments on either side of it, which bounds the shift
        from both ends. The line's own segments come first.
        """
        max_edits = self.max_edits
        valid_probes = [
            (length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(shift - length_diff) <= max_edits - segment
        ]
        return sorted(valid_probes, key=lambda probe: (probe[0], abs(probe[2])))


def remove_repeated_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Keep only the first occurrence, by id and line number, in each connected component of matching lines.

    Adds ``kept_text``, ``n_lines`` and ``n_removed``. Lines are split on line feeds and compared without
    normalisation; blank lines are always kept. Null text stays null and has no lines. Null ids sort last, and ties on
    id are broken by text hash. Rows with the same id and text are treated as one document and get the same result.
    Empty input produces empty output.
    """
    joined, match_col = _with_repeated_line_numbers(docs, matching)
    duplicate_line_numbers = F.col(match_col)["repeats"]
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    output_cols = {
        "kept_text": _without_lines(duplicate_line_numbers),
        "n_lines": F.coalesce(newline_count + 1, F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size(duplicate_line_numbers), F.lit(0)).cast(
            "long"
        ),
    }
    return joined.withColumns(output_cols).drop(match_col)


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Deduplicate the lines of ``text`` as in `remove_repeated_lines`, dropping documents that become blank."""
    joined, match_col = _with_repeated_line_numbers(docs, matching)
    deduplicated = joined.withColumn(
        "text", _without_lines(F.col(match_col)["repeats"])
    )
    return deduplicated.filter(
        F.col(match_col).isNull() | F.col("text").rlike(r"\S")
    ).drop(match_col)


def line_classes(docs: DataFrame, matching: LineMatching = LineMatching()) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``line_no`` and ``class_id`` for every line that matches another line."""
    lines = _explode_lines(docs)
    distinct_lines = _distinct_lines(lines, matching)
    candidates = _find_candidates(distinct_lines, matching)
    if matching.max_edits:
        candidates = candidates.union(
            _find_long_line_candidates(lines, distinct_lines, matching)
        )
    occurrences = _find_occurrences(lines, distinct_lines, candidates)

    def load_texts(nodes: DataFrame) -> DataFrame:
        texts = occurrences.filter(F.col("payload").isNotNull()).select(
            "node", "payload"
        )
        return texts.join(nodes.hint("shuffle_hash"), "node").distinct()

    callbacks = (
        partial(func, matching=matching)
        for func in (_may_match, _lines_match, _extract_line_features)
    )
    rule = LinkRule(
        *callbacks,
        seats=matching.block_lines,
        settle=partial(_verify_line_pairs, matching=matching),
    )
    components = with_root_self_links(linked_components(candidates, load_texts, rule))
    return checkpoint_and_clean_shuffles(
        occurrences.join(components.hint("shuffle_hash"), "node", "left")
        .filter(F.col("root").isNotNull() | (F.col("count") > 1))
        .select(*LINE_KEY_COLUMNS, F.coalesce("root", "node").alias("class_id"))
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line, with a 128-bit digest in ``high`` and ``low``. Splitting replaces invalid UTF-8."""
    # Hash in a separate select; alongside posexplode, the document hash would be recomputed for every line.
    hashed = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").alias("whole")
    )
    lines = hashed.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("whole", "\n")).alias("line_no", "text"),
    )
    return lines.withColumns(
        {
            digest_col: F.xxhash64(F.lit(digest_col), "text")
            for digest_col in DIGEST_COLUMNS
        }
    )


def _distinct_lines(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Deduplicate non-blank lines, adding a ``node`` id, ``chars``, ``count`` and one occurrence's ``place_hash``.

    ``text`` is retained only for lines whose edit limit is exactly ``max_edits`` and greater than zero.
    """
    num_chars = F.col("chars")
    max_short_chars = (matching.max_edits + 1) * matching.chars_per_edit - 1
    is_short = num_chars.between(matching.min_chars, max_short_chars) & F.lit(
        matching.max_edits > 0
    )
    # All whitespace sorts before "!", so most lines need no trimming.
    is_non_blank = (F.col("text") >= "!") | (F.ltrim("text", F.lit(WHITE_SPACE)) != "")
    with_lengths = lines.filter(is_non_blank).withColumn(
        "chars", F.length("text").cast("long")
    )
    grouped = with_lengths.groupBy(
        *DIGEST_COLUMNS, num_chars, F.when(is_short, F.col("text")).alias("text")
    )
    return numbered(
        grouped.agg(
            F.count("*").alias("count"),
            F.min(F.xxhash64(*LINE_KEY_COLUMNS)).alias("place_hash"),
        ),
        "node",
    )


def _find_occurrences(
    lines: DataFrame, distinct_lines: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Find all occurrences of lines that have exact duplicates or candidate matches.

    For each line with candidates, one occurrence carries the text in ``payload``.
    """
    candidate_nodes = checkpoint_and_clean_shuffles(
        candidates.select("node", F.lit(True).alias("is_compared")).distinct()
    )
    metadata = distinct_lines.drop("chars", "text")
    has_duplicates = F.col("count") > 1
    prefiltered = metadata.filter(has_duplicates).union(
        bloom_filter_rows(metadata.filter(~has_duplicates), candidate_nodes, "node")
    )
    flagged = prefiltered.join(candidate_nodes.hint("shuffle_hash"), "node", "left")
    target_lines = checkpoint_and_clean_shuffles(
        flagged.filter(F.col("is_compared") | has_duplicates)
    )
    payload = F.when(
        F.col("is_compared") & (F.xxhash64(*LINE_KEY_COLUMNS) == F.col("place_hash")),
        F.col("text"),
    )
    occurrences = bloom_filter_rows(lines, target_lines, "low").join(
        target_lines.hint("shuffle_hash"), DIGEST_COLUMNS
    )
    return checkpoint_and_clean_shuffles(
        occurrences.select(*LINE_KEY_COLUMNS, "node", "count", payload.alias("payload"))
    )


def _find_candidates(distinct_lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return ``bucket`` and ``node`` for both the indexed and probing lines of each segment match between lines.

    The index stores only the minimum and maximum node per bucket, so the join never fans out. This loses no lines:
    each line also probes with its own segments, so it finds every bucket it shares.
    """
    short_lines = distinct_lines.filter(F.col("text").isNotNull()).select(
        "node", "text"
    )
    keyed = checkpoint_and_clean_shuffles(
        map_texts(
            short_lines,
            partial(_segment_keys, matching=matching),
            "node long, keys array<long>",
        )
    )
    segments = keyed.select(
        "node", F.explode(F.slice("keys", 1, matching.max_edits + 1)).alias("bucket")
    )
    index = segments.groupBy("bucket").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    probes = keyed.select("node", F.explode("keys").alias("bucket"))
    hits = probes.join(index.hint("shuffle_hash"), "bucket")
    non_self_hits = hits.filter(
        (F.col("node") != F.col("first")) | (F.col("node") != F.col("last"))
    )
    return checkpoint_and_clean_shuffles(
        non_self_hits.select(
            "bucket", F.explode(F.array("node", "first")).alias("node")
        ).distinct()
    )


def _find_long_line_candidates(
    lines: DataFrame, distinct_lines: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return ``bucket`` and ``node`` for candidate pairs whose edit limit exceeds ``max_edits``."""
    line = F.col("low").alias("line")
    texts = lines.select(line, "text")
    nodes = distinct_lines.filter(F.col("chars") >= matching.min_chars).select(
        line, "chars", "count", "node"
    )
    members = checkpoint_and_clean_shuffles(
        find_shared_segments(
            texts, nodes, Bands(matching.chars_per_edit, matching.max_edits + 1)
        ).distinct()
    )
    prefiltered = bloom_filter_rows(nodes, members, "line")
    return checkpoint_and_clean_shuffles(
        members.join(prefiltered.hint("shuffle_hash"), "line").select("bucket", "node")
    )


def _may_match(
    lines: list[str], left: np.ndarray, right: np.ndarray, matching: LineMatching
) -> np.ndarray:
    edit_limits = matching.edits(np.array([len(line) for line in lines]))
    return may_be_within_edits(
        lines, left, right, np.maximum(edit_limits[left, None], edit_limits[right])
    )


def _verify_line_pairs(
    lines: list[str], left: np.ndarray, right: np.ndarray, matching: LineMatching
) -> tuple[np.ndarray, np.ndarray]:
    edit_limits = matching.edits(np.array([len(line) for line in lines]))
    return verify_pairs_batched(
        lines, left, right, np.maximum(edit_limits[left], edit_limits[right])
    )


def _lines_match(a: str, b: str, matching: LineMatching) -> bool:
    return within_edits(a, b, int(matching.edits(max(len(a), len(b)))))


def _extract_line_features(line: str, matching: LineMatching) -> tuple[np.ndarray, int]:
    max_match_length = len(line) + len(line) // (matching.chars_per_edit - 1)
    return gram_features(line, int(matching.edits(max_match_length)))


def _segment_keys(batch: pa.RecordBatch, matching: LineMatching) -> dict:
    """Compute each line's join keys: one hash of (length, segment number, substring) per probe."""
    texts = Texts(batch["text"])
    char_starts = np.flatnonzero(np.append(texts.data & 0xC0 != 0x80, True))
    char_bounds = np.searchsorted(char_starts, texts.bounds)

    length_diff, segment, shift = np.array(matching.probes()).T
    num_segments = matching.max_edits + 1
    first_char = char_bounds[:-1, None]
    num_chars = np.diff(char_bounds)[:, None]
    indexed_length = num_chars - length_diff
    starts, ends = (
        char_starts[
            first_char
            + np.clip(indexed_length * boundary // num_segments + shift, 0, num_chars)
        ]
        for boundary in (segment, segment + 1)
    )
    segment_salt = (indexed_length * num_segments + segment).view(
        np.uint64
    ) * GOLDEN_GAMMA
    keys = mix64(PrefixHashes(texts.data).of(starts, ends - starts)) + segment_salt
    return {
        "node": batch["node"],
        "keys": to_list_array(
            keys.ravel().view(np.int64), np.arange(len(keys) + 1) * len(shift)
        ),
    }


def _with_repeated_line_numbers(
    docs: DataFrame, matching: LineMatching
) -> tuple[DataFrame, str]:
    """Add a struct column whose ``repeats`` field holds the sorted line numbers to remove; also return its name."""
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_last"), "doc_id", "text_hash", "line_no"
    )
    members = line_classes(docs, matching)
    first_occurrences = members.groupBy("class_id").agg(
        F.min(sort_key).alias("original")
    )
    duplicates = join_aggregate(members, first_occurrences, ["class_id"]).filter(
        sort_key > F.col("original")
    )
    duplicates_by_doc = duplicates.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("line_no")).alias("repeats")
    )
    return left_join_as_struct(
        docs,
        duplicates_by_doc,
        {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")},
    )


def _without_lines(line_numbers: Column) -> Column:
    """Remove the lines at the sorted ``line_numbers`` from the ``text`` column, in time linear in the text length."""

    def build_mask_chunk(line_number: Column, index: Column) -> Column:
        previous = F.coalesce(F.get(line_numbers, index - 1), F.lit(-1))
        return F.concat(
            F.array_repeat(F.lit(False), line_number - previous - 1), F.lit([True])
        )

    removal_mask = F.flatten(F.transform(line_numbers, build_mask_chunk))
    retained_lines = F.zip_with(
        F.split("text", "\n"),
        removal_mask,
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )
    return F.when(line_numbers.isNull(), F.col("text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
