"""Exact top-k inner-product search with an impact-ordered, score-at-a-time index.

Each dimension is treated as a term whose postings are grouped into segments of equal quantised value. A query
accumulates scores one segment at a time, in descending order of absolute impact. It terminates early only when upper
bounds on the unread segments and the quantisation error leave few top-k candidates, which are then rescored exactly.
See Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (2006).

Vectors are partitioned into shards and queries into blocks. Every (shard, block) pair is searched and returns k rows
per query. Nothing is broadcast. Each side is shuffled once per partition of the other, so partitions are as large as
memory allows without leaving tasks idle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.frames import map_groups
from viewtrail.llm.ragged import run_bounds
from viewtrail.llm.vectors import as_matrix, is_finite
from viewtrail.session import get_shuffle_partitions

IMPACT_LEVELS = 24
# Fractions of a query's postings after which to check for early termination.
EARLY_TERMINATION_POINTS = (0.7, 0.85, 1.0)
RESCORED_PER_RESULT = 16
# Building the index takes about 60 bytes for each component in a shard.
MAX_PART_COMPONENTS = 1 << 21
MIN_SHARD_ROWS = 4096
SEARCH_GROUPS_PER_TASK = 4

_LONG = np.iinfo(np.int64)
_LARGEST_COMPONENT = 1e100
_ROUNDING_MARGIN = 1e-9


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` top-scoring vectors per query.

    Both inputs have ``vec_id`` and ``embedding`` columns. Each component x is quantised to ``floor(scale * x)``, and
    the score is the integer inner product, clamped to the range of a long. Ties go to the smaller id, and vectors
    with the query's own id are excluded. ``block_rows`` limits shard and query block sizes without affecting results.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate vectors get consecutive ranks, duplicate queries are deduplicated, and different queries
    with the same id share a ranking. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    size_aggs = [F.count("*"), F.zeroifnull(F.max(F.array_size("embedding")))]
    counts, dims = zip(*(df.agg(*size_aggs).first() for df in (vectors, queries)))
    part_rows = min(block_rows, max(1, MAX_PART_COMPONENTS // max(1, *dims)))
    num_shards, num_blocks = choose_partition_counts(
        *counts, part_rows, get_shuffle_partitions(vectors.sparkSession)
    )
    vectors_df = _visits(
        _filter_valid_vectors(vectors), "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", F.lit(False))
    queries_df = _visits(
        _filter_valid_vectors(queries).distinct(),
        "block",
        num_blocks,
        "shard",
        num_shards,
    ).withColumn("is_query", F.lit(True))
    search_fn = partial(_search_shards, k=k, scale=scale)
    schema = "query_id long, vec_id long, score long"
    candidates_df = map_groups(
        vectors_df.unionByName(queries_df), ["shard", "block"], search_fn, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def choose_partition_counts(
    vectors: int, queries: int, part_rows: int, tasks: int
) -> tuple[int, int]:
    """Return the minimum shard and query block counts to keep ``tasks`` busy with up to about ``part_rows`` rows each."""
    num_blocks = max(1, math.ceil(queries / part_rows))
    shards_for_parallelism = min(
        SEARCH_GROUPS_PER_TASK * tasks / num_blocks, vectors / MIN_SHARD_ROWS
    )
    return math.ceil(max(1, vectors / part_rows, shards_for_parallelism)), num_blocks


class ImpactIndex:
    """Impact-ordered inverted index for one shard. Vector components are integers stored as doubles."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        step = max(1.0, np.ceil(abs(vectors).max() / IMPACT_LEVELS))
        levels = np.rint(vectors / step)
        self._residuals = np.linalg.norm(vectors - step * levels, axis=1)
        self._residuals += _ROUNDING_MARGIN * np.linalg.norm(vectors, axis=1)

        rows, dimensions = np.nonzero(levels)
        order = np.lexsort((levels[rows, dimensions], dimensions))
        rows, dimensions = rows[order], dimensions[order]
        values = step * levels[rows, dimensions]
        offsets = run_bounds(dimensions, values)
        self._postings = [rows[start:end] for start, end in pairwise(offsets.tolist())]
        self._dimensions = dimensions[offsets[:-1]]
        self._values = values[offsets[:-1]]
        self._sizes = np.diff(offsets)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows in descending score order."""
        rows = self.possible_members(query, np.flatnonzero(self._ids != query_id), k)
        scores = _exact_scores(self._vectors[rows], query)
        top_indices = np.lexsort((self._ids[rows], ~scores))[:k]
        return self._ids[rows[top_indices]], scores[top_indices]

    def possible_members(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the top-k candidates among ``rows``, pruning those proven to score below ``k`` other candidates."""
        impacts = query[self._dimensions] * self._values
        order = np.argsort(-abs(impacts))
        segment_cutoffs = (
            np.searchsorted(
                np.cumsum(self._sizes[order]),
                np.multiply(EARLY_TERMINATION_POINTS, self._sizes.sum()),
            )
            + 1
        )
        accumulators = np.zeros(len(self._ids))
        quantisation_error = np.linalg.norm(query) * self._residuals
        for start, end in pairwise([0, *segment_cutoffs]):
            if len(rows) <= RESCORED_PER_RESULT * k:
                break
            accumulators += self._sum_segments(order[start:end], impacts)
            max_remaining_impacts = np.zeros(len(query))
            np.maximum.at(
                max_remaining_impacts,
                self._dimensions[order[end:]],
                impacts[order[end:]],
            )
            top_rows = rows[np.argpartition(accumulators[rows], -k)[-k:]]
            score_threshold = _exact_scores(self._vectors[top_rows], query).min()
            upper_bounds = (
                accumulators[rows]
                + quantisation_error[rows]
                + max_remaining_impacts.sum()
            )
            rows = rows[np.maximum(upper_bounds, _LONG.min) >= score_threshold]
        return rows

    def _sum_segments(self, segments: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        rows = np.concatenate(
            [
                np.zeros(0, np.int64),
                *(self._postings[segment] for segment in segments.tolist()),
            ]
        )
        return np.bincount(
            rows, np.repeat(impacts[segments], self._sizes[segments]), len(self._ids)
        )


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped to the range of a long.

    Falls back to Python integers if a partial sum could reach 2 ** 53, beyond which doubles lose precision.
    """
    if (abs(vectors) @ abs(query)).max(initial=0) < 2.0**53:
        return (vectors @ query).astype(np.int64)
    scores = (sum(int(a) * int(b) for a, b in zip(vector, query)) for vector in vectors)
    return np.array(
        [min(max(score, _LONG.min), _LONG.max) for score in scores], np.int64
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite()).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _visits(
    rows: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition in ``partition_col`` and replicate it for every value of ``replica_col``."""
    partitioned_df = rows.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions))
    )
    return partitioned_df.withColumn(
        replica_col,
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))),
    )


def _search_shards(
    rows: pa.RecordBatch, visits: np.ndarray, k: int, scale: int
) -> Iterator[dict]:
    for start, end in pairwise(visits.tolist()):
        group = rows[start:end]
        ids, is_query = group["vec_id"].to_numpy(), group["is_query"].to_numpy(
            zero_copy_only=False
        )
        if is_query.all() or not is_query.any():
            continue
        vectors = np.floor(
            scale
            * as_matrix(group["embedding"]).clip(
                -_LARGEST_COMPONENT, _LARGEST_COMPONENT
            )
        )
        index = ImpactIndex(ids[~is_query], vectors[~is_query])
        result_ids, scores = zip(
            *(
                index.search(vectors[row], ids[row], k)
                for row in np.flatnonzero(is_query)
            )
        )
        yield {
            "query_id": np.repeat(
                ids[is_query], [len(top_ids) for top_ids in result_ids]
            ),
            "vec_id": np.concatenate(result_ids),
            "score": np.concatenate(scores),
        }
