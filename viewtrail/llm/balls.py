"""Find dense clusters of near-duplicate vectors that can skip pairwise comparison.

A *ball* contains the vectors within half the threshold angle of its centre. By the triangle inequality, any two of
them meet the similarity threshold. Centres come from a bounded sample, which affects only performance, never results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.vectors import as_unit_vectors

NO_BALL = -1
SAMPLE_ROWS = 2048
# Detects clusters with at least about 0.4% of all rows, and limits the number of centres to 256.
MIN_SAMPLED_MEMBERS = 8

_ROUNDING_MARGIN = 1e-9


def assign_ball_id(vectors_df: DataFrame, threshold: float) -> Column:
    """Return the ID of the first ball containing ``embedding``, or `NO_BALL`. Vectors must be finite and non-zero."""
    sample = (
        vectors_df.orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(SAMPLE_ROWS)
        .select("embedding")
        .toArrow()
    )
    centres = _find_ball_centres(
        np.unique(as_unit_vectors(sample["embedding"].combine_chunks()), axis=0),
        threshold,
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    def find_first_ball(embeddings: pa.Array) -> pa.Array:
        unit_vectors = as_unit_vectors(embeddings)
        dims = min(unit_vectors.shape[1], centres.shape[1])
        in_ball = unit_vectors[:, :dims] @ centres[:, :dims].T >= min_cosine
        return pa.array(
            np.where(in_ball.any(axis=1), in_ball.argmax(axis=1), NO_BALL), pa.int32()
        )

    return (
        F.arrow_udf(find_first_ball, "int")("embedding")
        if len(centres)
        else F.lit(NO_BALL)
    )


def _find_ball_centres(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily cluster the sample, largest neighbourhood first, and return the normalized centroids."""
    is_neighbour = unit_vectors @ unit_vectors.T >= max(threshold, 0)
    is_unassigned = np.ones(len(unit_vectors), bool)
    centres = []
    for row in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
        members = is_neighbour[row] & is_unassigned
        if is_unassigned[row] and members.sum() >= MIN_SAMPLED_MEMBERS:
            vector_sum = unit_vectors[members].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            is_unassigned &= ~members
    return np.array(centres)
