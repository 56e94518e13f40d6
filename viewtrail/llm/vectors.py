"""Helpers for validating embedding columns and converting Arrow batches to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector_col: str = "embedding") -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector_col, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )


def as_matrix(column: pa.Array) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding shorter vectors."""
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def as_scaled_matrix(column: pa.Array) -> np.ndarray:
    """Scale vectors by powers of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    vectors = as_matrix(column)
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def as_unit_vectors(column: pa.Array) -> np.ndarray:
    """L2-normalize the vectors, which must all be non-zero."""
    vectors = as_scaled_matrix(column)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
