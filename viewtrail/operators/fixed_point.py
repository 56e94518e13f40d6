"""Solvers for ``x = constant + A @ x``, where ``A`` is non-negative and its powers tend to zero, as in random walks.

``constants`` has ``node`` and ``constant`` for every unknown, and ``terms`` one ``weight`` per ``node`` and ``source``.
Both solvers return ``node`` and ``value``. They are distributed at any input size: the matrix and vectors remain
DataFrames, and each pass collects only a few aggregates to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.session import cached, checkpointed

PRODUCTS_PER_CYCLE = 10
MAX_CYCLES = 500
MAX_SQUARINGS = 64

_CHANGE_COLUMNS = [f"change_{step}" for step in range(PRODUCTS_PER_CYCLE + 1)]


def solve_by_squaring(
    terms: DataFrame, constants: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Solve by repeated squaring. Suited to dense matrices, even if their powers decay slowly.

    Constants are represented as terms with a null source. Each pass substitutes the system into itself, which squares
    the matrix and doubles the number of series terms summed.
    """
    null_source = F.lit(None).cast(terms.schema["source"].dataType).alias("source")
    constant_terms = constants.select(
        "node", null_source, F.col("constant").alias("weight")
    )
    system = checkpointed(
        constant_terms.unionByName(terms.select(constant_terms.columns))
    )
    has_source = F.col("source").isNotNull()
    for _ in range(MAX_SQUARINGS):
        if system.filter(has_source & (F.col("weight") > tolerance)).isEmpty():
            return system.filter(~has_source).select(
                "node", F.col("weight").alias("value")
            )
        substituted = system.toDF("node", "via", "factor").join(
            system.toDF("via", "source", "weight"), "via", "left"
        )
        weight = F.col("factor") * F.coalesce("weight", F.lit(1.0))
        system = checkpointed(
            substituted.groupBy("node", "source").agg(F.sum(weight).alias("weight"))
        )
    raise ArithmeticError("the powers of the matrix do not fade")


def solve_by_iteration(
    terms: DataFrame, constants: DataFrame, tolerance: float = 1e-11
) -> DataFrame:
    """Solve by fixed-point iteration with reduced rank extrapolation, for sparse matrices that squaring would densify.

    Each cycle stores its per-step deltas as columns. It then takes the weighted mean of its iterates that minimizes the
    squared residual, or the last iterate if that is better, so it never does worse than plain iteration.
    """
    self_loops = constants.select(
        "node", F.col("node").alias("source"), F.lit(True).alias("carries")
    )
    state = constants.select(
        "node", F.lit(0.0).alias("value"), F.col("constant").alias(_CHANGE_COLUMNS[0])
    )
    last_iterate = np.identity(len(_CHANGE_COLUMNS))[-1]
    with cached(
        self_loops.unionByName(terms, allowMissingColumns=True).repartition("source")
    ) as matrix:
        for _ in range(MAX_CYCLES):
            for change_col in _CHANGE_COLUMNS[1:]:
                state = _with_next_change(matrix, state, change_col)
            state = checkpointed(state)
            candidates = [
                _extrapolate_iterates(weights)
                for weights in (_solve_extrapolation_weights(state), last_iterate)
            ]
            l1_norms = [
                F.zeroifnull(F.sum(F.abs(column)))
                for candidate in candidates
                for column in candidate
            ]
            value_norms, residual_norms = np.reshape(
                state.agg(*l1_norms).first(), (len(candidates), 2)
            ).T
            best_index = residual_norms.argmin()
            state = state.select("node", *candidates[best_index])
            if residual_norms[best_index] <= tolerance * value_norms[best_index]:
                return state.select("node", "value")
    raise ArithmeticError(f"no convergence within {MAX_CYCLES} cycles")


def _with_next_change(
    matrix: DataFrame, state: DataFrame, output_col: str
) -> DataFrame:
    """Add the product of the matrix and the last state column. Self-loop rows preserve each node's existing columns."""
    _, *state_cols = state.columns
    passthrough = [
        F.expr(f"max({column}) FILTER (WHERE carries) AS {column}")
        for column in state_cols
    ]
    product = F.expr(f"coalesce(sum(weight * {state_cols[-1]}), 0) AS {output_col}")
    return (
        matrix.join(state.withColumnRenamed("node", "source"), "source")
        .groupBy("node")
        .agg(*passthrough, product)
    )


def _solve_extrapolation_weights(state: DataFrame) -> np.ndarray:
    """Return the iterate weights, summing to 1, that minimize the squared residual."""
    pairs = list(combinations_with_replacement(range(len(_CHANGE_COLUMNS)), 2))
    dot_products = state.selectExpr(
        *(
            f"coalesce(sum({_CHANGE_COLUMNS[i]} * {_CHANGE_COLUMNS[j]}), 0)"
            for i, j in pairs
        )
    ).first()
    gram = np.zeros((len(_CHANGE_COLUMNS), len(_CHANGE_COLUMNS)))
    for (i, j), dot_product in zip(pairs, dot_products):
        gram[i, j] = gram[j, i] = dot_product
    last_iterate = np.identity(len(_CHANGE_COLUMNS))[-1]
    diffs = np.diff(np.identity(len(_CHANGE_COLUMNS)), axis=0)
    return (
        last_iterate
        - np.linalg.lstsq(
            diffs @ gram @ diffs.T, diffs @ gram @ last_iterate, rcond=None
        )[0]
        @ diffs
    )


def _extrapolate_iterates(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the value and residual of a weighted mean of the iterates. An iterate's residual is the next delta."""
    change_weights = 1 - np.cumsum(weights)
    increment_sql, residual_sql = (
        " + ".join(
            f"{factor!r}D * {change_col}"
            for factor, change_col in zip(factors.tolist(), _CHANGE_COLUMNS)
        )
        for factors in (change_weights, weights)
    )
    return F.expr(f"value + {increment_sql}").alias("value"), F.expr(
        residual_sql
    ).alias(_CHANGE_COLUMNS[0])
