"""Deterministic shuffling into shards, using a Feistel permutation of the global row numbers with cycle walking.

Uses only built-in Spark expressions. See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.frames import uniform, unique_column_name, with_exclusive_cumsum

FEISTEL_ROUNDS = 8
# Each cycle-walking step terminates with probability above 1/2, so this limit is never reached in practice.
MAX_CYCLE_WALK_STEPS = 128


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, key: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` in it. Slots are contiguous; shard sizes differ by at most one row.

    The result depends only on the ``key`` values and ``seed``, not on partitioning or row order. Nulls are treated
    as ordinary values. Rows with duplicate keys get distinct positions in arbitrary order, and empty input gives
    empty output. ``df`` is scanned three times and shuffled once, so it must be deterministic.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    index_col = unique_column_name(df, "number")
    indexed_df = with_exclusive_cumsum(df, index_col, F.lit(1), uniform(*key), ties=key)
    permuted_df = indexed_df.withColumn(
        index_col, permute_index(F.col(index_col), df.count(), seed)
    )
    shard_cols = {
        "shard": (F.col(index_col) % shards).cast("int"),
        "slot": F.expr(f"{index_col} div {shards}"),
    }
    return permuted_df.withColumns(shard_cols).drop(index_col)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` as Parquet in ``shard=S/part=P`` partitions, each sorted by slot.

    Parts are derived from slots, so multiple tasks can write one shard in parallel. ``path`` must not exist.
    """
    parts_df = sharded_df.withColumn("part", F.expr(f"slot div {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def permute_index(index: Column, size: int, seed: int) -> Column:
    """Map ``index`` through the permutation of ``range(size)`` determined by ``seed``.

    The cipher's domain is rounded up to a power of two. Re-encrypting until the value is in range (cycle walking)
    keeps the mapping bijective.
    """
    bits = max(2, (size - 1).bit_length())
    return F.aggregate(
        F.array_repeat(F.lit(0), min(MAX_CYCLE_WALK_STEPS, (1 << bits) - size)),
        _feistel_encrypt(index.cast("long"), bits, seed),
        lambda value, _: F.when(value < size, value).otherwise(
            _feistel_encrypt(value, bits, seed)
        ),
        lambda value: F.when(value < size, value).otherwise(
            F.raise_error("endless cycle walk; use another seed")
        ),
    )


def _feistel_encrypt(value: Column, bits: int, seed: int) -> Column:
    """Encrypt ``value`` with a Feistel network on ``bits`` bits. The halves may differ in width by one bit."""
    high_bits = bits // 2
    low_bits = bits - high_bits

    def apply_round(state: Column, round_number: Column) -> Column:
        high = F.shiftright(state, low_bits)
        low = state.bitwiseAND((1 << low_bits) - 1)
        round_hash = F.xxhash64(F.lit(seed), round_number, low).bitwiseAND(
            (1 << high_bits) - 1
        )
        return F.shiftleft(low, high_bits).bitwiseOR(high.bitwiseXOR(round_hash))

    return F.aggregate(F.lit(list(range(FEISTEL_ROUNDS))), value, apply_round)
