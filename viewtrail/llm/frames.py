"""Shared DataFrame utilities: checkpointing, lookup joins onto wide rows, prefix sums and tiling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.ragged import run_bounds
from viewtrail.session import checkpointed, get_shuffle_partitions

# Stripes (range buckets) are hash-partitioned, so each task needs many to balance the load.
# With multiple groups, fewer are needed per group.
STRIPES_PER_TASK = 64
STRIPES_PER_TASK_AND_GROUP = 3
# Keys per 64-bit Bloom filter word. Once the filter is at its maximum size, more keys only add false positives.
FILTER_KEYS_PER_WORD = 8
MAX_FILTER_WORDS = 1 << 20

GroupKernel = Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]]


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, then delete its upstream shuffle files, which are no longer needed.

    Spark would otherwise keep them until the next garbage collection, so disk usage would accumulate across steps.
    """
    checkpointed_df = checkpointed(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def numbered(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique long id as ``id_col`` and checkpoint the result so that ids are stable across retries."""
    return checkpoint_and_clean_shuffles(
        df.withColumn(id_col, F.monotonically_increasing_id())
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def left_join_as_struct(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    strategy: str = "shuffle_hash",
) -> tuple[DataFrame, str]:
    """Left join ``lookup`` onto ``rows`` as a struct column, and return the result and that column's name.

    ``keys`` maps columns of ``lookup`` to expressions over ``rows``. The join is null-safe, and unmatched rows get a
    null struct. The default strategy builds a hash table from each partition of the narrow lookup side and streams
    the wide rows without sorting them. Spark splits the rows of skewed keys.
    """
    match_col = unique_column_name(rows, "match")
    aliases = {key: unique_column_name(rows, key) for key in keys}
    keyed = rows.withColumns({aliases[key]: expr for key, expr in keys.items()})
    lookup_structs = lookup.select(F.struct("*").alias(match_col)).hint(strategy)
    join_conditions = [
        F.col(alias).eqNullSafe(F.col(match_col)[key]) for key, alias in aliases.items()
    ]
    return (
        keyed.join(lookup_structs, join_conditions, "left").drop(*aliases.values()),
        match_col,
    )


def bloom_filter_rows(rows: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Filter ``rows`` to those whose ``key_col`` value appears in ``keys``, allowing false positives.

    This prunes wide rows before a join without shuffling them, by broadcasting a Bloom filter of bounded size.
    ``keys`` is evaluated twice, and ``key_col`` must have the same type on both sides.
    """
    num_words = min(keys.count() // FILTER_KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(key_col)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(4)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "held")
    word_idx = F.shiftrightunsigned(key_hash, 24) % num_words
    bloom_filter = keys.groupBy(word_idx.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    joined = rows.withColumn(word_col, word_idx).join(
        F.broadcast(bloom_filter), word_col
    )
    return joined.filter(F.col(bits_col).bitwiseAND(key_mask) == key_mask).drop(
        word_col, bits_col
    )


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def with_exclusive_cumsum(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    position: Column,
    groups: Sequence[str] = (),
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in the same group.

    Rows are ordered by ``position``, which must be spread over the range 0 to 1, with ``ties`` as tie-breakers.
    The range is split into stripes that are summed independently, so no task sorts an entire group. The result does
    not depend on the number of stripes.
    """
    stripe_col = unique_column_name(rows, "stripe")
    offset_col = unique_column_name(rows, "earlier")
    num_stripes = (
        STRIPES_PER_TASK_AND_GROUP if groups else STRIPES_PER_TASK
    ) * get_shuffle_partitions(rows.sparkSession)
    striped = rows.withColumn(
        stripe_col, F.struct(*groups, F.floor(position * num_stripes).alias("number"))
    )

    group_window = Window.partitionBy(
        *(F.col(stripe_col)[group] for group in groups)
    ).orderBy(F.col(stripe_col)["number"])
    totals = striped.groupBy(stripe_col).agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        stripe_col,
        (F.sum("total").over(group_window) - F.col("total")).alias(offset_col),
    )

    stripe_window = (
        Window.partitionBy(stripe_col)
        .orderBy(position, *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = striped.withColumn(
        output_col, F.sum(amount).over(stripe_window) - amount
    )
    return (
        partial_sums.join(offsets, stripe_col)
        .withColumn(output_col, F.col(output_col) + F.col(offset_col))
        .drop(stripe_col, offset_col)
    )


def replicate_to_tiles(rows: DataFrame, block: Column, num_blocks: Column) -> DataFrame:
    """Replicate each row to pair its ``block`` with every block id below ``num_blocks``.

    Each pair of blocks forms the tile ``(low, high)``, and ``is_high`` marks the row's side. See `tile_sides`.
    """
    replicated = rows.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tile_cols = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
        "is_high": F.col("block") > F.col("partner"),
    }
    return replicated.withColumns(tile_cols).drop("block", "partner")


def tile_sides(is_high: np.ndarray, is_diagonal: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. A diagonal tile pairs a block with itself."""
    low_idx = np.flatnonzero(~is_high)
    return low_idx, low_idx if is_diagonal else np.flatnonzero(is_high)


def map_groups(
    rows: DataFrame, keys: Sequence[str], kernel: GroupKernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups. It takes a batch and its group bounds, and yields column dicts.

    Unlike ``applyInArrow``, this has no per-group overhead. Keys must be numeric, and the caller must limit group size.
    The partition count is explicit because Spark would coalesce partitions by byte size, a poor proxy for their cost.
    """

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch]) if pending else batch
            bounds = run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
            pending = [batch[bounds[-1] :]]
            if len(bounds) > 1:
                yield from map(pa.record_batch, kernel(batch[: bounds[-1]], bounds))
        for batch in pending:
            yield from map(pa.record_batch, kernel(batch, np.array([0, len(batch)])))

    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return (
        rows.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_kernel, schema)
    )
