"""Data skew handling: hot key detection and salted joins.

Many set-top boxes share one factory-default address, and every corrupt line has a null address, so a single
key can account for a large part of a table. These hot keys are detected from a small random sample. The
sample only affects how work is distributed across tasks; it never affects the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.operators.relational import null_safe_join
from viewtrail.session import checkpointed, get_shuffle_partitions

# Each sampled row represents one slice of a table. Slices are much smaller than a shuffle partition so that
# they distribute evenly, but never smaller than this setting, below which splitting is not worth the overhead.
MIN_SLICE_ROWS_SETTING = "spark.viewtrail.minSliceRows"
MIN_SLICE_ROWS = 2_000
SLICES_PER_PARTITION = 16
MAX_SLICES = 100_000
# A key is hot if it fills at least this many slices.
HOT_SLICES = 4

MAX_BROADCAST_ROWS = 500_000

SLICE_COUNT = "_slice_count"


def sample_hot_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame | None:
    """Return the hot keys of ``df``, or None if there are none. Scans ``df`` once.

    The scan samples at the highest rate any table can need. The sample size estimates the table size, which determines
    how far to downsample. Each key is returned with its slice count and ``extra_aggs`` computed over its sampled rows.
    The final sample is capped at twice `MAX_SLICES` rows, so the result is safe to collect and broadcast.
    """
    spark = df.sparkSession
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    initial_sample = checkpointed(df.sample(1 / min_slice_rows, seed=1))
    sample_size = initial_sample.count()
    num_slices = min(SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)
    if sample_size < HOT_SLICES:
        return None
    hot_keys = (
        initial_sample.sample(min(1.0, num_slices / sample_size), seed=2)
        .limit(2 * MAX_SLICES)
        .groupBy(*keys)
        .agg(F.count("*").alias(SLICE_COUNT), *extra_aggs)
        .filter(F.col(SLICE_COUNT) >= HOT_SLICES)
    )
    arrow_table = hot_keys.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``row_count`` is small enough. Spark cannot estimate a checkpoint's size."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``left.join(right, keys, how)``, salting each hot key of ``left`` across as many tasks as it needs.

    ``how`` is inner, left, right, left_semi or left_anti. Only the rows of ``right`` that have a hot key
    are replicated. Spark decides whether to broadcast ``right`` based on its size.
    """
    hot_keys = sample_hot_keys(left.select(*keys), keys)
    if hot_keys is None:
        return left.join(right, list(keys), how)
    hot_keys = F.broadcast(hot_keys)
    num_salts = F.col(SLICE_COUNT)

    # The partition ID spreads duplicate rows across salts and, unlike a random number, is stable across retries.
    salt = F.when(num_salts.isNull(), 0).otherwise(
        F.pmod(F.xxhash64(*left.columns, F.spark_partition_id()), num_salts)
    )
    salted_left = null_safe_join(left, hot_keys, keys, "left").select(
        *left.columns, salt.alias("_salt"), F.lit(True).alias("_matched")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(num_salts - 1, F.lit(0))))
    replicated_right = right.join(hot_keys, list(keys), "left").withColumn(
        "_salt", all_salts
    )

    joined = salted_left.join(replicated_right, [*keys, "_salt"], how)
    if how == "right":
        # Drop unmatched replicas: a hot key always exists in `left`, but not necessarily with every salt.
        joined = joined.filter(F.col("_matched") | num_salts.isNull())
    return joined.drop("_salt", "_matched", SLICE_COUNT)
