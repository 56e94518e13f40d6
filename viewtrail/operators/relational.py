"""Relational DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so Spark knows its size and needs no Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(
        reduce(lambda a, b: a & b, (F.col(name).isNotNull() for name in columns))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def join_aggregate(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate by ``keys`` (inner or left, null-safe), allowing Spark to split skewed partitions.

    Joining on the plain keys would put the final aggregation in the join's stage, and such a stage is never split.
    A struct join key forces an extra shuffle of the totals, which is cheap because they have one row per key.
    """
    keyed_totals = (
        totals.withColumn("_group", F.struct(*keys)).drop(*keys).hint("shuffle_hash")
    )
    return (
        df.withColumn("_group", F.struct(*keys))
        .join(keyed_totals, "_group", how)
        .drop("_group")
    )


def share_of_group_total(value_col: str, *group_cols: str) -> Column:
    """Return ``value_col`` as a fraction of its group's total. Intended for already aggregated DataFrames."""
    return F.try_divide(
        value_col, F.sum(value_col).over(Window.partitionBy(*group_cols))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    Spark also applies the limit before the shuffle, so no single task receives all rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
