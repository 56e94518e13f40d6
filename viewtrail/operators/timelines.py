"""Skew-resistant ordered window functions over each user's events.

``Window.partitionBy("userid")`` sorts all rows of a user in one task, and adaptive query execution cannot
split it. This module range-partitions each hot key's timeline into slices, using sampled rows as boundaries.
Windows run per slice, and values needed across slice boundaries come from small broadcast tables:

* the row after the end of a slice is the next slice's boundary row;
* running aggregates start from the totals of the preceding (or following) slices.

Boundaries compare whole rows, so they also separate events with equal or null timestamps. Only identical rows
cannot be separated; heavily duplicated rows ("hot duplicates") are counted instead of sorted. All results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.operators.relational import null_safe_join
from viewtrail.operators.skew import HOT_SLICES, sample_hot_keys
from viewtrail.schemas import EVENT_ORDER
from viewtrail.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

_NEXT_CUT_COLUMN = "_next_cut"
_COPIES_PER_CHUNK = 10_000


class _RunningAggregate(NamedTuple):
    """A running ``aggregate`` of ``value``, its sort ``direction``, and how to ``combine`` results across slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]


@dataclass(frozen=True)
class Timelines:
    """Per-key timelines split into slices, with methods that add window columns.

    A position is a struct of the order columns. ``rows`` keeps one copy of each hot duplicate, and
    ``spare_copies`` holds the remaining copies.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot_keys: DataFrame | None = None
    spare_copies: DataFrame | None = None

    @classmethod
    def of(
        cls,
        events: DataFrame,
        keys: Sequence[str] = ("userid",),
        order: Sequence[str] = EVENT_ORDER,
    ) -> Timelines:
        """Build one timeline per key from the ``keys`` and ``order`` columns of ``events``, ascending, nulls first."""
        keys, order = tuple(keys), tuple(name for name in order if name not in keys)
        df = events.select(*keys, *order)
        position = F.struct(*order)

        hot_keys = sample_hot_keys(
            df, keys, F.sort_array(F.collect_list(position)).alias("_cuts")
        )
        if hot_keys is None:
            return cls(df.withColumn(SLICE_COLUMN, F.lit(0)), keys, order)

        # A hot duplicate is a row sampled often enough to reach the hot key threshold on its own.
        repeated_bounds = F.filter(
            "_cuts",
            lambda bound, index: bound == F.get("_cuts", index + HOT_SLICES - 1),
        )
        bound_counts, repeated_counts = zip(
            *hot_keys.select(F.size("_cuts"), F.size(repeated_bounds)).collect()
        )
        extra_duplicates = None
        if any(repeated_counts):
            hot_duplicates = hot_keys.select(
                *keys, F.inline(F.array_distinct(repeated_bounds))
            )
            num_partitions = min(
                HOT_SLICES * sum(repeated_counts),
                get_shuffle_partitions(df.sparkSession),
            )
            df, extra_duplicates = _split_hot_duplicates(
                df, hot_duplicates, num_partitions
            )
        df = null_safe_join(
            df, F.broadcast(hot_keys.select(*keys, "_cuts")), keys, "left"
        )
        df = _assign_slices(df, position, max(bound_counts))
        return cls(df, keys, order, hot_keys.select(*keys), extra_duplicates)

    @property
    def position(self) -> Column:
        """The row's sort key within its timeline, as a struct of the order columns."""
        return F.struct(*self.order)

    def following(self, *fields: str) -> Timelines:
        """Add a ``next`` struct with the given order columns of the next row; its fields are null on the last row."""
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        lead_sql = (
            "lead({0})"
            if self.hot_keys is None
            else f"lead({{0}}, 1, {_NEXT_CUT_COLUMN}.{{0}})"
        )
        next_row = F.struct(
            *(
                F.expr(lead_sql.format(name)).over(slice_window).alias(name)
                for name in fields
            )
        )
        return replace(self, rows=self.rows.withColumn("next", next_row))

    def latest(self, **conditions: Column) -> Timelines:
        """For each condition, add the position of the last matching row at or before the current row."""
        return self.nearest(latest=conditions, upcoming={})

    def upcoming(self, **conditions: Column) -> Timelines:
        """For each condition, add the position of the first matching row at or after the current row."""
        return self.nearest(latest={}, upcoming=conditions)

    def nearest(
        self, latest: Mapping[str, Column], upcoming: Mapping[str, Column]
    ) -> Timelines:
        """Compute both `latest` and `upcoming` in a single pass over the hot keys."""
        backward = {
            name: _RunningAggregate(
                F.when(cond, self.position), F.max, F.greatest, F.asc
            )
            for name, cond in latest.items()
        }
        forward = {
            name: _RunningAggregate(F.when(cond, self.position), F.min, F.least, F.desc)
            for name, cond in upcoming.items()
        }
        return self._running(backward | forward)

    def numbered(self, name: str) -> Timelines:
        """Add a 1-based row number within each timeline."""
        return self._running(
            {
                name: _RunningAggregate(
                    F.lit(1),
                    F.sum,
                    lambda row_num, offset: row_num + F.zeroifnull(offset),
                    F.asc,
                )
            }
        )

    def condensed(self, df: DataFrame, order: Sequence[str]) -> Timelines:
        """Reuse these slices for an aggregated ``df``, whose `SLICE_COLUMN` must be non-decreasing along ``order``."""
        return Timelines(df, self.keys, tuple(order), self.hot_keys)

    def _running(self, aggregates: Mapping[str, _RunningAggregate]) -> Timelines:
        slice_keys = [*self.keys, SLICE_COLUMN]
        running_window = Window.partitionBy(*slice_keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_aggregates = {
            name: aggregate(value).over(
                running_window.orderBy(*map(direction, self.order))
            )
            for name, (value, aggregate, _, direction) in aggregates.items()
        }
        df = self.rows.withColumns(slice_aggregates)
        if self.hot_keys is None:
            return replace(self, rows=df)

        preceding_slices = Window.partitionBy(*self.keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_exprs = [
            aggregate(aggregate(value))
            .over(preceding_slices.orderBy(direction(SLICE_COLUMN)))
            .alias(f"_carried_{name}")
            for name, (value, aggregate, _, direction) in aggregates.items()
        ]
        # The broadcast has one row per slice of a hot key, so it is bounded by the size of the boundary sample.
        hot_rows = null_safe_join(
            self.rows, F.broadcast(self.hot_keys), self.keys, "left_semi"
        )
        prefix_totals = F.broadcast(hot_rows.groupBy(*slice_keys).agg(*prefix_exprs))
        df = (
            null_safe_join(df, prefix_totals, slice_keys, "left")
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
                    for name, agg in aggregates.items()
                }
            )
            .drop(*(f"_carried_{name}" for name in aggregates))
        )
        return replace(self, rows=df)


def with_next_event(
    log: DataFrame, *fields: str, keys: Sequence[str] = ("userid",)
) -> DataFrame:
    """Return every row of ``log`` with a ``next`` struct holding ``fields`` of the next event for the same key."""
    timelines = Timelines.of(log, keys).following(*fields)
    df = timelines.rows.drop(SLICE_COLUMN, _NEXT_CUT_COLUMN)
    if timelines.spare_copies is None:
        return df
    return df.unionByName(timelines.spare_copies.withColumn("next", F.struct(*fields)))


def with_global_rank(df: DataFrame, score_col: str, id_col: str) -> DataFrame:
    """Add the 1-based rank ``place`` in parallel, ordered by descending ``score_col``, then the unique ``id_col``."""
    order = ["_behind", id_col, *(column for column in df.columns if column != id_col)]
    single_key_df = df.withColumns({"_all": F.lit(0), "_behind": -F.col(score_col)})
    return (
        Timelines.of(single_key_df, ["_all"], order)
        .numbered("place")
        .rows.select(*df.columns, "place")
    )


def _assign_slices(df: DataFrame, position: Column, max_bounds: int) -> DataFrame:
    """Assign each row a slice index by binary search over the boundaries in ``_cuts``.

    The search is unrolled into plain projections rather than a lambda. That keeps it in the generated
    code of the join, where the array is a pointer into the broadcast table and is never copied.
    """
    df = df.withColumns(
        {
            SLICE_COLUMN: F.lit(0),
            "_position": F.when(F.col("_cuts").isNotNull(), position),
        }
    )
    for bit in reversed(range(max_bounds.bit_length())):
        candidate = F.col(SLICE_COLUMN) + (1 << bit)
        meets_lower_bound = F.get("_cuts", candidate - 1) <= F.col("_position")
        df = df.withColumn(
            SLICE_COLUMN,
            F.when(meets_lower_bound, candidate).otherwise(F.col(SLICE_COLUMN)),
        )
    df = df.withColumn(_NEXT_CUT_COLUMN, F.get("_cuts", F.col(SLICE_COLUMN))).drop(
        "_cuts", "_position"
    )
    # For a join or filter on the slice, Spark would inline the search, tripling the expression size at every step.
    # The generator acts as an optimization barrier.
    return df.withColumn(SLICE_COLUMN, F.explode(F.array(SLICE_COLUMN)))


def _split_hot_duplicates(
    df: DataFrame, hot_duplicates: DataFrame, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the rows of ``df`` that appear in ``hot_duplicates``; return the result and the removed copies."""
    columns = df.columns

    def explode_copy_ids(step: int, span: Column | int) -> Column:
        return F.explode(
            F.sequence(
                "_copy", F.least("count", F.col("_copy") + span - 1), F.lit(step)
            )
        )

    deduplicated = null_safe_join(
        df, F.broadcast(hot_duplicates), columns, "left_anti"
    ).unionByName(hot_duplicates)
    # Regenerate copies 2 to `count` in chunks, interleaved across tasks.
    extra_duplicates = (
        null_safe_join(df, F.broadcast(hot_duplicates), columns, "left_semi")
        .groupBy(*columns)
        .agg(F.count("*").alias("count"), F.lit(2).alias("_copy"))
        .withColumn(
            "_copy",
            explode_copy_ids(
                _COPIES_PER_CHUNK, span=num_partitions * _COPIES_PER_CHUNK
            ),
        )
        .repartition(num_partitions, "_copy")
        .withColumn(
            "_copy",
            explode_copy_ids(num_partitions * _COPIES_PER_CHUNK, span=F.col("count")),
        )
        .withColumn("_copy", explode_copy_ids(1, span=_COPIES_PER_CHUNK))
        .select(*columns)
    )
    return deduplicated, extra_duplicates
