"""Weekly partitioning and date filters that limit reads to the dates affected by new data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.clock import to_calendar_date, week_start

WEEK_COLUMN = "week"
MAX_DATE_RANGES = 32
_WRITERS_PER_WEEK = 16


def repartition_by_week(
    df: DataFrame, timestamp_col: str, *partition_cols: str
) -> DataFrame:
    """``rows`` with their `WEEK`, ready to be written partitioned by it and any further ``partitions``.

    Every week is spread over a few writers, and Spark adds more until files have a good size. A stray week
    from a wrong clock thus gets a few files, not one per task. Within a file, rows are sorted by ``time``.
    """
    return (
        df.withColumns(
            {
                WEEK_COLUMN: week_start(timestamp_col),
                "_writer": F.spark_partition_id() % _WRITERS_PER_WEEK,
            }
        )
        .hint("rebalance", WEEK_COLUMN, "_writer")
        .drop("_writer")
        .sortWithinPartitions(WEEK_COLUMN, *partition_cols, timestamp_col)
    )


@dataclass(frozen=True)
class DateFilter:
    """Dates to read, as epoch days and their week starts (Mondays). A week of None matches null timestamps."""

    numbers: tuple[int, ...]
    weeks: frozenset[str | None]

    @classmethod
    def of(cls, df: DataFrame, timestamp_col: str, margin_days: int = 0) -> DateFilter:
        """Build a filter from the dates in ``timestamp_col``, padded by ``margin_days`` on each side.

        The collected result is bounded by the number of distinct dates, not by the row count.
        """
        offset = F.explode(F.sequence(F.lit(-margin_days), F.lit(margin_days))).alias(
            "offset"
        )
        day = F.date_add("day", "offset")
        date_rows = (
            df.select(to_calendar_date(timestamp_col).alias("day"))
            .distinct()
            .select("day", offset)
            .select(
                F.unix_date(day).alias("number"),
                week_start(day).cast("string").alias("week"),
            )
            .collect()
        )
        epoch_days = sorted({row.number for row in date_rows} - {None})
        return cls(tuple(epoch_days), frozenset(row.week for row in date_rows))

    def in_weeks(self) -> Column:
        """Return a partition filter on `WEEK_COLUMN` for the weeks containing these dates."""
        week_starts = [F.lit(week).cast("date") for week in sorted(self.weeks - {None})]
        return F.col(WEEK_COLUMN).isin(week_starts) | (
            F.col(WEEK_COLUMN).isNull() & F.lit(None in self.weeks)
        )

    def spans(self) -> list[tuple[int, int]]:
        """Return at most `MAX_DATE_RANGES` ranges covering all dates, merging the closest ranges if needed."""
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(self.numbers)
            if next_day - prev_day > 1
        ]
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DATE_RANGES - 1]
        )
        bounds = [
            *self.numbers[:1],
            *(day for gap in largest_gaps for day in gap),
            *self.numbers[-1:],
        ]
        return list(zip(bounds[::2], bounds[1::2]))

    def may_touch(self, start_col: str, end_col: str | None = None) -> Column:
        """Return a predicate for rows whose timestamp or interval overlaps these dates; it may match extra rows."""
        predicates = [
            (to_calendar_date(start_col) <= F.date_from_unix_date(F.lit(last_day)))
            & (
                to_calendar_date(end_col or start_col)
                >= F.date_from_unix_date(F.lit(first_day))
            )
            for first_day, last_day in self.spans()
        ]
        return reduce(
            lambda a, b: a | b,
            predicates,
            F.col(start_col).isNull() & F.lit(None in self.weeks),
        )
