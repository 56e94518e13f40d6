"""Streaming tables of visits and viewing sessions, which late events can extend, merge, complete or invalidate.

Both are stored by user and day, and each batch recomputes only the user-days it affects. Visits and sessions that
span midnight are assembled at read time, so the cost of a batch does not grow with the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.functions.clock import to_calendar_date
from viewtrail.operators.events import filter_attributable_events, session_columns
from viewtrail.operators.relational import filter_not_null
from viewtrail.operators.skew import salted_join
from viewtrail.operators.timelines import Timelines
from viewtrail.operators.visits import merge_fragments, visit_fragments
from viewtrail.rules import DEFAULT_RULES, SESSION_KINDS, Rules
from viewtrail.session import cached, run_concurrently
from viewtrail.sources.stored import TOMBSTONE_COLUMN, HistoryTable, KeyedTable
from viewtrail.streaming.base import StreamingTable

_USER_DAY_KEYS = ["userid", "day"]


class Visits(StreamingTable):
    """All visits, including those still open. Events are stored only as half-hour aggregates."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(folder)
        schema = StructType.fromDDL(
            "userid string, day date, start_ts timestamp_ntz, end_ts timestamp_ntz, event_count bigint, play_sec double"
        )
        self._gap_sec = rules.visit_gap_sec
        self._fragments = HistoryTable(
            spark, self._path("fragments"), schema, "start_ts"
        )
        self._visits = KeyedTable(
            spark, self._path("visits"), schema, _USER_DAY_KEYS, compact_after=None
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_attributable_events(events).select(
            "userid", "sessiontimestamp", "realtimeplaying"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(
            visit_fragments(batch_df, self._gap_sec).withColumn(
                "day", to_calendar_date("start_ts")
            )
        ) as new_fragments:
            existing_fragments = self._fragments.around(new_fragments, label).join(
                new_fragments, _USER_DAY_KEYS, "left_semi"
            )
            visits = merge_fragments(
                new_fragments.unionByName(existing_fragments),
                self._gap_sec,
                keys=_USER_DAY_KEYS,
            )
            writes = [
                lambda: self._visits.upsert(visits, label),
                lambda: self._fragments.record(new_fragments, label),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def read(self) -> DataFrame:
        return merge_fragments(self._visits.read(), self._gap_sec).drop("visit_no")


class PairedSessions(StreamingTable):
    """All completed viewing sessions.

    Same-day sessions are keyed by their opening event. A new event affects only itself and the preceding event,
    so only sessions adjacent to a new event are upserted or deleted. A cross-day session can only run from the last
    event of one day to the first event of the user's next active day, so these boundary events are also stored.
    """

    _SESSION = ["userid", "service", "itemid", "start_ts", "end_ts", "session_sec"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        session_schema = StructType.fromDDL(
            "service string, start_ts timestamp_ntz, end_ts timestamp_ntz, session_sec double"
        )
        self._events = HistoryTable(
            spark, self._path("events"), schemas.LOG_SCHEMA, "sessiontimestamp"
        )
        self._edges = HistoryTable(
            spark, self._path("edges"), schemas.LOG_SCHEMA, "sessiontimestamp"
        )
        self._sessions = KeyedTable(
            spark,
            self._path("sessions"),
            StructType([*schemas.LOG_SCHEMA, *session_schema]),
            schemas.LOG_SCHEMA.names,
            compact_after=None,
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_attributable_events(events)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_events = _with_day(batch_df)
        existing_events = _with_day(self._events.around(batch_df, label))
        with cached(
            salted_join(
                existing_events,
                new_events.select(*_USER_DAY_KEYS).distinct(),
                _USER_DAY_KEYS,
                "left_semi",
            )
        ) as same_day_events:
            boundary_events = _get_daily_boundary_events(new_events).select(
                "userid", F.inline(F.array("first", "last"))
            )
            writes = [
                lambda: self._sessions.upsert(
                    _get_changed_sessions(new_events, same_day_events), label
                ),
                lambda: self._edges.record(boundary_events, label),
                lambda: self._events.record(batch_df, label),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def read(self) -> DataFrame:
        next_day_first_event = (
            F.lead("first")
            .over(Window.partitionBy("userid").orderBy("day"))
            .alias("next")
        )
        boundary_pairs = _get_daily_boundary_events(
            _with_day(self._edges.read())
        ).select("userid", "last.*", next_day_first_event)
        cross_day_sessions = filter_not_null(
            boundary_pairs.withColumns(session_columns()), "service"
        )
        return (
            self._sessions.read()
            .select(*self._SESSION)
            .unionByName(cross_day_sessions.select(*self._SESSION))
        )

    def compact(self) -> None:
        """Compact all changes into a single snapshot. Call this only while the stream is stopped."""
        self._sessions.compact()


def _with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", to_calendar_date("sessiontimestamp"))


def _get_daily_boundary_events(events: DataFrame) -> DataFrame:
    sort_key = F.struct(*schemas.EVENT_ORDER)
    return events.groupBy(*_USER_DAY_KEYS).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )


def _get_changed_sessions(
    new_events: DataFrame, existing_events: DataFrame
) -> DataFrame:
    events = new_events.withColumn("is_new", F.lit(True)).unionByName(
        existing_events.withColumn("is_new", F.lit(False))
    )
    timelines = Timelines.of(events, _USER_DAY_KEYS, [*schemas.EVENT_ORDER, "is_new"])
    is_opening_event = F.col("event").isin(
        [event for kind in SESSION_KINDS for event in kind.opening]
    )
    is_unpaired = F.col("service").isNull()
    return (
        timelines.following("event", "sessiontimestamp", "is_new")
        .rows.withColumns(session_columns())
        .filter(
            is_opening_event
            & F.when(F.col("is_new"), ~is_unpaired).otherwise(F.col("next.is_new"))
        )
        .withColumn(TOMBSTONE_COLUMN, is_unpaired)
    )
