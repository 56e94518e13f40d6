"""Event-level transformations: service labels, date parts, and pairing of start and stop events into sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.functions import clock
from viewtrail.functions.labels import first_matching_label, service_of
from viewtrail.operators.relational import filter_not_null
from viewtrail.operators.timelines import with_next_event
from viewtrail.rules import DEFAULT_RULES, SESSION_KINDS, Rules, SessionKind

LABEL_COLUMNS = ("service", "hour", "weekday", "month")
PAIR_COLUMNS = (
    "next_event",
    "next_ts",
    *(kind.column for kind in SESSION_KINDS),
    "session_sec",
)


def filter_attributable_events(log: DataFrame) -> DataFrame:
    """Keep events with a non-null user and timestamp, which can be placed on a user's timeline."""
    return filter_not_null(log, "userid", "sessiontimestamp")


def classify_service(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ``service`` of each event."""
    return log.withColumn("service", service_of(rules))


def base_svc(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``service``, ``hour``, ``weekday`` (Monday is 0) and ``month`` to each event."""
    date_parts = {"hour": F.hour, "weekday": F.weekday, "month": F.month}
    return classify_service(log, rules).withColumns(
        {name: extract("sessiontimestamp") for name, extract in date_parts.items()}
    )


def pair_events(log: DataFrame, keys: Sequence[str] = ("userid",)) -> DataFrame:
    """Add the `PAIR_COLUMNS`: each user's next event and the duration of the session it closes, if any.

    The duration is stored on the session's opening row. The closing event must immediately follow it, but items
    need not match and the time gap is unbounded. ``session_sec`` falls back to the reported play time.
    """
    paired = with_next_event(log, "event", "sessiontimestamp", keys=keys).withColumns(
        pair_columns()
    )
    return paired.select(
        *dict.fromkeys([*schemas.LOG_SCHEMA.names, *keys]), *PAIR_COLUMNS
    )


def pair_columns() -> dict[str, Column]:
    """Build the `PAIR_COLUMNS` expressions from a row and its ``next`` struct."""
    duration = clock.seconds_between("sessiontimestamp", "next.sessiontimestamp").cast(
        "double"
    )
    duration_columns = {
        kind.column: F.when(_is_closed(kind), duration) for kind in SESSION_KINDS
    }
    return {
        "next_event": F.col("next.event"),
        "next_ts": F.col("next.sessiontimestamp"),
        **duration_columns,
        "session_sec": F.coalesce(*duration_columns.values(), "realtimeplaying"),
    }


def paired_log(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply `pair_events` and then `base_svc`. Labels are added last to keep them out of the shuffle."""
    return base_svc(pair_events(log), rules).select(
        *schemas.LOG_SCHEMA.names, *LABEL_COLUMNS, *PAIR_COLUMNS
    )


def session_columns() -> dict[str, Column]:
    """Build session expressions from a row and its ``next`` struct; ``service`` is null if they form no session."""
    return {
        "service": first_matching_label(
            {kind.service: _is_closed(kind) for kind in SESSION_KINDS}
        ),
        "start_ts": F.col("sessiontimestamp"),
        "end_ts": F.col("next.sessiontimestamp"),
        "session_sec": clock.seconds_between(
            "sessiontimestamp", "next.sessiontimestamp"
        ).cast("double"),
    }


def completed_sessions(log: DataFrame) -> DataFrame:
    """Return one row per completed session: ``userid, service, itemid, start_ts, end_ts, session_sec``."""
    # Rows with a null timestamp sort first and have no duration, so dropping them does not affect any session.
    paired = with_next_event(
        filter_not_null(log, "sessiontimestamp"), "event", "sessiontimestamp"
    )
    sessions = filter_not_null(paired.withColumns(session_columns()), "service")
    return sessions.select(
        "userid", "service", "itemid", "start_ts", "end_ts", "session_sec"
    )


def item_transitions(
    log: DataFrame, start_events: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per item start (``from_item``), with the item the user switched to next, if any.

    ``to_item`` is null if the user's next start is for the same item or is over ``rules.visit_gap_sec`` later.
    """
    starts = filter_not_null(filter_attributable_events(log), "itemid").filter(
        F.col("event").isin(*start_events)
    )
    is_same_visit = (
        clock.seconds_between("sessiontimestamp", "next.sessiontimestamp")
        <= rules.visit_gap_sec
    )
    is_transition = is_same_visit & (F.col("next.itemid") != F.col("itemid"))
    return with_next_event(starts, "itemid", "sessiontimestamp").select(
        "userid",
        F.col("itemid").alias("from_item"),
        F.when(is_transition, F.col("next.itemid")).alias("to_item"),
    )


def item_users(log: DataFrame, event: str) -> DataFrame:
    """Return the non-null ``userid`` and ``itemid`` pairs for the given event, without deduplicating."""
    return filter_not_null(
        log.filter(F.col("event") == event), "userid", "itemid"
    ).select("userid", "itemid")


def _is_closed(kind: SessionKind) -> Column:
    return F.col("event").isin(*kind.opening) & (F.col("next.event") == kind.closing)
