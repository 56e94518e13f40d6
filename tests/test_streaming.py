"""Test that live tables produce the same results regardless of batching, event order or restarts."""

import os
from concurrent.futures import ALL_COMPLETED
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import edge_case_log, edge_case_users
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_delivery_rows,
    event,
    create_df,
    get_file_mtimes,
    unreadable,
    write_landing,
    write_tables,
)
from viewtrail import Lake, schemas, session
from viewtrail.functions.clock import DAY
from viewtrail.plans.loading import merge_resent_events
from viewtrail.queries import streams
from viewtrail.queries.cleaning import ENRICH_LOG_SQL
from viewtrail.sources.stored import HistoryTable, KeyedTable
from viewtrail.streaming import ingest
from viewtrail.streaming.base import read_log_stream
from viewtrail.streaming.counters import HourlyUsage, TrendingItems, UserTotals
from viewtrail.streaming.matching import DistinctEvents, FailedStarts
from viewtrail.streaming.sessions import PairedSessions, Visits

LIVE_TABLES = {
    HourlyUsage: streams.STREAM_HOURLY_USAGE_SQL,
    UserTotals: streams.STREAM_USER_TOTALS_SQL,
    TrendingItems: streams.STREAM_TRENDING_ITEMS_SQL,
    DistinctEvents: streams.STREAM_DISTINCT_EVENTS_SQL,
    FailedStarts: streams.STREAM_FAILED_STARTS_SQL,
    PairedSessions: streams.STREAM_PAIRED_SESSIONS_SQL,
    Visits: streams.STREAM_VISITS_SQL,
}


class MicroBatchSource:
    """A file stream source that emits each delivery as one micro-batch."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self._spark, self._folder = spark, folder

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self._folder.iterdir()))
            pq.write_table(
                to_arrow_table(rows, schemas.LOG_SCHEMA),
                self._folder / f"{file_index}.parquet",
            )
        return read_log_stream(self._spark, str(self._folder), maxFilesPerTrigger=1)


@pytest.fixture
def feed(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "feed")


@pytest.mark.usefixtures("large_scale_plans")
@pytest.mark.parametrize("kind", LIVE_TABLES)
def test_result_matches_sql_after_out_of_order_batches_and_crash(
    spark, feed, tmp_path, kind
):
    class CrashesAfterWriting(kind):
        def apply(self, batch, label):
            super().apply(batch, label)
            raise RuntimeError("made-up crash")

    rows = edge_case_log(seed=5)
    folder = str(tmp_path / "table")
    kind(spark, folder).catch_up(feed.deliver(rows[0::3]))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashesAfterWriting(spark, folder).catch_up(feed.deliver(rows[1::3]))
    result = kind(spark, folder).catch_up(feed.deliver(rows[2::3]))
    assert_matches_sql(
        result, LIVE_TABLES[kind], write_tables(tmp_path / "all", lake_log=rows)
    )


FIRST_BATCH = [
    event("completed", "StartChannel", 0, "7"),
    event("broken", "StartChannel", 0, "7"),
    event("broken", "StopChannel", 50, "7"),
    event("overnight", "PlayVOD", DAY - 10, "7"),
]
LATE_BATCH = [
    event("completed", "StopChannel", 50, "7", played=50),
    event("broken", "GetDRMKeyFailed", 20, "7"),
    event("overnight", "StopVOD", DAY + 10, "7"),
    FIRST_BATCH[1],
]
# The folders that each live table writes to in a batch.
WRITES = {
    HourlyUsage: ["partials", "hours"],
    UserTotals: ["users"],
    TrendingItems: ["slots", "charts"],
    DistinctEvents: ["events"],
    FailedStarts: ["signals", "alerts"],
    PairedSessions: ["sessions", "edges", "events"],
    Visits: ["visits", "fragments"],
}


@pytest.mark.parametrize(
    "kind, failing", [(kind, name) for kind, names in WRITES.items() for name in names]
)
def test_recovers_from_partial_write_failure(
    spark, feed, tmp_path, monkeypatch, kind, failing
):
    def inject_failure(write):
        def wrapper(store, *args):
            if Path(store.folder).name == failing:
                raise RuntimeError("made-up crash")
            write(store, *args)

        return wrapper

    folder = tmp_path / "table"
    kind(spark, str(folder)).catch_up(feed.deliver(FIRST_BATCH))
    assert {path.name for path in folder.iterdir()} == {"_progress", *WRITES[kind]}
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(HistoryTable, "record", inject_failure(HistoryTable.record))
        patch.setattr(KeyedTable, "upsert", inject_failure(KeyedTable.upsert))
        patch.setattr(session, "FIRST_EXCEPTION", ALL_COMPLETED)
        kind(spark, str(folder)).catch_up(feed.deliver(LATE_BATCH))
    result = kind(spark, str(folder)).catch_up(feed.deliver())
    assert_matches_sql(
        result,
        LIVE_TABLES[kind],
        write_tables(tmp_path / "all", lake_log=FIRST_BATCH + LATE_BATCH),
    )


@pytest.mark.parametrize("kind", [PairedSessions, Visits])
def test_batch_does_not_read_or_rewrite_unaffected_weeks(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path / "table"))
    event_names = ["StopChannel", "StartChannel"]
    history = [
        event("completed", event_names[step % 2], -1200 * step)
        for step in range(1, 2000)
    ]
    table.apply(table.prepare(create_df(spark, history)), "batch-0")
    before = get_file_mtimes(table.folder)
    with unreadable(Path(table.folder).rglob("*.parquet")):
        table.apply(table.prepare(create_df(spark, LATE_BATCH)), "batch-1")
    new_files = [
        path
        for path in get_file_mtimes(table.folder).keys() - before.keys()
        if path.suffix == ".parquet"
    ]
    assert sum(pq.read_metadata(path).num_rows for path in new_files) <= 3 * len(
        LATE_BATCH
    )
    assert_matches_sql(
        table.read(),
        LIVE_TABLES[kind],
        write_tables(tmp_path / "all", lake_log=history + LATE_BATCH),
    )


def test_live_table_processes_appends_but_rejects_rebuilt_log(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    table = Visits(spark, str(tmp_path / "table"))
    for mode in ("overwrite", "append"):
        lake.write_events(create_df(spark, FIRST_BATCH[:1]), lake.log_name, mode)
        table.follow(lake).awaitTermination()
    lake.write_events(create_df(spark, FIRST_BATCH[:1]), lake.log_name)
    with pytest.raises(ValueError, match="rebuilt"):
        table.follow(lake)
    assert_same_rows(table.read().select("event_count"), [(2,)])


def test_late_events_complete_then_invalidate_multi_day_session(spark, feed, tmp_path):
    table = PairedSessions(spark, str(tmp_path / "table"))
    events = feed.deliver(
        [event("u", "StopChannel", 30 * DAY)], [event("u", "StartChannel", 0)]
    )
    assert_same_rows(table.catch_up(events).select("session_sec"), [(30 * DAY,)])
    assert table.catch_up(feed.deliver([event("u", "Standby", 10 * DAY)])).isEmpty()
    table.compact()
    assert table.read().isEmpty()


def test_late_event_merges_two_visits(spark, feed, tmp_path):
    table = Visits(spark, str(tmp_path / "table"))
    assert (
        table.catch_up(
            feed.deliver([event("u", "a", -1800), event("u", "b", 1800)])
        ).count()
        == 2
    )
    assert_same_rows(
        table.catch_up(feed.deliver([event("u", "c", 0)])).select("event_count"), [(3,)]
    )


def test_landing_files_are_ingested_exactly_once(spark, odd_folder, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    users = create_df(spark, edge_case_users(), schemas.USERS_SCHEMA)
    landing = write_landing(tmp_path / "landing", odd_folder, names=[])
    ingest.ingest_new_log_files(landing, lake, users)
    assert lake.log().isEmpty() and lake.enriched().isEmpty()

    write_landing(landing, odd_folder, names=["log_b.txt", "Log_a.txt", "notes.txt"])
    ingest.ingest_new_log_files(landing, lake, users)

    # Simulate an interrupted load by writing an orphan data file that no batch has committed.
    pq.write_table(
        to_arrow_table([event("orphan", "e", 0)], schemas.LOG_SCHEMA),
        Path(lake.path("log")) / "part-9.parquet",
    )
    write_landing(landing, odd_folder, names=["log_a.txt", "log c+1%.txt"])
    os.utime(Path(landing) / "log_a.txt", (1e9, 1e9))
    ingest.ingest_new_log_files(landing, lake, users, maxFilesPerTrigger=1)

    before = get_file_mtimes(lake.root)
    ingest.ingest_new_log_files(landing, lake, users)
    assert get_file_mtimes(lake.root) == before

    expected = write_tables(
        tmp_path / "all",
        lake_log=read_delivery_rows(odd_folder),
        lake_users=edge_case_users(),
    )
    assert_same_rows(lake.log(), read_delivery_rows(odd_folder))
    assert_matches_sql(lake.enriched(), ENRICH_LOG_SQL, expected)
    assert_same_rows(
        ingest.summarize_ingested_files(lake).select("file_name"),
        [("log_a.txt",), ("log_b.txt",), ("log c+1%.txt",)],
    )
    with pytest.raises(ValueError, match="fed by a stream"):
        merge_resent_events(create_df(spark, [], schemas.LOG_LINES_SCHEMA), lake)


def test_streaming_ingest_rejects_batch_written_log(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.write(create_df(spark, [event("u", "e", 0)]), lake.log_name)
    with pytest.raises(ValueError, match="written by a batch job"):
        ingest.ingest_new_log_files(str(tmp_path), lake)
