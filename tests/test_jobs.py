"""Tests for batch job correctness, idempotency and crash recovery."""

import math
import uuid
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.odd_tables import as_line
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    reference_clean,
    reference_decode,
    read_delivery_rows,
    event,
    create_df,
    read_rows,
    collect_rows,
    run_sql,
    get_file_mtimes,
    unreadable,
    write_landing,
    write_tables,
)
from viewtrail import Lake, schemas
from viewtrail.functions.clock import DAY
from viewtrail.plans import incremental, loading
from viewtrail.queries import jobs
from viewtrail.queries.behavior import BEHAVIOR_SEGMENT_SQL, CLASSIFY_SERVICE_SQL
from viewtrail.queries.cleaning import CLEAN_USERS_SQL, ENRICH_LOG_SQL
from viewtrail.sources.stored import HistoryTable, KeyedTable
from viewtrail.sources.tables import Tables

DAILY_USAGE_SQL = f"""
SELECT sessiontimestamp::DATE, service, count(*), count(DISTINCT userid), sum(realtimeplaying)
FROM ({CLASSIFY_SERVICE_SQL}) WHERE sessiontimestamp IS NOT NULL GROUP BY ALL
"""


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def write_tables_with_delivery(folder, output_folder):
    """Write tables that combine the log in ``folder`` with its cleaned delivery."""
    log_rows = read_rows(folder, "lake_log") + read_delivery_rows(folder)
    return write_tables(
        output_folder, lake_log=log_rows, lake_users=read_rows(folder, "lake_users")
    )


@pytest.fixture(scope="module")
def cleaned_folder(odd_folder, tmp_path_factory):
    """Write reference lake tables from the edge-case delivery, cleaned without Spark."""
    users = collect_rows(run_sql(CLEAN_USERS_SQL, odd_folder))
    return write_tables(
        tmp_path_factory.mktemp("cleaned"),
        lake_log=read_delivery_rows(odd_folder),
        lake_users=users,
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def test_build_lake_overwrites_all_datasets(lake, odd_folder, cleaned_folder, tmp_path):
    for _ in range(2):
        loading.build_lake(write_landing(tmp_path / "landing", odd_folder), lake)
    assert_same_rows(lake.log(), read_rows(cleaned_folder, "lake_log"))
    assert_same_rows(lake.users(), read_rows(cleaned_folder, "lake_users"))
    assert_matches_sql(lake.enriched(), ENRICH_LOG_SQL, cleaned_folder)

    loading.build_lake(write_landing(tmp_path / "no-logs", odd_folder, names=[]), lake)
    assert (
        lake.log().isEmpty()
        and lake.enriched().isEmpty()
        and not lake.users().isEmpty()
    )


def test_build_lake_with_missing_export_fails_without_writing(lake, tmp_path):
    with pytest.raises(AnalysisException):
        loading.build_lake(str(tmp_path), lake)
    assert not Path(lake.root).exists()


def reference_reject_reason(record, row):
    if record is None:
        return "unreadable"
    for reason, is_missing in {
        "no_user": not row[0],
        "no_event": not row[3],
        "bad_time": row[6] is None,
    }.items():
        if is_missing:
            return reason
    try:
        is_valid_play_time = (
            0 <= float((record[5] or "").strip(" ").replace(",", ".") or 0) < math.inf
        )
    except ValueError:
        is_valid_play_time = False
    return None if is_valid_play_time else "bad_play_time"


def test_every_record_is_accepted_or_quarantined(spark, lake, folder):
    accepted, rejected = [], []
    for file_name, line_no, line in collect_rows(Tables(spark, folder).log_lines):
        for record_no, (record, row) in enumerate(
            zip(reference_decode(line) or [None], reference_clean([line])), 1
        ):
            if reason := reference_reject_reason(record, row):
                rejected.append((file_name, line_no, record_no, reason, line))
            else:
                accepted.append(row)
    loading.quarantine_log_records(Tables(spark, folder).log_lines, lake)
    assert_same_rows(lake.read(loading.ACCEPTED, schemas.LOG_SCHEMA), accepted)
    assert_same_rows(jobs.quarantine_log_records(spark, folder), rejected)


def test_merge_inserts_each_new_event_once(spark, folder):
    existing_rows = read_rows(folder, "lake_log")
    new_rows = set(read_delivery_rows(folder)) - set(existing_rows)
    expected = [(*row, "stored") for row in existing_rows] + [
        (*row, "inserted") for row in new_rows
    ]
    assert_same_rows(jobs.merge_resent_events(spark, folder), expected)


@pytest.mark.usefixtures("large_scale_plans")
def test_merge_completes_partial_load_and_is_idempotent(spark, lake, odd_folder):
    tables = Tables(spark, odd_folder)
    existing_rows = read_rows(odd_folder, "lake_log")
    lake.write(tables.log, lake.log_name)
    for lines_df in (
        tables.log_lines.filter("file_name = 'log_a.txt'"),
        tables.log_lines,
        tables.log_lines,
    ):
        loading.merge_resent_events(lines_df, lake)
    assert_same_rows(
        lake.log(),
        existing_rows + list(set(read_delivery_rows(odd_folder)) - set(existing_rows)),
    )


def test_registry_upsert_is_idempotent(spark, odd_folder, tmp_path):
    tables = Tables(spark, odd_folder)
    registry = incremental.Registry(tables.lake, str(tmp_path))
    for _ in range(2):
        registry.initialize()
        registry.upsert(tables.registry_lines)
    expected = run_sql(
        f"SELECT userid, device_type, days FROM ({jobs.UPSERT_REGISTRY_SQL})",
        odd_folder,
    )
    assert_same_rows(registry.read().select(*schemas.USERS_SCHEMA.names), expected)
    assert_same_rows(
        registry.read().select("outcome").distinct(), [("unchanged",), ("absent",)]
    )


def test_restated_usage_matches_full_rebuild(spark, folder, tmp_path):
    affected_dates = {row[6].date() for row in read_delivery_rows(folder) if row[6]}
    rebuilt_rows = collect_rows(
        run_sql(DAILY_USAGE_SQL, write_tables_with_delivery(folder, tmp_path))
    )
    assert_same_rows(
        jobs.restate_daily_usage(spark, folder),
        [(*row, row[0] in affected_dates) for row in rebuilt_rows],
    )


def test_restate_is_idempotent_and_skips_unaffected_partitions(
    spark, lake, tmp_path, monkeypatch
):
    def create_delivery(*rows):
        return create_df(
            spark, [("log", 1, as_line(row)) for row in rows], schemas.LOG_LINES_SCHEMA
        )

    lake.write(
        create_df(
            spark, [event("a", "PlayVOD", 0, played=1), event("a", "PlayVOD", DAY)]
        ),
        lake.log_name,
    )
    daily_usage = incremental.DailyUsage(lake, str(tmp_path / "usage"))
    daily_usage.initialize()
    mtimes_before = get_file_mtimes(tmp_path / "usage/daily/event_date=2024-01-02")

    late_df = create_delivery(
        event("a", "PlayVOD", 5, played=2), event("b", "PlayVOD", 5, played=4)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(incremental, "replace_partitions", stop)
        daily_usage.restate(late_df, "monday")
    daily_usage.initialize()
    daily_usage.restate(late_df, "monday")
    daily_usage.restate(create_delivery(event("b", "PlayVOD", 9, played=8)), "tuesday")
    daily_usage.restate(late_df, "monday")

    assert_same_rows(
        daily_usage.read().drop("event_date"),
        [("VOD", 4, 2, 15.0, True), ("VOD", 1, 1, 0.0, False)],
    )
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "usage/daily/event_date=2024-01-02")
        == mtimes_before
    )


def test_upserted_segments_match_full_rebuild(spark, folder, tmp_path):
    affected_users = {row[0] for row in read_delivery_rows(folder)}
    previous_segments = dict(
        collect_rows(
            run_sql(f"SELECT userid, segment FROM ({BEHAVIOR_SEGMENT_SQL})", folder)
        )
    )
    result_df = jobs.upsert_behavior_segments(spark, folder)
    sql = f"SELECT {', '.join(result_df.columns[:-2])} FROM ({BEHAVIOR_SEGMENT_SQL})"
    rebuilt_rows = collect_rows(
        run_sql(sql, write_tables_with_delivery(folder, tmp_path))
    )
    assert_same_rows(
        result_df,
        [
            (*row, previous_segments.get(row[0]), row[0] in affected_users)
            for row in rebuilt_rows
        ],
    )


@pytest.mark.usefixtures("large_scale_plans")
def test_segment_upsert_handles_crash_and_replayed_deliveries(
    spark, odd_folder, tmp_path, monkeypatch
):
    tables = Tables(spark, odd_folder)
    is_first = F.col("file_name") == "log_a.txt"
    segments = incremental.BehaviorSegments(tables.lake, str(tmp_path / "segments"))
    segments.initialize()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", stop)
        segments.upsert(tables.log_lines.filter(is_first), "first")
    segments.upsert(tables.log_lines.filter(is_first), "first")
    segments.upsert(tables.log_lines.filter(~is_first), "second")
    segments.upsert(tables.log_lines.filter(is_first), "first")
    result_df = segments.read().drop("previous_segment", "delivery")
    assert_matches_sql(
        result_df,
        BEHAVIOR_SEGMENT_SQL,
        write_tables_with_delivery(odd_folder, tmp_path / "all"),
    )


def test_segment_upsert_reads_only_affected_weeks_and_pairs_events_across_weeks(
    spark, lake, tmp_path
):
    existing_rows = [
        event("completed", "StartChannel", -20, played=7),
        event("opened", "StopChannel", 7 * DAY),
    ]
    existing_rows += [
        event("broken", "PlayVOD", -9 * DAY),
        event("broken", "StopVOD", 20 * DAY),
        event("broken", "e", None),
    ]
    late_rows = [
        event("completed", "StopChannel", 10),
        event("opened", "StartChannel", 20),
        event("broken", "Standby", 30),
    ]
    lake.write_events(create_df(spark, existing_rows), lake.log_name)
    lake.write(create_df(spark, [], schemas.USERS_SCHEMA), lake.users_name)
    segments = incremental.BehaviorSegments(lake, str(tmp_path / "segments"))
    segments.initialize()
    with unreadable(Path(lake.path(lake.log_name)).rglob("*.parquet")):
        segments.upsert(
            create_df(
                spark,
                [("log", 1, as_line(row)) for row in late_rows],
                schemas.LOG_LINES_SCHEMA,
            ),
            "monday",
        )
    rebuilt_folder = write_tables(tmp_path / "all", lake_log=existing_rows + late_rows)
    assert_matches_sql(
        segments.read().drop("previous_segment", "delivery"),
        BEHAVIOR_SEGMENT_SQL,
        rebuilt_folder,
    )


def test_failed_delivery_can_be_retried_out_of_order(
    spark, lake, tmp_path, monkeypatch
):
    lake.write(create_df(spark, [event("u", "e", 0)]), lake.log_name)
    lake.write(create_df(spark, [], schemas.USERS_SCHEMA), lake.users_name)
    segments = incremental.BehaviorSegments(lake, str(tmp_path / "segments"))
    segments.initialize()
    lines_df = create_df(
        spark, [("log", 1, as_line(event("u", "e", 1)))], schemas.LOG_LINES_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HistoryTable, "record", stop)
        segments.upsert(lines_df, "monday")
    for delivery_id in ("tuesday", "monday"):
        segments.upsert(lines_df, delivery_id)
    assert_same_rows(segments.read().select("total_events"), [(3,)])


def test_segment_upsert_rejects_delivery_already_merged_into_lake(
    spark, lake, tmp_path
):
    lake.write(create_df(spark, [event("u", "e", 0)]), lake.log_name)
    lake.write(create_df(spark, [], schemas.USERS_SCHEMA), lake.users_name)
    segments = incremental.BehaviorSegments(lake, str(tmp_path / "segments"))
    segments.initialize()
    lines_df = create_df(
        spark, [("log", 1, as_line(event("u", "e", 1)))], schemas.LOG_LINES_SCHEMA
    )
    loading.merge_resent_events(lines_df, lake)
    with pytest.raises(ValueError, match="not initialised from the lake's log"):
        segments.upsert(lines_df, "first")
