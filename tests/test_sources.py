"""Tests for landing folders, the lake, warehouses and restart-safe table layouts."""

import uuid
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.odd_tables import edge_case_log
from tests.support import (
    assert_same_rows,
    event,
    get_executed_plan,
    create_df,
    read_rows,
    spark_settings,
    write_landing,
)
from viewtrail import Lake, schemas, session
from viewtrail.functions.clock import DAY
from viewtrail.sources import files, landing
from viewtrail.sources.days import MAX_DATE_RANGES, DateFilter
from viewtrail.sources.stored import TOMBSTONE_COLUMN, HistoryTable, KeyedTable

PAIR_SCHEMA = StructType().add("name", "string").add("amount", "long")


def inject_failure(df):
    return df.filter(F.raise_error("made-up failure").isNull())


def test_scans_only_files_with_log_prefix(spark, odd_folder, tmp_path):
    folder = write_landing(tmp_path, odd_folder)
    expected = [
        (name, line)
        for name, _, line in read_rows(odd_folder, "log_lines")
        if name.startswith("log")
    ]
    assert_same_rows(landing.scan_log_files(spark, folder), expected)


def test_scan_is_empty_without_log_files(spark, tmp_path):
    assert landing.scan_log_files(spark, str(tmp_path)).count() == 0


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for name in ("log_a", "log_b"):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 3001))
        )
    with spark_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = landing.scan_numbered_log_files(spark, str(tmp_path))
        assert_same_rows(
            lines,
            [(name, n, str(n)) for name in ("log_a", "log_b") for n in range(1, 3001)],
        )


def test_lake_round_trips_rows_and_respects_save_modes(spark, tmp_path):
    rows = edge_case_log(sittings=40)
    lake = Lake(spark, f"{tmp_path}/")
    log = create_df(spark, rows)
    lake.write(log.limit(0), "log")
    assert lake.log().columns == schemas.LOG_SCHEMA.names and lake.log().isEmpty()
    lake.write(log, "log")
    lake.write(log.limit(1), "log", "ignore")
    with pytest.raises(AnalysisException):
        lake.write(log, "log", "error")
    lake.write(log, "log", "append")
    assert_same_rows(Lake(spark, str(tmp_path)).log(), rows * 2)


@pytest.mark.parametrize("first_write", [Lake.write, Lake.write_events])
def test_unpartitioned_and_partitioned_logs_support_reads_and_appends(
    spark, tmp_path, first_write
):
    rows = [event("u", "e", offset) for offset in (None, 0, DAY, 40 * DAY)]
    lake = Lake(spark, str(tmp_path))
    first_write(lake, create_df(spark, rows[:1]), "log")
    date_filter = DateFilter.of(create_df(spark, rows[:2]), "sessiontimestamp")
    assert_same_rows(lake.log_around(date_filter), rows[:1])

    lake.write_events(create_df(spark, rows[1:]), "log", "append")
    assert_same_rows(lake.log(), rows)
    assert_same_rows(lake.log_around(date_filter), rows[:2])
    assert (
        "PartitionFilters: []" in get_executed_plan(lake.log_around(date_filter))
    ) == (first_write is Lake.write)


def test_append_uses_existing_partitioning(spark, tmp_path):
    rows = [event("u", "a", 0), event("v", "b", 40 * DAY), event("w", "c", None)]
    lake = Lake(spark, str(tmp_path))
    lake.write_events(create_df(spark, rows[:1]), "log")
    lake.write(create_df(spark, rows[:1]), "other", partition_by=["event", "userid"])
    for name in ("log", "other"):
        lake.write(create_df(spark, rows[1:]), name, "append")
        with pytest.raises(ValueError, match="partitioned by"):
            lake.write(create_df(spark, rows), name, "append", partition_by=["appname"])
        assert_same_rows(lake.read(name, schemas.LOG_SCHEMA), rows)


def test_overwriting_events_removes_stale_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rows = [event("u", "e", 0), event("u", "e", 40 * DAY)]
    with spark_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for row in rows:
            lake.write_events(create_df(spark, [row]), "log")
    assert_same_rows(lake.log(), rows[1:])


def test_upsert_replaces_rows_by_key_and_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"], compact_after=3)
    assert table.read().isEmpty()
    table.upsert(
        create_df(
            spark, [("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)], PAIR_SCHEMA
        ),
        "first",
    )
    table.upsert(create_df(spark, [("a", 6), (None, 7)], PAIR_SCHEMA), "second")
    table.upsert(create_df(spark, [("a", -1)], PAIR_SCHEMA), "second")
    table.upsert(
        create_df(spark, [("b", 3)], PAIR_SCHEMA).withColumn(
            TOMBSTONE_COLUMN, F.lit(True)
        ),
        "third",
    )
    assert_same_rows(table.read(), [("a", 6), (None, 7), ("", 5)])
    assert table.superseded() == []

    table.upsert(create_df(spark, [("b", 8)], PAIR_SCHEMA), "fourth")
    assert_same_rows(table.read(), [("a", 6), (None, 7), ("", 5), ("b", 8)])
    assert len(table.superseded()) == 4 and table.has("first")


def test_compaction_frequency_decreases_as_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("viewtrail.sources.stored.COMPACT_AFTER", 1)
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"], compact_after=None)
    for number in range(9):
        table.upsert(
            create_df(spark, [(str(number), number)], PAIR_SCHEMA), str(number)
        )
    assert (
        len(list(tmp_path.glob("_commits/*.snapshot.snapshot"))) == 2
        and table.read().count() == 9
    )


def test_uncommitted_write_is_invisible_and_retryable(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"])
    table.replace(create_df(spark, [("a", 1)], PAIR_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "touch", lambda spark, path: 1 / 0)
        table.upsert(create_df(spark, [("a", 2)], PAIR_SCHEMA), "next")
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(create_df(spark, [("a", 2)], PAIR_SCHEMA), "next")
    assert_same_rows(table.read(), [("a", 2)])
    with pytest.raises(ValueError, match="label"):
        table.upsert(table.read(), "../elsewhere")


def test_history_table_reads_only_requested_days(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), schemas.LOG_SCHEMA, "sessiontimestamp")
    rows = [event("u", "e", offset) for offset in (None, -1, 0, DAY - 1, DAY, 40 * DAY)]
    for _ in range(2):
        history.record(create_df(spark, rows), "first")
    assert_same_rows(history.read(), rows)

    noon_df = create_df(spark, [event("u", "e", DAY // 2)])
    assert_same_rows(history.around(noon_df, "second"), rows[2:4])
    assert all(
        "week=2024-01-01" in path
        for path in history.around(noon_df, "second").inputFiles()
    )
    assert_same_rows(history.around(noon_df, "second", margin_days=1), rows[1:5])
    assert_same_rows(history.around(create_df(spark, rows[:1]), "second"), rows[:1])
    assert history.around(noon_df, "first").isEmpty()
    assert (
        replace(history, folder=str(tmp_path / "new"))
        .around(noon_df, "first")
        .isEmpty()
    )


def test_sparse_dates_merge_into_bounded_number_of_ranges():
    day_numbers = tuple(n * n for n in range(200))
    date_ranges = DateFilter(day_numbers, frozenset()).spans()
    assert len(date_ranges) == MAX_DATE_RANGES
    assert all(
        any(first <= day <= last for first, last in date_ranges) for day in day_numbers
    )
    assert DateFilter((), frozenset()).spans() == []


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_size_estimates_stay_bounded_in_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = session.checkpointed(df.join(df, "id"))
    assert df.count() == 3 and df._jdf.logicalPlan().stats().sizeInBytes() < 2**64
