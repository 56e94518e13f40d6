"""Tests that each CLI subcommand runs its job."""

import json

import pytest

from tests.support import read_delivery_rows, write_landing
from viewtrail import Lake
from viewtrail.cli import main
from viewtrail.plans import incremental
from viewtrail.streaming.counters import UserTotals


@pytest.fixture
def paths(odd_folder, tmp_path):
    folders = {"landing": write_landing(tmp_path / "landing", odd_folder)}
    return lambda *names: [
        f"--{name}={folders.get(name, tmp_path / name)}" for name in names
    ]


def test_batch_commands_process_new_delivery(spark, paths, odd_folder, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    for command in ("build-lake", "merge-resent-events", "quarantine-log-records"):
        main([command, *paths("landing", "lake")])
    total_count = (
        spark.read.parquet(lake.path("accepted")).count()
        + spark.read.parquet(lake.path("quarantine")).count()
    )
    assert lake.log().count() == total_count == len(read_delivery_rows(odd_folder))

    commands_by_table = {
        incremental.Registry: ["upsert-registry"],
        incremental.DailyUsage: ["restate-daily-usage", "--delivery=2024-03-14"],
        incremental.BehaviorSegments: [
            "upsert-behavior-segments",
            "--delivery=2024-03-14",
        ],
    }
    for table_cls, command in commands_by_table.items():
        table_path = str(tmp_path / command[0])
        main([*command, *paths("landing", "lake"), f"--table={table_path}"])
        assert not table_cls(lake, table_path).read().isEmpty()


@pytest.mark.parametrize("load", ["ingest-logs", "build-lake"])
def test_stream_command_aggregates_all_log_events(
    spark, paths, odd_folder, tmp_path, load
):
    main([load, *paths("landing", "lake")])
    main(["stream", "user-totals", *paths("lake", "table")])
    totals_df = UserTotals(spark, str(tmp_path / "table")).read()
    assert sum(row.total_events for row in totals_df.collect()) == len(
        read_delivery_rows(odd_folder)
    )


def test_query_command_prints_or_writes_result(
    spark, paths, odd_folder, tmp_path, capsys
):
    main(["query", "user_segment_count", f"--tables={odd_folder}"])
    assert "loyal_user" in capsys.readouterr().out
    main(["query", "user_segment_count", f"--tables={odd_folder}", *paths("output")])
    assert spark.read.parquet(str(tmp_path / "output")).count() == 3
