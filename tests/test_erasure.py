"""Tests that erasure deletes exactly the rows of former subscribers and recovers from a failure at any step."""

import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, event, create_df, get_file_mtimes
from viewtrail import Lake, schemas
from viewtrail.cli import main
from viewtrail.operators.cleaning import enrich_log
from viewtrail.plans.erasure import erase_former_subscribers
from viewtrail.plans.loading import log_with_origin

# Synthetic MAC addresses, each with the age of its export in days relative to the latest export.
EXPORTED_USER_AGES = [
    ("AA", 31),
    ("AA", 60),
    ("BB", 30),
    ("cc", 90),
    ("CC", 0),
    ("É", 31),
]
EXPORTS = [
    (date(2024, 2, 29) - timedelta(days), user, "BOX1", 1)
    for user, days in EXPORTED_USER_AGES
]
ERASED_USERS = {"AA", "aA", "É"}
ADDRESSES = [*ERASED_USERS, "AA ", "BB", "cc", "é", "unlisted", ""]
LOG = [
    event(user, "PlayVOD", ts) for user in [*ADDRESSES, None] for ts in (0, 0, None)
] + [event("AA", None, 10**7)]
USERS = [(user, device, 5) for user in ADDRESSES for device in ("BOX1", "BOX2")]


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.write_events(create_df(spark, LOG), "log")
    lake.write(create_df(spark, USERS, schemas.USERS_SCHEMA), "users")
    lake.write_events(enrich_log(lake.log(), lake.users()), "enriched")
    return lake


@pytest.fixture
def exports(spark):
    return create_df(spark, EXPORTS, schemas.REGISTRY_EXPORTS_SCHEMA)


def assert_erased(lake):
    assert_same_rows(lake.log(), [row for row in LOG if row[0] not in ERASED_USERS])
    assert_same_rows(lake.users(), [row for row in USERS if row[0] not in ERASED_USERS])
    assert_same_rows(
        lake.enriched(),
        enrich_log(lake.log(), lake.users()).select(*schemas.ENRICHED_SCHEMA.names),
    )
    assert [lake.layout(name) for name in ("log", "users", "enriched")] == [
        ["week"],
        [],
        ["week"],
    ]
    for path in Path(lake.root).parent.glob("lake*/**/*.parquet"):
        assert ERASED_USERS.isdisjoint(
            pq.ParquetFile(path).read()["userid"].to_pylist()
        )


def fail_before_step(step, monkeypatch, lake, exports):
    original_note = Lake.note
    original_write = Lake.write

    def failing_write(self, df, *args, **kwargs):
        original_write(
            self,
            df.withColumn("userid", F.raise_error("userid").cast("string")),
            *args,
            **kwargs,
        )

    def write_staging_only(self, *args, **kwargs):
        (failing_write if self == lake else original_write)(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero|USER_RAISED|TASK_WRITE"
    ):
        patch.setattr(
            Lake,
            "note",
            lambda self, *entry: (
                1 / 0 if step in entry else original_note(self, *entry)
            ),
        )
        if step == "overwritten":
            patch.setattr(Lake, "write", write_staging_only)
        erase_former_subscribers(lake, exports)


def test_erase_command_deletes_rows_and_is_idempotent(
    lake, exports, tmp_path, large_scale_plans
):
    exports.write.parquet(str(tmp_path / "exports"))
    main(
        [
            "erase-former-subscribers",
            f"--exports={tmp_path}/exports",
            f"--lake={lake.root}",
            "--days=30",
        ]
    )
    assert_erased(lake)
    mtimes_before = get_file_mtimes(tmp_path)
    assert erase_former_subscribers(lake, exports) == []
    assert get_file_mtimes(tmp_path) == mtimes_before and not get_file_mtimes(
        tmp_path / "lake-erasure"
    )


def test_retained_rows_are_not_shuffled(
    spark, exports, tmp_path, monkeypatch, capsys, large_scale_plans
):
    lake = Lake(spark, str(tmp_path / "lake"))
    retained_rows = [event("BB", "PlayVOD", second) for second in range(5000)]
    lake.write(create_df(spark, [*retained_rows, event("AA", "PlayVOD", 0)]), "log")
    original_write, written_dfs = Lake.write, []
    monkeypatch.setattr(
        Lake,
        "write",
        lambda self, df, *args: written_dfs.append(df)
        or original_write(self, df, *args),
    )
    monkeypatch.setattr("viewtrail.plans.erasure._replace", lambda *args: None)
    erase_former_subscribers(lake, exports)
    assert len(written_dfs[0].collect()) == len(retained_rows)
    written_dfs[0].explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 500


def test_hash_collisions_do_not_erase_active_subscribers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("viewtrail.plans.erasure.MAX_BROADCAST_ROWS", 1)
    export_rows = [
        (date(2024, 1 + 2 * (n % 2), 1), f"box{n}", "BOX1", 1) for n in range(200)
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    log_rows = [event(f"box{n}", "PlayVOD", n) for n in range(200)]
    lake.write(create_df(spark, log_rows), "log")
    erase_former_subscribers(
        lake, create_df(spark, export_rows, schemas.REGISTRY_EXPORTS_SCHEMA)
    )
    assert_same_rows(lake.log(), log_rows[1::2])


def test_no_files_are_modified_when_no_users_qualify_for_erasure(
    lake, exports, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    erase_former_subscribers(lake, exports.limit(0))
    erase_former_subscribers(lake, exports, days=31)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("step", ["copied", "overwritten", "finished"])
def test_restart_completes_erasure_and_reports_leftover_staging_paths(
    lake, exports, monkeypatch, tmp_path, step
):
    fail_before_step(step, monkeypatch, lake, exports)
    leftover_paths = sorted(map(str, (tmp_path / "lake-erasure").iterdir()))
    assert (
        leftover_paths
        and sorted(erase_former_subscribers(lake, exports)) == leftover_paths
    )
    assert_erased(lake)


def test_restart_with_missing_staging_data_fails_without_writing(
    lake, exports, monkeypatch, tmp_path
):
    fail_before_step("overwritten", monkeypatch, lake, exports)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        erase_former_subscribers(lake, exports, staging=str(tmp_path / "elsewhere"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_erasure_rejects_appends_and_preserves_rebuild(
    spark, lake, exports, monkeypatch
):
    fail_before_step("overwritten", monkeypatch, lake, exports)
    new_rows = [event("BB", "StopVOD", 9), event("AA", "StopVOD", 9)]
    with pytest.raises(ValueError, match="unfinished erasure"):
        lake.write_events(create_df(spark, new_rows), "log", "append")
    lake.write_events(create_df(spark, new_rows), "log")
    erase_former_subscribers(lake, exports)
    assert_same_rows(lake.log(), new_rows[:1])


def test_erasure_preserves_columns_added_by_appends(spark, lake, exports):
    lake.write_events(
        create_df(spark, [event("BB", None, 5)]).withColumn(
            "origin", F.lit("inserted")
        ),
        "log",
        "append",
    )
    erase_former_subscribers(lake, exports)
    assert log_with_origin(lake).filter("origin = 'inserted'").count() == 1


def test_erasure_rejects_streaming_sink_and_staging_inside_lake(lake, exports):
    with pytest.raises(ValueError, match="outside the lake"):
        erase_former_subscribers(lake, exports, staging=lake.path("log"))
    Path(lake.path("log"), "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="fed by a stream"):
        erase_former_subscribers(lake, exports)
