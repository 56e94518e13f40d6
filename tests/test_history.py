"""Tests that registry history is independent of how exports are batched and recovers from a failed run."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, collect_rows, get_file_mtimes
from viewtrail import Lake
from viewtrail.cli import main
from viewtrail.operators.subscriptions import export_dates
from viewtrail.plans.history import RegistryHistory
from viewtrail.queries.subscriptions import REGISTRY_HISTORY_SQL
from viewtrail.sources import files
from viewtrail.sources.tables import Tables


def test_history_is_consistent_across_batches_failures_and_reruns(
    spark, odd_folder, tmp_path, monkeypatch
):
    tables = Tables(spark, odd_folder)
    history = RegistryHistory(spark, str(tmp_path / "table"))
    dates = export_dates(tables.exports)
    for batch_dates in (dates[:1], dates[1:2], dates[1:6]):
        history.update(tables.exports.filter(F.col("export_date").isin(batch_dates)))

    rows_before = set(collect_rows(history.read()))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "touch", lambda spark, path: 1 / 0)
        history.update(tables.exports)
    assert set(collect_rows(history.read())) == rows_before

    Lake(spark, str(tmp_path / "lake")).write(tables.log, "log")
    path_args = [
        f"--exports={odd_folder}/registry_exports.parquet",
        f"--lake={tmp_path}/lake",
        f"--table={tmp_path}/table",
    ]
    main(["update-registry-history", *path_args])
    for name, df in {"history": history.read(), "enriched": history.enriched()}.items():
        sql = f"SELECT {', '.join(df.columns)} FROM ({REGISTRY_HISTORY_SQL}) WHERE dataset = '{name}'"
        assert_matches_sql(df, sql, odd_folder)

    mtimes_before = get_file_mtimes(tmp_path)
    history.update(tables.exports.filter(F.col("export_date") == F.lit(dates[-1])))
    assert get_file_mtimes(tmp_path) == mtimes_before
