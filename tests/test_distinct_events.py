"""Tests that deduplication scales the task count with batch size, keeping rows per task bounded."""

import re

from tests.support import assert_same_rows, event, get_executed_plan, create_df
from viewtrail.sources.stored import HistoryTable
from viewtrail.streaming.matching import DistinctEvents


def test_batch_is_repartitioned_by_size_before_deduplication(
    spark, tmp_path, monkeypatch
):
    recorded_dfs = []
    rows = [event("AA", "PlayVOD", second) for second in range(100)]
    monkeypatch.setattr("viewtrail.session.ROWS_PER_TASK", 10)
    monkeypatch.setattr(
        HistoryTable, "record", lambda self, df, label: recorded_dfs.append(df)
    )
    DistinctEvents(spark, str(tmp_path)).apply(create_df(spark, rows * 2), "first")
    _, exchange_subplan = get_executed_plan(recorded_dfs[0]).split("Exchange ")
    assert (
        re.match(r"hashpartitioning\(.*, 20\)", exchange_subplan)
        and "Aggregate" not in exchange_subplan
    )
    assert_same_rows(recorded_dfs[0], rows)
