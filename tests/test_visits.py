"""Test that visit sessionization scales by adding partitions rather than enlarging them."""

import re

from tests.support import event, get_executed_plan, create_df
from viewtrail.operators.visits import viewing_visits


def test_log_is_repartitioned_by_size_before_sorting(spark, monkeypatch):
    monkeypatch.setattr("viewtrail.session.ROWS_PER_TASK", 10)
    visits = viewing_visits(
        create_df(spark, [event("AA", "PlayVOD", 1000 * n) for n in range(200)])
    )
    _, *shuffles = get_executed_plan(visits).split("Exchange ")
    assert [
        re.match(r"hashpartitioning\(.*?, (\d+)\)", shuffle)[1] for shuffle in shuffles
    ] == ["20", "20"]
    assert not re.search("Sort|Aggregate", shuffles[-1])
    assert [visit.event_count for visit in visits.collect()] == [200]
