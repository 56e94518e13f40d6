"""Test that recommendation scoring scales by adding partitions rather than enlarging them."""

import re
from datetime import date

from tests.support import event, get_executed_plan, create_df
from viewtrail.models.recommendations import title_recommendations


def test_candidates_are_repartitioned_by_size_before_aggregation(spark, monkeypatch):
    # Three plays generate at most 76 candidates.
    monkeypatch.setattr("viewtrail.session.ROWS_PER_TASK", 76)
    plays = [
        event(f"box{user}", "PlayVOD", 0, f"title{(user + n) % 5}")
        for user in range(20)
        for n in range(3)
    ]
    recommendations = title_recommendations(create_df(spark, plays), date(2024, 2, 2))
    assert re.search(
        r"Exchange hashpartitioning\(userid#\d+, 20\).*\n.*Union",
        get_executed_plan(recommendations),
    )
    assert len(recommendations.collect()) == 20 * 2
