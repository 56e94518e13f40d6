"""Tests that estimates stay within their error bounds, including when the input exceeds sketch capacity."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import reference_audiences, read_rows, collect_rows, run_sql
from viewtrail import Lake
from viewtrail.operators import sketches
from viewtrail.plans import reach
from viewtrail.queries import estimates
from viewtrail.queries.behavior import PAIRED_LOG_SQL
from viewtrail.queries.journeys import ATTRIBUTABLE_SQL


def test_active_users(spark, folder):
    exact = defaultdict(set)
    sql = f"SELECT DISTINCT userid, sessiontimestamp::DATE, service FROM ({ATTRIBUTABLE_SQL})"
    for user, day, service in collect_rows(run_sql(sql, folder)):
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "total": None,
        }
        for period in period_starts.items():
            exact[(*period, service)].add(user)
            exact[(*period, "All")].add(user)
    result = {
        row[:3]: row[3]
        for row in collect_rows(estimates.approx_active_users(spark, folder))
    }
    assert result == pytest.approx(
        {key: len(users) for key, users in exact.items()}, rel=0.05, abs=2
    )


def test_heavy_hitters(spark, folder):
    result = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_heavy_hitters(spark, folder))
    }
    for column, index in {"userid": 0, "itemid": 4}.items():
        counts = Counter(
            row[index]
            for row in read_rows(folder, "lake_log")
            if row[index] is not None
        )
        total = counts.total()
        for value, count in counts.items():
            if (column, value) in result:
                assert count >= 0.004 * total and abs(
                    result.pop((column, value)) - count
                ) <= math.ceil(total / 1000)
            else:
                assert count < 0.005 * total
    assert not result


def test_session_quantiles(spark, folder):
    sql = f"""
    SELECT service, hour, list(session_sec ORDER BY session_sec) FROM ({PAIRED_LOG_SQL})
    WHERE coalesce(vod_session_sec, iptv_session_sec, ts_session_sec) IS NOT NULL GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in collect_rows(run_sql(sql, folder))}
    for service, hour, count, *quantiles in collect_rows(
        estimates.approx_session_quantiles(spark, folder)
    ):
        durations = exact.pop((service, hour))
        assert count == len(durations)
        for q, value in zip([0.5, 0.9, 0.99], quantiles):
            assert (
                value
                in durations[
                    max(math.floor((q - 0.005) * count) - 1, 0) : math.ceil(
                        (q + 0.005) * count
                    )
                ]
            )
    assert not exact


def test_audience_overlap(spark, folder):
    audiences = reference_audiences(folder, "StartChannel")
    result = collect_rows(estimates.approx_audience_overlap(spark, folder))
    assert sorted(row[:2] for row in result) == list(combinations(sorted(audiences), 2))
    for a, b, union_size, overlap in result:
        exact = (len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        assert 0 <= overlap <= union_size and (union_size, overlap) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return events for 300,000 users: the first two thirds start channel a and the last two thirds channel b."""
    user_id = F.when(F.col("id") < 200_000, F.col("id")).otherwise(
        F.col("id") - 100_000
    )
    return spark.range(400_000).select(
        user_id.cast("string").alias("userid"),
        F.lit("StartChannel").alias("event"),
        F.when(F.col("id") < 200_000, "a").otherwise("b").alias("itemid"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("sessiontimestamp"),
    )


def test_high_cardinality_user_sketches_count_duplicate_delivery_once(
    spark, crowd, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    for mode in ("overwrite", "append"):
        reach.store_user_sketches(crowd, lake, mode=mode)
    assert [row[3] for row in collect_rows(reach.active_users(lake))] == pytest.approx(
        [300_000] * 8, rel=0.05
    )


def test_audience_overlap_at_high_cardinality(crowd):
    ((_, _, *sizes),) = collect_rows(sketches.approx_audience_overlap(crowd))
    assert sizes == pytest.approx([300_000, 100_000], abs=15_000)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, crowd):
    frequent_df = spark.range(2030 + 1600).select(
        F.when(F.col("id") < 2030, "in").otherwise("out")
    )
    ((_, value, count),) = collect_rows(
        sketches.approx_heavy_hitters(
            crowd.select("userid").union(frequent_df), ["userid"]
        )
    )
    assert value == "in" and count == pytest.approx(2030, abs=404)
