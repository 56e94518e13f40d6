"""Test that sliced windows and salted joins match their standard equivalents and distribute hot keys."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.odd_tables import edge_case_log, edge_case_users
from tests.support import assert_same_rows, event, create_df, spark_settings
from viewtrail import schemas
from viewtrail.operators.skew import salted_join, sample_hot_keys
from viewtrail.operators.timelines import (
    SLICE_COLUMN,
    Timelines,
    with_next_event,
    with_global_rank,
)
from viewtrail.schemas import EVENT_ORDER

pytestmark = pytest.mark.usefixtures("large_scale_plans")

UNIFORM_EVENTS = [event(f"u{n % 400}", f"e{n % 7}", n) for n in range(4000)]
SKEWED_EVENTS = {
    "busy user": [event("hot", f"e{n % 7}", n) for n in range(2000)],
    "null user": [event(None, f"e{n % 7}", n // 3) for n in range(2000)],
    "one second": [event("hot", f"e{n % 7}", 0, logid=str(n)) for n in range(2000)],
    "no time": [
        event("hot", f"e{n % 7}", None, millis=float(n % 900)) for n in range(2000)
    ],
    "copies": [event("u1", "e3", 2000)] * 2000,
    "unreadable lines": [event(None, None, None)] * 2000,
}


def user_window():
    return Window.partitionBy("userid").orderBy(*EVENT_ORDER)


def assert_next_matches_lead(log):
    expected = log.withColumn(
        "next", F.lead(F.struct("event", "sessiontimestamp")).over(user_window())
    )
    columns = [*log.columns, "next.*"]
    assert_same_rows(
        with_next_event(log, "event", "sessiontimestamp").select(columns),
        expected.select(columns),
    )


@pytest.mark.parametrize("shape", SKEWED_EVENTS)
def test_hot_key_is_sliced_and_next_event_matches_lead(spark, shape):
    log = create_df(spark, UNIFORM_EVENTS + SKEWED_EVENTS[shape])
    max_slice_size = (
        Timelines.of(log)
        .rows.groupBy("userid", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 6000 / 16
    assert_next_matches_lead(log)


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_edge_cases_match_lead_regardless_of_partition_count(spark, partitions):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_next_matches_lead(create_df(spark, edge_case_log(seed=3)))


@pytest.mark.parametrize("copies", [25, 81, 82, 1234])
def test_preserves_duplicates_across_chunks(spark, monkeypatch, copies):
    monkeypatch.setattr("viewtrail.operators.timelines._COPIES_PER_CHUNK", 10)
    log = create_df(spark, [event("u", "a", 0)] * copies + [event("u", "b", 1)])
    counts = with_next_event(log, "event").groupBy(F.col("next.event")).count()
    assert_same_rows(counts, [("a", copies - 1), ("b", 1), (None, 1)])


def test_running_values_propagate_across_slice_boundaries(spark):
    log = create_df(spark, list(dict.fromkeys(edge_case_log(seed=4))))
    is_standby = F.col("event") == "Standby"
    timelines = Timelines.of(log)
    assert timelines.hot_keys is not None

    position = F.when(is_standby, timelines.position)
    expected = log.withColumns(
        {
            "before": F.max(position).over(user_window()),
            "after": F.min(position).over(
                user_window().rowsBetween(0, Window.unboundedFollowing)
            ),
            "number": F.row_number().over(user_window()),
        }
    )
    actual = (
        timelines.latest(before=is_standby)
        .upcoming(after=is_standby)
        .numbered("number")
        .rows
    )
    columns = [
        *log.columns,
        F.col("before").cast("string"),
        F.col("after").cast("string"),
        "number",
    ]
    assert_same_rows(actual.select(columns), expected.select(columns))


def test_thousands_of_slices_are_planned_quickly(spark):
    log = create_df(spark, [event("hot", f"e{n % 7}", n) for n in range(5000)])
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        timelines = Timelines.of(log)
    df = timelines.latest(before=F.col("event") == "e0").numbered("number").rows
    start_time = time.monotonic()
    assert_same_rows(
        df.agg(F.max(SLICE_COLUMN), F.count("before"), F.count_distinct("number")),
        [(5000, 5000, 5000)],
    )
    assert time.monotonic() - start_time < 60


def test_global_rank_orders_by_score_then_name(spark):
    rows = [(f"n{n:03}", n % 5) for n in range(600)]
    ranked_df = with_global_rank(
        spark.createDataFrame(rows, "name string, score long"), "score", "name"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    log = create_df(spark, edge_case_log())
    users = create_df(
        spark, [*edge_case_users(), (None, "BOX1", 1)], schemas.USERS_SCHEMA
    )
    salted_df = salted_join(log, users, ["userid"], how)
    unsalted_df = log.join(users, "userid", how)
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(salted_df, unsalted_df)


def test_sample_hot_keys_returns_only_skewed_keys(spark):
    uniform_df = spark.range(6000).select(F.col("id").cast("string").alias("userid"))
    assert sample_hot_keys(uniform_df, ["userid"]) is None
    skewed_df = uniform_df.union(spark.range(3000).select(F.lit(None)))
    assert_same_rows(sample_hot_keys(skewed_df, ["userid"]).select("userid"), [(None,)])
