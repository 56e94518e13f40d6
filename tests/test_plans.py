"""Test that physical plans scale to large inputs."""

import re

import pytest

from tests.support import event, get_executed_plan, create_df, spark_settings
from viewtrail.operators.events import paired_log
from viewtrail.operators.journeys import ordered_vod_funnel
from viewtrail.operators.quality import find_new_rows
from viewtrail.queries import catalogue
from viewtrail.sources.days import DateFilter
from viewtrail.sources.tables import Tables

QUERIES = catalogue()

pytestmark = pytest.mark.usefixtures("large_scale_plans")


def test_features_use_single_window_partitioned_by_slice(spark, odd_folder):
    plan = get_executed_plan(QUERIES["behavior_segment"](spark, odd_folder))
    assert len(re.findall(r"\bWindow \[", plan)) == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(userid#\d+, _slice#\d+", plan)) == 1
    )


@pytest.mark.parametrize("operator, passes", [(paired_log, 2), (ordered_vod_funnel, 3)])
def test_scan_count_is_bounded_with_hot_key(spark, operator, passes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    log = create_df(spark, [event("hot", "EnterVOD", second) for second in range(1000)])
    assert "BroadcastHashJoin" in get_executed_plan(
        operator(log.mapInArrow(count_rows, log.schema))
    )
    assert rows_read.value == passes * 1000


def test_raw_lines_are_scanned_and_parsed_once(spark, odd_folder):
    plan = get_executed_plan(QUERIES["clean_log"](spark, odd_folder))
    assert (
        plan.count("FileScan"),
        plan.count("regexp_replace(line"),
        plan.count("ArrowEvalPython"),
    ) == (1, 1, 1)


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("usage_by_user", "userid:string,realtimeplaying:double", "]"),
        ("vod_conv", "userid:string,event:string", "In(event"),
        (
            "top_items_by_playtime",
            "itemid:string,realtimeplaying:double",
            "IsNotNull(itemid)",
        ),
        ("top_items_by_userid", "userid:string,itemid:string", "IsNotNull(itemid)"),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(
    spark, odd_folder, name, columns, pushed
):
    plan = get_executed_plan(QUERIES[name](spark, odd_folder))
    assert (
        f"ReadSchema: struct<{columns}>" in plan and f"PushedFilters: [{pushed}" in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "search_to_play",
        "rolling_active_users",
        "channel_peak_concurrency",
        "approx_audience_overlap",
    ],
)
def test_range_and_pair_queries_avoid_nested_loop_joins_and_single_partition(
    spark, odd_folder, name
):
    plan = get_executed_plan(QUERIES[name](spark, odd_folder))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_small_delivery_prefilters_stored_log_before_shuffle(
    spark, odd_folder, sample_folder
):
    incoming_df = Tables(spark, odd_folder).log
    stored_df = Tables(spark, sample_folder).lake.log_around(
        DateFilter.of(incoming_df, "sessiontimestamp")
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_executed_plan(find_new_rows(incoming_df, stored_df))
    semi_join_subplan = plan[plan.index("LeftSemi") :]
    assert (
        "Exchange hashpartitioning" not in semi_join_subplan
        and "PushedFilters: [Or(" in semi_join_subplan
    )
