"""Tests for iterative and block-partitioned algorithms against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    reference_audiences,
    get_executed_plan,
    read_rows,
    collect_rows,
)
from viewtrail.operators import coviewing, fixed_point
from viewtrail.operators.components import connected_components
from viewtrail.operators.relational import create_local_dataframe
from viewtrail.queries.channels import channel_bundle_reach
from viewtrail.queries.content import (
    FREQUENT_TITLE_SETS_SQL,
    frequent_title_sets,
    item_rank,
)
from viewtrail.queries.estimates import approx_audience_overlap
from viewtrail.queries.journeys import play_probability
from viewtrail.sources.tables import Tables


def reference_transitions(folder, wanted):
    """Yield each attributable row matching ``wanted`` with the user's next match within 30 minutes, or None."""
    rows_by_user = defaultdict(list)
    for row in read_rows(folder, "lake_log"):
        if row[0] is not None and row[6] is not None and wanted(row):
            rows_by_user[row[0]].append(row)
    for rows in rows_by_user.values():
        rows.sort(
            key=lambda row: [
                (row[i] is not None, row[i]) for i in (6, 7, 2, 1, 3, 4, 5)
            ]
        )
        for row, next_row in pairwise([*rows, None]):
            yield row, (
                next_row
                if next_row and (next_row[6] - row[6]).total_seconds() <= 1800
                else None
            )


def test_item_rank_matches_reference_pagerank(spark, folder):
    transitions = list(
        reference_transitions(
            folder,
            lambda row: row[3] in ("StartChannel", "StartVOD") and row[4] is not None,
        )
    )
    index = {
        item: node_id for node_id, item in enumerate({row[4] for row, _ in transitions})
    }
    edges = [
        (index[row[4]], index[next_row[4]])
        for row, next_row in transitions
        if next_row and next_row[4] != row[4]
    ]
    source, target = np.array(edges, int).reshape(-1, 2).T
    num_nodes = max(len(index), 1)
    out_degree = np.bincount(source)
    score = np.full(num_nodes, 1 / num_nodes)
    for _ in range(300):
        contributions = 0.85 * np.bincount(
            target, score[source] / out_degree[source], num_nodes
        )
        score = contributions + (1 - contributions.sum()) / num_nodes

    result = collect_rows(item_rank(spark, folder))
    in_degree = Counter(target)
    assert sorted(row[:2] for row in result) == sorted(
        (item, in_degree[n]) for item, n in index.items()
    )
    assert [row[2] for row in result] == pytest.approx(
        [score[index[row[0]]] for row in result], rel=1e-7
    )


def test_play_probability_matches_reference_markov_chain(spark, folder):
    transition_counts = Counter(
        (row[3], next_row and next_row[3])
        for row, next_row in reference_transitions(
            folder, lambda row: row[3] is not None
        )
    )
    totals = Counter(state for state, _ in transition_counts.elements())
    probability, path_length = defaultdict(float), defaultdict(float)
    for _ in range(1500):
        new_probability = defaultdict(float)
        new_path_length = defaultdict(float)
        for (state, next_state), count in transition_counts.items():
            new_probability[state] += (
                count
                / totals[state]
                * (1 if state == "PlayVOD" else probability[next_state])
            )
            new_path_length[state] += (
                count / totals[state] * (1 + path_length[next_state])
            )
        probability, path_length = new_probability, new_path_length
    assert_same_rows(
        play_probability(spark, folder),
        [(e, n, probability[e], path_length[e]) for e, n in totals.items()],
    )


@pytest.mark.parametrize(
    "solve", [fixed_point.solve_by_squaring, fixed_point.solve_by_iteration]
)
@pytest.mark.parametrize("shape", ["no terms", "ring", "slow to fade"])
def test_fixed_point_solvers_match_numpy_solution(spark, solve, shape):
    rng, nodes = random.Random(0), range(30)
    terms = {
        "no terms": [],
        "ring": [(a, b, 0.6) for a, b in pairwise([*nodes, 0])],
        "slow to fade": [
            (a, b, 0.999 / 6) for a in nodes for b in rng.sample(nodes, 6)
        ],
    }[shape]
    constants = [rng.random() for _ in nodes]
    coefficients = np.identity(len(nodes))
    for node, source, weight in terms:
        coefficients[node, source] -= weight
    solution_df = solve(
        create_local_dataframe(spark, terms, "node long, source long, weight double"),
        create_local_dataframe(
            spark, list(enumerate(constants)), "node long, constant double"
        ),
    )
    assert dict(collect_rows(solution_df)) == pytest.approx(
        dict(enumerate(np.linalg.solve(coefficients, constants))), rel=1e-8
    )


def test_connected_components_on_chain_star_and_clique(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1100, n) for n in range(1000, 1100)),
        *combinations(range(2000, 2006), 2),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, edges[0], (3000, 3000)], "a long, b long")
    )
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(
        components_df, [(node, node // 1000 * 1000) for node in nodes if node % 1000]
    )


def test_shared_viewer_counts_aggregate_across_blocks_and_shards(spark, odd_folder):
    audiences = reference_audiences(odd_folder, "PlayVOD")
    shared_counts = [
        (a, b, len(audiences[a] & audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
    ]
    viewers_df = coviewing.title_viewers(Tables(spark, odd_folder).log)
    result_df = coviewing.count_shared_viewers(
        viewers_df, 2, titles_per_block=5, plays_per_shard=30
    )
    assert_same_rows(result_df, [row for row in shared_counts if row[2] >= 2])


def test_similar_titles_handles_skewed_user_with_many_unique_titles(spark):
    skewed_user_df = spark.range(200_000).selectExpr(
        "'shared' AS userid", "string(id) AS itemid"
    )
    viewers_df = skewed_user_df.union(
        create_local_dataframe(
            spark, [("u", "1"), ("u", "2")], "userid string, itemid string"
        )
    )
    assert_same_rows(
        coviewing.similar_titles(viewers_df),
        [("1", 1, "2", 2, 1.0), ("2", 1, "1", 2, 1.0)],
    )


@pytest.mark.usefixtures("large_scale_plans")
def test_frequent_title_sets_match_sql_without_broadcast(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr("viewtrail.operators.skew.MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(
        frequent_title_sets(spark, odd_folder), FREQUENT_TITLE_SETS_SQL, odd_folder
    )


def test_large_basket_itemsets_are_distributed_across_partitions(spark, monkeypatch):
    plans = []
    original_checkpointed = coviewing.checkpointed
    monkeypatch.setattr(
        coviewing,
        "checkpointed",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpointed(df),
    )
    viewers_df = create_local_dataframe(
        spark,
        [(user, str(n)) for user in "abc" for n in range(12)],
        "userid string, itemid string",
    )
    assert coviewing.frequent_title_sets(viewers_df).count() == 66 + 220 + 495
    assert re.search(
        r"hashpartitioning\(userid#\d+, itemids#\d+, 8\), REPARTITION_BY_NUM", plans[-1]
    )


def test_audience_overlap_is_distributed_across_partitions(spark, sample_folder):
    partition_counts_df = (
        approx_audience_overlap(spark, sample_folder)
        .groupBy(F.spark_partition_id())
        .count()
    )
    pair_counts = [row["count"] for row in partition_counts_df.collect()]
    assert max(pair_counts) < sum(pair_counts) / 3


def test_channel_bundle_matches_greedy_max_coverage(spark, folder):
    audiences, reached, expected = (
        reference_audiences(folder, "StartChannel"),
        set(),
        [],
    )
    all_users = set().union(*audiences.values())
    while len(expected) < 10 and reached != all_users:
        negated_gain, channel = min(
            (-len(users - reached), channel) for channel, users in audiences.items()
        )
        reached |= audiences[channel]
        expected.append(
            (
                len(expected) + 1,
                channel,
                -negated_gain,
                len(reached),
                len(reached) / len(all_users),
            )
        )
    assert_same_rows(channel_bundle_reach(spark, folder), expected)
