"""Test that models beat baselines on a holdout period, avoid data leakage, and handle edge-case or empty input."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    event,
    create_df,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)
from viewtrail.models.clusters import viewer_clusters
from viewtrail.queries import models
from viewtrail.queries.behavior import BEHAVIOR_SEGMENT_SQL, CLASSIFY_SERVICE_SQL
from viewtrail.rules import SERVICES

CUTOFF = datetime(2024, 2, 2)
FORECAST_START = datetime(2024, 2, 23)


@pytest.fixture(scope="module")
def large_folder(data_root):
    return str(data_root / "sf0.1")


def write_tables_before(cutoff, folder, target):
    return write_tables(
        target,
        lake_log=[
            row for row in read_rows(folder, "lake_log") if row[6] and row[6] < cutoff
        ],
    )


def get_clusters_and_features(spark, folder):
    """Return cluster assignments and standardized features from the reference SQL, both indexed by user."""
    sql = f"""
    SELECT DISTINCT userid, segment, vod_ratio, iptv_ratio, ts_ratio, zapping_ratio, ln(total_events)
    FROM ({BEHAVIOR_SEGMENT_SQL}) WHERE userid IS NOT NULL
    """
    features = run_sql(sql, folder).to_pandas().set_index("userid").sort_index()
    result = (
        models.viewer_clusters(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("userid")
        .sort_index()
    )
    assert result.segment.equals(features.pop("segment"))
    return result, ((features - features.mean()) / features.std(ddof=0)).fillna(0)


def squared_distances(features, groups):
    return ((features - features.groupby(groups).transform("mean")) ** 2).sum(axis=1)


def test_cluster_distances_are_measured_from_centroid(spark, folder):
    result, features = get_clusters_and_features(spark, folder)
    assert set(result.cluster_id) <= set(range(6))
    assert list(result.distance**2) == pytest.approx(
        list(squared_distances(features, result.cluster_id))
    )


@pytest.mark.parametrize("tables", ["sample_folder", "large_folder"])
def test_clusters_converge_with_lower_inertia_than_segments(spark, request, tables):
    result, features = get_clusters_and_features(spark, request.getfixturevalue(tables))
    assert (result.distance**2).sum() <= 0.7 * squared_distances(
        features, result.segment
    ).sum()
    centroids = features.groupby(result.cluster_id).mean().to_numpy()
    min_distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert (result.distance <= min_distances + 1e-9).mean() >= 0.95


def test_identical_viewers_form_single_cluster(spark):
    result = viewer_clusters(
        create_df(spark, [event(user, "PlayVOD", 0) for user in "abc"])
    )
    assert_same_rows(result.select("cluster_id", "distance"), [(0, 0.0)] * 3)


def test_churn_labels_match_sql_and_scores_are_probabilities(spark, folder):
    sql = """
    SELECT userid, (DATE '2024-02-02' - max(day) FILTER (day < '2024-02-02'))::INT AS days_idle,
           count(*) FILTER (day BETWEEN '2024-02-02' AND '2024-02-29') = 0
    FROM (SELECT userid, sessiontimestamp::DATE AS day FROM lake_log WHERE userid IS NOT NULL)
    GROUP BY userid HAVING days_idle IS NOT NULL
    """
    result = collect_rows(models.churn_scores(spark, folder))
    assert_same_rows([row[:3] for row in result], run_sql(sql, folder))
    assert all(0 <= row[3] <= 1 for row in result)


def test_churn_scores_beat_constant_and_idle_days_baselines(spark, large_folder):
    result = models.churn_scores(spark, large_folder).toArrow().to_pandas()
    churned = result.churned

    def area_under_curve(score):
        return (score.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
            ~churned
        ).sum()

    assert ((result.churn_score - churned) ** 2).mean() < churned.var(ddof=0)
    assert area_under_curve(result.churn_score) > area_under_curve(result.days_idle)


def test_churn_score_defaults_to_half_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path, lake_log=[event("u", "e", CUTOFF - timedelta(seconds=1))]
    )
    assert_same_rows(models.churn_scores(spark, folder), [("u", 1, True, 0.5)])


def split_plays(folder):
    history = defaultdict(set)
    holdout = defaultdict(set)
    sql = (
        "SELECT userid, itemid, sessiontimestamp FROM lake_log WHERE event = 'PlayVOD'"
    )
    for user, item, time in collect_rows(run_sql(sql, folder)):
        if None not in (user, item, time):
            (history if time < CUTOFF else holdout)[user].add(item)
    return history, holdout


def test_every_viewer_gets_a_full_list_of_unseen_titles(spark, folder):
    history, holdout = split_plays(folder)
    titles = set().union(*history.values())
    recommendations = defaultdict(list)
    for user, *entry in sorted(
        collect_rows(models.title_recommendations(spark, folder))
    ):
        recommendations[user].append(entry)
    assert set(recommendations) <= set(history)
    for user, seen in history.items():
        entries = pd.DataFrame(
            recommendations[user], columns=["place", "itemid", "score", "hit"]
        )
        assert list(entries.place) == list(range(1, min(10, len(titles - seen)) + 1))
        assert entries.itemid.is_unique and set(entries.itemid) <= titles - seen
        assert entries.score.is_monotonic_decreasing and all(
            map(math.isfinite, entries.score)
        )
        assert list(entries.hit) == [item in holdout[user] for item in entries.itemid]


def test_recommendations_beat_popularity_baseline(spark, large_folder):
    history, holdout = split_plays(large_folder)
    viewer_counts = Counter(item for items in history.values() for item in items)
    ranked_titles = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    baseline_hits = sum(
        len(
            holdout[user].intersection(
                [item for item in ranked_titles[: len(seen) + 10] if item not in seen][
                    :10
                ]
            )
        )
        for user, seen in history.items()
    )
    assert (
        models.title_recommendations(spark, large_folder).where("hit").count()
        >= 1.5 * baseline_hits
    )


def count_hourly_events(folder):
    sql = f"SELECT service, date_trunc('hour', sessiontimestamp), count(*) FROM ({CLASSIFY_SERVICE_SQL}) GROUP BY ALL"
    return Counter({row[:2]: row[2] for row in collect_rows(run_sql(sql, folder))})


def test_forecast_covers_every_service_and_hour(spark, folder):
    counts = count_hourly_events(folder)
    result = collect_rows(models.hourly_load_forecast(spark, folder))
    slots = [
        (service, FORECAST_START + timedelta(hours=hour))
        for service in SERVICES
        for hour in range(168)
    ]
    assert_same_rows(
        [row[:3] for row in result], [(*slot, counts[slot]) for slot in slots]
    )
    assert all(0 <= row[3] < math.inf for row in result)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    counts = count_hourly_events(sample_folder)
    result = collect_rows(models.hourly_load_forecast(spark, sample_folder))
    naive_error = sum(
        abs(counts[service, hour - timedelta(weeks=1)] - actual)
        for service, hour, actual, _ in result
    )
    assert (
        sum(abs(forecast - actual) for *_, actual, forecast in result)
        < 0.9 * naive_error
    )


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (models.churn_scores, CUTOFF, "churned"),
        (models.title_recommendations, CUTOFF, "hit"),
        (models.hourly_load_forecast, FORECAST_START, "actual_events"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample_folder, tmp_path, query, cutoff, outcome
):
    without_holdout_df = query(
        spark, write_tables_before(cutoff, sample_folder, tmp_path)
    )
    assert_same_rows(
        without_holdout_df.drop(outcome), query(spark, sample_folder).drop(outcome)
    )


def test_anomaly_ranking_includes_each_box_once(spark, folder):
    result = (
        models.unusual_boxes(spark, folder).toArrow().to_pandas().sort_values("place")
    )
    assert sorted(result.userid) == sorted(
        {row[0] for row in read_rows(folder, "lake_log")} - {None}
    )
    assert list(result.place) == list(range(1, len(result) + 1))
    assert (
        result.anomaly_score.is_monotonic_decreasing
        and np.isfinite(result.anomaly_score).all()
    )


def test_detects_injected_and_existing_anomalies_with_low_flag_rate(
    spark, sample_folder, tmp_path
):
    log = read_rows(sample_folder, "lake_log")
    (shared_id, _), (household_id, _) = Counter(
        row[0] for row in log if row[0]
    ).most_common(2)
    # Inject two synthetic boxes: a bot that sends an event every minute, and a box that sends each event three times.
    log += [event("script", "ShowEPG", 60 * n) for n in range(200)]
    log += [("stutter", *row[1:]) for row in log if row[0] == household_id] * 3

    result = models.unusual_boxes(spark, write_tables(tmp_path, lake_log=log))
    anomaly_types = dict(collect_rows(result.select("userid", "suspicion")))
    assert [anomaly_types[box] for box in (shared_id, "script", "stutter")] == [
        "shared",
        "automated",
        "faulty",
    ]
    assert sum(map(bool, anomaly_types.values())) < 0.1 * len(anomaly_types)
