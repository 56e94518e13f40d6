"""Cluster viewers with k-means, using the same features as the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.operators import behavior
from viewtrail.operators.events import pair_events
from viewtrail.operators.relational import filter_not_null
from viewtrail.rules import DEFAULT_RULES, Rules
from viewtrail.session import checkpointed

FEATURES = ["vod_ratio", "iptv_ratio", "ts_ratio", "zapping_ratio", "log_events"]

_MIN_STDDEV = 1e-12


def viewer_clusters(
    log: DataFrame, rules: Rules = DEFAULT_RULES, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each user's ``segment``, k-means ``cluster_id`` and ``distance`` to the cluster centroid."""
    activity = behavior.user_activity(
        pair_events(filter_not_null(log, "userid")), rules
    )
    viewers = behavior.with_segment(activity, rules).withColumn(
        "log_events", F.log("total_events")
    )
    viewers = _standardize_features(
        checkpointed(viewers.select("userid", "segment", *FEATURES))
    )
    clustered = _assign_clusters(viewers, num_clusters, seed)

    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(
        clustered.groupBy("cluster_id").agg(
            *(F.avg(name).alias(f"mean_{name}") for name in FEATURES)
        )
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURES)
    )
    return clustered.join(centroids, "cluster_id").select(
        "userid", "segment", "cluster_id", distance.alias("distance")
    )


def _standardize_features(viewers: DataFrame) -> DataFrame:
    stats = viewers.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return viewers.withColumns(
        {
            name: (
                (F.col(name) - mean) / stddev
                if (stddev or 0) > _MIN_STDDEV
                else F.lit(0.0)
            )
            for name, (mean, stddev) in zip(FEATURES, stats)
        }
    )


def _assign_clusters(viewers: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if viewers.isEmpty():
        return viewers.withColumn("cluster_id", F.lit(0))
    features_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        viewers
    )
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="cluster_id",
    )
    return kmeans.fit(features_df).transform(features_df)
