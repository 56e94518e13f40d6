"""Recommend unseen titles to each viewer using item-based collaborative filtering.

See Deshpande and Karypis, "Item-based top-N recommendation algorithms" (2004). The model consists of each
title's exact nearest neighbours, which avoids scoring users against the whole catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.clock import to_calendar_date
from viewtrail.operators import coviewing
from viewtrail.operators.events import item_users
from viewtrail.operators.relational import top_n_per_group, union_all
from viewtrail.operators.skew import salted_join
from viewtrail.operators.timelines import with_global_rank
from viewtrail.session import checkpointed, estimate_num_partitions

# Pseudocount added to each title's audience to shrink the confidence of titles with few viewers.
_PRIOR_VIEWERS = 10


def title_recommendations(
    log: DataFrame, cutoff: date, top_n: int = 10, num_neighbours: int = 20
) -> DataFrame:
    """Recommend ``top_n`` titles to each user with plays before ``cutoff``; ``hit`` flags those they played later.

    A title's score is its mean association confidence over the user's played titles, plus its share of all
    plays. Popularity thus acts as a fallback that fills each list when there is no collaborative signal.
    """
    is_history = to_calendar_date("sessiontimestamp") < F.lit(cutoff)
    viewers = coviewing.title_viewers(log.filter(is_history))
    popularity = F.col("audience") / viewers.agg(F.count("*")).scalar()
    titles = checkpointed(
        coviewing.audience_sizes(viewers).withColumn("popularity", popularity)
    )
    users = checkpointed(viewers.groupBy("userid").agg(F.count("*").alias("played")))

    seen = viewers.withColumn("seen", F.lit(True))
    candidates = union_all(
        [
            _collaborative_candidates(viewers, titles, num_neighbours),
            _popularity_candidates(users, titles, top_n),
            seen,
        ]
    )
    # Each play fans out into many candidates, so size the partitions by candidate count before aggregating.
    max_candidates = users.agg(
        F.zeroifnull(F.sum(F.col("played") * (num_neighbours + 2) + top_n))
    ).first()[0]
    scored = (
        candidates.repartition(
            estimate_num_partitions(log.sparkSession, max_candidates), "userid"
        )
        .groupBy("userid", "itemid")
        .agg(
            F.sum("confidence").alias("votes"),
            F.max("popularity").alias("popularity"),
            F.max("seen").alias("seen"),
        )
        .filter(F.col("seen").isNull())
        .join(users, "userid")
        .withColumn(
            "score", F.zeroifnull("votes") / F.col("played") + F.col("popularity")
        )
    )
    holdout_plays = (
        item_users(log.filter(~is_history), "PlayVOD")
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    return (
        top_n_per_group(scored, ["userid"], [F.desc("score"), "itemid"], top_n)
        .join(holdout_plays, ["userid", "itemid"], "left")
        .select(
            "userid", "place", "itemid", "score", F.col("hit").isNotNull().alias("hit")
        )
    )


def _collaborative_candidates(
    viewers: DataFrame, titles: DataFrame, num_neighbours: int
) -> DataFrame:
    # Subtract one co-viewer, because a shared address will have played nearly every title.
    confidence = (F.col("shared_users") - 1) / (F.col("audience") + _PRIOR_VIEWERS)
    neighbours = (
        coviewing.similar_titles(viewers, num_neighbours)
        .join(titles.select("itemid", "audience"), "itemid")
        .join(
            titles.select(F.col("itemid").alias("similar_item"), "popularity"),
            "similar_item",
        )
        .select("itemid", "similar_item", "popularity", confidence.alias("confidence"))
    )
    candidates = salted_join(viewers, neighbours, ["itemid"])
    return candidates.select(
        "userid", F.col("similar_item").alias("itemid"), "popularity", "confidence"
    )


def _popularity_candidates(
    users: DataFrame, titles: DataFrame, top_n: int
) -> DataFrame:
    # A user's `top_n` most popular unseen titles always rank within the overall top `played + top_n`.
    user_ranks = users.select(
        "userid",
        F.explode(F.sequence(F.lit(1), F.col("played") + top_n)).alias("place"),
    )
    ranked_titles = with_global_rank(titles, "audience", "itemid")
    return salted_join(user_ranks, ranked_titles, ["place"]).select(
        "userid", "itemid", "popularity"
    )
