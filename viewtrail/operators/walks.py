"""Random walk models of viewer behavior: item PageRank and the probability of reaching playback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.operators.events import item_transitions
from viewtrail.operators.fixed_point import solve_by_iteration, solve_by_squaring
from viewtrail.operators.journeys import event_steps
from viewtrail.operators.relational import filter_not_null, share_of_group_total
from viewtrail.rules import DEFAULT_RULES, START_EVENTS, Rules
from viewtrail.session import checkpointed


def item_rank(
    log: DataFrame, rules: Rules = DEFAULT_RULES, damping: float = 0.85
) -> DataFrame:
    """Compute the inbound transition count and PageRank of each channel and title, across all viewers.

    Teleportation, including from dangling nodes, is uniform over all items. The ranks are therefore proportional
    to the solution of ``x = 1 + damping * transitions @ x``, which needs no global sum in each iteration.
    """
    transitions = checkpointed(
        item_transitions(log, START_EVENTS, rules)
        .groupBy("from_item", "to_item")
        .count()
    )
    edges = filter_not_null(transitions, "to_item")
    items = (
        transitions.select(F.col("from_item").alias("node"), F.lit(0).alias("count"))
        .union(edges.select("to_item", "count"))
        .groupBy("node")
        .agg(F.sum("count").alias("moves_in"))
    )
    terms = edges.select(
        F.col("to_item").alias("node"),
        F.col("from_item").alias("source"),
        (damping * share_of_group_total("count", "from_item")).alias("weight"),
    )
    ranks = solve_by_iteration(
        terms, items.select("node", F.lit(1.0).alias("constant"))
    )
    return items.join(ranks, "node").select(
        F.col("node").alias("itemid"),
        "moves_in",
        (F.col("value") / ranks.agg(F.sum("value")).scalar()).alias("score"),
    )


def play_probability(
    log: DataFrame, rules: Rules = DEFAULT_RULES, target_event: str = "PlayVOD"
) -> DataFrame:
    """Compute each event's probability of reaching ``target_event`` within the visit, and the expected steps to exit.

    Both are limits of the Markov chain built from the observed event transitions.
    """
    next_in_visit = F.when(F.col("seconds") <= rules.visit_gap_sec, F.col("next_event"))
    transition_counts = (
        event_steps(log)
        .groupBy(F.col("event").alias("node"), next_in_visit.alias("source"))
        .count()
    )
    transitions = checkpointed(
        transition_counts.withColumn("weight", share_of_group_total("count", "node"))
    )
    event_counts = transitions.groupBy("node").agg(F.sum("count").alias("event_count"))

    # Solve both metrics as one linear system, with one unknown per (metric, event) pair.
    is_probability = F.col("is_chance")
    is_target = F.col("node") == target_event
    node, source = (
        F.struct(is_probability, F.col(name).alias("event")).alias(name)
        for name in ("node", "source")
    )
    metric_flag = F.explode(F.lit([True, False]))
    terms = (
        filter_not_null(transitions, "source")
        .withColumn("is_chance", metric_flag)
        .filter(~(is_probability & is_target))
    )
    constant = (is_target | ~is_probability).cast("double").alias("constant")
    constants = event_counts.withColumn("is_chance", metric_flag).select(node, constant)
    metrics = (
        solve_by_squaring(terms.select(node, source, "weight"), constants)
        .select("node.*", "value")
        .groupBy("event")
        .agg(
            F.max(F.when(is_probability, F.col("value"))).alias("play_probability"),
            F.max(F.when(~is_probability, F.col("value"))).alias("expected_steps"),
        )
    )
    return event_counts.withColumnRenamed("node", "event").join(metrics, "event")
