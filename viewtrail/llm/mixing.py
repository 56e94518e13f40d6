"""Mix sources to target weights using Pareto order sampling.

A source with a sampling rate of 2.4 contributes two guaranteed copies of every document. The remaining 0.4 of its
words come from a fixed-size sample: documents are ranked by random odds divided by inclusion odds, and selected in
that order until the word budget is met. See Rosén, "On Sampling with Probability Proportional to Size" (1997).

Only document sizes are shuffled. They determine one cutoff rank per source, which a second scan applies to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.frames import (
    checkpoint_and_clean_shuffles,
    uniform,
    unique_column_name,
    left_join_as_struct,
    with_exclusive_cumsum,
)
from viewtrail.llm.texts import limit_batches, word_count
from viewtrail.session import get_shuffle_partitions

BROADCAST_BYTES = 8 << 20
PLAN_ROW_BYTES = 64


@dataclass(frozen=True)
class MixConfig:
    """Output size and sampling parameters for a source mix.

    ``share`` is the size of the mix relative to the corpus, and no document is used more than ``max_copies`` times.
    Within a source, inclusion odds are proportional to ``preference`` applied to a document's word count. The default
    slightly downweights very short documents; a constant function samples uniformly.
    """

    share: float = 1.0
    max_copies: int = 3
    preference: Callable[[Column], Column] = F.log1p
    seed: int = 0


def round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last.

    There can be as many sources as websites, so their names are range-partitioned and numbered in parallel.
    """
    sort_order = F.asc_nulls_last("source")
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    sources = (
        docs.select("source").distinct().repartitionByRange(num_partitions, sort_order)
    )
    positioned = checkpoint_and_clean_shuffles(
        sources.withColumn("position", F.spark_partition_id() / num_partitions)
    )
    indexed = with_exclusive_cumsum(
        positioned, "turn", F.lit(1), F.col("position"), ties=[sort_order]
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        (F.col("turn") % len(cycle)).cast("int"),
    )
    return indexed.select("source", weight.alias("weight"))


def count_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    ``weights`` has one ``weight`` per ``source``; missing sources get weight 0. Targets are proportional to the
    weights but capped at ``max_copies`` times the source size, with the excess redistributed to the other sources.
    The word count sampled from a source is within half a document of its target.

    Null sources and ids are treated as ordinary values. Null and blank texts have size 0 and get only the guaranteed
    copies. Rows with the same id and text share a random value, so either all or none of them are sampled. Empty
    input gives empty output.
    """
    with_result, result_col = _with_sampling_result(docs, weights, config)
    results = {
        name: F.col(result_col)[name]
        for name in ("size", "source_size", "target", "copies")
    }
    return with_result.withColumns(results).drop(result_col)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, the number of times computed by `count_copies`."""
    with_result, result_col = _with_sampling_result(docs, weights, config)
    return with_result.withColumn(
        result_col, F.explode(F.array_repeat(F.lit(0), F.col(result_col)["copies"]))
    ).drop(result_col)


def _with_sampling_result(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of sampling results, and the name of that column."""
    limit_batches(docs.sparkSession)
    random_value = uniform(F.lit(config.seed), "doc_id", "text")
    sizes = checkpoint_and_clean_shuffles(
        docs.select("source", word_count().alias("size"), random_value.alias("draw"))
    )
    sources = _with_cutoffs(_with_targets(sizes, weights, config), sizes, config)

    size_col = unique_column_name(docs, "size")
    joined, result_col = _join_sources(docs.withColumn(size_col, word_count()), sources)
    source, size = F.col(result_col), F.col(size_col)
    is_sampled = _pareto_rank(random_value, size, source, config) <= source["cutoff"]
    copies = (
        (source["certain"] + F.when(is_sampled, 1).otherwise(0))
        .cast("int")
        .alias("copies")
    )
    results = F.struct(
        size.alias("size"),
        *(source[name].alias(name) for name in ("source_size", "target")),
        copies,
    )
    return joined.withColumn(result_col, results).drop(size_col), result_col


def _with_targets(sizes: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count, guaranteed copies and remaining fraction of words to sample."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.avg(config.preference(F.col("size"))).alias("mean_preference"),
    )
    joined, match_col = left_join_as_struct(
        totals, weights.select("source", "weight"), {"source": F.col("source")}
    )
    sources = checkpoint_and_clean_shuffles(
        joined.withColumn(
            "weight", F.greatest(F.col(match_col)["weight"], F.lit(0.0))
        ).drop(match_col)
    )

    max_words = F.col("source_size") * config.max_copies
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, max_words, config.share),
        max_words,
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns(
        {"target": target, "certain": F.floor(rate), "fraction": rate - F.floor(rate)}
    )


def _solve_words_per_weight(sources: DataFrame, most: Column, share: float) -> float:
    """Solve for words per unit weight by water-filling, so uncapped sources cover the shortfall of capped ones."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= most
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, most).otherwise(0)
        )
        estimate = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if estimate is None or estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate


def _with_cutoffs(sources: DataFrame, sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``cutoff``, the rank of the last document that brings its source closer to the target."""
    joined, match_col = _join_sources(sizes, sources)
    source = F.col(match_col)
    ranked = joined.select(
        "source",
        "size",
        _pareto_rank(F.col("draw"), F.col("size"), source, config).alias("rank"),
        _odds(source["fraction"]).alias("source_odds"),
        (source["fraction"] * source["source_size"]).alias("wanted"),
    ).filter(F.col("rank").isNotNull())
    quantile = 1 - 1 / (1 + F.col("rank") * F.col("source_odds"))
    cumulative = with_exclusive_cumsum(
        ranked, "before", F.col("size"), quantile, groups=["source"], ties=["rank"]
    )
    sampled = cumulative.filter(F.col("before") + F.col("size") / 2 <= F.col("wanted"))
    cutoffs = sampled.groupBy("source").agg(F.max("rank").alias("cutoff"))
    joined, match_col = left_join_as_struct(
        sources, cutoffs, {"source": F.col("source")}
    )
    return checkpoint_and_clean_shuffles(
        joined.withColumn("cutoff", F.col(match_col)["cutoff"]).drop(match_col)
    )


def _pareto_rank(
    random_value: Column, size: Column, source: Column, config: MixConfig
) -> Column:
    """Return random odds divided by inclusion odds, or null if the document cannot be sampled."""
    inclusion_odds = _odds(source["fraction"]) * F.try_divide(
        config.preference(size), source["mean_preference"]
    )
    return F.when(
        (size > 0) & (inclusion_odds > 0),
        F.try_divide(_odds(random_value), inclusion_odds),
    )


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _join_sources(rows: DataFrame, sources: DataFrame) -> tuple[DataFrame, str]:
    """Left-join each row to its source, broadcasting ``sources`` if its estimated size is small enough."""
    size_bytes = (
        sources.agg(
            F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + PLAN_ROW_BYTES)
        ).first()[0]
        or 0
    )
    strategy = "broadcast" if size_bytes <= BROADCAST_BYTES else "shuffle_hash"
    return left_join_as_struct(rows, sources, {"source": F.col("source")}, strategy)
