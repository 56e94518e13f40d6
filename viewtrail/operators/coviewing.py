"""Co-viewing analysis: titles watched by the same users.

A self-join of plays would emit every pair of titles for every user, and a single shared MAC address has
played much of the catalogue. Co-occurrence counts use a blocked sparse matrix product instead: users are
hashed into shards and titles into blocks, each task multiplies two blocks of one shard's user-by-title
matrix, and the packed counts are summed across shards before any pair becomes a row. Each task's input and
output are bounded, and no user is excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.operators.components import connected_components
from viewtrail.operators.events import item_users
from viewtrail.operators.relational import top_n_per_group, union_all
from viewtrail.operators.skew import broadcast_if_small
from viewtrail.session import checkpointed, get_shuffle_partitions

TITLES_PER_BLOCK = 1024
PLAYS_PER_SHARD = 4_000_000
_MIN_BLOCKS = 4
_TITLES_PER_BATCH = 256
_COUNT_ROW = ["block", "code", "partner"]


def title_viewers(log: DataFrame) -> DataFrame:
    """Return the distinct ``userid`` and ``itemid`` pairs of on-demand plays, checkpointed for reuse."""
    return checkpointed(item_users(log, "PlayVOD").distinct())


def audience_sizes(viewers: DataFrame) -> DataFrame:
    """Count the viewers (``audience``) of each title in `title_viewers`."""
    return viewers.groupBy("itemid").agg(F.count("*").alias("audience"))


def count_shared_viewers(
    viewers: DataFrame,
    min_shared: int,
    titles_per_block: int = TITLES_PER_BLOCK,
    plays_per_shard: int = PLAYS_PER_SHARD,
) -> DataFrame:
    """Count ``shared_users`` for each title pair ``item_a < item_b`` with at least ``min_shared`` viewers in common."""
    # Prune the long tail of the catalogue: a title with fewer than min_shared viewers cannot be in a qualifying pair.
    eligible_titles = audience_sizes(viewers).filter(F.col("audience") >= min_shared)
    num_plays, num_titles = eligible_titles.agg(
        F.zeroifnull(F.sum("audience")), F.count("*")
    ).first()
    num_blocks = max(_MIN_BLOCKS, ceil(num_titles / titles_per_block))
    num_shards = max(1, ceil(num_plays / plays_per_shard))
    num_block_pairs = num_blocks * (num_blocks + 1) // 2
    num_partitions = get_shuffle_partitions(viewers.sparkSession)
    title_index = eligible_titles.select(
        "itemid", F.pmod(F.hash("itemid"), F.lit(num_blocks)).alias("block")
    )
    title_index = checkpointed(
        title_index.withColumn(
            "code", F.row_number().over(Window.partitionBy("block").orderBy("itemid"))
        )
    )
    title_index = broadcast_if_small(title_index, num_titles)

    # A tile is a pair of blocks within one shard. Each play is replicated to its shard's tiles that include its block.
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    tile_id = (
        F.pmod(F.hash("userid"), F.lit(num_shards)) * num_block_pairs
        + (high * (high + 1) / 2).cast("int")
        + low
    )
    pairs = (
        viewers.join(title_index, "itemid")
        .select(
            "userid",
            "block",
            "code",
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("partner"),
        )
        .withColumn("tile", tile_id)
        # Tiles are small but CPU-intensive, so distribute them evenly across partitions that are never coalesced.
        .repartitionById(min(num_partitions, num_shards * num_block_pairs), "tile")
        .groupBy("tile")
        .applyInArrow(
            _make_tile_counter(), "block int, code int, partner int, counts binary"
        )
        .repartition(num_partitions, *_COUNT_ROW)
        .sortWithinPartitions(*_COUNT_ROW)
        .mapInArrow(
            _make_shard_reducer(min_shared),
            "block int, code int, partner int, partner_code int, users long",
        )
    )
    return (
        pairs.join(title_index, ["block", "code"])
        .join(
            title_index.toDF("other", "partner", "partner_code"),
            ["partner", "partner_code"],
        )
        .select(F.least("itemid", "other"), F.greatest("itemid", "other"), "users")
        .toDF("item_a", "item_b", "shared_users")
    )


def similar_titles(
    viewers: DataFrame, size: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the most similar titles for each title in `title_viewers`, by Jaccard index of their audiences."""
    audiences = audience_sizes(viewers)
    union_size = F.col("audience_a") + F.col("audience_b") - F.col("shared_users")
    directed_pairs = [
        F.struct(F.col(source).alias("itemid"), F.col(target).alias("similar_item"))
        for source, target in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    candidates = (
        count_shared_viewers(viewers, min_shared)
        .join(audiences.toDF("item_a", "audience_a"), "item_a")
        .join(audiences.toDF("item_b", "audience_b"), "item_b")
        .select(
            F.inline(F.array(*directed_pairs)),
            "shared_users",
            (F.col("shared_users") / union_size).alias("jaccard"),
        )
    )
    top_matches = top_n_per_group(
        candidates, ["itemid"], [F.desc("jaccard"), "similar_item"], size
    )
    return top_matches.select(
        "itemid", "place", "similar_item", "shared_users", "jaccard"
    )


def title_families(viewers: DataFrame, num_neighbors: int = 3) -> DataFrame:
    """Assign each title to a family: its connected component in the mutual k-nearest-neighbour graph."""
    endpoints = [
        F.least("itemid", "similar_item").alias("a"),
        F.greatest("itemid", "similar_item").alias("b"),
    ]
    mutual_edges = (
        similar_titles(viewers, num_neighbors)
        .groupBy(*endpoints)
        .count()
        .filter(F.col("count") == 2)
        .select("a", "b")
    )
    members = connected_components(mutual_edges).toDF("itemid", "family_id")
    # Add one for the root title, which connected_components omits.
    family_sizes = members.groupBy("family_id").agg(
        (F.count("*") + 1).alias("family_size")
    )
    return (
        viewers.select("itemid")
        .distinct()
        .join(members, "itemid", "left")
        .withColumn("family_id", F.coalesce("family_id", "itemid"))
        .join(family_sizes, "family_id", "left")
        .select(
            "itemid",
            "family_id",
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
        )
    )


def frequent_title_sets(
    viewers: DataFrame, max_size: int = 4, min_percent: float = 1, min_users: int = 3
) -> DataFrame:
    """Find all frequent itemsets of 2 to ``max_size`` titles in `title_viewers`, with one basket per user.

    MLlib's FP-growth cannot limit itemset size, so its output grows exponentially once a few users share many
    titles. Here itemsets are extended one title at a time, and only by titles that form a frequent pair with
    every member. Baskets keep only titles from frequent pairs, of which there are at most ``100 / min_percent``
    times the mean number of titles per user, regardless of how many any single user has played.
    """
    total_users = viewers.agg(F.count_distinct("userid")).first()[0]
    min_support_count = max(min_users, ceil(total_users * min_percent / 100))
    pairs = checkpointed(count_shared_viewers(viewers, min_support_count))
    partners = pairs.groupBy(F.col("item_a").alias("itemid")).agg(
        F.collect_list("item_b").alias("partners")
    )
    paired_titles = pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("itemid")
    ).distinct()
    num_pairs = pairs.count()

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        exploded = itemsets.withColumn("itemid", F.explode("options"))
        return exploded.withColumn(
            "itemids", F.array_append("itemids", F.col("itemid"))
        )

    def prune_candidates(itemsets: DataFrame, *keep: str) -> DataFrame:
        candidates = F.array_intersect("options", "partners").alias("options")
        return itemsets.join(broadcast_if_small(partners, num_pairs), "itemid").select(
            *keep, "itemids", candidates
        )

    baskets = (
        viewers.join(
            broadcast_if_small(paired_titles, 2 * num_pairs), "itemid", "left_semi"
        )
        .groupBy("userid")
        .agg(
            F.array().cast("array<string>").alias("itemids"),
            F.collect_list("itemid").alias("options"),
        )
    )
    # Repartition by user and first title to avoid skew from the large basket of a shared MAC address.
    prefixes = prune_candidates(extend_itemsets(baskets), "userid").repartition(
        get_shuffle_partitions(pairs.sparkSession), "userid", "itemids"
    )
    occurrences = extend_itemsets(prefixes)
    levels = [
        pairs.select(
            F.array("item_a", "item_b").alias("itemids"),
            F.col("shared_users").alias("count"),
        )
    ]
    for _ in range(3, max_size + 1):
        occurrences = extend_itemsets(prune_candidates(occurrences))
        frequent_itemsets = checkpointed(
            occurrences.groupBy("itemids")
            .count()
            .filter(F.col("count") >= min_support_count)
        )
        levels.append(frequent_itemsets)
        num_frequent = frequent_itemsets.count()
        if not num_frequent:
            break
        occurrences = occurrences.join(
            broadcast_if_small(frequent_itemsets, num_frequent), "itemids", "left_semi"
        )
    return union_all(levels).select(
        "itemids",
        F.size("itemids").alias("set_size"),
        F.col("count").alias("user_count"),
        F.try_divide("count", F.lit(total_users)).alias("support"),
    )


def _make_tile_counter() -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow function that counts co-occurrences in one tile.

    For each title in the lower block, it emits packed counts indexed by title code in the other block.
    The closure is serialised by value, so executors do not need this package installed.
    """

    def build_sparse_matrix(
        rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> pa.ListArray:
        order = np.argsort(rows)
        return pa.ListArray.from_arrays(
            np.searchsorted(rows[order], np.arange(num_rows + 1)), columns[order]
        )

    def count_cooccurrences(tile: pa.Table) -> pa.Table:
        user_codes = (
            tile["userid"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        block, partner, code = (
            tile[name].to_numpy() for name in ("block", "partner", "code")
        )
        is_left = block <= partner
        is_right = block >= partner
        users_by_title = build_sparse_matrix(
            code[is_left], user_codes[is_left], code.max() + 1
        )
        titles_by_user = build_sparse_matrix(
            user_codes[is_right], code[is_right], user_codes.max() + 1
        )

        title_codes, first_indices = np.unique(code[is_left], return_index=True)
        packed_counts = []
        for title_code in title_codes:
            counts = np.bincount(
                titles_by_user.take(users_by_title[title_code].values).flatten()
            )
            if block[0] == partner[0]:
                counts = counts[:title_code]
            packed_counts.append(counts.astype(np.int32).tobytes())
        key_rows = tile.select(_COUNT_ROW).filter(is_left).take(first_indices)
        return key_rows.append_column("counts", pa.array(packed_counts, pa.binary()))

    return count_cooccurrences


def _make_shard_reducer(
    min_shared: int,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the Arrow function that sums packed counts across shards in one streaming pass.

    Its input must be sorted by key. Only totals of at least ``min_shared`` are emitted as rows.
    """

    def iter_frequent_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, shard_rows in groupby(rows, key=lambda row: row[:-1]):
            totals = np.zeros(0, np.int64)
            for counts in (
                np.frombuffer(shard_row[-1], np.int32) for shard_row in shard_rows
            ):
                totals = np.concatenate([totals, np.zeros_like(counts[len(totals) :])])
                totals[: len(counts)] += counts
            codes = np.flatnonzero(totals >= min_shared)
            yield np.column_stack(
                [np.broadcast_to(key, (len(codes), len(key))), codes, totals[codes]]
            )

    def reduce_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_pairs = iter_frequent_pairs(batches)
        while chunk := list(islice(frequent_pairs, _TITLES_PER_BATCH)):
            *key_columns, user_counts = np.concatenate(chunk).T
            columns = [
                *(column.astype(np.int32) for column in key_columns),
                user_counts,
            ]
            yield pa.record_batch(columns, [*_COUNT_ROW, "partner_code", "users"])

    return reduce_shards
