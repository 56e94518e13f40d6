"""Cluster candidate buckets into near-duplicate components without materializing every pair in a bucket.

Buckets with the same minimum node are merged into a *cell*, so near duplicates that share many buckets are compared
once. A small cell is compared within a single task, which emits only a spanning forest of its links.

A large cell is randomly partitioned into blocks twice. This takes linear work and connects any dense cluster in it.
The only pairs left to compare involve an *outlier*, a node outside the cell's largest component. These are covered by
tiles of two blocks each, so no link is missed and task size is independent of cell size.

The number of tiles is quadratic in the outliers, and templated content can put any number of them in one cell. Such a
cell is bucketed again by its nodes' rarest features, one of which linked nodes must share. This is the prefix filter
of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.frames import (
    checkpoint_and_clean_shuffles,
    replicate_to_tiles,
    map_groups,
    tile_sides,
)
from viewtrail.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from viewtrail.llm.texts import text_slices
from viewtrail.operators.components import connected_components
from viewtrail.operators.relational import join_aggregate

SEAT_BYTES = 16 << 10
# Above this many outlier blocks, prefix filtering is cheaper than comparing tiles.
MAX_STRAY_BLOCKS = 16
SETTLED_BYTES = 2 << 20
# Up to this many members, verifying all pairs is cheaper than prefiltering them.
UNSCREENED_MEMBERS = 6
EARLY_PARTNERS = (1, 2, 8)

CandidateFilter = Callable[[list, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinkRule:
    """Callbacks that decide whether nodes are linked, based on their payloads.

    ``screen(payloads, left, right)`` takes two index arrays and returns a candidate matrix with no false negatives.
    ``confirm(a, b)`` then verifies a single pair; it is skipped for nodes that are already connected.
    ``features(payload)`` returns distinct hashes and how many of them may be missing from a linked payload, which
    always shares at least one.
    ``settle(payloads, left, right)`` verifies the pairs of many tiles in one batch, and returns which are linked and
    which still need ``confirm``.
    ``seats`` is the approximate number of nodes per block; blocks hold fewer if the payloads are large.
    """

    screen: CandidateFilter
    confirm: Callable[[object, object], bool] | None = None
    features: Callable[[object], tuple[np.ndarray, int]] | None = None
    seats: int = 256
    settle: (
        Callable[[list, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] | None
    ) = None


def linked_components(
    members: DataFrame, load_payloads: Callable[[DataFrame], DataFrame], rule: LinkRule
) -> DataFrame:
    """Return each linked non-root ``node`` with its ``root``, the minimum node of its connected component.

    ``members`` has the columns ``bucket`` and ``node``. ``load_payloads`` receives the nodes that share a bucket
    with another node, and returns one row per ``node`` with its ``payload``.
    """
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("cell"), F.max("node").alias("last")
    )
    buckets = buckets.filter(F.col("cell") < F.col("last"))
    cells = checkpoint_and_clean_shuffles(
        join_aggregate(members, buckets, ["bucket"]).select("cell", "node").distinct()
    )
    payloads = checkpoint_and_clean_shuffles(
        load_payloads(cells.select("node").distinct())
    )
    cells = _with_block_counts(
        _merge_overlapping_cells(cells, rule.seats), payloads, rule.seats
    )

    roots = connected_components(
        _find_spanning_links(_assign_initial_tiles(cells), payloads, rule)
    )
    large_cells = cells.filter(F.col("blocks") > 1)
    if (
        large_cells.isEmpty()
        or (
            unresolved := _with_core_and_outliers(large_cells, roots, rule.seats)
        ).isEmpty()
    ):
        return roots

    use_prefix_filter = (F.col("stray_blocks") > MAX_STRAY_BLOCKS) & F.lit(
        rule.features is not None
    )
    links = roots.union(
        _find_spanning_links(
            _build_outlier_tiles(unresolved.filter(~use_prefix_filter)), payloads, rule
        )
    )
    if not (skewed_cells := unresolved.filter(use_prefix_filter)).isEmpty():
        sub_buckets = _rare_feature_buckets(skewed_cells, payloads, rule)
        links = links.union(
            linked_components(
                sub_buckets,
                partial(payloads.join, on="node"),
                replace(rule, features=None),
            )
        )
    return connected_components(links)


def _merge_overlapping_cells(cells: DataFrame, block_size: int) -> DataFrame:
    """Merge each large cell into the lowest-numbered large cell of a majority of its nodes, if they agree on one.

    No node of a large cluster appears in all of its buckets, so the cluster would otherwise be compared repeatedly.
    """
    sizes = (
        cells.groupBy("cell")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > block_size)
    )
    min_cells = join_aggregate(cells, sizes, ["cell"]).withColumn(
        "home", F.min("cell").over(Window.partitionBy("node"))
    )
    merge_targets = (
        min_cells.groupBy("cell", "size", "home")
        .count()
        .filter(2 * F.col("count") > F.col("size"))
    )
    joined = cells.join(merge_targets, "cell", "left")
    return checkpoint_and_clean_shuffles(
        joined.select(F.coalesce("home", "cell").alias("cell"), "node").distinct()
    )


def _with_block_counts(
    cells: DataFrame, payloads: DataFrame, block_size: int
) -> DataFrame:
    """Add ``seats``, each node's weight by payload size, and ``blocks``, the number of blocks its cell needs."""
    weight = F.least(
        1 + F.floor(F.octet_length("payload") / SEAT_BYTES),
        F.lit(max(1, block_size // 2)),
    )
    weighted = cells.join(payloads.select("node", weight.alias("seats")), "node")
    block_counts = weighted.groupBy("cell").agg(
        F.ceil(F.sum("seats") / block_size).alias("blocks")
    )
    return checkpoint_and_clean_shuffles(
        join_aggregate(weighted, block_counts, ["cell"])
    )


def _assign_initial_tiles(cells: DataFrame) -> DataFrame:
    """Assign each small cell to one tile, and hash-partition each large cell into two independent sets of tiles."""
    replicated = cells.withColumn(
        "deal",
        F.explode(F.when(F.col("blocks") > 1, F.lit([0, 1])).otherwise(F.lit([0]))),
    )
    block = F.col("deal") * F.col("blocks") + F.pmod(
        F.xxhash64("cell", "node", "deal"), "blocks"
    )
    return replicated.withColumns(
        {"root": F.col("node"), "low": block, "high": block, "is_high": F.lit(False)}
    )


def _with_core_and_outliers(
    large_cells: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Keep cells with outliers, adding the largest component's root (``core``) and core and outlier block counts."""
    with_roots = large_cells.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = with_roots.groupBy("cell", "root").agg(F.sum("seats").alias("seats"))
    layout = components.groupBy("cell").agg(
        F.max(F.struct("seats", "root"))["root"].alias("core"),
        F.ceil(F.max("seats") / block_size).alias("core_blocks"),
        F.ceil((F.sum("seats") - F.max("seats")) / block_size).alias("stray_blocks"),
    )
    return checkpoint_and_clean_shuffles(
        join_aggregate(with_roots, layout.filter(F.col("stray_blocks") > 0), ["cell"])
    )


def _build_outlier_tiles(cells: DataFrame) -> DataFrame:
    """Build tiles that pair every outlier with every node in its cell."""
    is_outlier = F.col("root") != F.col("core")
    node_hash = F.xxhash64("cell", "node")
    outlier_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(is_outlier, F.pmod(node_hash, outlier_blocks)).otherwise(
        outlier_blocks + F.pmod(node_hash, core_blocks)
    )
    return replicate_to_tiles(
        cells,
        block,
        F.when(is_outlier, outlier_blocks + core_blocks).otherwise(outlier_blocks),
    )


def _rare_feature_buckets(
    cells: DataFrame, payloads: DataFrame, rule: LinkRule
) -> DataFrame:
    """Bucket nodes within each cell by their rarest features, using one more than a linked node may be missing."""
    cell_payloads = payloads.join(cells, "node", "left_semi")
    features = cell_payloads.mapInArrow(
        partial(_explode_features, rule=rule), "node long, feature long, spare long"
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("node").orderBy("count", "feature")
    )
    ranked = join_aggregate(
        features, features.groupBy("feature").count(), ["feature"]
    ).withColumn("place", rarity_rank)
    rarest = ranked.filter(
        (F.col("place") <= F.col("spare") + 1) & (F.col("count") > 1)
    )
    return checkpoint_and_clean_shuffles(
        rarest.join(cells, "node").select(
            F.xxhash64("cell", "feature").alias("bucket"), "node"
        )
    )


def _explode_features(
    batches: Iterable[pa.RecordBatch], rule: LinkRule
) -> Iterator[pa.RecordBatch]:
    for nodes in (
        batch[part] for batch in batches for part in text_slices(batch["payload"])
    ):
        features, max_missing = zip(*map(rule.features, nodes["payload"].to_pylist()))
        row = parent_indices([len(node_features) for node_features in features])
        columns = {
            "node": nodes["node"].take(row),
            "feature": np.concatenate(features),
            "spare": np.array(max_missing)[row],
        }
        yield pa.record_batch(columns)


def _find_spanning_links(
    tiles: DataFrame, payloads: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return links between the nodes' roots that span the components found in each tile."""
    with_payloads = tiles.join(payloads, "node").select(
        "cell", "low", "high", "is_high", "root", "payload"
    )
    links = map_groups(
        with_payloads,
        ["cell", "low", "high"],
        partial(_link_tiles, rule=rule),
        "node long, root long",
    )
    return links.distinct()


def _link_tiles(
    members: pa.RecordBatch, tile_offsets: np.ndarray, rule: LinkRule
) -> Iterator[dict]:
    old_roots = members["root"].to_numpy()
    new_roots = old_roots.copy()
    is_high = members["is_high"].to_numpy(zero_copy_only=False)
    is_diagonal = members["low"].to_numpy() == members["high"].to_numpy()
    tiles = [
        (slice(start, end), *tile_sides(is_high[start:end], is_diagonal[start]))
        for start, end in pairwise(tile_offsets.tolist())
    ]
    if rule.settle:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(members["payload"]).to_numpy()
        )[tile_offsets[:-1]]
        for start, end in pairwise(run_bounds(byte_offsets // SETTLED_BYTES).tolist()):
            _link_tiles_batched(members["payload"], new_roots, tiles[start:end], rule)
    else:
        for rows, left, right in tiles:
            _link_tile(
                members["payload"][rows].to_pylist(), new_roots[rows], left, right, rule
            )
    yield {
        "node": old_roots[new_roots != old_roots],
        "root": new_roots[new_roots != old_roots],
    }


def _link_tile(
    payloads: list,
    roots: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    rule: LinkRule,
) -> None:
    candidates = rule.screen(payloads, left, right)
    confirm = rule.confirm and partial(_confirm_members, payloads, rule)
    union_components(
        roots,
        left,
        right,
        candidates & (left[:, None] < right) if left is right else candidates,
        confirm,
    )


def _link_tiles_batched(
    column: pa.Array, roots: np.ndarray, tiles: list[tuple], rule: LinkRule
) -> None:
    """Link consecutive ``(rows, left, right)`` tiles like `_link_tile`, verifying their candidate pairs in batches.

    Each node is compared with one candidate first, then with a few that are not yet connected to it, and finally
    with the rest. The early rounds connect most near duplicates, so their remaining pairs can be skipped.
    """
    payloads, pairs = [], []
    for rows, left, right in tiles:
        values = column[rows].to_pylist()
        candidates = (
            rule.screen(values, left, right)
            if len(values) > UNSCREENED_MEMBERS
            else left[:, None] != right
        )
        left_idx, right_idx = np.nonzero(
            candidates & (left[:, None] < right) if left is right else candidates
        )
        pairs.append((left[left_idx] + len(payloads), right[right_idx] + len(payloads)))
        payloads += values

    rows, (left, right) = slice(tiles[0][0].start, tiles[-1][0].stop), map(
        np.concatenate, zip(*pairs)
    )
    unique_roots, groups = np.unique(roots[rows], return_inverse=True)
    for max_candidates in *EARLY_PARTNERS, len(payloads):
        is_disconnected = groups[left] != groups[right]
        if not is_disconnected.any():
            break
        left, right = left[is_disconnected], right[is_disconnected]
        selected = np.flatnonzero(
            concat_ranges(0, np.diff(run_bounds(left))) < max_candidates
        )
        linked, undecided = (
            selected[mask]
            for mask in rule.settle(payloads, left[selected], right[selected])
        )
        groups = _merged(groups, left[linked], right[linked])
        for a, b in zip(left[undecided], right[undecided]):
            low, high = sorted((groups[a], groups[b]))
            if low != high and rule.confirm(payloads[a], payloads[b]):
                groups[groups == high] = low
        left, right = np.delete(left, selected), np.delete(right, selected)
    roots[rows] = unique_roots[groups]


def _merged(groups: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's minimum group label after merging the groups of every pair ``left[i]``, ``right[i]``."""
    while (is_disconnected := groups[left] != groups[right]).any():
        left = left[is_disconnected]
        right = right[is_disconnected]
        parents = np.arange(len(groups))
        np.minimum.at(
            parents,
            np.maximum(groups[left], groups[right]),
            np.minimum(groups[left], groups[right]),
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
        groups = parents[groups]
    return groups


def _confirm_members(payloads: list, rule: LinkRule, a: int, b: int) -> bool:
    return rule.confirm(payloads[a], payloads[b])


def union_components(
    roots: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    adjacency: np.ndarray,
    confirm: Callable[[int, int], bool] | None = None,
) -> None:
    """Union ``left[i]`` and ``right[j]`` wherever ``adjacency[i, j]``, updating ``roots`` in place to the minimum."""
    for row in np.flatnonzero(adjacency.any(axis=1)):
        node, neighbors = left[row], right[adjacency[row]]
        for neighbor in neighbors[roots[neighbors] != roots[node]]:
            low, high = sorted((roots[node], roots[neighbor]))
            if low != high and (confirm is None or confirm(node, neighbor)):
                roots[roots == high] = low


def with_root_self_links(roots: DataFrame) -> DataFrame:
    """Add a self-link for each root, so that every linked node has a row."""
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())


def with_component_ids(nodes: DataFrame, roots: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the minimum value of ``id_col`` in each connected component."""
    linked = with_root_self_links(roots)
    component_ids = (
        linked.join(nodes, "node")
        .groupBy("root")
        .agg(F.min(id_col).alias("component_id"))
    )
    joined = nodes.join(
        join_aggregate(linked, component_ids, ["root"]).drop("root"), "node", "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", id_col))
