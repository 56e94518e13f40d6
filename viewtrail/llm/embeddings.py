"""Near-duplicate vector detection using an exact similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. After a random rotation,
their coordinates are split into small *subspaces*. A matching pair must be within the proportional share of that
distance in at least one subspace, so each subspace is range-joined separately and the candidates are verified exactly.

The range join partitions each subspace into grid cells, using more cells for larger labels. A vector is replicated to
every cell that overlaps a box extending half the search radius around it. Oversized cells are split into tiles. A pair
is counted only in its first matching subspace and first shared cell, so tasks emit link counts and spanning forests
instead of pairs.

Cells receive only a *sketch* of each vector, whose size is independent of the vector's dimension: one byte per
coordinate of the cell's subspace and of two others. Full vectors are then joined only to tiles where they have a
candidate. Links within a dense cluster of nearly identical vectors are counted without pairwise comparison; see
`viewtrail.llm.balls`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.balls import NO_BALL, assign_ball_id
from viewtrail.llm.frames import (
    checkpoint_and_clean_shuffles,
    replicate_to_tiles,
    map_groups,
    numbered,
    tile_sides,
    left_join_as_struct,
)
from viewtrail.llm.linking import union_components, with_component_ids
from viewtrail.llm.ragged import to_binary_array, parent_indices, concat_ranges
from viewtrail.llm.texts import Texts
from viewtrail.llm.vectors import as_scaled_matrix, is_finite
from viewtrail.operators.components import connected_components
from viewtrail.operators.relational import join_aggregate
from viewtrail.operators.skew import broadcast_if_small

# The rotation uses integer multiples of 1 / QUANTIZATION_SCALE, so every task computes identical coordinates.
QUANTIZATION_SCALE = float(1 << 24)
# Rotated coordinates are quantized and clipped to one byte. Clipping never increases a distance.
STEPS_PER_DEVIATION = 64
MAX_QUANTIZED_VALUE = 127
EXTRA_SKETCH_SUBSPACES = 2
# Approximate fraction of a cell's vectors on each side of a split, since vectors near the boundary go to both sides.
SHARE_PER_CUT = 0.62
CUTS_PER_AXIS = 2

_CELL = ["group", "subspace", "cell"]
_TILE = [*_CELL, "low", "high"]
_CELL_ASSIGNMENT_DDL = (
    "node long, group long, dims int, ball int, subspace long, cell long, late long"
)


@dataclass(frozen=True)
class CosineJoin:
    """Similarity join settings. ``threshold`` is the minimum cosine similarity; the rest only affect performance."""

    threshold: float = 0.98
    subspace_dims: int = 8
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (-1 <= self.threshold <= 1 and 1 <= self.subspace_dims <= 31):
            raise ValueError(
                "threshold must lie between -1 and 1, and subspace_dims between 1 and 31"
            )


def group_similar_vectors(
    vectors: DataFrame, join: CosineJoin = CosineJoin()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (minimum id in the connected component) and ``kept`` (the row has that id).

    Rows are linked if they have the same ``label`` and the cosine similarity of their ``embedding``, in double
    precision, is at least the threshold. Identical vectors are compared once, but each duplicate counts as a link
    for the others, including fully duplicated rows.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or non-finite
    component. Vectors of different dimensions are never linked. A null id is never the ``component_id`` of a
    component that has a non-null id. Empty input produces empty output.
    """
    nodes = _distinct_vectors(vectors, join.threshold)
    kernel = partial(_link_tiles, join=join)
    schema = "node long, root long, links long"
    tiles = _range_join(nodes, join).join(
        nodes.select("node", "copies", "embedding"), "node"
    )
    links = checkpoint_and_clean_shuffles(
        map_groups(tiles, _TILE, kernel, schema).unionByName(
            _aggregate_ball_links(nodes)
        )
    )

    roots = connected_components(links.select("node", "root").distinct())
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    link_stats = (
        with_component_ids(nodes, roots, "vec_id")
        .join(degrees, "node", "left")
        .filter(n_links > 0)
    )
    link_stats = link_stats.select(
        "label", "embedding", "component_id", n_links.alias("n_links")
    )

    joined, match_col = left_join_as_struct(
        vectors, link_stats, {"label": F.col("label"), "embedding": F.col("embedding")}
    )
    component_id = F.coalesce(F.col(match_col)["component_id"], F.col("vec_id")).cast(
        "long"
    )
    output_cols = {
        "n_links": F.coalesce(F.col(match_col)["n_links"], F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("vec_id")),
    }
    return joined.withColumns(output_cols).drop(match_col)


class Subspaces:
    """A random rotation for ``dims`` dimensions, with per-subspace ``axes`` and squared-distance ``budgets``."""

    def __init__(self, dims: int, join: CosineJoin):
        rng = np.random.default_rng(join.seed)
        self._signs = rng.choice([-1.0, 1.0], dims)
        angles = 2 * math.pi / dims * np.arange(dims)
        coefficients = np.rint(
            [
                QUANTIZATION_SCALE
                * (math.cos(angle) + math.sin(angle))
                / math.sqrt(dims)
                for angle in angles
            ]
        )
        self._hartley = coefficients[
            np.outer(rng.permutation(dims), np.arange(dims)) % dims
        ]
        self.axes = np.array_split(np.arange(dims), -(-dims // join.subspace_dims))
        rotation_error = 4 * dims / QUANTIZATION_SCALE
        rounding_steps = 1
        steps_per_axis = (
            STEPS_PER_DEVIATION * (math.sqrt(2 - 2 * join.threshold) + rotation_error)
            + rounding_steps
        )
        self.budgets = [math.ceil(steps_per_axis**2 * len(axes)) for axes in self.axes]
        self._step = QUANTIZATION_SCALE**2 / math.sqrt(dims) / STEPS_PER_DEVIATION
        self._spread = NormalDist(0, STEPS_PER_DEVIATION)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, apply random sign flips and the orthogonal Hartley transform, then quantize to int8."""
        unit_vectors = vectors / np.sqrt(_squared_norms(vectors))[:, None]
        quantized = np.rint(
            np.rint(QUANTIZATION_SCALE * self._signs * unit_vectors)
            @ self._hartley
            / self._step
        )
        return quantized.clip(-MAX_QUANTIZED_VALUE, MAX_QUANTIZED_VALUE).astype(np.int8)

    def sketched_axes(self, subspace: int) -> np.ndarray:
        """Return the axes of ``subspace`` and of the first `EXTRA_SKETCH_SUBSPACES` other subspaces."""
        other_axes = self.axes[:subspace] + self.axes[subspace + 1 :]
        return np.concatenate(
            [self.axes[subspace], *other_axes[:EXTRA_SKETCH_SUBSPACES]]
        )

    def in_range(
        self, left: np.ndarray, right: np.ndarray, subspace: int
    ) -> np.ndarray:
        """Return a mask of the rotated vector pairs within the squared-distance budget of ``subspace``."""
        return _within_distance(
            left[:, self.axes[subspace]],
            right[:, self.axes[subspace]],
            self.budgets[subspace],
        )

    def cells(
        self, rotated: np.ndarray, subspace: int, num_splits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, assigned cell ids, and bitmasks of the axes on which the cell is not the row's first."""
        axes = self.axes[subspace]
        half_radius = math.isqrt(self.budgets[subspace]) / 2
        rows = np.arange(len(rotated))
        cells = np.zeros_like(rows)
        replica_bits = np.zeros_like(rows)
        for i, axis in enumerate(axes[:num_splits]):
            num_bins = 1 << min(CUTS_PER_AXIS, -(-(num_splits - i) // len(axes)))
            bin_edges = np.rint(
                [self._spread.inv_cdf(edge / num_bins) for edge in range(1, num_bins)]
            )
            first_bin, last_bin = (
                np.searchsorted(bin_edges, rotated[rows, axis] + offset)
                for offset in (-half_radius, half_radius)
            )
            source_idx = parent_indices(last_bin - first_bin + 1)
            bin_idx = concat_ranges(first_bin, last_bin - first_bin + 1)
            rows, cells = rows[source_idx], cells[source_idx] * num_bins + bin_idx
            replica_bits = replica_bits[source_idx] * 2 + (
                bin_idx > first_bin[source_idx]
            )
        return rows, cells, replica_bits


def _distinct_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Deduplicate valid vectors per label, adding a ``node`` id, ``copies`` count, minimum ``vec_id`` and ``ball``."""
    valid = vectors.filter(
        F.col("label").isNotNull()
        & is_finite()
        & F.exists("embedding", lambda x: x != 0)
    )
    distinct = valid.groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")
    )
    derived_cols = {
        "dims": F.array_size("embedding"),
        "ball": assign_ball_id(valid, threshold),
    }
    return numbered(distinct.withColumns(derived_cols), "node")


def _aggregate_ball_links(nodes: DataFrame) -> DataFrame:
    """Count each node's links to the other nodes in its group and ball, using the minimum node id as the root."""
    members = nodes.filter(F.col("ball") != NO_BALL)
    clique_keys = ["label", "dims", "ball"]
    totals = members.groupBy(*clique_keys).agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return join_aggregate(members, totals, clique_keys).select(
        "node", "root", (F.col("rows") - F.col("copies")).alias("links")
    )


def _range_join(nodes: DataFrame, join: CosineJoin) -> DataFrame:
    """Return the tile assignments for which a node's sketch has a candidate match."""
    schema = f"{_CELL_ASSIGNMENT_DDL}, low long, high long, is_high boolean"
    return checkpoint_and_clean_shuffles(
        map_groups(
            _assign_tiles(nodes, join),
            _TILE,
            partial(_prefilter_tiles, join=join),
            schema,
        )
    )


def _assign_tiles(nodes: DataFrame, join: CosineJoin) -> DataFrame:
    """Replicate each node to the required tiles of its cells. A ``group`` is one (label, dimension) pair."""
    num_splits = F.greatest(
        F.ceil(F.log(SHARE_PER_CUT, join.block_rows / F.count("*"))), F.lit(0)
    )
    groups = nodes.groupBy("label", "dims").agg(
        F.min("node").alias("group"), num_splits.alias("cuts")
    )
    grouped = join_aggregate(nodes, groups, ["label", "dims"]).select(
        "node", "group", "dims", "ball", "cuts", "embedding"
    )
    assignments = grouped.mapInArrow(
        partial(_assign_cells, join=join), f"{_CELL_ASSIGNMENT_DDL}, sketch binary"
    )
    oversized = _find_oversized_cells(assignments, join.block_rows)
    with_block_counts = assignments.join(
        broadcast_if_small(oversized, oversized.count()), _CELL, "left"
    )

    non_core_blocks = F.coalesce("stray_blocks", F.lit(1))
    core_blocks = F.zeroifnull("core_blocks")
    in_core = F.col("ball").eqNullSafe(F.col("core"))
    node_hash = F.xxhash64("node")
    block = F.when(in_core, non_core_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, non_core_blocks)
    )
    tiles = replicate_to_tiles(
        with_block_counts.filter(non_core_blocks > 0),
        block,
        F.when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks),
    )
    return tiles.select(*assignments.columns, "low", "high", "is_high")


def _find_oversized_cells(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Find the cells that need more than one block.

    A cell's largest ball is its ``core``. Core blocks are compared only with non-core blocks.
    """
    ball_counts = assignments.groupBy(*_CELL, "ball").count()
    largest_ball = F.max(F.when(F.col("ball") != NO_BALL, F.struct("count", "ball")))
    cells = ball_counts.groupBy(*_CELL).agg(
        F.sum("count").alias("rows"), largest_ball.alias("largest")
    )
    core_rows = F.zeroifnull("largest.count")
    layout_cols = {
        "core": F.col("largest.ball"),
        "core_blocks": F.ceil(core_rows / block_rows),
        "stray_blocks": F.ceil((F.col("rows") - core_rows) / block_rows),
    }
    return checkpoint_and_clean_shuffles(
        cells.filter(F.col("rows") > block_rows)
        .withColumns(layout_cols)
        .select(*_CELL, *layout_cols)
    )


def _assign_cells(
    batches: Iterable[pa.RecordBatch], join: CosineJoin
) -> Iterator[pa.RecordBatch]:
    get_subspaces = cache(partial(Subspaces, join=join))
    for batch in batches:
        grid_keys = np.stack(
            [batch["dims"].to_numpy(), batch["cuts"].to_numpy()], axis=1
        )
        for dims, num_splits in np.unique(grid_keys, axis=0).tolist():
            sub_batch, subspaces = batch.filter(
                (grid_keys == (dims, num_splits)).all(axis=1)
            ), get_subspaces(dims)
            rotated = subspaces.rotate(as_scaled_matrix(sub_batch["embedding"]))
            for subspace in range(len(subspaces.axes)):
                rows, cells, replica_bits = subspaces.cells(
                    rotated, subspace, num_splits
                )
                node_cols = {
                    name: sub_batch[name].take(rows)
                    for name in ("node", "group", "dims", "ball")
                }
                cell_cols = {
                    "subspace": np.full_like(rows, subspace),
                    "cell": cells,
                    "late": replica_bits,
                }
                sketches = rotated[:, subspaces.sketched_axes(subspace)][rows]
                packed = to_binary_array(
                    sketches.ravel().view(np.uint8),
                    np.arange(len(rows) + 1) * sketches.shape[1],
                )
                yield pa.record_batch({**node_cols, **cell_cols, "sketch": packed})


def _prefilter_tiles(
    batch: pa.RecordBatch, tile_bounds: np.ndarray, join: CosineJoin
) -> Iterator[dict]:
    """Yield the rows of each tile whose sketches indicate a possible link counted by that tile."""
    get_subspaces = cache(partial(Subspaces, join=join))
    for start, end in pairwise(tile_bounds.tolist()):
        tile = batch[start:end]
        dims = tile["dims"][0].as_py()
        subspace = tile["subspace"][0].as_py()
        subspaces = get_subspaces(dims)
        sketches = Texts(tile["sketch"]).data.view(np.int8).reshape(len(tile), -1)
        rotated = np.zeros((len(tile), dims), np.int8)
        rotated[:, subspaces.sketched_axes(subspace)] = sketches
        left, right, candidates = _find_candidates(
            tile, rotated, subspaces, EXTRA_SKETCH_SUBSPACES
        )
        candidates &= _within_distance(
            sketches[left], sketches[right], sum(subspaces.budgets)
        )
        candidate_rows = tile.drop_columns("sketch").take(
            np.union1d(left[candidates.any(1)], right[candidates.any(0)])
        )
        yield dict(zip(candidate_rows.column_names, candidate_rows.columns))


def _link_tiles(
    batch: pa.RecordBatch, tile_bounds: np.ndarray, join: CosineJoin
) -> Iterator[dict]:
    """Yield, per tile, each linked node's link count (including duplicates) and its component's minimum node id."""
    get_subspaces = cache(partial(Subspaces, join=join))
    for start, end in pairwise(tile_bounds.tolist()):
        tile = batch[start:end]
        left, right, adjacency = _find_links(
            tile, get_subspaces(tile["dims"][0].as_py()), join.threshold
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = nodes.copy()
        link_counts = np.zeros_like(copies)
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        union_components(roots, left, right, adjacency)
        yield {
            "node": nodes[link_counts > 0],
            "root": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }


def _find_links(
    tile: pa.RecordBatch, subspaces: Subspaces, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right candidate row indices and the adjacency matrix of the links this tile counts."""
    vectors = as_scaled_matrix(tile["embedding"])
    left, right, candidates = _find_candidates(
        tile, subspaces.rotate(vectors), subspaces, len(subspaces.axes)
    )
    cosines = (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(
            np.outer(_squared_norms(vectors[left]), _squared_norms(vectors[right]))
        )
    )
    return left, right, candidates & (cosines >= threshold)


def _find_candidates(
    tile: pa.RecordBatch, rotated: np.ndarray, subspaces: Subspaces, num_subspaces: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a mask of its candidate pairs.

    Pairs that share a ball, or are covered by an earlier cell or subspace, are excluded. Apart from the tile's own
    subspace, only the first ``num_subspaces`` subspaces of ``rotated`` are read.
    """
    replica_bits = tile["late"].to_numpy()
    ball = tile["ball"].to_numpy()
    subspace = tile["subspace"][0].as_py()
    left, right = tile_sides(
        tile["is_high"].to_numpy(zero_copy_only=False),
        tile["low"][0] == tile["high"][0],
    )
    candidates = subspaces.in_range(rotated[left], rotated[right], subspace)
    if left is right:
        candidates &= left[:, None] < right
    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    candidates = candidates[left_mask][:, right_mask]

    candidates &= (replica_bits[left, None] & replica_bits[right]) == 0
    candidates &= (ball[left, None] != ball[right]) | (ball[right] == NO_BALL)
    for earlier_subspace in range(min(subspace, num_subspaces)):
        candidates &= ~subspaces.in_range(
            rotated[left], rotated[right], earlier_subspace
        )
    return left, right, candidates


def _within_distance(
    left: np.ndarray, right: np.ndarray, max_squared_distance: int
) -> np.ndarray:
    """Return a mask of the row pairs within ``max_squared_distance``. float32 is exact for 100 int8 coordinates."""
    a = left.astype(np.float32)
    b = right.astype(np.float32)
    return (
        2 * a @ b.T - _squared_norms(b)
        >= (_squared_norms(a) - max_squared_distance)[:, None]
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)
