"""Tests for vector search and deduplication against brute-force all-pairs references."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import assert_other_columns_preserved, component_ids, vectors
from tests.support import collect_rows
from viewtrail.llm import embeddings
from viewtrail.llm.embeddings import CosineJoin, group_similar_vectors
from viewtrail.llm.search import ImpactIndex, top_k

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def as_floats(matrix):
    return np.asarray(matrix, np.float32).tolist()


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def reference_top_k(rows, k):
    quantized = [
        (i, [math.floor(1024 * x) for x in vector])
        for i, vector in rows
        if i is not None and is_finite(vector)
    ]
    for query_id, query in {
        (i, tuple(vector)) for i, vector in quantized if i % 100 == 0
    }:
        scores = (
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in quantized
            if i != query_id
        )
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in scores
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


def search_rows():
    rng = np.random.default_rng(0)
    rows = list(enumerate(as_floats(rng.normal(0, 0.2, (1500, 16)))))
    rows += [(2000 + n, rows[100][1]) for n in range(250)] + [
        rows[0],
        rows[7],
        (None, rows[0][1]),
    ]
    rows += [
        (3000 + 100 * n, vector)
        for n, vector in enumerate(
            [*INVALID_VECTORS, [], [0.0] * 16, [0.5], [-0.25] * 20]
        )
    ]
    return rows


@pytest.mark.parametrize(
    "rows, block_rows",
    [
        (search_rows(), 4096),
        (search_rows(), 10),
        (
            search_rows()
            + [(-100, as_floats([3e38, -1e9])), (-1, as_floats([-3e38, 1e7]))],
            600,
        ),
        ([(0, [1.0]), (1, [-2.0])], 4096),
        ([], 4096),
    ],
    ids=["one shard", "many shards", "huge components", "fewer than k", "empty"],
)
def test_top_k_matches_reference(session, rows, block_rows):
    vectors_df = vectors(session, rows)
    neighbors_df = top_k(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), block_rows=block_rows
    )
    assert Counter(collect_rows(neighbors_df)) == Counter(reference_top_k(rows, 10))


def test_index_prunes_candidates_without_losing_top_k():
    matrix = np.floor(1024 * np.random.default_rng(1).normal(0, 0.125, (4000, 64)))
    index = ImpactIndex(np.arange(4000), matrix)
    for query in matrix[:20]:
        candidates = index.possible_members(query, np.arange(4000), 10)
        assert (
            set(np.argsort(matrix @ query)[-10:]) <= set(candidates)
            and len(candidates) <= 160
        )


def clustered_rows(dims):
    """Generate clusters with similarities on both sides of the threshold, plus singletons, duplicates and edge cases."""
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(30, dims))[rng.zipf(1.6, 400) % 30]
    noisy = (
        centroids + rng.normal(size=centroids.shape) * rng.uniform(0.05, 0.2, (400, 1))
    ) * 3
    matrix = np.vstack(
        [
            noisy,
            rng.normal(size=(200, dims)),
            noisy[[0] * 30],
            noisy[:5] * 1e-30,
            noisy[:5] * 1e30,
        ]
    )
    rows = [
        (1000 - n, vector, n % 7 // 5) for n, vector in enumerate(as_floats(matrix))
    ]
    rows += [
        (2000 + n, vector, 0)
        for n, vector in enumerate([*INVALID_VECTORS, [], [0.0] * dims, [1.0]] * 2)
    ]
    return rows + [
        rows[1],
        (None, *rows[2][1:]),
        (3000, rows[0][1], None),
        (3001, rows[0][1], None),
    ]


def reference_edges(rows):
    normalized = [
        (n, (label, len(vector)), np.array(vector) / np.linalg.norm(vector))
        for n, (_, vector, label) in enumerate(rows)
        if label is not None and is_finite(vector) and any(vector)
    ]
    return [
        (i, j)
        for i, key_a, a in normalized
        for j, key_b, b in normalized
        if i < j and key_a == key_b and a @ b >= 0.98
    ]


def assert_groups_match_reference(session, rows, join):
    ids = [row[0] for row in rows]
    edges = reference_edges(rows)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (i, degrees[n], group, i == group)
        for n, (i, group) in enumerate(zip(ids, component_ids(ids, edges)))
    ]
    grouped_df = group_similar_vectors(vectors(session, rows), join)
    assert Counter(
        collect_rows(grouped_df.select("vec_id", "n_links", "component_id", "kept"))
    ) == Counter(expected)
    assert_other_columns_preserved(grouped_df, "component_id", "kept")


@pytest.mark.parametrize(
    "dims, join",
    [
        (64, CosineJoin()),
        (64, CosineJoin(block_rows=24)),
        (5, CosineJoin(subspace_dims=2, block_rows=30)),
    ],
)
def test_group_similar_vectors_matches_reference(session, dims, join):
    assert_groups_match_reference(session, clustered_rows(dims), join)


@pytest.mark.parametrize("join", [CosineJoin(), CosineJoin(block_rows=40)])
def test_groups_dense_clusters_with_outliers_and_mixed_labels_and_dimensions(
    session, join
):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=16) + rng.normal(0, 0.17, (3, 16))
    points = centroids[np.arange(600) % 3] + rng.normal(
        size=(600, 16)
    ) * rng.exponential(0.05, (600, 1))
    rows = [
        (n, vector + [0.0] * (n % 11 == 0), n % 5 // 4)
        for n, vector in enumerate(as_floats(points))
    ]
    assert_groups_match_reference(
        session, rows + [(1000 + n, *rows[n % 7][1:]) for n in range(30)], join
    )


def test_skips_pairwise_comparisons_within_dense_cluster(session):
    rng = np.random.default_rng(4)
    matrix = np.vstack(
        [
            rng.normal(size=32) + rng.normal(0, 0.01, (4000, 32)),
            rng.normal(size=(50, 32)),
        ]
    )
    vectors_df = vectors(session, list(enumerate(as_floats(matrix))))
    join = CosineJoin(block_rows=400)
    tiles_df = embeddings._assign_tiles(
        embeddings._distinct_vectors(vectors_df, join.threshold), join
    )
    assert (
        tiles_df.filter("ball >= 0")
        .groupBy("node", "subspace", "cell")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    counts_df = (
        group_similar_vectors(vectors_df, join).groupBy("n_links", "kept").count()
    )
    assert sorted(collect_rows(counts_df)) == [
        (0, True, 50),
        (3999, False, 3999),
        (3999, True, 1),
    ]


def test_cosine_threshold_is_inclusive(session):
    rows = [(1, [7.0, 1.0, 0.0]), (2, [7.0, 0.0, 1.0]), (3, [7.0, -1.01, 0.0])]
    grouped_df = group_similar_vectors(vectors(session, rows))
    assert sorted(
        collect_rows(grouped_df.select("vec_id", "n_links", "component_id"))
    ) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]


@pytest.mark.parametrize("dims", [2, 9, 64, 300])
@pytest.mark.parametrize("threshold", [0.5, 0.98, 0.9999])
def test_byte_quantization_keeps_threshold_pairs_within_distance_budget(
    dims, threshold
):
    bases, _ = np.linalg.qr(np.random.default_rng(dims).normal(size=(2000, dims, 2)))
    left = bases[..., 0]
    right = bases @ [threshold, math.sqrt(1 - threshold**2)]
    subspaces = embeddings.Subspaces(dims, CosineJoin(threshold))
    differences = subspaces.rotate(left).astype(int) - subspaces.rotate(right)
    assert (differences**2).sum(axis=1).max() <= sum(subspaces.budgets)


def test_full_vectors_are_shuffled_only_to_tile_that_counts_their_edge(session):
    base_vectors = np.random.default_rng(2).normal(size=(600, 64))
    rows = list(
        enumerate(as_floats(np.vstack([base_vectors, base_vectors[:10] + 0.01])))
    )
    nodes_df = embeddings._distinct_vectors(vectors(session, rows), 0.98)
    joined_df = embeddings._range_join(nodes_df, CosineJoin(block_rows=64)).join(
        nodes_df, "node"
    )
    assert sorted(row.vec_id for row in joined_df.collect()) == [
        *range(10),
        *range(600, 610),
    ]


def test_empty_input(session):
    assert group_similar_vectors(vectors(session, [])).collect() == []
