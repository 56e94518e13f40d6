"""Tests for partitioning a vector search into shards and query blocks."""

from viewtrail.llm.search import choose_partition_counts


def test_large_search_uses_max_partition_size():
    assert choose_partition_counts(
        vectors=10**8, queries=10**6, part_rows=25_000, tasks=2000
    ) == (4000, 40)


def test_small_query_set_still_uses_full_parallelism():
    assert choose_partition_counts(
        vectors=10**7, queries=10, part_rows=25_000, tasks=500
    ) == (2000, 1)


def test_small_table_is_not_over_partitioned():
    assert choose_partition_counts(
        vectors=100, queries=1, part_rows=25_000, tasks=2000
    ) == (1, 1)
    assert choose_partition_counts(
        vectors=0, queries=0, part_rows=25_000, tasks=2000
    ) == (1, 1)
