"""Tests that sharding produces a deterministic permutation of the rows."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
)
from tests.support import get_executed_plan, collect_rows, spark_settings
from viewtrail.llm.sharding import assign_shards, permute_index, write_shards

ROWS = [
    (doc_id, "the same text" if doc_id % 3 else f"text {doc_id}")
    for doc_id in range(300)
] + edge_case_documents()


def collect_shard_assignments(df):
    return Counter(collect_rows(df.select("doc_id", "text", "shard", "slot")))


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1025])
def test_permute_index_is_bijective(session, size):
    permuted = (
        session.range(size)
        .select(permute_index(F.col("id"), size, seed=7))
        .toArrow()[0]
        .to_pylist()
    )
    assert sorted(permuted) == list(range(size))


def test_permute_index_is_well_distributed_beyond_int32_range(session):
    size = 3 * 10**12
    permuted = (
        session.range(4000)
        .select(permute_index(F.col("id"), size, seed=0))
        .toArrow()[0]
        .to_numpy()
    )
    assert len(set(permuted)) == 4000 and 0 <= permuted.min() and permuted.max() < size
    assert abs(np.corrcoef(np.arange(4000), permuted)[0, 1]) < 0.06
    assert np.histogram(permuted, 8, (0, size))[0].min() > 400


def test_assigns_unique_slots_in_balanced_shards(session):
    sharded_df = assign_shards(documents(session, ROWS), 8)
    rows = list(collect_shard_assignments(sharded_df).elements())
    assert Counter(row[:2] for row in rows) == Counter(ROWS)
    assert sorted(8 * slot + shard for _, _, shard, slot in rows) == list(
        range(len(ROWS))
    )
    assert_other_columns_preserved(sharded_df, "shard", "slot")
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_assignment_depends_only_on_rows_and_seed(session):
    baseline = collect_shard_assignments(assign_shards(documents(session, ROWS), 8))
    with spark_settings(session, {"spark.sql.shuffle.partitions": "5"}):
        assert (
            collect_shard_assignments(
                assign_shards(documents(session, ROWS[::-1]).repartition(4), 8)
            )
            == baseline
        )
    assert (
        collect_shard_assignments(assign_shards(documents(session, ROWS), 8, seed=1))
        & baseline
    ).total() < 10


def test_written_shards_are_in_slot_order(session, tmp_path):
    write_shards(
        assign_shards(documents(session, ROWS), 2),
        str(tmp_path / "out"),
        rows_per_file=100,
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("part=*/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(len(ROWS) // 2))


def test_empty_input(session):
    assert assign_shards(documents(session, []), 8).collect() == []
