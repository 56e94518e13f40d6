"""Tests that per-source target sizes follow the mixing weights and that sampling meets those targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edge_case_documents,
    random_text,
    words,
)
from tests.support import collect_rows
from viewtrail.llm import mixing
from viewtrail.llm.mixing import (
    MixConfig,
    count_copies,
    mix_sources,
    round_robin_weights,
)

SOURCES = ["b", "b", "b", "b", "a", "Z", "é", None]
ROWS = [(n, random_text(n, 1 + n % 40), SOURCES[n % 8]) for n in range(400)] + [
    (400, "", "blank"),
    (401, "a b", "tiny"),
]


def create_weights_df(session, **weights):
    return session.createDataFrame(
        list(weights.items()), "source string, weight double"
    )


def test_round_robin_weights_follow_code_point_order(session):
    weights = dict(round_robin_weights(documents(session, ROWS)).collect())
    assert weights == {"Z": 1, "a": 2, "b": 3, "blank": 1, "tiny": 2, "é": 3, None: 1}


def test_round_robin_weights_continue_across_range_partitions(session):
    names = [*sorted(f"site {n}" for n in range(1000)), "\uffff", "\U00010000", None]
    docs = documents(
        session, [(n, "w", name) for n, name in enumerate(names[::-1] * 2)]
    )
    weights = round_robin_weights(docs, cycle=range(7))
    assert dict(weights.collect()) == {
        name: rank % 7 for rank, name in enumerate(names)
    }


def test_excess_from_capped_sources_is_redistributed_iteratively(session):
    sizes = {"small": 10, "middle": 130, "large": 860, "unlisted": 200}
    docs = documents(
        session,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
    )
    mixed = count_copies(
        docs, create_weights_df(session, small=1.0, middle=1.0, large=1.0, absent=5.0)
    )
    assert dict(mixed.select("source", "target").collect()) == {
        "small": 30,
        "middle": 390,
        "large": 780,
        "unlisted": 0,
    }


def test_each_source_is_within_half_a_document_of_its_target(session, monkeypatch):
    docs = documents(session, ROWS)
    mixed = count_copies(docs, round_robin_weights(docs))
    rows = mixed.select(
        "doc_id", "text", "source", "size", "source_size", "target", "copies"
    ).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(
        sum(len(words(text)) for _, text, _ in ROWS)
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(row.size == len(words(row.text)) for row in source_rows)
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        min_copies = target // max(source_rows[0].source_size, 1)
        assert {row.copies for row in source_rows} <= {
            min_copies,
            min(min_copies + 1, 3),
        }
    assert_other_columns_preserved(mixed, "size", "copies")

    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    remixed = mix_sources(
        documents(session, ROWS[::-1]).repartition(5), round_robin_weights(docs)
    )
    assert remixed.columns == docs.columns
    assert Counter(row.doc_id for row in remixed.collect()) == +Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_inclusion_odds_are_proportional_to_preference(session):
    docs = documents(session, [(n, "w " * (1 + n % 2), "only") for n in range(6000)])
    config = MixConfig(share=0.5, preference=lambda size: F.pow(size, 2))
    mixed = count_copies(docs, create_weights_df(session, only=1.0), config)
    short_odds, long_odds = (
        prob / (1 - prob)
        for _, prob in sorted(mixed.groupBy("size").avg("copies").collect())
    )
    assert long_odds / short_odds == pytest.approx(4, rel=0.15)


def test_identity_mix_preserves_edge_case_rows(session):
    docs = documents(session, edge_case_documents())
    mixed = mix_sources(docs, round_robin_weights(docs))
    assert Counter(collect_rows(mixed.select("doc_id", "text"))) == Counter(
        edge_case_documents()
    )


def test_empty_input(session):
    docs = documents(session, [])
    assert count_copies(docs, round_robin_weights(docs)).collect() == []
