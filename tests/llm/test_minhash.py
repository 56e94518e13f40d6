"""Tests for MinHash near-duplicate grouping, checked against brute-force pairwise Jaccard similarity."""

import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_other_columns_preserved,
    component_ids,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
    words,
)
from tests.support import collect_rows
from viewtrail.llm import linking, minhash
from viewtrail.llm.minhash import MinHash, drop_near_duplicates, group_near_duplicates

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def near_duplicate_corpus():
    """Generate a group straddling the threshold, a transitive chain, exact duplicates and pairs at the threshold."""
    original = random_text("original", 120)
    chain = random_text("chain", 400).split()
    rows = [(100 - n, replace_random_words(original, n, n % 12)) for n in range(60)]
    rows += [(200 + n, " ".join(chain[8 * n : 8 * n + 100])) for n in range(20)]
    rows += [(300 + n, random_text("copy", 30)) for n in range(20)] + [
        (400 + n, random_text(n, 40)) for n in range(20)
    ]
    rows += [
        (500, "a b c d e"),
        (501, "a b c d e f"),
        (502, "p q r s"),
        (503, "p q r s t"),
    ]
    rows += [(510, "ONE"), (511, "É x"), (512, "é x"), (513, "é\n\tX ")]
    return rows + edge_case_documents()


def shingles(text, size):
    tokens = words((text or "").translate(LOWER_CASE))
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def reference_groups(rows, shingle_size):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text, shingle_size) for _, text in rows]
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
    ]
    return [
        (i, len(shingle_set), group, i == group)
        for i, shingle_set, group in zip(ids, sets, component_ids(ids, edges))
    ]


def collect_results(grouped):
    return Counter(
        collect_rows(grouped.select("doc_id", "n_shingles", "component_id", "kept"))
    )


@pytest.mark.parametrize(
    "settings",
    [MinHash(), MinHash(shingle_words=2), MinHash(shingle_words=2, block_docs=4)],
    ids=str,
)
def test_matches_brute_force_reference(session, settings):
    grouped = group_near_duplicates(
        documents(session, near_duplicate_corpus()), settings
    )
    assert collect_results(grouped) == Counter(
        reference_groups(near_duplicate_corpus(), settings.shingle_words)
    )
    assert_other_columns_preserved(grouped, "component_id", "kept")


def test_keeps_one_row_per_group(session):
    deduped = drop_near_duplicates(documents(session, edge_case_documents()))
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        [-5, None, *range(900, 908), 907]
    )
    assert_other_columns_preserved(deduped)


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of each tile that is compared."""
    sizes = []

    def map_groups_spy(members, keys, *args, map_groups=linking.map_groups):
        sizes.extend(row["count"] for row in members.groupBy(*keys).count().collect())
        return map_groups(members, keys, *args)

    monkeypatch.setattr(linking, "map_groups", map_groups_spy)
    return sizes


def test_dense_group_requires_linear_work(session, tile_sizes):
    rows = [(n, f"{random_text('dense', 200)} {n}") for n in range(1200)]
    grouped = group_near_duplicates(documents(session, rows), MinHash(block_docs=16))
    assert grouped.select("component_id").distinct().collect() == [(0,)]
    assert max(tile_sizes) < 48 and sum(tile_sizes) < 3 * len(rows)


def templated_pages(n_pages, own_words):
    """Generate templated pages with ``own_words`` page-specific words, plus pages that partly overlap one of them."""
    template = random_text("template", 100)
    rows = [(n, f"{template} {random_text(n, own_words)}") for n in range(n_pages)]
    return rows + [
        (
            1000 + n,
            f"{template} {random_text(n, n)} {random_text(1000 + n, own_words - n)}",
        )
        for n in range(own_words)
    ]


def test_templated_pages_avoid_all_pairs_comparison(session, tile_sizes):
    rows = templated_pages(600, own_words=28)
    grouped = group_near_duplicates(documents(session, rows), MinHash(block_docs=4))
    assert collect_results(grouped) == Counter(reference_groups(rows, 5))
    assert sum(tile_sizes) < 30 * len(rows)


def test_pages_with_few_rare_shingles_have_no_missed_matches(session):
    rows = templated_pages(150, own_words=16)
    grouped = group_near_duplicates(documents(session, rows), MinHash(block_docs=4))
    assert collect_results(grouped) == Counter(reference_groups(rows, 5))


def test_signatures_estimate_jaccard_similarity():
    text = random_text("estimate", 500)
    sets = minhash.shingle_sets(pa.array([text, replace_random_words(text, 0, 40)]), 2)
    sig_a, sig_b = minhash.compute_signatures(
        sets, *minhash.generate_permutations(4000, seed=0)
    )
    assert (sig_a == sig_b).mean() == pytest.approx(
        len(np.intersect1d(*sets)) / len(np.union1d(*sets)), abs=0.03
    )


def test_empty_input(session):
    assert group_near_duplicates(documents(session, [])).collect() == []
