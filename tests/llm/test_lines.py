"""Tests for line deduplication, checked against brute-force pairwise edit distances."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edit_distance,
    random_text,
    find_component_roots,
    words,
)
from tests.support import collect_rows
from viewtrail.llm.edit_distance import (
    may_be_within_edits,
    verify_pairs_batched,
    within_edits,
)
from viewtrail.llm.frames import bloom_filter_rows
from viewtrail.llm.lines import LineMatching, drop_repeated_lines, remove_repeated_lines
from viewtrail.llm.linking import LinkRule, _link_tiles


def add_typos(line, rng, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def noisy_corpus():
    """Generate documents containing lines with up to four edits, templated lines, and short and blank lines."""
    rng = random.Random(3)
    originals = [random_text(n, 8)[: rng.randint(18, 34)] for n in range(25)]
    lines = [
        add_typos(rng.choice(originals), rng, rng.randrange(5)) for _ in range(260)
    ]
    lines += [f"Posted on the board as {rng.randrange(10**5):05d}." for _ in range(50)]
    lines += [f"This page has the key {rng.getrandbits(24):06x}" for _ in range(50)]
    lines += ["", " \t", "Yes.", "Yes!", "Home"] * 4
    rng.shuffle(lines)
    return [(n, "\n".join(lines[n::60])) for n in range(60)]


def reference_line_dedup(rows, matching):
    distinct = sorted({line for _, text in rows for line in text.split("\n")})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(distinct), 2)
        if min(len(a), len(b)) >= matching.min_chars
        and abs(len(a) - len(b)) <= matching.max_edits
        and edit_distance(a, b) <= matching.max_edits
    ]
    root_by_line = dict(zip(distinct, find_component_roots(len(distinct), edges)))
    seen = set()
    for doc_id, text in sorted(rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            if not words(line) or root_by_line[line] not in seen:
                kept_lines.append(line)
            seen.add(root_by_line[line])
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def collect_results(df):
    return Counter(
        collect_rows(df.select("doc_id", "kept_text", "n_lines", "n_removed"))
    )


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=10), st.text("abé", max_size=10), st.integers(0, 5))
def test_banded_edit_distance_is_exact_and_prefilter_has_no_false_negatives(
    a, b, max_edits
):
    expected = edit_distance(a, b) <= max_edits
    assert within_edits(a, b, max_edits) == expected
    assert (
        may_be_within_edits([a, b], np.array([0]), np.array([1]), max_edits)[0, 0]
        or not expected
    )


@pytest.mark.parametrize(
    "matching",
    [
        LineMatching(),
        LineMatching(block_lines=6),
        LineMatching(3, 4, 10),
        LineMatching(max_edits=0),
    ],
    ids=["default", "crowded", "three edits", "exact"],
)
def test_matches_brute_force_reference(session, matching):
    deduped = remove_repeated_lines(documents(session, noisy_corpus()), matching)
    assert collect_results(deduped) == Counter(
        reference_line_dedup(noisy_corpus(), matching)
    )


def test_blocking_templated_lines_by_rarest_ngrams_matches_reference(
    session, monkeypatch
):
    monkeypatch.setattr("viewtrail.llm.linking.MAX_STRAY_BLOCKS", 0)
    rows = noisy_corpus() + [(100, "abc\nabd\nxbe\naxy\nabcd\nab\nabe\nabf")]
    matching = LineMatching(2, 3, 4)
    assert collect_results(
        remove_repeated_lines(documents(session, rows), matching)
    ) == Counter(reference_line_dedup(rows, matching))


def test_long_line_with_one_word_replaced_is_a_duplicate(session):
    lines = [random_text(n, 40 * n) for n in range(1, 9)]
    duplicates = [line.replace(line.split()[17], "otherwise", 1) for line in lines]
    deduped = remove_repeated_lines(
        documents(
            session, [(1, "\n".join(lines)), (2, "\n".join([*duplicates, "Mine."]))]
        )
    )
    assert collect_results(deduped) == Counter(
        [(1, "\n".join(lines), 8, 0), (2, "Mine.", 9, 8)]
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_edit_threshold_scales_with_longer_line(session, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr("viewtrail.llm.segments.INDEX_SEGMENTS", 200)
        monkeypatch.setattr("viewtrail.llm.linking.MAX_STRAY_BLOCKS", 0)
    # The edits are synthetic. Only one line in each pair contains "#", so each "#" costs exactly one edit.
    rng, rows, expected = random.Random(5), [], []
    for n, length in enumerate([*range(36, 260), *range(260, 2000, 37)] * 4):
        over_limit = rng.random() < 0.3
        edits = max(2, length // 20) + over_limit
        evenly_spaced = [
            length * segment // (edits + 1) + 5
            for segment in rng.sample(range(edits + 1), edits)
        ]
        positions = rng.choice(
            [
                evenly_spaced,
                evenly_spaced,
                range(edits),
                range(length - edits, length),
                rng.sample(range(length), edits),
            ]
        )
        text = (
            "The same few words open each line. " * (crowded and length > 80)
            + random_text(n, length)
        )[:length]
        other_replacements = rng.choice([[""], ["😀"], ["", "x"]])
        pair = [
            "".join(
                rng.choice(replacements) if pos in positions else char
                for pos, char in enumerate(text)
            )
            for replacements in rng.sample([["#"], other_replacements], 2)
        ]
        rows.append((n, "\n".join(pair)))
        expected.append((n, "\n".join(pair[: 1 + over_limit]), 2, 1 - over_limit))
    matching = LineMatching(block_lines=6) if crowded else LineMatching()
    assert collect_results(
        remove_repeated_lines(documents(session, rows), matching)
    ) == Counter(expected)


def test_wide_bands_and_ngram_prefilter_match_reference(monkeypatch):
    monkeypatch.setattr("viewtrail.llm.edit_distance.FIRST_BAND_EDITS", 2)
    rng, indices = random.Random(7), np.arange(12)
    lines = [add_typos(random_text("wide", 20), rng, 3 * n) for n in indices]
    distances = np.array([[edit_distance(a, b) for b in lines] for a in lines])
    assert may_be_within_edits(lines, indices, indices, distances).all()
    for i, j in combinations(indices, 2):
        assert [
            within_edits(lines[i], lines[j], int(distances[i, j]) - delta)
            for delta in (0, 1)
        ] == [True, False]


def test_batched_verification_matches_exact_edit_distance():
    rng = random.Random(9)
    lines = [add_typos(random_text("lanes", 18), rng, 8 * n) for n in range(12)]
    lines += ["".join(rng.choices("abé", k=n % 12)) for n in range(30)]
    left, right = np.triu_indices(len(lines))
    distances = np.array(
        [edit_distance(lines[i], lines[j]) for i, j in zip(left, right)]
    )
    for delta in -1, 0, 1, 7:
        max_edits = np.maximum(distances + delta, 0)
        is_match, is_unresolved = verify_pairs_batched(lines, left, right, max_edits)
        assert not is_unresolved[max_edits <= 56].any()
        assert (is_match == ((distances <= max_edits) & ~is_unresolved)).all()


def test_bloom_filter_prunes_rows_and_has_no_false_negatives_even_when_saturated(
    session, monkeypatch
):
    df = session.range(-10_000, 10_000)
    keys = session.range(-10_000, 10_000, 20)
    expected = set(range(-10_000, 10_000, 20))
    actual = [row.id for row in bloom_filter_rows(df, keys, "id").collect()]
    assert expected <= set(actual) and len(set(actual)) == len(actual) < 2 * len(
        expected
    )
    assert bloom_filter_rows(df, keys.limit(0), "id").collect() == []
    monkeypatch.setattr("viewtrail.llm.frames.MAX_FILTER_WORDS", 2)
    assert expected <= {row.id for row in bloom_filter_rows(df, keys, "id").collect()}


def test_tile_needs_one_comparison_per_near_duplicate():
    lines = [f"{random_text('tile', 20)} {n:02d}" for n in range(100)]
    pair_counts = []

    def verify_spy(payloads, left, right):
        pair_counts.append(len(left))
        return verify_pairs_batched(payloads, left, right, np.full(len(left), 2))

    rule = LinkRule(
        lambda payloads, left, right: may_be_within_edits(payloads, left, right, 2),
        settle=verify_spy,
    )
    tile = {
        "root": range(100),
        "payload": lines,
        "low": [0] * 100,
        "high": [0] * 100,
        "is_high": [False] * 100,
    }
    [edges] = _link_tiles(pa.record_batch(tile), np.array([0, 100]), rule)
    assert (edges["node"].tolist(), set(edges["root"]), sum(pair_counts)) == (
        [*range(1, 100)],
        {0},
        99,
    )


def test_batched_verification_handles_long_lines():
    # The edits are synthetic. Only the edited copies contain "#", so each "#" costs exactly one edit.
    rng = random.Random(4)
    lines = []
    distances = np.array([0, 1, 14, 15, 30, 31, 57, 62, 63, 126, 127, 300, 510] * 3)
    for n, edits in enumerate(distances.tolist()):
        chars = list(random_text(n, 10 * edits + 9))
        lines.append("".join(chars))
        for pos in rng.choice([range(edits), rng.sample(range(len(chars)), edits)]):
            chars[pos] = "#" + chars[pos] * (rng.random() < n // 13 / 2)
        lines.append("".join(chars))
    original_indices = np.arange(0, len(lines), 2)
    for edits in distances, distances - 1:
        is_match, is_unresolved = verify_pairs_batched(
            lines, original_indices, original_indices + 1, edits
        )
        assert (is_match == (edits == distances)).all() and not is_unresolved.any()


def test_near_duplicates_in_mixed_tile_avoid_all_pairs_comparison():
    lines = [
        line
        for n in range(60)
        for line in (f"{random_text('tile', 20)} {n:02d}", random_text(n, 20))
    ]
    match_counts = []

    def verify_spy(payloads, left, right):
        is_match, is_unresolved = verify_pairs_batched(
            payloads, left, right, np.full(len(left), 2)
        )
        match_counts.append(is_match.sum())
        return is_match, is_unresolved

    rule = LinkRule(
        lambda payloads, left, right: left[:, None] != right, settle=verify_spy
    )
    tile = {
        "root": range(120),
        "payload": lines,
        "low": [0] * 120,
        "high": [0] * 120,
        "is_high": [False] * 120,
    }
    [edges] = _link_tiles(pa.record_batch(tile), np.array([0, 120]), rule)
    assert (edges["node"].tolist(), set(edges["root"])) == ([*range(2, 120, 2)], {0})
    assert sum(match_counts) < 2 * 60


def test_deduplicates_multibyte_lines_across_passes(session, monkeypatch):
    monkeypatch.setattr("viewtrail.llm.segments.PASS_BYTES", 1)
    # Synthetic lines of random two-, three- or four-byte characters, each with one near-duplicate.
    rng = random.Random(6)
    alphabets = [
        [chr(first + n) for n in range(30)] for first in (0x430, 0x4E00, 0x1F600)
    ]
    lines = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(22, 400, 2)
    ]
    docs = documents(
        session,
        [
            (1, "\n".join(lines)),
            (2, "\n".join(line[len(line) // 20 :] for line in lines)),
        ],
    )
    expected = [(1, "\n".join(lines), len(lines), 0), (2, "", len(lines), len(lines))]
    assert collect_results(remove_repeated_lines(docs)) == Counter(expected)


def test_invalid_utf8_byte_counts_as_one_character_and_only_ascii_whitespace_is_blank(
    session,
):
    # Simulate corruption by replacing each "#" with an invalid UTF-8 byte.
    short = random_text("short", 20)[:40]
    long = random_text("broken", 80)[:200]
    blank = " \t\v\f\r" * 30
    rows = [
        (1, f"{short}\n{long}\n\xa0\n{blank}"),
        (2, f"#{short}#\n#{long[:99]}#{long[99:]}\n\xa0\n{blank}"),
    ]
    corrupted_text = F.replace("text", F.lit("#"), F.unhex(F.lit("80")).cast("string"))
    deduped = remove_repeated_lines(
        documents(session, rows).withColumn("text", corrupted_text)
    )
    assert collect_results(deduped) == Counter(
        [(1, rows[0][1], 4, 0), (2, blank, 4, 3)]
    )


FOOTER = "All rights are reserved, 2023."
LONG = random_text("long", 30_000)
EDGE_CASE_ROWS = [
    (None, f"mine alone\n{FOOTER}"),
    (1, None),
    (2, ""),
    (3, f"{FOOTER}\n\n{FOOTER}\r\n"),
    (3, f"{FOOTER}\n\n{FOOTER}\r\n"),
    (4, LONG),
    (5, f"x{LONG}y\n "),
    (6, "All rights are reserved, 2031."),
]


def test_edge_case_rows(session):
    deduped = remove_repeated_lines(documents(session, EDGE_CASE_ROWS))
    expected = [
        (None, "mine alone", 2, 1),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (4, LONG, 1, 0),
        (5, " ", 2, 1),
    ]
    assert collect_results(deduped) == Counter(
        [*expected, *[(3, f"{FOOTER}\n\n", 4, 1)] * 2, (6, "", 1, 1)]
    )
    assert_other_columns_preserved(deduped, "n_removed")


def test_drops_only_documents_emptied_by_deduplication(session):
    deduped = drop_repeated_lines(documents(session, EDGE_CASE_ROWS))
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        [None, 1, 2, 3, 3, 4]
    )
    assert_other_columns_preserved(deduped)


def test_document_with_many_lines(session):
    deduped = remove_repeated_lines(documents(session, [(1, f"{FOOTER}\n" * 300_000)]))
    assert collect_results(deduped) == Counter([(1, f"{FOOTER}\n", 300_001, 299_999)])


def test_empty_input(session):
    assert remove_repeated_lines(documents(session, [])).collect() == []
