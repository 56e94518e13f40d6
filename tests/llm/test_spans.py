"""Tests for passage and byte span deduplication against brute-force references that index every window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
    words,
)
from viewtrail.llm import sieve, suffixes
from viewtrail.llm.hashing import PrefixHashes
from viewtrail.llm.ragged import lengths_to_offsets
from viewtrail.llm.substrings import remove_repeated_passages
from viewtrail.llm.suffix_sort import sort_suffixes
from viewtrail.llm.suffixes import remove_repeated_bytes
from viewtrail.llm.texts import Texts, byte_tokens


def duplicate_span_corpus():
    passage = random_text("passage", 70)
    original = random_text("original", 300)
    rows = [
        (n, f"{random_text(n, n % 60)} {passage}\n{random_text(-n - 1, n % 45)}")
        for n in range(40)
    ]
    rows += [(100 + n, replace_random_words(original, n, n % 4)) for n in range(20)]
    rows += [
        (200, random_text("edge", 50)),
        (201, "x " + random_text("edge", 50)),
        (202, random_text("edge", 49) + " y"),
    ]
    rows += [
        (210, "\t ".join(original.split())),
        (211, f"{random_text('own', 80)} {random_text('own', 80)}"),
    ]
    rows += [
        (220, "a" * 400),
        (221, "b" * 401),
        (222, "=" * 70_000),
        (223, "no no " * 3000),
        (224, "no " * 60),
    ]
    rows += [
        (230, "x" * 399 + "1"),
        (231, "x" * 399 + "2"),
        (240, passage[:200]),
        (241, passage[200:]),
    ]
    return rows + edge_case_documents()


def small_alphabet_corpus(alphabet, separator):
    """Generate texts from a small alphabet so windows repeat by chance and the graph has many branches and cycles."""
    rng = random.Random(1)
    return [
        (n, separator.join(rng.choices(alphabet, k=rng.randrange(90))))
        for n in range(70)
    ]


def find_runs(flags):
    runs, offset = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        runs += [(offset, offset + length)] * flag
        offset += length
    return tuple(runs)


def reference_span_removal(tokens, window, is_duplicate):
    removal_mask = np.zeros(len(tokens), bool)
    for start in range(len(tokens) - window + 1):
        if is_duplicate(tokens[start : start + window]):
            removal_mask[start : start + window] = True
    kept_tokens = [
        token for token, is_removed in zip(tokens, removal_mask) if not is_removed
    ]
    return (
        kept_tokens,
        len(tokens),
        len(tokens) - len(kept_tokens),
        find_runs(removal_mask.tolist()),
    )


def reference_passage_dedup(rows, window):
    min_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        tokens = tuple(words(text))
        for start in range(len(tokens) - window + 1):
            min_doc_ids.setdefault(tokens[start : start + window], doc_id)
    for doc_id, text in rows:
        kept_words, *stats = reference_span_removal(
            tuple(words(text)),
            window,
            lambda w: doc_id is not None and min_doc_ids[w] < doc_id,
        )
        yield doc_id, " ".join(kept_words), *stats


def reference_byte_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        kept_bytes, *stats = reference_span_removal(
            text, window, lambda ngram: counts[ngram] > 1
        )
        yield doc_id, bytes(kept_bytes), *stats


def collect_results(df, content_col, length_col):
    rows = df.select(
        "doc_id", content_col, length_col, "n_removed", "removed_spans"
    ).collect()
    return Counter((*row[:4], tuple(map(tuple, row[4]))) for row in rows)


@pytest.mark.parametrize(
    "rows, window",
    [
        (duplicate_span_corpus(), 50),
        (small_alphabet_corpus("ab", " "), 9),
        (small_alphabet_corpus(["x", "yy", "é"], "\n"), 2),
        ([], 50),
    ],
    ids=["planted", "tangled", "shortest window", "empty"],
)
def test_remove_repeated_passages_matches_reference(session, rows, window):
    deduped_df = remove_repeated_passages(documents(session, rows), window)
    assert collect_results(deduped_df, "kept_text", "n_words") == Counter(
        reference_passage_dedup(rows, window)
    )
    if rows:
        assert_other_columns_preserved(deduped_df, "n_removed")


@pytest.mark.parametrize(
    "rows, window, bucket_sites",
    [
        (duplicate_span_corpus(), 400, 1024),
        (duplicate_span_corpus(), 400, 3),
        (small_alphabet_corpus("ab", ""), 12, 1024),
        (small_alphabet_corpus("aé", ""), 17, 5),
        ([(1, "abc"), (2, "cdd")], 1, 1024),
        ([], 400, 1024),
    ],
    ids=[
        "planted",
        "planted and crowded",
        "tangled",
        "tangled and crowded",
        "shortest window",
        "empty",
    ],
)
def test_remove_repeated_bytes_matches_reference(
    session, monkeypatch, rows, window, bucket_sites
):
    def map_groups_with_size_check(
        sites_df, keys, *args, map_groups=suffixes.map_groups
    ):
        assert (
            sites_df.groupBy(*keys).count().filter(f"count > {bucket_sites}").isEmpty()
        )
        return map_groups(sites_df, keys, *args)

    monkeypatch.setattr(suffixes, "map_groups", map_groups_with_size_check)
    deduped_df = remove_repeated_bytes(documents(session, rows), window, bucket_sites)
    assert collect_results(deduped_df, "kept_bytes", "n_bytes") == Counter(
        reference_byte_dedup(rows, window)
    )
    if rows:
        assert_other_columns_preserved(deduped_df, "n_removed")


def test_identical_windows_select_same_anchor_regardless_of_block_boundaries(
    monkeypatch,
):
    monkeypatch.setattr(sieve, "BLOCK_WINDOWS", 37)
    texts = Texts(pa.array([text for _, text in small_alphabet_corpus("ab", "")]))
    anchors_by_window, num_windows = {}, 0
    for _, first, end, position, anchor in zip(
        *sieve.AnchorSelector(byte_tokens, 10).sites(texts)
    ):
        for start in range(first, end):
            selection = (position - start, anchor)
            assert (
                anchors_by_window.setdefault(
                    texts.data[start : start + 10].tobytes(), selection
                )
                == selection
            )
            num_windows += 1
    assert num_windows == np.maximum(np.diff(texts.bounds) - 9, 0).sum()


def assert_suffixes_sorted(groups):
    strings = [string for group in groups for string in group]
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets([len(string) for string in strings])
    suffix_array = sort_suffixes(
        data,
        offsets[:-1],
        offsets[1:],
        lengths_to_offsets([len(group) for group in groups]),
    )
    sorted_strings = [strings[i] for i in np.argsort(suffix_array.rank)]
    assert sorted_strings == [string for group in groups for string in sorted(group)]
    for previous, current, lcp in zip(
        sorted_strings, sorted_strings[1:], suffix_array.shared[1:]
    ):
        if lcp >= 0:
            assert previous[:lcp] == current[:lcp]
            assert previous == current or previous[: lcp + 1] != current[: lcp + 1]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=12).map(str.encode), min_size=1, max_size=20),
        min_size=1,
    )
)
def test_suffixes_are_sorted(groups):
    assert_suffixes_sorted(groups)


def test_suffix_sort_detects_hash_collisions():
    """A Thue-Morse string and its complement collide under every polynomial hash modulo a power of two."""
    parity = np.array([i.bit_count() % 2 for i in range(2048)], np.uint8)
    assert PrefixHashes(parity).sliding(2048) == PrefixHashes(1 - parity).sliding(2048)
    assert_suffixes_sorted(
        [[bytes(1 - parity) + b"a", bytes(parity) + b"z", bytes(parity) + b"b"]]
    )
