"""Tests that packing is lossless and produces as few sequences as single-machine best-fit packing."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_documents, random_text
from viewtrail.llm import tokens
from viewtrail.llm.packing import PackingPlan, assemble_sequences, pack_documents
from viewtrail.llm.queries import default_tokenizer


def reference_packing(lengths, capacity):
    """Pair up the large chunks, pack the small ones by best-fit decreasing, and return the sorted sequence lengths."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    gaps = []
    while large:
        gap = capacity - large.pop()
        if paired_length := max(
            (length for length in large if length <= gap), default=0
        ):
            large.remove(paired_length)
        gaps.append(gap - paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if max(gaps, default=0) < length:
            gaps.append(capacity)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    return sorted(capacity - gap for gap in gaps)


def validated_sequence_lengths(placements):
    """Assert that the (sequence, offset, length) placements are contiguous and return the sorted sequence lengths."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
    return sorted(end_offsets.values())


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_plan_from_length_histogram_matches_reference_packing(counts):
    plan = PackingPlan(counts, 30)
    chunks = [(p, n) for p in plan.placements for n in range(p.count)]
    assert sorted((p.length, p.first_rank + n) for p, n in chunks) == [
        (length, rank) for length in sorted(counts) for rank in range(counts[length])
    ]
    placements = [
        (
            p.first_sequence + n // p.per_sequence,
            p.first_offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p, n in chunks
    ]
    assert validated_sequence_lengths(placements) == reference_packing(
        list(Counter(counts).elements()), 30
    )


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(0)
    assert (
        len(
            PackingPlan(
                {length: rng.randrange(1, 10**9) for length in range(1, 1024)}, 1024
            ).placements
        )
        < 10_000
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)
    path = Path(default_tokenizer()).with_name(name)
    rng = random.Random(0)
    parts = [
        *" \n\t\r\x0b\x1c\x85  　\0.,!'×é世😀7",
        "  ",
        " ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    tokenizer = Tokenizer.from_file(str(path))
    encoder = tokens.Encoder(path.read_text())
    for _ in range(10):
        texts = [
            None,
            "",
            *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_documents_round_trip_through_packed_sequences(session):
    rows = (
        [(n, random_text(n, n % 70)) for n in range(150)]
        + [(200 + n, "same") for n in range(80)]
        + edge_case_documents()
    )
    rows += [
        (300 + n, "a" + " a" * (length - 2))
        for n, length in enumerate([127, 128, 129, 256])
    ]
    packed = pack_documents(documents(session, rows), default_tokenizer(), capacity=128)
    chunks = packed.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }

    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -128))):
            expected[
                doc_id, chunk_index, max(end - 128, 0), ids[max(end - 128, 0) : end]
            ] += 1
    contents = [
        tuple(sequences[row.sequence_id][row.offset : row.offset + row.length].tolist())
        for row in chunks
    ]
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, ids)
            for row, ids in zip(chunks, contents)
        )
        == expected
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in chunks]
    assert validated_sequence_lengths(placements) == reference_packing(
        [row.length for row in chunks], 128
    )


def test_empty_input(session):
    assert (
        assemble_sequences(
            pack_documents(documents(session, []), default_tokenizer())
        ).collect()
        == []
    )
