"""Tests that the segment join shuffles data linearly in its input and finds every candidate under any partitioning."""

import random

import numpy as np
import pyarrow as pa

from tests.llm.corpus import random_text
from viewtrail.llm import segments

BANDS = segments.Bands(20, 3)


def route_lines(lines):
    """Route lines to blocks and return the blocks with the rows shuffled in each pass."""
    blocks = segments.Blocks(
        BANDS, *np.unique([len(line) for line in lines], return_counts=True)
    )
    batch = pa.record_batch({"line": np.arange(len(lines)), "text": lines})
    return blocks, [
        segments._route_to_blocks(batch, blocks, block_range)
        for block_range in blocks.passes
    ]


def buckets_by_line(lines):
    blocks, passes = route_lines(lines)
    sorted_rows = pa.concat_batches(passes).sort_by(
        [("block", "ascending"), ("is_probe", "ascending")]
    )
    buckets = [set() for _ in lines]
    for member in (
        row
        for batch in segments._hash_join_blocks([sorted_rows], blocks)
        for row in batch.to_pylist()
    ):
        buckets[member["line"]].add(member["bucket"])
    return buckets


def test_shuffle_size_stays_linear_as_block_count_grows(monkeypatch):
    monkeypatch.setattr(segments, "INDEX_SEGMENTS", 600)
    monkeypatch.setattr(segments, "PASS_BYTES", 1)
    lines = [random_text(n, 150)[:400] for n in range(4000)]
    small_bytes, large_bytes = (
        [rows.nbytes for rows in route_lines(lines[:count])[1]]
        for count in (1000, 4000)
    )
    assert sum(large_bytes) < 4.5 * sum(small_bytes)
    assert max(large_bytes) < 2 * 400 * len(lines)


def test_lines_sharing_only_one_segment_are_not_candidates():
    rng = random.Random(1)
    lines = [
        "The very same words " + "".join(rng.choices("abcdefghijklmnop", k=380))
        for _ in range(20)
    ]
    assert not any(buckets_by_line(lines))


def test_finds_pairs_regardless_of_edit_positions(monkeypatch):
    # Synthetic near duplicates: edit every segment except one or two.
    rng, lines = random.Random(2), []
    for n in range(1500):
        chars = list(random_text(n, 150)[: rng.randrange(60, 300)])
        lines.append("".join(chars))
        num_edits = len(chars) // 20
        edited_segments = rng.sample(range(num_edits + 1), num_edits)
        for segment in [rng.choice(edited_segments[:2]), *edited_segments[1:]]:
            pos = rng.randrange(
                *(
                    len(chars) * boundary // (num_edits + 1)
                    for boundary in (segment, segment + 1)
                )
            )
            chars[pos] = rng.choice(["", "#", "😀" + chars[pos]])
        lines.append("".join(chars))
    for index_size in segments.INDEX_SEGMENTS, 2000, 100:
        monkeypatch.setattr(segments, "INDEX_SEGMENTS", index_size)
        buckets = buckets_by_line(lines)
        assert all(a & b for a, b in zip(buckets[::2], buckets[1::2]))


def test_shared_boilerplate_does_not_increase_candidate_count():
    # Synthetic lines: each has one of 40 boilerplate sentences in the middle, and ten have a near duplicate.
    lines = [
        f"{random_text(n, 60)[:120]} {random_text(f'stock {n % 40}', 40)[:70]} {random_text(-n, 60)[:110]}"
        for n in range(1, 1001)
    ]
    for count in 200, 1000:
        buckets = buckets_by_line([*lines[:count], *(line[15:] for line in lines[:10])])
        assert all(a & b for a, b in zip(buckets[:10], buckets[count:]))
        assert sum(map(len, buckets)) == 20


def test_finds_pairs_when_seeds_are_too_frequent_to_prefilter(monkeypatch):
    # Synthetic pairs: each either matches only on the common prefix or consists of one repeated word.
    prefix = "The same few words open each of these many lines. "
    lines = []
    for n in range(60):
        line = (prefix + random_text(n, 150))[:300]
        lines += [
            line,
            "".join(
                "#" if pos > 50 and pos % 18 == 0 else char
                for pos, char in enumerate(line)
            ),
        ]
    for word, repeats in ("né ", 40), ("again ", 300), ("z", 200_000):
        lines += [word * repeats, "#" + word * (repeats - repeats // 25)]
    for max_seeds, max_members in (
        (segments.SCREENED_SEEDS, segments.HELD_MEMBERS),
        (10, 50),
        (0, 0),
    ):
        monkeypatch.setattr(segments, "SCREENED_SEEDS", max_seeds)
        monkeypatch.setattr(segments, "HELD_MEMBERS", max_members)
        buckets = buckets_by_line(lines)
        assert all(a & b for a, b in zip(buckets[::2], buckets[1::2]))


def test_large_near_duplicate_group_shares_one_bucket():
    # Synthetic near duplicates: each has six characters substituted.
    rng = random.Random(3)
    line = random_text("group", 150)[:400]
    edit_positions = [rng.sample(range(400), 6) for _ in range(300)]
    variants = [
        "".join("#" if pos in edits else char for pos, char in enumerate(line))
        for edits in edit_positions
    ]
    assert buckets_by_line(variants) == [{0}] * 300


def spy_on_input_sizes(monkeypatch, name):
    """Patch ``segments.<name>`` and return a list that records the length of each call's first argument."""
    sizes, original = [], getattr(segments, name)

    def spy(first_arg, *args):
        sizes.append(len(first_arg))
        return original(first_arg, *args)

    monkeypatch.setattr(segments, name, spy)
    return sizes


def test_unique_seeds_are_not_indexed(monkeypatch):
    index_sizes = spy_on_input_sizes(monkeypatch, "_Prefixes")
    lines = [random_text(n, 150)[:400] for n in range(500)]
    buckets = buckets_by_line([*lines, lines[0][5:]])
    assert buckets[0] & buckets[-1]
    assert max(index_sizes) < 21 * len(lines) / 4


def test_profiles_are_not_compared_again_for_each_shared_segment(monkeypatch):
    comparison_counts = spy_on_input_sizes(monkeypatch, "_changes")
    line = random_text("shared", 800)[:2000]
    assert buckets_by_line([line, line[5:]]) == [{0}, {0}]
    assert sum(comparison_counts) <= 4


def test_pair_is_prefiltered_in_one_direction_on_one_half(monkeypatch):
    comparison_counts = spy_on_input_sizes(monkeypatch, "_changes")
    line = random_text("shared", 800)[:2000]
    assert buckets_by_line([line, line[:-5]]) == [{0}, {0}]
    assert sum(comparison_counts) == 1


def test_duplicate_probes_do_not_repeat_comparisons(monkeypatch):
    monkeypatch.setattr(segments, "_SLICE_BYTES", 1)
    comparison_counts = spy_on_input_sizes(monkeypatch, "_changes")
    line = random_text("shared", 800)[:2000]
    blocks, passes = route_lines([line, line[:-5]])
    rows = pa.concat_batches(passes * 10).sort_by(
        [("block", "ascending"), ("is_probe", "ascending")]
    )
    members = {
        (row["bucket"], row["line"])
        for batch in segments._hash_join_blocks([rows], blocks)
        for row in batch.to_pylist()
    }
    assert (members, sum(comparison_counts)) == ({(0, 0), (0, 1)}, 1)


def test_finds_all_pairs_with_minimal_probe_buffer(monkeypatch):
    monkeypatch.setattr(segments, "HELD_PROBE_BYTES", 0)
    lines = [
        text[offset:]
        for text in (random_text(n, 150)[: 200 + n] for n in range(100))
        for offset in (0, 10)
    ]
    blocks, _ = route_lines(lines)
    batch = pa.record_batch({"line": np.arange(200), "text": lines})
    all_blocks = range(blocks.passes[-1].stop)
    rows = pa.concat_batches(
        [
            segments._route_to_blocks(batch[n : n + 1], blocks, all_blocks)
            for n in range(200)
        ]
    )
    rows, buckets = rows.sort_by([("block", "ascending"), ("is_probe", "ascending")]), [
        set() for _ in lines
    ]
    for members in segments._hash_join_blocks(
        [rows[n : n + 1] for n in range(len(rows))], blocks
    ):
        for member in members.to_pylist():
            buckets[member["line"]].add(member["bucket"])
    assert all(a & b for a, b in zip(buckets[::2], buckets[1::2]))
