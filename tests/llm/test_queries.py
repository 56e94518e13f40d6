"""Tests for the predefined queries and the corpus pipeline on sample tables."""

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)
from tests.support import assert_matches_sql, assert_same_rows
from viewtrail.llm import queries
from viewtrail.llm.linking import linked_components


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.passage_dedup, queries.PASSAGE_DEDUP_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.near_duplicate_vectors, queries.NEAR_DUPLICATE_VECTORS_SQL),
    ],
    ids=["passages", "search", "documents", "vectors"],
)
def test_matches_reference_sql(spark, sample_folder, query, sql):
    assert_matches_sql(query(spark, sample_folder), sql, sample_folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.shuffled_shards,
        queries.source_mix,
        queries.line_dedup,
        queries.byte_string_dedup,
    ],
)
def test_returns_one_row_per_document(spark, sample_folder, query):
    expected = pq.read_table(f"{sample_folder}/documents.parquet", columns=["doc_id"])
    assert_same_rows(query(spark, sample_folder).toArrow().select(["doc_id"]), expected)


def test_detects_held_out_toxic_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    predictions = queries.toxicity_scores(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in predictions.filter("held_out").collect()
    )
    # 5% of the sample's toxic documents are junk text with no insults, so no classifier can detect them.
    assert (
        confusion_matrix[1, 1]
        >= 0.97 * 0.95 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def run_pipeline(session, base_dir, rows, labels):
    """Write the input tables, run the pipeline and read back each stage's output."""
    documents(session, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{base_dir}/documents.parquet")
    session.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{base_dir}/labels.parquet"
    )
    corpus_pipeline.run(session, str(base_dir), str(base_dir / "out"))
    return [
        session.read.parquet(str(base_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_pipeline_applies_every_stage(session, tmp_path):
    footer = "Subscribe to our letter, issue 1"
    # The insults are synthetic test data.
    rows = [(n, f"{random_text(n, 40)} nitwit blockhead", "a") for n in range(20)]
    rows += [
        (n, f"{random_text(n, 200)}\n{footer}{n % 10}", "ab"[n % 2])
        for n in range(20, 120)
    ]
    rows += [
        (200, rows[30][1], "a"),
        (201, replace_random_words(random_text(31, 200), 0, 2), "b"),
        *edge_case_documents()[:-1],
    ]
    # This near-duplicate has different line breaks, so only document-level deduplication detects it.
    rows += [
        (
            202,
            replace_random_words(random_text(32, 200), 0, 2)
            .replace(" ", " \n", 40)
            .replace(" \n", " ", 39),
            "b",
        )
    ]
    *stages, packed = run_pipeline(
        session, tmp_path, rows, [(n, int(n < 20)) for n in range(120)]
    )

    assert all(
        stage.dtypes == session.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        for stage in stages
    )
    ids = [
        Counter(row[0] for row in table)
        for table in [rows, *(stage.collect() for stage in stages)]
    ]
    toxic, emptied, near_duplicates, _ = (
        before - after for before, after in pairwise(ids)
    )
    assert (toxic, emptied, near_duplicates) == (
        Counter(range(20)),
        Counter([200, 201, None]),
        Counter([202, 906]),
    )
    assert stages[1].filter(F.col("text").contains(footer)).count() == 1
    assert stages[1].filter("n_chars <> length(text)").isEmpty()
    source_counts = dict(stages[3].groupBy("source").count().collect())
    assert source_counts["b"] == pytest.approx(2 * source_counts["a"], abs=2)
    assert (
        Counter(row.doc_id for row in packed.filter("piece = 0").collect()) == ids[-1]
    )


def test_line_dedup_finds_all_duplicates_across_multiple_passes(session, monkeypatch):
    monkeypatch.setattr("viewtrail.llm.segments.INDEX_SEGMENTS", 300)
    monkeypatch.setattr("viewtrail.llm.segments.PASS_BYTES", 1)
    # Each synthetic near-duplicate drops as many leading characters as the edit threshold allows.
    lines = [random_text(length, length)[:length] for length in range(60, 400)]
    docs = documents(
        session, list(enumerate([*lines, *(line[len(line) // 20 :] for line in lines)]))
    )
    assert_same_rows(
        corpus_pipeline.deduplicate_lines(session, docs, "").select("doc_id", "text"),
        [*enumerate(lines)],
    )


def test_line_dedup_does_not_fetch_text_for_lines_sharing_only_a_prefix(
    session, monkeypatch
):
    candidate_counts = []

    def linked_components_spy(members, *args):
        candidate_counts.append(members.select("node").distinct().count())
        return linked_components(members, *args)

    monkeypatch.setattr("viewtrail.llm.lines.linked_components", linked_components_spy)
    lines = [
        f"One and the same sentence opens every one of these lines. {random_text(n, 200)}"[
            :400
        ]
        for n in range(30)
    ]
    docs = documents(session, list(enumerate([*lines, lines[0][:-20]])))
    assert (
        corpus_pipeline.deduplicate_lines(session, docs, "").count(),
        candidate_counts,
    ) == (30, [2])


def test_pipeline_handles_empty_input(session, tmp_path):
    assert all(stage.isEmpty() for stage in run_pipeline(session, tmp_path, [], []))
