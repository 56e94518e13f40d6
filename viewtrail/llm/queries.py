"""Predefined queries that run the corpus operators on a folder with ``documents``, ``labels`` and ``embeddings``.

Each query applies one operator to a full table and returns sizes and digests instead of long texts. The ``_SQL``
constants are equivalent DuckDB queries, which the tests use as reference implementations.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm import (
    embeddings,
    lines,
    minhash,
    mixing,
    packing,
    search,
    sharding,
    substrings,
    suffixes,
    toxicity,
)
from viewtrail.sources.files import join_path

SHARDS = 8
FOLDS = 5
QUERY_ID_STRIDE = 100
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def default_tokenizer() -> str:
    """Return the path of the tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle, with shards balanced by row count."""
    return sharding.assign_shards(
        read_table(spark, folder, "documents"), SHARDS
    ).select(
        "doc_id",
        (F.octet_length(_text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, returning counts and a digest of the remainder."""
    deduped = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, using round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, folder, "documents")
    mixed = mixing.count_copies(docs, mixing.round_robin_weights(docs))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that match an earlier line within an edit distance of two or 5% of their length."""
    deduped = lines.remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text")
    )


def byte_string_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte substrings repeated anywhere in the corpus, returning counts and a digest of the remainder."""
    deduped = suffixes.remove_repeated_bytes(read_table(spark, folder, "documents"))
    n_spans = F.array_size("removed_spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every hundredth vector, excluding the vector itself."""
    vectors = read_table(spark, folder, "embeddings")
    return search.top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, folder))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the placement of each piece."""
    packed = packing.pack_documents(
        read_table(spark, folder, "documents"), default_tokenizer()
    )
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word bigrams."""
    grouped = minhash.group_near_duplicates(
        read_table(spark, folder, "documents"), minhash.MinHash(shingle_words=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and component, linking same-label vectors with cosine similarity >= 0.98."""
    grouped = embeddings.group_similar_vectors(read_table(spark, folder, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


PASSAGE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
    FROM words),
judged AS (
    SELECT doc_id, place, word, place + 49 <= n AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

_FINITE_VECTORS = """
    SELECT * FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""

NEAREST_VECTORS_SQL = f"""
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM ({_FINITE_VECTORS})),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_ID_STRIDE} = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT * FROM (
        SELECT doc_id, unnest(w[1:greatest(len(w) - 1, 1)]) AS one, coalesce(unnest(w[2:]), '') AS two FROM split)),
sizes AS (SELECT doc_id, count(one) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (one, two) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

NEAR_DUPLICATE_VECTORS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM ({_FINITE_VECTORS})
    WHERE len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.98),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON other = a)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""
