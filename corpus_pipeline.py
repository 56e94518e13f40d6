"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages except
the last preserve the input columns. Handling of nulls, empty texts and duplicate rows is documented on each stage's
operator. All stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm import lines, minhash, mixing, packing, toxicity
from viewtrail.llm.queries import default_tokenizer, read_table, training_labels
from viewtrail.session import build_session, new_scratch_path
from viewtrail.sources.files import join_path


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching an earlier line within two edits or 5% of their length, and drop documents this empties."""
    deduped = lines.drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to round-robin source weights of 1, 2 and 3. Copies keep the original id."""
    return mixing.mix_sources(docs, mixing.round_robin_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and assign each of its chunks, with its token ids, a position in a 1,024-token sequence."""
    return packing.pack_documents(docs, default_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under its name in ``output_dir`` (default: a new shared scratch path).
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = join_path(output_dir, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
