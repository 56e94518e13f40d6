"""Score documents for toxicity using a learned lexicon, fuzzy matching and the context of each match.

`fit_toxicity` uses labelled documents to learn toxic words and stems, an allowlist of benign words that resemble
them, and logistic regression coefficients. Scoring is a single scan that reads only the text column.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.abuse import (
    LEXICON_FEATURES,
    LexiconFeatureExtractor,
    lowercase_texts,
    extract_words,
)
from viewtrail.llm.frames import checkpoint_and_clean_shuffles
from viewtrail.llm.lexicon import MAX_TERM_LENGTH, STEM_MARKER, Lexicon
from viewtrail.llm.texts import limit_batches, map_texts, text_slices

THRESHOLD = 0.5
STEM_LENGTHS = range(4, 9)
VOTES_PER_DOCUMENT = 3
COUNTING_SLICE_BYTES = 4 << 20
# Prior intercept and feature weights, and the strength of the L2 regularization towards them.
PRIOR_COEFFICIENTS = (-3.0, 2.5, 2.5, 0.0)
PRIOR_STRENGTH = 0.5
MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and term selection thresholds for training.

    Up to ``max_examples`` labelled rows are sampled by id hash. A term must predict the toxic label with at least
    ``min_precision``. ``min_evidence`` is the minimum log-likelihood ratio for statistical significance.
    """

    max_examples: int = 40_000
    max_candidates: int = 20_000
    max_terms: int = 2_000
    max_innocent: int = 20_000
    min_precision: float = 0.7
    min_evidence: float = 7.5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that map its match features to a probability."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def score(self, text: str = "text") -> Column:
        """Return a column with the probability that each text is toxic."""

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = LexiconFeatureExtractor(self.lexicon)
            for batch in batches:
                features = np.concatenate(
                    [
                        extractor.read(batch[text_slice])
                        for text_slice in text_slices(batch)
                    ]
                )
                yield pa.array(
                    _logistic(_build_feature_matrix(features) @ self.coefficients)
                )

        return F.arrow_udf(score, "double")(F.col(text).cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score uses the full text and no other column. Null and empty texts are scored as texts with no matches.
    Duplicate rows get the same score, and empty input produces empty output.
    """
    limit_batches(docs.sparkSession)
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic."""
    limit_batches(docs.sparkSession)
    return docs.filter(model.score() < THRESHOLD)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``docs`` joined to ``labels`` on ``doc_id``, using the binary ``toxic`` label.

    Null ids and null labels are ignored, and examples are deduplicated by text and label. Unless both classes
    are present, the lexicon is empty and all texts get the same score.
    """
    examples = _sample_training_examples(docs, labels, config.max_examples)
    word_counts = map_texts(
        examples,
        _count_words,
        "form string, toxic long, clean long",
        COUNTING_SLICE_BYTES,
    )
    word_counts = checkpoint_and_clean_shuffles(_sum_counts_by_form(word_counts))
    terms = _select_terms(
        examples,
        _find_candidate_terms(examples, _with_stems(word_counts), config),
        config.max_terms,
    )
    lexicon = Lexicon(
        terms, _build_allowlist(word_counts, Lexicon(terms), config.max_innocent)
    )
    return ToxicityModel(lexicon, _calibrate(examples, lexicon))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("is_toxic")
    ).dropna()
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "is_toxic"
    ).limit(limit)
    return checkpoint_and_clean_shuffles(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
        .distinct()
    )


def _sum_counts_by_form(counts: DataFrame) -> DataFrame:
    return counts.groupBy("form").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _with_stems(words: DataFrame) -> DataFrame:
    """Return counts for all eligible words and stems. Stem counts are summed over longer words with that prefix."""
    stems = words.withColumn("letters", F.explode(F.lit(list(STEM_LENGTHS)))).filter(
        F.col("letters") < F.length("form")
    )
    stems = stems.withColumn(
        "form", F.concat(F.left("form", "letters"), F.lit(STEM_MARKER))
    )
    return words.filter(F.length("form") <= MAX_TERM_LENGTH).union(
        _sum_counts_by_form(stems)
    )


def _find_candidate_terms(
    examples: DataFrame, counts: DataFrame, config: TrainingConfig
) -> list:
    """Return forms significantly associated with toxicity and their counts, by descending log-likelihood ratio."""
    base_rate = examples.agg(F.avg(F.col("is_toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return []
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = toxic / (toxic + clean)
    clean_llr = F.when(
        clean > 0, clean * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    llr = toxic * F.log(precision / base_rate) + clean_llr
    candidates = counts.filter(
        (precision >= max(config.min_precision, base_rate))
        & (llr >= config.min_evidence)
    )
    most_specific_first = [
        F.col("form").endswith(STEM_MARKER),
        -F.length("form"),
        "form",
    ]
    return (
        candidates.orderBy(llr.desc(), *most_specific_first)
        .limit(config.max_candidates)
        .collect()
    )


def _select_terms(
    examples: DataFrame, candidates: list, limit: int
) -> dict[str, float]:
    """Select candidates with more votes than clean occurrences. Each toxic document votes for its top candidates.

    Rare benign words in a heavily duplicated toxic text also become candidates, but the toxic terms get the votes.
    """
    ranks = {candidate.form: rank for rank, candidate in enumerate(candidates)}
    top_ranks = map_texts(
        examples.filter("is_toxic"),
        partial(_top_candidate_ranks, ranks=ranks),
        "rank long",
    )
    vote_counts = sorted(top_ranks.groupBy("rank").count().collect())
    selected = [
        candidates[rank]
        for rank, votes in vote_counts
        if votes > candidates[rank].clean
    ]
    return {
        term.form: term.toxic / (term.toxic + term.clean + 1)
        for term in selected[:limit]
    }


def _build_allowlist(counts: DataFrame, lexicon: Lexicon, limit: int) -> list[str]:
    """Return words that match a term fuzzily or by stem but occur in at least as many clean as toxic documents."""

    def filter_matches(batch: pa.RecordBatch) -> dict:
        words = batch["text"].to_pylist()
        matches = lexicon.match(words)
        return {
            name: batch[name].filter([word in matches for word in words])
            for name in ("text", "clean")
        }

    words = counts.filter(F.col("clean") >= F.col("toxic"))
    matched = map_texts(
        words.select(F.col("form").alias("text"), "clean"),
        filter_matches,
        "text string, clean long",
    )
    return [
        row.text
        for row in matched.orderBy(F.desc("clean"), "text").limit(limit).collect()
    ]


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> tuple[float, ...]:
    """Fit a logistic regression on the lexicon features with damped Newton steps, regularized towards the prior."""
    extractor = LexiconFeatureExtractor(lexicon)

    def extract_features(batch: pa.RecordBatch) -> dict:
        return {
            **dict(zip(LEXICON_FEATURES, extractor.read(batch["text"]).T)),
            "is_toxic": batch["is_toxic"],
        }

    features_df = map_texts(
        examples,
        extract_features,
        "".join(f"{name} double, " for name in LEXICON_FEATURES) + "is_toxic boolean",
    )
    rows = sorted(features_df.groupBy(features_df.columns).count().collect())
    data = np.array(rows, float).reshape(len(rows), len(LEXICON_FEATURES) + 2)
    features = _build_feature_matrix(data[:, :-2])
    is_toxic = data[:, -2]
    counts = data[:, -1]
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(MAX_NEWTON_STEPS):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (counts * (probs - is_toxic)) + PRIOR_STRENGTH * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / (1 + np.linalg.norm(step))
    return tuple(coefficients.tolist())


def _word_forms(word: str) -> list[str]:
    """Return the terms that would match a word exactly or by stem."""
    stems = [
        word[:length] + STEM_MARKER for length in STEM_LENGTHS if length < len(word)
    ]
    return [word, *stems] if len(word) <= MAX_TERM_LENGTH else stems


def _count_words(batch: pa.RecordBatch) -> dict:
    """Count the toxic and clean documents that contain each word."""
    toxic_counts, clean_counts = Counter(), Counter()
    for text, is_toxic in zip(
        lowercase_texts(batch["text"]), batch["is_toxic"].to_pylist()
    ):
        (toxic_counts if is_toxic else clean_counts).update(set(extract_words(text)))
    words = list(toxic_counts.keys() | clean_counts.keys())
    return {
        "form": pa.array(words, pa.string()),
        "toxic": pa.array([toxic_counts.get(word, 0) for word in words], pa.int64()),
        "clean": pa.array([clean_counts.get(word, 0) for word in words], pa.int64()),
    }


def _top_candidate_ranks(batch: pa.RecordBatch, ranks: Mapping[str, int]) -> dict:
    """Return the ranks of each document's top candidates, using only the best-ranked form of each word."""
    docs = [set(extract_words(text)) for text in lowercase_texts(batch["text"])]
    word_ranks = (
        (word, [ranks[form] for form in _word_forms(word) if form in ranks])
        for word in set().union(*docs)
    )
    best_rank = {word: min(form_ranks) for word, form_ranks in word_ranks if form_ranks}
    top_ranks = (
        heapq.nsmallest(
            VOTES_PER_DOCUMENT, {best_rank[word] for word in best_rank.keys() & doc}
        )
        for doc in docs
    )
    return {
        "rank": pa.array(
            [rank for doc_ranks in top_ranks for rank in doc_ranks], pa.int64()
        )
    }


def _build_feature_matrix(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.log1p(features)])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
