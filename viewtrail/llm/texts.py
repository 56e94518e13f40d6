"""Batches of texts as NumPy arrays. Words are delimited by ASCII whitespace; null texts are treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm.hashing import span_hashes
from viewtrail.llm.ragged import lengths_to_offsets, run_bounds

SLICE_BYTES = 1 << 19
BATCH_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """The byte range of every word, with the offsets that delimit each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Tokens(NamedTuple):
    """A flat array of integer tokens, such as word hashes or bytes, with the offsets that delimit each text."""

    values: np.ndarray
    bounds: np.ndarray


class Texts:
    """A text column stored as a flat array of UTF-8 bytes (``data``) and row offsets (``bounds``)."""

    def __init__(self, column: pa.Array):
        values = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    @cached_property
    def is_space(self) -> np.ndarray:
        """Boolean mask of the whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    @cached_property
    def words(self) -> Words:
        """The word boundaries of all texts."""
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self.is_space[1:] | self.is_space[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~self.is_space)
        ends = np.flatnonzero(is_boundary[1:] & ~self.is_space) + 1
        return Words(starts, ends, np.searchsorted(starts, self.bounds))


def word_tokens(texts: Texts) -> Tokens:
    """Tokenize the texts into sequences of word hashes."""
    return Tokens(
        span_hashes(texts.data, texts.words.starts, texts.words.ends),
        texts.words.bounds,
    )


def byte_tokens(texts: Texts) -> Tokens:
    """Tokenize the texts into sequences of bytes."""
    return Tokens(texts.data, texts.bounds)


def text_key(text_col: str = "text") -> Column:
    """Return the SHA-256 digest of each text, for use as a join or deduplication key."""
    return F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))


def word_count(text_col: str = "text") -> Column:
    """Return the number of words in each text."""

    def count_words(column: pa.Array) -> pa.Array:
        counts = [
            np.diff(Texts(column[row_slice]).words.bounds)
            for row_slice in text_slices(column)
        ]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return F.arrow_udf(count_words, "long")(F.col(text_col).cast("string"))


def limit_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    The JVM and Python each hold several off-heap copies of a batch, using hundreds of megabytes at Spark's default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to ``df`` in slices of about ``slice_bytes`` of ``text`` and return its output columns.

    Kernels store several values per byte, so slicing keeps their working set in the CPU cache. Texts are never split.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield pa.record_batch(kernel(batch[row_slice]))
        pa.default_memory_pool().release_unused()

    limit_batches(df.sparkSession)
    return df.withColumn("text", F.col("text").cast("string")).mapInArrow(
        process_batches, schema
    )


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices, each exceeding ``slice_bytes`` by at most the size of its last text."""
    starts = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    return [
        slice(*row_range)
        for row_range in pairwise(run_bounds(starts // slice_bytes).tolist())
    ]
