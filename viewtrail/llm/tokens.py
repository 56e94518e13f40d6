"""Encode texts as token ids with a `tokenizers` file, using a cache to avoid re-encoding repeated words.

In byte-level BPE, a token never spans a word and the whitespace or punctuation after it. Texts can therefore be split
there, and each distinct *chunk* only needs to be encoded once per process. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from viewtrail.llm.ragged import to_binary_array, lengths_to_offsets, concat_ranges
from viewtrail.llm.texts import Texts, Tokens

CACHE_BYTES = 48 << 20
CHUNKS_PER_CALL = 64

ID_TYPE = np.dtype("<u4")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file for `get_encoder`. The vocabulary size bounds the file to a few megabytes."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_encoder(broadcast: Broadcast) -> Encoder:
    """Return this process's encoder, cached in its local copy of the broadcast for reuse across tasks."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
    return broadcast.value["encoder"]


class Encoder:
    """Encodes text columns without adding special tokens. ``definition`` is the tokenizer's JSON."""

    def __init__(self, definition: str):
        # Spark allocates one core per task, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, column: pa.Array) -> Tokens:
        """Return the token ids of each text. Null texts produce no tokens."""
        if not self._is_byte_level:
            ids = [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in column.to_pylist()
            ]
            return Tokens(
                np.fromiter(chain.from_iterable(ids), ID_TYPE),
                lengths_to_offsets([len(token_ids) for token_ids in ids]),
            )
        texts = Texts(column)
        chunk_offsets = _chunk_bounds(texts)
        chunks = to_binary_array(texts.data, chunk_offsets).dictionary_encode()
        cache_indices = self._look_up(chunks.dictionary)[chunks.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return Tokens(
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(chunk_offsets, texts.bounds)],
        )

    def _forget(self) -> None:
        self._chunks, self._ids, self._bounds = (
            pa.array([], pa.binary()),
            np.zeros(0, ID_TYPE),
            np.zeros(1, np.int64),
        )

    def _look_up(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct chunks, encoding and caching any misses first."""
        if self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._chunks) + np.arange(is_miss.sum())
        self._learn(chunks.filter(is_miss))
        return cache_indices

    def _learn(self, chunks: pa.Array) -> None:
        """Encode chunks in batches and cache their ids, using token byte lengths to recover the chunk boundaries."""
        words = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            words[start : start + CHUNKS_PER_CALL]
            for start in range(0, len(words), CHUNKS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_apart, batches)), ID_TYPE
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), Texts(chunks).bounds[1:]
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _encode_apart(self, words: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    @cached_property
    def _is_byte_level(self) -> bool:
        """Whether tokens reproduce the input bytes exactly and no tokenizer rule crosses a chunk boundary."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                model.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
            )
            and not any(
                token.lstrip or token.rstrip or re.search(r"[\s.,]", token.content)
                for token in added_tokens
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths


def _chunk_bounds(texts: Texts) -> np.ndarray:
    """Return split offsets: between texts, between an ASCII letter and a period or comma, and where whitespace starts.

    Whitespace splits are made only where known to be safe: after visible ASCII or U+00C0-U+07FF (lead byte 0xC3-0xDF).
    """
    data = texts.data
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_char_end[:-1] & texts.is_space[1:]
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
