"""Remove word or byte spans from texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from viewtrail.llm.ragged import merge_spans

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT = pa.struct(
    [
        ("kept", pa.binary()),
        ("length", pa.int64()),
        ("removed", pa.int64()),
        ("spans", _SPANS),
    ]
)


def remove_word_spans(spans: Column, is_duplicate: Column, window: int) -> Column:
    """Like `remove_byte_spans`, but measured in words. The remaining words are joined by single spaces."""
    return _remove_spans(
        spans,
        is_duplicate,
        window,
        bytes.split,
        lambda parts: b" ".join(chain.from_iterable(parts)),
    )


def remove_byte_spans(spans: Column, is_duplicate: Column, window: int) -> Column:
    """Return a struct of the ``text`` column's ``kept`` bytes, original ``length``, ``removed`` count and removed spans.

    Input ``spans`` may overlap; the result's ``spans`` are merged into maximal ranges. If ``is_duplicate`` is true,
    the entire text is removed, provided it is at least ``window`` bytes long.
    """
    return _remove_spans(spans, is_duplicate, window, bytes, b"".join)


def _remove_spans(
    spans: Column,
    is_duplicate: Column,
    window: int,
    split: Callable[[bytes], Sequence],
    join: Callable[[list], bytes],
) -> Column:
    def remove_from_text(
        text: bytes | None, text_spans: pa.ListScalar, remove_all: bool | None
    ) -> tuple:
        tokens = split(text or b"")
        removed_spans = []
        if remove_all and len(tokens) >= window:
            removed_spans = [(0, len(tokens))]
        elif text_spans.is_valid:
            starts, ends = merge_spans(
                *(field.to_numpy() for field in text_spans.values.flatten())
            )
            removed_spans = list(zip(starts.tolist(), ends.tolist()))
        bounds = [0, *chain.from_iterable(removed_spans), len(tokens)]
        remaining = join(
            [tokens[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        )
        return (
            remaining,
            len(tokens),
            sum(end - start for start, end in removed_spans),
            removed_spans,
        )

    def remove_from_batch(
        texts: pa.Array, span_lists: pa.Array, remove_all: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                remove_from_text,
                (text.as_py() for text in texts),
                span_lists,
                remove_all.to_pylist(),
            ),
            _RESULT,
        )

    return F.arrow_udf(remove_from_batch, from_arrow_type(_RESULT))(
        F.col("text").cast("binary"), spans, is_duplicate
    )
