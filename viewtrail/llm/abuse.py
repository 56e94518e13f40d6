"""Score lexicon matches by their context to distinguish quoted insults from direct abuse."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from viewtrail.llm.lexicon import Lexicon

# Total match weight, maximum weight in any window of `PEAK_WINDOW_WORDS` words, and weight per 100 words.
LEXICON_FEATURES = ("total", "peak", "density")
CONTEXT_WORDS = 5
PEAK_WINDOW_WORDS = 25
WORD_CACHE_SIZE = 400_000

QUOTED, REPORTED, AIMED = 0.2, 0.5, 1.5
# English, German, French and Spanish cues for reported speech or discussion of a word.
REPORTING_CUES = frozenset(
    "said says wrote writes called quoted quote word words term insult slur "
    "sagte schrieb nannte wort zitat écrit cité mot terme insulte dijo escribió llamó palabra insulto".split()
)
# Second-person cues in the same languages.
SECOND_PERSON_CUES = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)

# Symbols substituted for letters, as in "stup!d", are part of a token when surrounded by word characters.
_WORD = re.compile(r"\w+(?:[@$*!]\w+)*")
_QUOTATION = re.compile(
    r'"[^"\n]{1,300}"|“[^”\n]{1,300}”|„[^“\n]{1,300}“|«[^»\n]{1,300}»|^>.*',
    re.MULTILINE,
)


def lowercase_texts(column: pa.Array) -> list[str]:
    """Lowercase each text, converting nulls to empty strings."""
    return [
        (text or b"").decode(errors="replace").lower()
        for text in column.cast(pa.binary()).to_pylist()
    ]


def extract_words(text: str) -> list[str]:
    """Tokenize a text into words, dropping punctuation."""
    return _WORD.findall(text)


class LexiconFeatureExtractor:
    """Extracts lexicon features from texts, using a bounded per-task cache of word lookups."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._judged: set[str] = set()
        self._weights: dict[str, float] = {}

    def read(self, column: pa.Array) -> np.ndarray:
        """Compute `LEXICON_FEATURES` for each text."""
        texts = lowercase_texts(column)
        tokenized_texts = [extract_words(text) for text in texts]
        self._judge(set().union(*tokenized_texts))
        features = np.zeros((len(texts), len(LEXICON_FEATURES)))
        for row, (text, words) in enumerate(zip(texts, tokenized_texts)):
            if not self._weights.keys().isdisjoint(words):
                features[row] = _score_matches(text, words, self._weights)
        return features

    def _judge(self, vocabulary: set[str]) -> None:
        if len(self._judged) > WORD_CACHE_SIZE:
            self._judged, self._weights = set(), {}
        uncached_words = vocabulary - self._judged
        self._weights |= self._lexicon.match(uncached_words)
        self._judged |= uncached_words


def _score_matches(
    text: str, words: list[str], weights: Mapping[str, float]
) -> tuple[float, float, float]:
    positions = [pos for pos, word in enumerate(words) if word in weights]
    factors = (
        _context_factor(words, pos, quoted)
        for pos, quoted in zip(positions, _flag_quoted_words(text, positions))
    )
    prefix_sums = np.cumsum(
        [
            0.0,
            *(weights[words[pos]] * factor for pos, factor in zip(positions, factors)),
        ]
    )
    window_sums = (
        prefix_sums[np.searchsorted(positions, np.add(positions, PEAK_WINDOW_WORDS))]
        - prefix_sums[:-1]
    )
    return prefix_sums[-1], window_sums.max(), 100 * prefix_sums[-1] / len(words)


def _flag_quoted_words(text: str, positions: list[int]) -> list[bool]:
    quote_boundaries = [
        offset for quotation in _QUOTATION.finditer(text) for offset in quotation.span()
    ]
    if not quote_boundaries:
        return [False] * len(positions)
    word_starts = [word.start() for word in _WORD.finditer(text)]
    return [
        bisect_right(quote_boundaries, word_starts[pos]) % 2 == 1 for pos in positions
    ]


def _context_factor(words: list[str], pos: int, quoted: bool) -> float:
    """Return a multiplier that downweights quoted or reported matches and upweights unquoted second-person ones."""
    context = words[max(0, pos - CONTEXT_WORDS) : pos + CONTEXT_WORDS + 1]
    factor = 1.0 if REPORTING_CUES.isdisjoint(context) else REPORTED
    if quoted:
        return factor * QUOTED
    return factor if SECOND_PERSON_CUES.isdisjoint(context) else factor * AIMED
