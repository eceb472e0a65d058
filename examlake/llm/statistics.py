"""Compute language-independent summary statistics over the full text of a document."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Sequence
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from examlake.llm.batches import code_points, map_characters, map_texts

_CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "exclamation",
    "symbol",
)
STATISTICS = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_pair_share",
    "log_line_words",
    "distinct_line_share",
    "finished_line_share",
)

# Ordinary punctuation, then exclamation and question marks, in Latin and East Asian forms.
_PUNCTUATION = ".,;:'\"()-。、，"
_EXCLAMATIONS = "!?！？"
_SHORT_WORD_LENGTH = 3


def _character_class(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        name = "upper" if character.isupper() else "lower"
    elif character.isnumeric():
        name = "digit"
    elif character.isspace():
        name = "space"
    elif character in _PUNCTUATION:
        name = "stop"
    else:
        name = "exclamation" if character in _EXCLAMATIONS else "symbol"
    return _CHARACTER_CLASSES.index(name)


def _compute_statistics(text: str, classes: np.ndarray) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    n_words, word_counts = len(words), Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, n_words)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    return [
        *(np.bincount(classes, minlength=len(_CHARACTER_CLASSES)) / len(text)).tolist(),
        math.log(n_words),
        math.log(word_lengths.sum() / n_words),
        np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH) / n_words,
        len(word_counts) / n_words,
        (max(word_counts.values()) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(set(zip(words, words[1:]))) + 1) / n_words,
        math.log(n_words / len(lines)),
        len(set(lines)) / len(lines),
        sum(line[-1] in _PUNCTUATION + _EXCLAMATIONS for line in lines) / len(lines),
    ]


def describe_texts(texts: Sequence[str]) -> list[list[float] | None]:
    """Return the `STATISTICS` of each text, or None for a text without words."""
    all_classes = map_characters(
        code_points("".join(texts)), _character_class, np.uint8
    )
    ends = np.cumsum([len(text) for text in texts])
    return [
        _compute_statistics(text, classes)
        for text, classes in zip(texts, np.split(all_classes, ends))
    ]


def text_statistics(text: Column | str) -> Column:
    """Return the `STATISTICS` as an array of doubles, or null if the text is null or has no words."""
    return map_texts(describe_texts, pa.list_(pa.float64()))(text)
