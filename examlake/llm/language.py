"""Identify a document's languages and their proportions with a mixture model.

Each language is a distribution over hashed character n-grams, counted over all labelled documents.
A document is modelled as a sequence of short monolingual segments. Expectation-maximisation (EM)
estimates the proportions, and a language is added to the document's set only if it improves the
log-likelihood by more than a penalty.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import (
    as_strings,
    chunk_bounds,
    code_points,
    map_characters,
    map_texts,
    concat_ranges,
    sum_over_partitions,
)
from examlake.llm.documents import with_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PENALTY = 4.0
MIN_SCORE = 0.5

_ORDERS = (2, 4)
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_CODE_POINTS = sys.maxunicode + 1
_MULTIPLIER = np.uint32(0x9E3779B1)
# Weight of the pooled distribution mixed into each language, to account for unseen n-grams.
_SMOOTHING = 0.01
_SEGMENT_CHARACTERS = 32
_TOLERANCE = 1e-4

_PREDICTION = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, each with a row of n-gram log-likelihoods (1 MiB per language)."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    # Letters seen in training. Unseen letters would match a language only through hash collisions.
    alphabet: frozenset[str]


def _encode_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one array of lowercase code points (0 for non-letters) and each text's segment count.

    Each text is padded to a whole number of segments, with enough padding that no n-gram spans two
    texts.
    """
    min_padding = max(_ORDERS) - 1
    segment_counts = [
        -(-(len(text) + min_padding) // _SEGMENT_CHARACTERS) for text in texts
    ]
    padded = "".join(
        text.ljust(n * _SEGMENT_CHARACTERS) for text, n in zip(texts, segment_counts)
    )
    letters = map_characters(
        code_points(padded),
        lambda c: ord(c.lower()[0]) if c.isalpha() else 0,
        np.uint32,
    )
    return letters, np.array(segment_counts)


def _sum_per_segment(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, _SEGMENT_CHARACTERS).sum(axis=1)


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, per order, the hash bucket of the n-gram ending at each position (0 if no letters)."""
    state = letters * _MULTIPLIER
    for order in range(2, max(_ORDERS) + 1):
        state ^= state >> 15
        state[order - 1 :] += letters[: 1 - order]
        state *= _MULTIPLIER
        if order in _ORDERS:
            yield (state >> (32 - _BUCKET_BITS)).astype(np.intp)


def _count_ngrams(
    labelled_df: DataFrame, labels: Sequence[str]
) -> tuple[np.ndarray, frozenset[str]]:
    """Return the n-gram counts by label and hash bucket, and the set of observed letters."""

    def split_accumulator(acc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return acc[_CODE_POINTS:].reshape(-1, _BUCKETS), acc[:_CODE_POINTS]

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        counts, seen = split_accumulator(acc)
        for label in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], label))
            for rows in chunk_bounds(texts):
                letters, _ = _encode_letters(as_strings(texts[rows]))
                seen[letters] = 1
                for buckets in _hash_ngrams(letters):
                    counts[labels.index(label), 1:] += np.bincount(
                        buckets, minlength=_BUCKETS
                    )[1:]

    size = _CODE_POINTS + len(labels) * _BUCKETS
    counts, seen = split_accumulator(
        sum_over_partitions(labelled_df, accumulate_batch, (size,))
    )
    return counts, frozenset(map(chr, np.flatnonzero(seen).tolist())) - {"\0"}


def fit_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a `lang`, ignoring rows without letters.

    Each task accumulates a count table of 2 MiB per label, and a shuffle sums the tables in
    compressed slices. Raises `ValueError` if there are more than `max_languages` labels, which
    bounds the data that is collected and later broadcast.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    labels_df = labelled_df.select("lang").distinct()
    labels = [row.lang for row in labels_df.orderBy("lang").take(max_languages + 1)]
    if len(labels) > max_languages:
        raise ValueError(
            f"Found more languages than max_languages, which is {max_languages}."
        )
    counts, alphabet = _count_ngrams(labelled_df, labels)
    has_ngrams = counts.any(axis=1)
    languages = list(compress(labels, has_ngrams))
    probs = counts.astype(np.float32)[has_ngrams]
    probs /= probs.sum(axis=1, keepdims=True)
    pooled = (probs.sum(axis=0) + 1 / _BUCKETS) / (len(languages) + 1)
    # Relative to the pooled distribution, and tempered because each letter is in several n-grams.
    log_likelihoods = np.log(probs / pooled + _SMOOTHING) / sum(_ORDERS)
    return LanguageModel(tuple(languages), log_likelihoods, alphabet)


class _SegmentLikelihoods:
    """Likelihood matrix of languages (rows) by segments (columns), grouped by document."""

    def __init__(self, likelihoods: np.ndarray, counts: np.ndarray) -> None:
        self.likelihoods = likelihoods
        self.counts = counts
        self.starts = np.cumsum(counts) - counts

    def of(self, doc_indices: np.ndarray) -> _SegmentLikelihoods:
        columns = concat_ranges(self.starts[doc_indices], self.counts[doc_indices])
        return _SegmentLikelihoods(
            self.likelihoods.take(columns, axis=1), self.counts[doc_indices]
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, axis=-1)

    def joint(self, weights: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(weights, self.counts, axis=1)


def _estimate_proportions(
    segments: _SegmentLikelihoods, allowed: np.ndarray
) -> np.ndarray:
    """Estimate each document's mixture weights over its `allowed` languages using EM.

    Convergence is checked per document, so results don't depend on how documents are batched.
    """
    weights = allowed / allowed.sum(axis=0)
    active = np.arange(weights.shape[1])
    while len(active):
        joint = segments.joint(weights[:, active])
        updated = segments.totals(joint / joint.sum(axis=0)) / segments.counts
        unconverged = np.flatnonzero(
            np.abs(updated - weights[:, active]).max(axis=0) > _TOLERANCE
        )
        weights[:, active] = updated
        active = active[unconverged]
        segments = segments.of(unconverged)
    return weights


def _select_languages(segments: _SegmentLikelihoods, penalty: float) -> np.ndarray:
    """Select each document's languages greedily and return their mixture weights.

    Languages are added in descending order of weight while the log-likelihood gain exceeds the
    complexity cost.
    """
    monolingual_scores = segments.totals(np.log(segments.likelihoods))
    best_scores = monolingual_scores.max(axis=0)
    weights = (
        np.arange(len(monolingual_scores))[:, None] == monolingual_scores.argmax(axis=0)
    ).astype(float)
    cost = penalty + np.log(segments.counts) / 2
    # Likelihoods are relative to each segment's maximum, so a mixture's log-likelihood is at most 0.
    active = np.flatnonzero(best_scores + cost < 0)
    ranks = np.zeros(monolingual_scores.shape, int)
    full_weights = _estimate_proportions(
        segments.of(active), np.ones((len(monolingual_scores), len(active)))
    )
    ranks[:, active] = np.argsort(
        np.argsort(-full_weights, axis=0, kind="stable"), axis=0
    )
    for num_languages in range(2, len(monolingual_scores) + 1):
        if not len(active):
            break
        candidates = segments.of(active)
        new_weights = _estimate_proportions(
            candidates, ranks[:, active] < num_languages
        )
        new_scores = candidates.totals(
            np.log(candidates.joint(new_weights).sum(axis=0))
        )
        improved = new_scores > best_scores[active] + cost[active]
        active = active[improved]
        weights[:, active], best_scores[active] = (
            new_weights[:, improved],
            new_scores[improved],
        )
        active = active[best_scores[active] + cost[active] < 0]
    return weights


def _main_language_posterior(
    segments: _SegmentLikelihoods, weights: np.ndarray
) -> np.ndarray:
    """Return the main language's posterior probability given the segments attributed to it."""
    main = weights.argmax(axis=0)
    joint = segments.joint(weights)
    responsibilities = joint[
        np.repeat(main, segments.counts), np.arange(joint.shape[1])
    ] / joint.sum(axis=0)
    log_likelihoods = segments.totals(np.log(segments.likelihoods) * responsibilities)
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    return odds[main, np.arange(len(main))] / odds.sum(axis=0)


def infer_languages(
    texts: Sequence[str], model: LanguageModel, penalty: float = PENALTY
) -> list[tuple]:
    """Return `(lang_pred, score, languages)` for each text. See `identify_languages`."""
    results: list[tuple] = [(UNDETERMINED, 0.0, [])] * len(texts)
    letters, segment_counts = _encode_letters(texts)
    letter_counts = _sum_per_segment(letters > 0)
    has_letters = letter_counts > 0
    if not model.languages or not has_letters.any():
        return results
    in_alphabet = map_characters(letters, model.alphabet.__contains__, bool)
    scores = np.zeros((len(model.languages), len(has_letters)))
    for buckets in _hash_ngrams(letters * in_alphabet):
        for row, table in zip(scores, model.log_likelihoods):
            row += _sum_per_segment(table.take(buckets))
    scores = scores.compress(has_letters, axis=1)
    counts = np.add.reduceat(has_letters, np.cumsum(segment_counts) - segment_counts)
    segments = _SegmentLikelihoods(
        np.exp(scores - scores.max(axis=0)), counts[counts > 0]
    )
    weights = _select_languages(segments, penalty)
    coverage = segments.totals(
        _sum_per_segment(in_alphabet)[has_letters]
    ) / segments.totals(letter_counts[has_letters])
    confidence = np.minimum(
        weights.max(axis=0) * _main_language_posterior(segments, weights) * coverage,
        1.0,
    )
    for index, doc_weights, score in zip(
        np.flatnonzero(counts), weights.T.tolist(), confidence.tolist()
    ):
        detected = [
            (name, weight)
            for name, weight in zip(model.languages, doc_weights)
            if weight > 0
        ]
        detected.sort(key=lambda entry: -entry[1])
        results[index] = (detected[0][0], score, detected)
    return results


def _prediction_column(docs: DataFrame, model: LanguageModel, penalty: float) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    predict = map_texts(
        lambda texts: infer_languages(
            texts, LanguageModel(**broadcast_model.value), penalty
        ),
        _PREDICTION,
    )
    return predict("text")


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Predict the languages of each row of `docs` from its `text` alone, without a shuffle.

    Adds `languages`, the detected `lang, share` pairs in descending order of share; `lang_pred`,
    the top language; and `score`, the product of its share, its posterior probability and the
    fraction of letters in the model's alphabet. Each additional language must improve the
    log-likelihood by more than `penalty` plus half the log of the document's segment count.

    Ties are broken by label in code point order, so an unknown script gets the first label and a
    score of 0. Texts that are null or have no letters get `und` and 0, as do all texts if the model
    has no languages. Duplicate rows and null ids need no special handling.

    Texts are never truncated, and empty input returns no rows. Existing columns are preserved
    unless an output column has the same name.
    """
    return with_fields(docs, _prediction_column(docs, model, penalty))


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    penalty: float = PENALTY,
) -> DataFrame:
    """Filter `docs` to rows in one of `languages` (default: any) that score at least `min_score`.

    Rows whose text is null or has no letters are always dropped. If the model has no languages,
    all other rows are kept.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(docs, model, penalty)
    allowed = list(model.languages if languages is None else languages)
    return docs.where(
        (F.size(prediction.languages) > 0)
        & prediction.lang_pred.isin(allowed)
        & (prediction.score >= min_score)
    )
