"""Detect and redact PII: addresses, card and phone numbers, and any other labelled kind.

A BiLSTM-CRF tags every character of every text using overlapping windows. Each window is decoded
independently, and the spans from all windows of a text are then reconciled into one consistent set.
Standard formats are also matched by pattern and are always kept; the tagger adds non-standard
formats and other kinds of PII.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from examlake.llm.batches import (
    as_strings,
    code_points,
    map_characters,
    map_texts,
    concat_ranges,
    run_starts,
)
from examlake.llm.identifiers import (
    KINDS,
    Span,
    is_valid_identifier,
    find_credential_spans,
    find_standard_pii_spans,
)
from examlake.llm.spellings import generate_synthetic_pii
from examlake.llm.tagger import (
    HIDDEN_UNITS,
    TRAINING_STEPS,
    Tagger,
    emission_scores,
    encode,
    fit_tagger,
    viterbi,
)

SAMPLE_ROWS = 4096
SYNTHETIC_WINDOWS = 6144
# Keep a span only if the tagger rates it about 100 times more likely than no span at that position.
MIN_LOG_ODDS = 4.5

WINDOW_CHARS = 320
OVERLAP_CHARS = 40
# Predictions within this many characters of a window edge lack the context to be reliable.
_MARGIN = 16
_INFERENCE_BATCH_SIZE = 512
_CHUNK_BYTES = 2 << 20
_TRAINING_WINDOW = 72

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": _SPANS_TYPE})

# A training window and its spans, clipped to the window.
Example = tuple[str, list[Span]]
# A span predicted in one window and its log-odds relative to no span.
ScoredSpan = tuple[Span, float]


class SpanModel(NamedTuple):
    """A trained `tagger` and the PII `kinds` that its tags map to, starting at tag 1."""

    kinds: tuple[str, ...]
    tagger: Tagger


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Add pattern-matched PII and credentials as `spans`, as a substitute for human labels."""

    def match_patterns(texts: list[str]) -> list[list[Span]]:
        return [
            find_standard_pii_spans(text) + find_credential_spans(text)
            for text in texts
        ]

    return docs.withColumn("spans", map_texts(match_patterns, _SPANS_TYPE)("text"))


def training_windows(text: str, spans: Iterable[Span], seed: int) -> Iterator[Example]:
    """Yield one random window, plus windows that fully cover each span and its context."""
    rng, spans = random.Random(seed), sorted(spans)
    kinds = sorted({span.kind for span in spans})
    tags = np.zeros(len(text), np.int16)
    starts = [rng.randrange(max(len(text) - _TRAINING_WINDOW, 1))]
    for kind, start, end in spans:
        tags[start:end] = kinds.index(kind) + 1
        left_context = rng.randrange(_MARGIN // 2, 2 * _MARGIN)
        starts += range(
            max(start - left_context, 0), min(end, len(text)), _TRAINING_WINDOW
        )
    for start in starts:
        labels = tags[start : start + _TRAINING_WINDOW]
        bounds = [*run_starts(labels).tolist(), len(labels)]
        clipped = [
            Span(kinds[labels[i] - 1], i, end)
            for i, end in zip(bounds, bounds[1:])
            if labels[i]
        ]
        yield text[start : start + _TRAINING_WINDOW], clipped


def _sample_windows(labelled: DataFrame, sample_rows: int, seed: int) -> list[Example]:
    """Collect the `training_windows` of at most `sample_rows` distinct rows."""

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, spans, hashes in (batch.columns for batch in batches):
            rows = zip(as_strings(texts), spans.to_pylist(), hashes.to_pylist())
            windows = (
                window
                for text, row_spans, row_hash in rows
                for window in training_windows(
                    text, (Span(**span) for span in row_spans), row_hash
                )
            )
            yield pa.record_batch(list(zip(*windows)), schema=_EXAMPLE_SCHEMA)

    valid_spans = (
        "filter(spans, s -> s.kind IS NOT NULL AND 0 <= s.start AND s.start < s.end)"
    )
    windows = (
        labelled.selectExpr(
            "text",
            f"coalesce(transform({valid_spans}, s -> struct(s.kind, s.start, s.end)), array()) AS spans",
            f"xxhash64({seed:d}, text) AS ticket",
        )
        .where(
            F.isnotnull("text")
            & (F.pmod("ticket", labelled.count() + 1) <= sample_rows)
        )
        .distinct()
        .orderBy("ticket", "spans")
        .limit(sample_rows)
        .mapInArrow(extract_windows, from_arrow_schema(_EXAMPLE_SCHEMA))
    )
    return [
        (text, [Span(*span) for span in spans]) for text, spans in windows.collect()
    ]


def _generate_synthetic_examples(
    windows: Sequence[Example], count: int, seed: int
) -> Iterator[Example]:
    """Yield windows that embed a synthetic identifier or hard negative in real text with no spans."""
    rng = random.Random(seed)
    contexts = [text for text, spans in windows if not spans] or [""]
    words = re.findall(r"[a-z]{2,12}", " ".join(contexts).lower()) or [
        "name",
        "example",
    ]
    for _ in range(count):
        kind, value = generate_synthetic_pii(rng, words)
        prefix = rng.choice(contexts)[
            : rng.randrange(max(_TRAINING_WINDOW - len(value), 1))
        ]
        prefix = prefix.rstrip() + rng.choice((" ", " ", " ", ": ", " (", " <"))
        suffix = (
            rng.choice((" ", " ", " ", ". ", ", ", ") ", "> "))
            + rng.choice(contexts).lstrip()
        )
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        yield prefix + value + suffix * (rng.random() < 0.9), spans


def fit_span_model(
    windows: Sequence[Example],
    made_up_windows: int = SYNTHETIC_WINDOWS,
    hidden: int = HIDDEN_UNITS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> SpanModel:
    """Fit a tagger on `windows` plus synthetic examples, oversampling windows with rare kinds."""
    windows = [
        ("", []),
        *windows,
        *_generate_synthetic_examples(windows, made_up_windows, seed),
    ]
    kinds = sorted({span.kind for _, spans in windows for span in spans})
    width = _TRAINING_WINDOW
    symbols = encode("".join(text[:width].ljust(width) for text, _ in windows)).reshape(
        -1, width
    )
    tags = np.zeros(symbols.shape, int)
    for row, (_, spans) in zip(tags, windows):
        for kind, start, end in spans:
            row[start:end] = kinds.index(kind) + 1
    rows_by_kind = (
        np.flatnonzero((tags == tag).any(axis=1)) for tag in range(1, len(kinds) + 1)
    )
    min_rows = len(windows) // (4 * len(kinds) + 1)
    oversampled = (
        np.resize(rows, min_rows - len(rows))
        for rows in rows_by_kind
        if 0 < len(rows) < min_rows
    )
    indices = np.concatenate([np.arange(len(windows)), *oversampled])
    tagger = fit_tagger(
        symbols[indices].T, tags[indices].T, len(kinds) + 1, hidden, steps, seed
    )
    return SpanModel(tuple(kinds), tagger)


def train_tagger(
    labelled: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    made_up_windows: int = SYNTHETIC_WINDOWS,
    hidden: int = HIDDEN_UNITS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> SpanModel:
    """Train a tagger on `text` and `spans`, an array of `kind, start, end` with arbitrary kinds.

    At most `sample_rows` texts are sampled by hash, with all their spans. `made_up_windows` is the
    number of synthetic examples, which put alternative formats of the standard kinds in the same
    contexts; pass 0 if your labels cover those. Null texts are ignored, null spans are treated as
    empty, and rows are deduplicated. Empty input trains on the synthetic examples only.
    """
    windows = _sample_windows(labelled, sample_rows, seed)
    return fit_span_model(windows, made_up_windows, hidden, steps, seed)


def _log_odds(scores: np.ndarray, tag: int, transitions: np.ndarray) -> float:
    """Return the CRF log-odds of labelling a run of characters with `tag` rather than no tag."""
    deltas = transitions - transitions[0, 0]
    transition_score = (
        deltas[0, tag] + deltas[tag, tag] * (len(scores) - 1) + deltas[tag, 0]
    )
    return float((scores[:, tag] - scores[:, 0]).sum() + transition_score)


def decode_windows(
    texts: Sequence[str], model: SpanModel
) -> dict[int, list[ScoredSpan]]:
    """Return each window's scored spans, clipped to exclude its margins and keyed by text index."""
    stride = WINDOW_CHARS - OVERLAP_CHARS
    transitions = model.tagger.transitions
    # Pad each text with spaces so that its start and end fall outside the window margins.
    counts = np.array(
        [
            -(-max(len(text) + 2 * _MARGIN - OVERLAP_CHARS, 1) // stride)
            for text in texts
        ]
    )
    sizes = counts * stride + OVERLAP_CHARS
    padded = (
        (" " * _MARGIN + text).ljust(size) for text, size in zip(texts, sizes.tolist())
    )
    windows = sliding_window_view(encode("".join(padded)), WINDOW_CHARS)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    offsets = concat_ranges(0 * counts, counts) * stride
    starts = (np.cumsum(sizes) - sizes)[text_indices] + offsets

    spans_by_text = defaultdict(list)
    for batch in np.array_split(
        np.arange(len(starts)), -(-len(starts) // _INFERENCE_BATCH_SIZE)
    ):
        scores = emission_scores(model.tagger, windows[starts[batch]].T.copy())
        tags = viterbi(scores.copy(), transitions)
        for column in np.flatnonzero(tags[_MARGIN:-_MARGIN].any(axis=0)):
            window_tags = tags[:, column]
            window = batch[column]
            run_bounds = np.append(run_starts(window_tags), WINDOW_CHARS)
            bounds = (
                run_bounds.clip(_MARGIN, WINDOW_CHARS - _MARGIN)
                - _MARGIN
                + offsets[window]
            ).tolist()
            for i, tag in enumerate(window_tags[run_bounds[:-1]]):
                if tag and bounds[i] < bounds[i + 1]:
                    log_odds = _log_odds(
                        scores[run_bounds[i] : run_bounds[i + 1], :, column],
                        tag,
                        transitions,
                    )
                    span = Span(model.kinds[tag - 1], *bounds[i : i + 2])
                    spans_by_text[text_indices[window]].append((span, log_odds))
    return spans_by_text


def _snap_to_word_boundaries(text: str, span: Span, boundaries: np.ndarray) -> Span:
    """Trim punctuation from both ends of a span, then expand it to the nearest word boundaries."""
    start, end = span.start, min(span.end, len(text))
    allowed_prefixes = "+(" if span.kind == "phone" else ""
    while start < end and not (
        text[start].isalnum() or text[start] in allowed_prefixes
    ):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    if start >= end:
        return Span(span.kind, 0, 0)
    if text[start].isalnum():
        start = int(boundaries[boundaries.searchsorted(start, "right") - 1])
    return Span(span.kind, start, int(boundaries[boundaries.searchsorted(end)]))


def select_disjoint_spans(scores: dict[Span, float]) -> list[Span]:
    """Select non-overlapping spans with the highest total score (weighted interval scheduling)."""
    spans = sorted(scores, key=lambda span: (span.end, span))
    ends = [span.end for span in spans]
    predecessors = [bisect_right(ends, span.start) for span in spans]
    best_scores = [0]
    for span, predecessor in zip(spans, predecessors):
        best_scores.append(
            max(best_scores[-1], best_scores[predecessor] + scores[span])
        )
    selected, i = [], len(spans)
    while i:
        if best_scores[i] > best_scores[i - 1]:
            selected.append(spans[i - 1])
            i = predecessors[i - 1]
        else:
            i -= 1
    return selected[::-1]


def reconcile_spans(
    text: str,
    candidates: Iterable[ScoredSpan],
    fixed: Sequence[Span] = (),
    min_log_odds: float = MIN_LOG_ODDS,
) -> list[Span]:
    """Merge the candidate spans from all windows of a text into one consistent set, in linear time.

    Overlapping or adjacent candidates of the same kind are merged, so a span can be longer than the
    window overlap, and are scored by their log-odds. A span is dropped if it overlaps a `fixed`
    span, scores below `min_log_odds` or fails `is_valid_identifier`. Remaining conflicts are
    resolved by maximising the total score over the whole text.
    """
    merged: list[ScoredSpan] = []
    for candidate, score in sorted(candidates):
        if (
            merged
            and merged[-1][0].kind == candidate.kind
            and candidate.start <= merged[-1][0].end
        ):
            prev, prev_score = merged.pop()
            candidate, score = prev._replace(end=max(prev.end, candidate.end)), max(
                score, prev_score
            )
        merged.append((candidate, score))
    boundaries = np.append(
        run_starts(map_characters(code_points(text), str.isalnum, bool)), len(text)
    )
    scores: dict[Span, float] = {}
    for candidate, score in merged:
        span = _snap_to_word_boundaries(text, candidate, boundaries)
        if score >= min_log_odds and span.start < span.end:
            scores[span] = scores.get(span, 0) + score
    fixed_mask = np.zeros(len(text), bool)
    for span in fixed:
        fixed_mask[span.start : span.end] = True

    def is_eligible(kind: str, start: int, end: int) -> bool:
        return not fixed_mask[start:end].any() and is_valid_identifier(
            kind, text[start:end]
        )

    return select_disjoint_spans(
        {span: score for span, score in scores.items() if is_eligible(*span)}
    )


def find_spans(
    texts: Sequence[str], model: SpanModel, min_log_odds: float = MIN_LOG_ODDS
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans of each text, in the format of the `spans` column from `find_pii`."""
    candidates = decode_windows(texts, model)
    kind_order = (*KINDS, *model.kinds)
    results = []
    for i, text in enumerate(texts):
        standard = find_standard_pii_spans(text)
        tagged = (
            reconcile_spans(text, candidates[i], standard, min_log_odds)
            if i in candidates
            else []
        )
        spans = [(*span, True) for span in standard] + [
            (*span, False) for span in tagged
        ]
        results.append(
            sorted(spans, key=lambda span: (kind_order.index(span[0]), span[1]))
        )
    return results


def find_pii(
    docs: DataFrame, model: SpanModel, min_log_odds: float = MIN_LOG_ODDS
) -> DataFrame:
    """Add a `spans` column with the PII detected in each row's `text`, without a shuffle.

    Each span is `kind, start, end, standard`. Offsets are in code points with an exclusive end, and
    `standard` is true for pattern matches and false for tagger predictions. Spans are sorted by
    kind (`KINDS` order, then other kinds by name) and then by start. Null and empty texts get an
    empty list. Spans depend only on the text, so duplicate rows get identical results.

    Texts are never truncated, and empty input returns no rows. Other columns are preserved unless
    an output column has the same name.
    """
    return_type = pa.list_(pa.struct({**_SPAN_FIELDS, "standard": pa.bool_()}))
    spans_udf = map_texts(
        lambda texts: find_spans(texts, model, min_log_odds), return_type, _CHUNK_BYTES
    )
    return docs.withColumn("spans", spans_udf("text"))


def _redact_text(text: str, spans: list[dict] | None) -> str:
    parts, cursor = [], 0
    for span in sorted(spans or (), key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def redact_pii(tagged_docs: DataFrame) -> DataFrame:
    """Replace each `find_pii` span with a placeholder such as `<EMAIL>`, merging any overlaps."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        redacted = list(map(_redact_text, as_strings(texts), spans.to_pylist()))
        return pa.array(redacted, pa.string(), mask=texts.is_null())

    return tagged_docs.withColumn("text", redact("text", "spans"))
