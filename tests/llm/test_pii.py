"""Tests for PII patterns, tagging and reconciliation. All addresses and numbers are synthetic."""

import random
import re
import time
from itertools import product

import numpy as np
import pytest

from examlake.llm import pii, tagger
from examlake.llm.identifiers import Span, luhn_sum, find_standard_pii_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    bag,
    make_documents,
    generate_text,
)

STANDARD_PII = {
    "email": "jo.doe@mail.example.com",
    "ip": "192.0.2.17",
    "card": "4111 1111 1111 1111",
    "phone": "+1 (202) 555-0143",
}
OBFUSCATED_PII = {
    "email": "jane [at] example [dot] org",
    "ip": "198[.]51[.]100[.]7",
    "card": "4111.1111.1111.1111",
    "phone": "020 7946 0958",
}


def reference_pii_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and luhn_sum(extract_digits(m)) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    for kind, (pattern, is_valid) in rules.items():
        yield from (
            (kind, *m.span()) for m in re.finditer(pattern, text) if is_valid(m[0])
        )


def with_badge(seed):
    """Return a text containing a staff badge ID (not a built-in PII type) and its labelled span."""
    rng = random.Random(seed)
    prefix = generate_text(f"badge {seed}", 10 + seed % 50)
    badge = f"{''.join(rng.choices('KQVXZ', k=3))}~{rng.randrange(10**4, 10**6)}"
    start = len(prefix) + 1
    return f"{prefix} {badge} {generate_text(seed, 9)}", [
        ("badge", start, start + len(badge))
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a tagger on pattern-labelled standard PII and one manually labelled custom type."""
    values = [*STANDARD_PII.values(), "", "", "", ""]
    rows = [
        (n, f"{generate_text(n, 15)} {values[n % 8]} {generate_text(-n, 15)}")
        for n in range(400)
    ]
    pattern_labels = pii.label_by_patterns(
        make_documents(spark, rows + EDGE_CASE_ROWS)
    ).select("text", "spans")
    manual_labels = spark.createDataFrame(
        map(with_badge, range(40)), pattern_labels.schema
    )
    return pii.train_tagger(pattern_labels.union(manual_labels))


def test_fast_scanners_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@...+- (aé",
        "1",
        "25",
        "300",
        "007",
        "b.c",
        "1.2.",
        *STANDARD_PII.values(),
    ]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=14))
        assert sorted(find_standard_pii_spans(text)) == sorted(
            reference_pii_spans(text)
        ), text
    assert luhn_sum("79927398713") == 70


def test_scans_long_repetitive_text_in_linear_time():
    start_time = time.process_time()
    for text in ("a" * 300_000 + "@", "9" * 300_000 + ".1.1.1", "! @a.b" * 50_000):
        assert find_standard_pii_spans(text) == []
    assert time.process_time() - start_time < 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = tagger.Tagger(*map(np.float64, tagger.Tagger.random(3, 4, rng)))
    symbols = rng.integers(9, size=(7, 2))
    tags = rng.integers(3, size=(7, 2))
    loss, gradients = tagger.loss_and_gradients(weights, symbols, tags)
    for name, gradient in gradients._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = weights._replace(**{name: getattr(weights, name) + step})
        loss_delta = tagger.loss_and_gradients(perturbed, symbols, tags)[0] - loss
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3), name


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 60))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += np.linspace(0, 4, 60)
    paths = np.array(list(product(range(3), repeat=5)))
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    path_scores = scores[np.arange(5), paths].sum(axis=1).T + transition_scores
    assert np.array_equal(
        tagger.viterbi(scores, transitions).T, paths[path_scores.argmax(axis=1)]
    )


@pytest.mark.parametrize(
    "kind, value", [*STANDARD_PII.items(), *OBFUSCATED_PII.items()]
)
def test_tagger_alone_detects_pii_across_window_boundaries(model, kind, value):
    prefixes = [
        generate_text(n, 150)[:n] + " " for n in range(0, 2 * pii.WINDOW_CHARS, 5)
    ]
    texts = [f"{prefix}{value} {generate_text(prefix, 20)}" for prefix in prefixes]
    fragments = pii.decode_windows(texts, model)
    hits = [
        pii.reconcile_spans(text, fragments[i])
        == [(kind, len(prefix), len(prefix) + len(value))]
        for i, (prefix, text) in enumerate(zip(prefixes, texts))
    ]
    assert np.mean(hits) >= 0.9


def test_no_false_positives_on_lookalikes_or_clean_text(model):
    non_pii = (
        "2024-05-17",
        "01.02.2024 10",
        "v1.22.3",
        "999.1.1.1",
        "4111 1111 1111 1112",
        "",
    )
    texts = [
        f"{generate_text(n, 200)} {non_pii[n % 6]} {generate_text(-n, 200, 'de')}"
        for n in range(120)
    ]
    assert pii.find_spans(texts, model) == [[]] * len(texts)


def test_detects_custom_pii_type_in_held_out_texts(model):
    texts, spans = zip(*map(with_badge, range(100, 200)))
    predictions = [
        [span[:3] for span in doc_spans] for doc_spans in pii.find_spans(texts, model)
    ]
    assert (
        np.mean([actual == expected for actual, expected in zip(predictions, spans)])
        >= 0.95
    )


def test_training_windows_fully_cover_every_span():
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 5000)))
    spans = [
        Span("long", 100, 400),
        *(Span("short", start, start + 9) for start in range(500, 4990, 35)),
    ]
    windows = list(pii.training_windows(text, spans, seed=0))
    covered = {
        (kind, c)
        for window, labels in windows
        for kind, start, end in labels
        for c in window[start:end]
    }
    assert covered == {(kind, c) for kind, start, end in spans for c in text[start:end]}


def test_reconciles_many_fragments_of_long_token_in_linear_time(model):
    blob = random.Random(0).randbytes(500_000).hex()
    start_time = time.thread_time()
    fragments = [
        (Span("badge", start, start + 5), 9.0) for start in range(0, len(blob), 50)
    ]
    assert pii.reconcile_spans(blob, fragments) == [("badge", 0, len(blob))]
    pii.find_spans([blob], model)
    assert time.thread_time() - start_time < 15


def test_selects_disjoint_spans_with_highest_total_score():
    left = Span("ip", 0, 10)
    middle = Span("card", 5, 25)
    right = Span("phone", 20, 30)
    assert pii.select_disjoint_spans({left: 12, middle: 20, right: 12}) == [left, right]
    assert pii.select_disjoint_spans({left: 9, middle: 20, right: 9}) == [middle]


def test_preserves_edge_case_rows_and_redacts_pii_at_end_of_long_text(spark, model):
    prefix = "😀 " + EDGE_CASE_ROWS[4][1]
    text = f"{prefix} {OBFUSCATED_PII['ip']} and 192.0.2.17@example.com"
    tagged = pii.find_pii(make_documents(spark, [(1, text), *EDGE_CASE_ROWS]), model)
    email_start = len(prefix) + len(OBFUSCATED_PII["ip"]) + 6
    (row,) = tagged.where("size(spans) > 0").select("spans").collect()
    assert row.spans == [
        ("email", email_start, len(text), True),
        ("ip", len(prefix) + 1, email_start - 5, False),
        ("ip", email_start, email_start + 10, True),
    ]
    expected = [(1, f"{prefix} <IP> and <EMAIL>"), *EDGE_CASE_ROWS]
    assert bag(pii.redact_pii(tagged), "doc_id", "text") == bag(
        row[:2] for row in expected
    )
    assert_extra_columns_preserved(tagged, "spans")


def test_training_and_detection_handle_empty_input(spark):
    empty_docs = make_documents(spark, [])
    empty_model = pii.train_tagger(
        pii.label_by_patterns(empty_docs), made_up_windows=0, steps=2
    )
    assert pii.find_pii(empty_docs, empty_model).collect() == []
