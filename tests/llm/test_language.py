"""Tests for language identification and mixture proportions on held-out texts."""

from itertools import combinations

import numpy as np
import pytest

from examlake.llm import language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    bag,
    make_documents,
    generate_text,
)

LANGUAGES = ("de", "en", "es")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 400, lang), lang) for n, lang in enumerate(LANGUAGES * 5)
    ]
    return language.fit_language_model(
        make_documents(spark, [*rows, (99, "1 2 3", "xx"), *EDGE_CASE_ROWS])
    )


def test_fit_ignores_labels_without_alphabetic_text(model):
    assert model.languages == LANGUAGES


def test_fit_is_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 50, lang), lang) for n, lang in enumerate(LANGUAGES * 4)
    ]
    single_partition, multi_partition = (
        language.fit_language_model(make_documents(spark, rows, n)) for n in (1, 5)
    )
    assert (single_partition.log_likelihoods == multi_partition.log_likelihoods).all()
    assert (
        single_partition.alphabet
        == multi_partition.alphabet
        == set("".join(row[1] for row in rows)) - {" "}
    )


def test_detects_single_language_in_monolingual_text(model):
    texts = [
        generate_text(f"new {n}", 12, lang).upper()
        for n, lang in enumerate(LANGUAGES * 30)
    ]
    predictions = language.infer_languages(texts, model)
    assert [languages for _, _, languages in predictions] == [
        [(lang, 1.0)] for lang in LANGUAGES * 30
    ]


def test_estimates_mixed_language_proportions_from_full_text(model):
    parts = {"de": generate_text("a", 3000, "de"), "es": generate_text("b", 7000, "es")}
    text = " ".join(parts.values())
    ((primary_lang, score, proportions),) = language.infer_languages([text], model)
    expected = {lang: len(part) / len(text) for lang, part in parts.items()}
    assert dict(proportions) == pytest.approx(expected, abs=0.01)
    assert (primary_lang, score) == ("es", pytest.approx(expected["es"], abs=0.01))
    assert language.infer_languages([text], model, penalty=1e9)[0][2] == [("es", 1.0)]


def test_language_selection_matches_brute_force_em():
    def fit_em(likelihoods, subset):
        weights = np.isin(range(4), subset) / len(subset)
        for _ in range(300):
            joint = weights[:, None] * likelihoods
            weights = (joint / joint.sum(axis=0)).mean(axis=1)
        penalty = len(subset) * (language.PENALTY + np.log(40) / 2)
        return np.log(weights @ likelihoods).sum() - penalty, list(weights)

    rng = np.random.default_rng(0)
    selected_sizes = set()
    subsets = [
        subset for size in range(1, 5) for subset in combinations(range(4), size)
    ]
    for _ in range(25):
        true_labels = rng.choice(4, 40, p=rng.dirichlet([0.4] * 4))
        scores = rng.normal(size=(4, 40)) + 7 * (true_labels == np.arange(4)[:, None])
        likelihoods = np.exp(scores - scores.max(axis=0))
        actual = language._select_languages(
            language._SegmentLikelihoods(likelihoods, np.array([40])), language.PENALTY
        )
        _, expected = max(fit_em(likelihoods, subset) for subset in subsets)
        assert actual[:, 0] == pytest.approx(expected, abs=1e-3)
        selected_sizes.add(np.count_nonzero(actual))
    assert selected_sizes >= {1, 2, 3}


def test_batch_inference_matches_single_text_inference(model):
    texts = [
        generate_text(n, n, "de") + " " + generate_text(n, 40 - n) for n in range(40)
    ] + ["", "é"]
    batch_predictions = language.infer_languages(texts, model)
    assert batch_predictions == [
        language.infer_languages([text], model)[0] for text in texts
    ]


def test_unknown_script_tie_resolves_to_first_language(model):
    ((primary_lang, score, _),) = language.infer_languages(["言葉の海 " * 200], model)
    assert (primary_lang, score) == ("de", 0.0)


def test_edge_case_rows_are_classified_by_text_only(spark, model):
    result = language.identify_languages(
        make_documents(spark, EDGE_CASE_ROWS[:-1]), model
    )
    expected = [
        (doc_id, lang if text and lang else "und")
        for doc_id, text, lang, _ in EDGE_CASE_ROWS
    ]
    assert bag(result, "doc_id", "lang_pred") == bag(expected[:-1])
    assert_extra_columns_preserved(result, "lang_pred", "score", "languages")


def test_filter_keeps_confident_predictions_in_requested_languages(spark, model):
    docs = make_documents(spark, [*EDGE_CASE_ROWS[:-1], (1, "言葉")])
    filtered_docs = language.keep_languages(docs, model, ["de", "es"])
    assert bag(filtered_docs, "doc_id", "lang") == bag([(9006, "de"), (None, "es")])


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = language.fit_language_model(make_documents(spark, []))
    docs = make_documents(spark, EDGE_CASE_ROWS)
    assert set(
        bag(language.identify_languages(docs, empty_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert language.keep_languages(docs, empty_model).count() == 6
    assert (
        language.identify_languages(make_documents(spark, []), empty_model).collect()
        == []
    )
    with pytest.raises(ValueError, match="max_languages"):
        language.fit_language_model(docs, max_languages=2)
