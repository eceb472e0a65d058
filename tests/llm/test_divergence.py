"""Test the source divergence audit against a pure-Python reference that counts whole terms."""

import re
from collections import Counter, defaultdict

from examlake.llm import queries
from examlake.llm.divergence import audit_sources, smoothed_probability
from examlake.llm.terms import find_frequent_prefixes, count_terms
from tests.comparison import run_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, bag, make_documents, generate_text


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_divergence(rows, min_documents=3, top_terms=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_smoothed_probs(counts, vocabulary):
        total = sum(counts[term] for term in vocabulary) + len(vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    def rank_by_score(scores):
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [(item, scores[item], rank) for rank, item in enumerate(sorted_items, 1)]

    for lang, source_counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_probs = compute_smoothed_probs(
            sum(source_counts.values(), Counter()), vocabulary
        )
        source_probs = {
            source: compute_smoothed_probs(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        for source, p in source_probs.items():
            pair_scores = {
                other_source: sum(
                    (p[term] - q[term]) ** 2 // q[term] for term in vocabulary
                )
                for other_source, q in source_probs.items()
                if other_source != source
            }
            term_scores = {
                term.decode(): (p[term] - lang_probs[term]) ** 2 // lang_probs[term]
                for term in vocabulary
                if source_counts[source][term] and p[term] > lang_probs[term]
            }
            yield from (
                (lang, source, "pair", *row) for row in rank_by_score(pair_scores)
            )
            yield from (
                (lang, source, "term", *row)
                for row in rank_by_score(term_scores)[:top_terms]
            )


def test_audit_matches_brute_force_with_edge_cases_ties_and_skew(spark, either_plan):
    sources = ["big", "big", "big", "a", "Z", "é", "😀", "\uffff", "", None]
    texts = [generate_text(i, 40, "en" if i % 3 else "de") for i in range(90)]
    rows = [(i, text, "en", sources[i % 10]) for i, text in enumerate(texts)]
    edge_case_text = (
        f"Abc abcd ABCDE abcdefg abcdefgh abcdefghi ÄÖ äö x1y it's {'w' * 70}"
    )
    rows += [(i, edge_case_text, "xx", "abc"[i % 3]) for i in range(3)]
    rows += [(3, f"{'w' * 69} abcdefgh ÄÖ", "xx", "a"), (4, "12 + 3", "xx", "wordless")]
    rows += [(5, "rare words", "yy", "a"), (6, "rare too", "yy", "b"), *EDGE_CASE_ROWS]
    result = audit_sources(
        make_documents(spark, rows), top_terms=7, tile_sources=3, tile_cells=400
    )
    assert bag(result, "*") == bag(brute_force_divergence(rows, top_terms=7))
    assert [dtype for _, dtype in result.dtypes] == ["string"] * 4 + ["bigint", "int"]


def test_each_level_counts_distinct_documents_and_extends_only_frequent_prefixes(spark):
    texts = [
        generate_text(i, 60) + " unusualone unusualtwo unusualsix" * (i < 2)
        for i in range(40)
    ]
    docs = make_documents(spark, enumerate(texts)).selectExpr(
        "'en' AS lang", "0 AS group", "text"
    )
    candidates = [set(extract_terms(text)) for text in texts]
    for level, prefixes_df in enumerate(find_frequent_prefixes(count_terms(docs), 3)):
        prefix_len = 4 << level
        doc_freqs = Counter(
            prefix
            for terms in candidates
            for prefix in {term[:prefix_len] for term in terms}
        )
        frequent = {prefix: count for prefix, count in doc_freqs.items() if count >= 3}
        assert dict(prefixes_df.select("prefix", "documents").collect()) == frequent
        assert len(frequent) < len(doc_freqs) and b"unus" not in frequent
        candidates = [
            {t for t in terms if len(t) >= prefix_len and t[:prefix_len] in frequent}
            for terms in candidates
        ]
    assert level >= 1 and not any(candidates)


def test_smoothed_probability_is_exact_when_bigint_would_overflow(spark):
    counts = [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 10**15]
    total = 3 * 10**15 + 1
    counts_df = spark.range(1).selectExpr(f"explode(array{tuple(counts)}) AS count")
    actual = [
        row[0]
        for row in counts_df.select(smoothed_probability("count", str(total))).collect()
    ]
    assert actual == [1 + 10**9 * (count + 1) // total for count in counts]


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_documents(spark, [])).collect() == []


def test_source_divergence_query_matches_brute_force(spark, medium_dir):
    docs = run_duckdb("SELECT doc_id, text, lang, source FROM documents", medium_dir)
    expected = bag(brute_force_divergence(docs.to_pandas().values))
    assert bag(queries.source_divergence(spark, medium_dir), "*") == expected
