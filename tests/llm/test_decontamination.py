"""Tests for case- and punctuation-insensitive benchmark decontamination. All items are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from examlake.llm import decontamination
from examlake.operators.summaries import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    bag,
    make_documents,
)

BENCHMARK_ITEMS = [
    (10, "What is the tallest tree?"),
    (10, "What is the tallest tree?"),
    (9, "is the tallest"),
    (2, "Élan"),
    (None, "no id"),
    (3, "?!"),
    (4, None),
]
CONTAMINATED_ROWS = [
    (1, "(So: WHAT_is,the\ntallest TREE) and what is the answer"),
    (2, "Élan, élan, no id"),
    (2, "is the"),
    (None, "the tallest tree"),
    (5, EDGE_CASE_ROWS[4][1] + " Élan"),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return create_inline_table(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 300])
def test_reports_hits_spans_and_items_per_row(spark, as_if_large, broadcast_bytes):
    docs = make_documents(spark, CONTAMINATED_ROWS + EDGE_CASE_ROWS)
    result = decontamination.find_contamination(
        docs, make_benchmark(spark), 3, broadcast_bytes
    )
    output_cols = ("n_words", "n_hit", "hit_spans", "items", "contaminated")
    rows = result.select("doc_id", *output_cols).collect()
    assert sorted(
        (row[:5] for row in rows if row.contaminated), key=lambda row: row[1]
    ) == [
        (None, 3, 3, [(0, 3)], [10]),
        (2, 4, 3, [(0, 1), (2, 4)], [2]),
        (1, 11, 8, [(1, 6), (7, 10)], [9, 10]),
        (5, 40_001, 1, [(40_000, 40_001)], [2]),
    ]
    assert [row[2:5] for row in rows if not row.contaminated] == [(0, [], [])] * (
        len(EDGE_CASE_ROWS) + 1
    )
    assert_extra_columns_preserved(result, *output_cols)


def test_drop_contaminated_keeps_clean_rows_without_python_udfs(spark, capsys):
    docs = make_documents(spark, CONTAMINATED_ROWS + EDGE_CASE_ROWS)
    clean_docs = decontamination.drop_contaminated(docs, make_benchmark(spark), 3)
    assert bag(clean_docs, "doc_id", "text") == bag(
        row[:2] for row in [CONTAMINATED_ROWS[2], *EDGE_CASE_ROWS]
    )
    assert_extra_columns_preserved(clean_docs)
    clean_docs.explain()
    assert "Python" not in capsys.readouterr().out


def test_span_removal_preserves_surrounding_text(spark):
    docs = make_documents(spark, CONTAMINATED_ROWS[:4] + EDGE_CASE_ROWS)
    clean_docs = decontamination.remove_contaminated_spans(
        docs, make_benchmark(spark), 3
    )
    expected = [
        (1, "(So: and answer"),
        (2, "élan, "),
        (2, "is the"),
        (None, ""),
        *EDGE_CASE_ROWS,
    ]
    assert bag(clean_docs, "doc_id", "text") == bag(row[:2] for row in expected)


def test_ngrams_are_broadcast_in_bounded_chunks_without_item_ids(spark, monkeypatch):
    items = [(f"{n}".ljust(1000, "x"), f"question number {n}") for n in range(12)]
    benchmark = create_inline_table(spark, items, "item_id string, text string")
    original_occurrences = decontamination._occurrences
    chunk_sizes = []

    def spy_occurrences(docs, ngrams):
        assert "items" not in ngrams.columns
        chunk_sizes.append(ngrams.count())
        return original_occurrences(docs, ngrams)

    monkeypatch.setattr(decontamination, "_occurrences", spy_occurrences)
    docs = make_documents(spark, [(1, "Question number 7?")] * 2)
    report = decontamination.contamination_report(docs, benchmark, 3, 2000)
    assert [row["items"] for row in report.collect()] == [[items[7][0]]] * 2
    assert len(chunk_sizes) == 2 and sum(chunk_sizes) == 12


def test_ngram_shared_by_many_items_avoids_per_document_item_lists(
    spark, written_plans
):
    instruction = "answer the following question with one of the four letters"
    benchmark = make_benchmark(spark, [(n, f"{instruction} q{n}") for n in range(2000)])
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", f"'{instruction} d' || id AS text"
    )
    report = decontamination.contamination_report(
        docs, benchmark, describe_items=F.size
    )
    assert bag(report, "n_words", "n_hit", "items") == {(11, 10, 2000): 40_000}
    (scan_plan,) = [plan for _, plan in written_plans if "Range (0, 40000" in plan]
    assert (
        scan_plan.count("regexp_") == 1
        and "Range" not in report._jdf.queryExecution().toString()
    )

    written_plans.clear()
    assert decontamination.drop_contaminated(docs, benchmark).isEmpty()
    assert not re.search(r"(Project|Aggregate).*items", written_plans[-1][1])


def test_handles_empty_documents_or_benchmark(spark):
    result = decontamination.find_contamination(
        make_documents(spark, []), make_benchmark(spark)
    )
    assert result.collect() == []
    clean_docs = decontamination.drop_contaminated(
        make_documents(spark, CONTAMINATED_ROWS), make_benchmark(spark, [])
    )
    assert clean_docs.count() == len(CONTAMINATED_ROWS)
