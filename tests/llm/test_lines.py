"""Tests for per-host boilerplate line detection and removal."""

from collections import Counter
from itertools import product

import pytest

from examlake.llm.lines import boilerplate_lines, remove_boilerplate_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    bag,
    make_documents,
)


def brute_force_clean_lines(rows, max_ratio):
    """Yield each document ID with its cleaned text, given rows of `doc_id, text, source`."""

    def trim(line):
        return line.strip(" \t\r\xa0")

    pages = {
        (host, *filter(None, map(trim, text.split("\n")))) for _, text, host in rows
    }
    page_counts = Counter(host for host, *_ in pages)
    doc_freqs = Counter((host, line) for host, *lines in pages for line in set(lines))
    boilerplate = {
        key
        for key, count in doc_freqs.items()
        if count > 1 and count / page_counts[key[0]] > max_ratio
    }
    for doc_id, text, host in rows:
        yield doc_id, "\n".join(
            line for line in text.split("\n") if (host, trim(line)) not in boilerplate
        )


def test_removes_lines_only_above_per_host_frequency_threshold(spark, either_plan):
    rows = [
        *((n, f"own {n}\n\n Menu \r\nMenu", None, "big") for n in range(6)),
        *((n, f"own {n}\nAt the ratio", None, "big") for n in range(6, 11)),
        *((n, f"own {n}", None, "big") for n in range(11, 19)),
        (19, None, None, "big"),
        *((n, "Menu\nMenu\nMenu", None, "small") for n in range(20, 22)),
        *((n, "Menu\n" * (n - 22) + "Menu", None, None) for n in range(22, 25)),
    ]
    cleaned = remove_boilerplate_lines(make_documents(spark, rows), max_ratio=0.25)
    assert bag(cleaned, "doc_id", "text", "n_lines", "n_lines_removed") == bag(
        [
            *((n, f"own {n}\n", 4, 2) for n in range(6)),
            *((n, f"own {n}\nAt the ratio", 2, 0) for n in range(6, 11)),
            *((n, f"own {n}", 1, 0) for n in range(11, 19)),
            (19, None, 0, 0),
            *((n, "Menu\nMenu\nMenu", 3, 0) for n in range(20, 22)),
            *((n, "", n - 21, n - 21) for n in range(22, 25)),
        ]
    )


@pytest.mark.parametrize("max_ratio, gone", [(0.05, {"half", "most"}), (0.5, {"most"})])
def test_max_ratio_applies_consistently_across_host_sizes(spark, max_ratio, gone):
    rows = [
        (n, f"own {n}" + "\nhalf" * (n % 2) + "\nmost" * (n > 0), None, str(size))
        for size in (4, 50, 5000)
        for n in range(size)
    ]
    cleaned = remove_boilerplate_lines(make_documents(spark, rows), max_ratio=max_ratio)
    remaining = {
        (row.source, line)
        for row in cleaned.collect()
        for line in row.text.split("\n")[1:]
    }
    assert remaining == set(product(("4", "50", "5000"), {"half", "most"} - gone))


def test_preserves_edge_case_rows_and_duplicate_articles(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "An article\nthat was copied", None, "odd") for n in range(5)),
    ]
    cleaned = remove_boilerplate_lines(make_documents(spark, rows))
    assert bag(cleaned, "doc_id", "text") == bag(row[:2] for row in rows)
    assert_extra_columns_preserved(cleaned, "n_lines", "n_lines_removed")


def test_plan_salts_skewed_host_and_has_no_python_udfs(spark, as_if_large, capsys):
    docs = make_documents(spark, [(n, f"Menu\n{n}", None, "hot") for n in range(50)])
    remove_boilerplate_lines(docs).explain()
    plan = capsys.readouterr().out
    assert "_salt" in plan and "Python" not in plan and "Arrow" not in plan


def test_handles_empty_input_and_rejects_invalid_max_ratio(spark):
    assert remove_boilerplate_lines(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_ratio"):
        boilerplate_lines(make_documents(spark, []), max_ratio=0)


def test_removes_all_lines_of_large_boilerplate_block(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(20_001))
    docs = make_documents(spark, [(n, f"{boilerplate}\nown {n}") for n in range(5)])
    assert bag(remove_boilerplate_lines(docs), "text") == bag(
        (f"own {n}",) for n in range(5)
    )
