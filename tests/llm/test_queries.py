"""Tests for queries on the sample tables against reference SQL, brute force or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from examlake.llm import equivalent_sql, queries
from tests.comparison import assert_matches_sql, run_duckdb
from tests.llm import test_lines, test_neighbours
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_simhash import reference_fingerprint


def join_input_table(result, table_name, data_dir, join_key="doc_id"):
    input_table = run_duckdb(f"FROM {table_name}", data_dir).to_pandas()
    return result.toPandas().merge(
        input_table, on=join_key, suffixes=("", "_given"), validate="1:1"
    )


def digest(values):
    return hashlib.sha256(",".join(values).encode()).hexdigest()


def compute_fold_ids(ids, num_folds):
    return np.array([zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in ids])


def write_mislabelled_copy(data_dir, output_dir, ids):
    """Copy the documents and labels tables, corrupting the language and quality labels of `ids`."""
    replacements = {
        "documents": "'xx', lang) AS lang",
        "labels": "1 - quality, quality) AS quality",
    }
    for name, replacement in replacements.items():
        sql = f"SELECT * REPLACE (if(doc_id IN {list(ids)}, {replacement}) FROM {name}"
        pq.write_table(run_duckdb(sql, data_dir), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.boilerplate_free_texts, equivalent_sql.BOILERPLATE_FREE_TEXTS),
        (queries.repeated_spans, equivalent_sql.REPEATED_SPANS),
        (queries.benchmark_contamination, equivalent_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["lines", "spans", "contamination"],
)
def test_query_matches_equivalent_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


def test_quality_predictions_match_held_out_labels(spark, medium_dir):
    rows = join_input_table(
        queries.quality_scores(spark, medium_dir), "labels", medium_dir
    )
    is_correct = (rows.predicted == rows.quality)[rows.held_out]
    assert is_correct.groupby(rows.quality).mean().min() >= 0.9


@pytest.mark.parametrize(
    "query, fold, folds",
    [(queries.quality_scores, 0, 5), (queries.document_languages, 2, 4)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, tmp_path, query, fold, folds
):
    rows = query(spark, small_dir).toPandas().sort_values("doc_id")
    assert list(rows.held_out) == list(compute_fold_ids(rows.doc_id, folds) == fold)
    mislabelled = query(
        spark, write_mislabelled_copy(small_dir, tmp_path, rows.doc_id[rows.held_out])
    )
    scores = mislabelled.toPandas().sort_values("doc_id").score
    assert list(scores) == pytest.approx(list(rows.score), abs=1e-6)


def test_boilerplate_lines_match_brute_force(spark, medium_dir):
    rows = join_input_table(
        queries.boilerplate_free_texts(spark, medium_dir), "documents", medium_dir
    )
    expected = test_lines.brute_force_clean_lines(
        rows[["doc_id", "text_given", "source"]].values, 0.05
    )
    assert (
        dict(zip(rows.doc_id, rows.text)) == dict(expected)
        and rows.n_lines_removed.any()
    )


def test_contamination_matches_brute_force(spark, medium_dir):
    def tokenize(text):
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        )

    items_by_ngram = defaultdict(set)
    for item_id, text in run_duckdb("FROM benchmark", medium_dir).to_pandas().values:
        for i in range(max(len(tokens := tokenize(text)) - 9, 1)):
            items_by_ngram[tokens[i : i + 10]].add(str(item_id))
    lengths = set(map(len, items_by_ngram)) - {0}
    rows = join_input_table(
        queries.benchmark_contamination(spark, medium_dir), "documents", medium_dir
    )
    for row in rows.itertuples(index=False):
        tokens, hit_positions, item_ids = tokenize(row.text), set(), set()
        for i, ngram in (
            (i, tokens[i : i + n]) for i in range(len(tokens)) for n in lengths
        ):
            if ngram in items_by_ngram:
                hit_positions.update(range(i, i + len(ngram)))
                item_ids |= items_by_ngram[ngram]
        assert row[1:6] == (
            len(tokens),
            len(hit_positions),
            len(item_ids),
            digest(sorted(item_ids)),
            bool(hit_positions),
        )
    assert rows.contaminated.any()


def test_language_predictions_match_held_out_labels(spark, medium_dir):
    rows = join_input_table(
        queries.document_languages(spark, medium_dir), "documents", medium_dir
    )
    assert (
        len(rows) == 1000
        and (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.98
    )


def test_fingerprints_are_hex_encoded_and_duplicates_share_a_group(spark, small_dir):
    rows = join_input_table(
        queries.simhash_groups(spark, small_dir), "documents", small_dir
    )
    assert list(rows.fingerprint) == [
        f"{reference_fingerprint(t) % 2**64:016x}" for t in rows.text
    ]
    assert rows.groupby("text").component_id.nunique().max() == 1


def test_reports_all_standard_pii_and_model_detected_secrets(spark, medium_dir):
    rows = join_input_table(
        queries.personal_data(spark, medium_dir), "documents", medium_dir
    )
    expected = [
        [":".join(map(str, span)) for span in reference_pii_spans(text)]
        for text in rows.text
    ]
    assert any(expected) and list(rows.base_sha256) == [*map(digest, expected)]
    secrets = [
        [
            "secret:{}:{}".format(*token.span(1))
            for token in re.finditer(r'token = "(\w+)', text)
        ]
        for text in rows.text
    ]
    assert any(secrets) and list(rows.spans) == [
        ",".join(a + b) for a, b in zip(expected, secrets)
    ]
    assert list(rows.n_email + rows.n_ip + rows.n_card + rows.n_phone) == [
        *map(len, expected)
    ]


def test_similarity_search_meets_recall_threshold(spark, medium_dir):
    embeddings = run_duckdb("FROM embeddings", medium_dir)
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    exact = test_neighbours.brute_force_neighbours(ids, vectors, ids[ids % 50 == 0])
    expected = {(row[0], row[2]) for row in exact}
    actual = (
        queries.similar_embeddings(spark, medium_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(expected & set(actual)) / len(expected) >= 0.95


def test_page_texts_match_article_blocks(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(map(" ".join, filter(None, words)))

    rows = join_input_table(
        queries.page_texts(spark, medium_dir), "pages", medium_dir, "page_id"
    )
    assert list(rows.text) == [*map(extract_article, rows.html)]
    assert list(rows.n_chars) == [*map(len, rows.text)]


def test_each_source_is_within_half_a_document_of_its_target(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).toPandas()
    sources = rows.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(rows["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1e-6).all()
    assert len(rows) == 1000 and (rows.taken <= 3 * rows["size"]).all()


def test_mix_sizes_and_targets_match_reference_redistribution(spark, small_dir):
    rows = join_input_table(
        queries.source_mix(spark, small_dir), "documents", small_dir
    )
    assert list(rows["size"]) == [len(text.encode().split()) for text in rows.text]
    sizes = rows.groupby("source")["size"].sum()
    weights = np.resize([5, 2, 1], len(sizes))
    is_capped = sizes < 0
    for _ in sizes:
        words_per_weight = (sizes.sum() - 3 * sizes[is_capped].sum()) / weights[
            ~is_capped
        ].sum()
        is_capped |= weights * words_per_weight > 3 * sizes
    targets = np.minimum(3 * sizes, weights * words_per_weight)
    assert list(rows.target) == pytest.approx(list(targets[rows.source]))
    assert list(rows.source_size) == list(sizes[rows.source])
    assert (rows.taken / rows["size"] - rows.target / rows.source_size).abs().max() < 1
