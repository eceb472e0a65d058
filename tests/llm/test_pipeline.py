"""Tests for the five pipeline stages on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from examlake.operators.summaries import create_inline_table
from tests.llm.corpus import EDGE_CASE_ROWS, bag, make_documents, generate_text

PASSAGE = generate_text("benchmark", 20)
FOOTER = generate_text("footer", 6)


def write_input(spark, tmp_path, rows):
    docs = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "in/documents.parquet"))
    benchmark = create_inline_table(
        spark, [(1, PASSAGE)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(tmp_path / "in/benchmark.parquet"))
    return docs


def run(spark, tmp_path, rows):
    docs = write_input(spark, tmp_path, rows)
    return docs, corpus_pipeline.run(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    languages = ["en", "de", "es"] * 8
    clean = [
        (n, generate_text(n, 80, lang), lang, "ab"[n % 2])
        for n, lang in enumerate(languages)
    ]
    with_footer = [
        (n, f"{text}\n{FOOTER}", lang, source) for n, text, lang, source in clean
    ]
    injected = [
        # Only becomes a duplicate after the footer is removed from the original.
        (100, clean[0][1].upper(), "en", "b"),
        (101, f"{generate_text('leak', 50)} {PASSAGE.title()}.", "en", "a"),
    ]
    docs, mix = run(spark, tmp_path, with_footer + injected + EDGE_CASE_ROWS[:-1])
    outputs = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "out").glob("?_*/"))
    ]
    assert all(output.dtypes == docs.dtypes for output in outputs[:4])

    valid_edge_cases = EDGE_CASE_ROWS[4:9]
    unique = [*clean, injected[1], *set(valid_edge_cases)]
    expected = [
        with_footer + injected + valid_edge_cases,
        clean + injected + valid_edge_cases,
        unique,
        set(unique) - {injected[1]},
    ]
    columns = ("doc_id", "text", "lang", "source")
    assert [bag(output, *columns) for output in outputs[:4]] == [*map(bag, expected)]
    assert outputs[3].where("n_chars <> length(text)").isEmpty()

    # The long document dominates the word count, so the others are all upsampled three times.
    copies = bag(mix, *columns)
    assert set(copies) <= expected[3] and {copies[row] for row in clean} == {3}


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert run(spark, tmp_path, [])[1].collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_append_stage(name, suffix):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.withColumn("text", F.concat("text", suffix))

        return name, stage

    stages = [make_append_stage(name, F.lit(name)) for name in "abcd"]
    failing_stage = make_append_stage("c", F.raise_error("out of luck").cast("string"))
    write_input(spark, tmp_path, [(1, "")])
    input_dir, failed_dir, resumed_dir = (
        str(tmp_path / name) for name in ("in", "stopped", "continued")
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], failing_stage, stages[3]]
    )
    with pytest.raises(Exception, match="out of luck"):
        corpus_pipeline.run(spark, input_dir, failed_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert (
        corpus_pipeline.run(spark, input_dir, resumed_dir, resume_from=failed_dir)
        .first()
        .text
        == "abcd"
    )
    assert (
        corpus_pipeline.run(spark, input_dir, resume_from=resumed_dir).first().text
        == "abcd"
    )
    assert started_stages == list("abccd")

    write_input(spark, tmp_path / "other", [(2, "")])
    with pytest.raises(corpus_pipeline.ChangedInputError):
        corpus_pipeline.run(spark, str(tmp_path / "other/in"), resume_from=resumed_dir)
    spark.range(1).write.parquet(f"{input_dir}/benchmark.parquet", mode="append")
    with pytest.raises(corpus_pipeline.ChangedInputError):
        corpus_pipeline.run(spark, input_dir, resume_from=resumed_dir)


def test_deduplication_keeps_one_intact_copy_of_repeated_article(spark):
    article = "\n".join(generate_text(n, 30) for n in "abc")
    rows = [
        (n, article if n < 5 else generate_text(n, 30), "en", "site") for n in range(40)
    ]
    docs = make_documents(spark, rows).withColumn("n_chars", F.lit(0))
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, "unused")
    assert bag(docs, "doc_id", "text") == bag(row[:2] for row in [rows[0], *rows[5:]])


def test_max_languages_is_configurable(spark, configure):
    configure(corpus_pipeline.MAX_LANGUAGES_CONFIG_KEY, 2)
    with pytest.raises(ValueError, match="max_languages, which is 2"):
        corpus_pipeline.keep_known_languages(
            spark, make_documents(spark, EDGE_CASE_ROWS), "unused"
        )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("language_id", [9005, 9006, 9006, 9006, None]),
        ("line_dedup", [row[0] for row in EDGE_CASE_ROWS[:-1]]),
        ("simhash_near_dedup", [9001, 9004, 9005, 9006, 9006, None]),
        ("decontamination", [row[0] for row in EDGE_CASE_ROWS[:-1]]),
    ],
)
def test_stage_handles_edge_case_rows_without_upstream_cleaning(
    spark, tmp_path, name, ids
):
    docs = write_input(spark, tmp_path, EDGE_CASE_ROWS[:-1])
    output = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path / "in"))
    assert output.dtypes == docs.dtypes and bag(output, "doc_id") == bag(
        (doc_id,) for doc_id in ids
    )


def test_mix_includes_edge_case_rows_only_if_they_contain_words(spark):
    mix = corpus_pipeline.mix_sources(
        spark, make_documents(spark, EDGE_CASE_ROWS), "unused"
    )
    copies = bag(mix, "doc_id", "source")
    assert copies[9006, None] == 3
    assert {doc_id for doc_id, _ in copies}.isdisjoint(range(9001, 9004))
