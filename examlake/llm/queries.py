"""Queries that run each operator with its production parameters on the tables in a directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars) and, where needed, `labels`
(doc_id, quality), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings`
(vec_id, embedding, label). The queries return reports; call the operators directly for cleaned text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm import (
    decontamination,
    divergence,
    language,
    lines,
    mixing,
    negatives,
    neighbours,
    pii,
    quality,
    simhash,
    substrings,
    suffixes,
    templates,
)
from examlake.llm.documents import WORD
from examlake.llm.identifiers import KINDS
from examlake.operators.sizing import ensure_parallelism
from examlake.session import materialize
from examlake.sources.store import open_tables

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_EVERY = 50


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(open_tables(spark, data_dir)["documents"], "doc_id")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _digest(values: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, values), 256)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's calibrated quality score, holding out 20% for evaluation."""
    held_out = _in_fold(0, 5)
    statistics = quality.add_text_statistics(_load_documents(spark, data_dir)).select(
        "doc_id", "statistics"
    )
    docs_with_stats = materialize(statistics, "statistics")
    labels = open_tables(spark, data_dir)["labels"]
    model = quality.fit_quality_model(docs_with_stats, labels.where(~held_out))
    return quality.score_quality(docs_with_stats, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated within a source and count the lines removed from each document."""
    return lines.remove_boilerplate_lines(_load_documents(spark, data_dir)).select(
        "doc_id", "source", "text", "n_lines", "n_lines_removed"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    remaining_words = F.regexp_extract_all("text", F.lit(WORD), 0)
    return substrings.remove_repeated_spans(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        _digest(remaining_words, " ").alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = simhash.near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", hex_fingerprint)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    benchmark = open_tables(spark, data_dir)["benchmark"]

    def summarise_items(items: Column) -> Column:
        digest = _digest(F.sort_array(items.cast("array<string>")), ",")
        return F.struct(
            F.size(items).cast("long").alias("n_items"), digest.alias("items_sha256")
        )

    docs = _load_documents(spark, data_dir)
    report = decontamination.contamination_report(
        docs, benchmark, describe_items=summarise_items
    )
    return report.select("doc_id", "n_words", "n_hit", "items.*", "contaminated")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the standard-format matches."""
    docs = _load_documents(spark, data_dir)
    tagger = pii.train_tagger(pii.label_by_patterns(docs))
    standard_spans = F.filter("spans", lambda span: span.standard)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(standard_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return pii.find_pii(docs, tagger).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        _digest(format_spans(standard_spans), ",").alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every vector whose id is divisible by 50."""
    vectors = open_tables(spark, data_dir)["embeddings"]
    return neighbours.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = ensure_parallelism(open_tables(spark, data_dir)["pages"], "page_id")
    return templates.extract_main_text(pages).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_subtrees",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    return mixing.plan_mix(_load_documents(spark, data_dir), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(
    spark: SparkSession, data_dir: str, max_languages: int = language.MAX_LANGUAGES
) -> DataFrame:
    """Predict each document's primary language, holding out 25% for evaluation."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = language.fit_language_model(docs.where(~held_out), max_languages)
    return language.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of five positives, per vector with an id divisible by 50."""
    vectors = open_tables(spark, data_dir)["embeddings"]
    index = negatives.build_multi_index(vectors, F.col("vec_id") % QUERY_EVERY == 0)
    return negatives.mine_hard_negatives(index)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report term divergence between sources in the same language, and their distinctive terms."""
    return divergence.audit_sources(_load_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long duplicate substrings, and hash the remaining bytes."""
    return suffixes.remove_repeated_bytes(_load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
