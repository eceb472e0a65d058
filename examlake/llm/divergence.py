"""Measure vocabulary divergence between the sources of each language.

For each source, and each language overall, the V vocabulary terms get an add-one smoothed
probability scaled by 10**9: `1 + floor(10**9 * (count + 1) / (N + V))`, where N is that source's or
language's total count of vocabulary terms. Probabilities `p` and `q` add `floor((p - q)**2 / q)` to
the chi-squared divergence. Integer arithmetic makes the result independent of summation order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.llm.terms import count_frequent_terms, count_terms
from examlake.operators.joins import join_dimension
from examlake.session import materialize, shuffles_released

MIN_DOCUMENTS = 3
TOP_TERMS = 200
TILE_SOURCES = 128
TILE_CELLS = 1 << 19

_SCALE = 10**9
_GROUP_KEYS = ["lang", "group"]


def smoothed_probability(count: str, total: str) -> Column:
    """Return the scaled probability from SQL expressions for count and N + V, exact at any count."""
    decimal_expr = f"CAST({count} + 1 AS DECIMAL(20)) * {_SCALE} div ({total})"
    bigint_expr = f"({count} + 1L) * {_SCALE} div ({total})"
    return F.expr(
        f"1 + IF({count} < {2**63 // _SCALE - 1}, {bigint_expr}, {decimal_expr})"
    )


def _with_group_totals(
    groups: DataFrame, vocabulary: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add the vocabulary size (`terms`) and the N + V totals for the group and its language."""
    lang_totals = vocabulary.groupBy("lang").agg(
        F.expr("count(*) AS v"), F.expr("sum(occurrences) AS n")
    )
    group_totals = counts.groupBy(*_GROUP_KEYS).agg(F.expr("sum(count) AS own"))
    return (
        groups.join(lang_totals, "lang", "left")
        .join(group_totals, _GROUP_KEYS, "left")
        .fillna(0)
        .selectExpr(
            *groups.columns, "v AS terms", "own + v AS total", "n + v AS lang_total"
        )
    )


def _tile_sums(tile: pa.Table) -> pa.Table:
    """Compute one term bucket's partial divergence for each pair of sources from two blocks.

    A row with a null term holds the source's default probability for unseen terms. Bucket 0 adds a
    baseline with all V terms unseen in both sources, and each bucket corrects it for its own terms.
    """
    sources = tile.filter(tile["term"].is_null()).sort_by("group")
    observed = tile.filter(tile["term"].is_valid())
    metadata = sources.slice(0, 1).drop_columns("lang")
    (metadata,) = metadata.to_pylist()
    groups, blocks, default_probs = (
        sources[name].to_numpy() for name in ("group", "block", "share")
    )
    terms = observed["term"].combine_chunks().dictionary_encode()
    probs = default_probs[:, None].repeat(len(terms.dictionary), axis=1)
    probs[groups.searchsorted(observed["group"].to_numpy()), terms.indices] = observed[
        "share"
    ].to_numpy()
    baseline_weight = metadata["terms"] * (metadata["bucket"] == 0) - probs.shape[1]

    labels = groups if metadata["first"] == metadata["second"] else blocks
    left, right = np.nonzero(labels[:, None] != labels)
    values = baseline_weight * (
        (default_probs[left] - default_probs[right]) ** 2 // default_probs[right]
    )
    for i, p in enumerate(probs):
        q = probs[labels != labels[i]]
        values[left == i] += ((p - q) ** 2 // q).sum(axis=1)
    lang = pa.repeat(sources["lang"][0], len(left))
    return pa.table(
        {"lang": lang, "group": groups[left], "other": groups[right], "value": values}
    )


def _pairwise_divergences(
    groups: DataFrame, term_probs: DataFrame, tile_sources: int, tile_cells: int
) -> DataFrame:
    """Return `lang, source, item, value` for every ordered pair of sources within a language.

    The source-term matrix is partitioned into tiles of two source blocks and one term bucket.
    Each tile is aggregated as a matrix, which avoids generating a row per term and source pair.
    """
    columns = (*_GROUP_KEYS, "sources", "terms", "term", "share")
    default_prob = smoothed_probability("0", "greatest(total, 1)")
    defaults = groups.withColumns(
        {"term": F.lit(None).cast("binary"), "share": default_prob}
    )
    buckets = f"terms * least(sources, {2 * tile_sources}) div {tile_cells} + 1"
    divergences = (
        term_probs.selectExpr(*columns, f"pmod(xxhash64(term), {buckets}) AS bucket")
        .union(defaults.selectExpr(*columns, f"explode(sequence(0, {buckets} - 1))"))
        .withColumn("block", F.expr(f"group div {tile_sources}"))
        .withColumn(
            "with", F.expr(f"explode(sequence(0, (sources - 1) div {tile_sources}))")
        )
        .selectExpr(
            "* EXCEPT (sources, with)",
            "least(block, with) AS first",
            "greatest(block, with) AS second",
        )
        .groupBy("lang", "first", "second", "bucket")
        .applyInArrow(_tile_sums, "lang string, group int, other int, value long")
        .groupBy(*_GROUP_KEYS, "other")
        .agg(F.expr("sum(value) AS value"))
    )
    source_names = groups.select(*_GROUP_KEYS, "source")
    other_names = groups.selectExpr("lang", "group AS other", "source AS item")
    with_source = join_dimension(divergences, source_names, _GROUP_KEYS, spread_by=None)
    return join_dimension(with_source, other_names, ["lang", "other"], spread_by=None)


def _score_overrepresented_terms(term_probs: DataFrame) -> DataFrame:
    """Return `lang, source, item, value` for terms more likely in a source than in its language."""
    return (
        term_probs.withColumn("q", smoothed_probability("occurrences", "lang_total"))
        .where("share > q")
        .selectExpr(
            "lang",
            "source",
            "string(term) AS item",
            "(share - q) * (share - q) div q AS value",
        )
    )


def _rank_values(scores: DataFrame, part: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(window).alias("rank")
    return scores.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", rank
    )


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    tile_sources: int = TILE_SOURCES,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return a per-source divergence report with columns `lang, source, part, item, value, rank`.

    A language's vocabulary is the terms found in at least `min_documents` of its documents. In part
    `pair`, `item` is another source of the language and `value` is the divergence from it over the
    vocabulary. In part `term`, `item` is one of the source's `top_terms` most overrepresented terms
    relative to the language. Rows are ranked by descending value, then by the item's UTF-8 bytes.

    A null `text`, `lang` or `source` is treated as empty. Duplicate rows count as separate
    documents. A source with no vocabulary terms still gets pair rows, with value 0 if the whole
    vocabulary is empty. Texts and terms are never truncated, other columns are ignored, and empty
    input returns no rows. `tile_sources` and `tile_cells` limit the matrix size per task and affect
    only the query plan.
    """
    if min(min_documents, tile_sources, tile_cells) < 1:
        raise ValueError(
            "min_documents, tile_sources and tile_cells must each be at least 1."
        )
    texts = docs.selectExpr(
        "coalesce(string(lang), '') AS lang",
        "coalesce(string(source), '') AS source",
        "text",
    )
    indexed_sources = (
        texts.select("lang", "source")
        .distinct()
        .withColumn(
            "group", F.expr("row_number() OVER (PARTITION BY lang ORDER BY source) - 1")
        )
        .withColumn("sources", F.expr("count(*) OVER (PARTITION BY lang)"))
    )
    with shuffles_released(docs.sparkSession):
        groups = materialize(indexed_sources, "sources")
        with_partition_id = texts.withColumn("task", F.spark_partition_id())
        raw_counts = count_terms(
            join_dimension(
                with_partition_id, groups, ["lang", "source"], spread_by="task"
            )
        )
        vocabulary, counts = count_frequent_terms(raw_counts, min_documents)
        groups = materialize(
            _with_group_totals(groups, vocabulary, counts), "source-sizes"
        )
    with_totals = join_dimension(counts, groups, _GROUP_KEYS, spread_by="term")
    term_probs = with_totals.withColumn("share", smoothed_probability("count", "total"))
    pairs = _rank_values(
        _pairwise_divergences(groups, term_probs, tile_sources, tile_cells), "pair"
    )
    return pairs.union(
        _rank_values(_score_overrepresented_terms(term_probs), "term").where(
            F.col("rank") <= top_terms
        )
    )
