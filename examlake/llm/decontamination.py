"""Find and remove benchmark passages in training documents, using only built-in Spark functions.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lower-cased, so that matching ignores ASCII case, punctuation and spacing. A window is an n-gram of
`width` consecutive words from a benchmark item, or all the words of a shorter item.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.documents import (
    bind_once,
    content_key,
    document_key,
    join_lookup,
    merge_spans,
)
from examlake.operators.joins import join_dimension
from examlake.operators.summaries import union_all
from examlake.session import materialize

NGRAM_SIZE = 10
MAX_BROADCAST_BYTES = 64 << 20

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Estimated broadcast overhead per row and per word, excluding the text itself.
_ROW_BYTES, _WORD_BYTES = 112, 16
_BUNDLE = 1 << 16
_REPORT_COLUMNS = ("n_words", "n_hit", "hit_spans", "items", "contaminated")

ItemsFormatter = Callable[[Column], Column]


def _tokenize(text: Column | str) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def benchmark_windows(benchmark: DataFrame, width: int = NGRAM_SIZE) -> DataFrame:
    """Return each distinct `window` in a table of `item_id, text`, with the `items` containing it.

    Items without words produce no windows. Items with a null id produce windows but are omitted
    from `items`.
    """
    if width < 1:
        raise ValueError(f"A window needs at least one word, not {width}.")
    last_start = F.greatest(F.size("words") - width + 1, F.lit(1))
    return (
        benchmark.select("item_id", _tokenize("text").alias("words"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(F.slice("words", "start", width).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
        .where(F.size("window") > 0)
    )


def _materialize_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Materialize the benchmark windows with `holders`, a fixed-size key for each item list."""
    items_key = content_key(F.to_json(F.sort_array("items")))
    windows = benchmark_windows(benchmark, width).withColumn("holders", items_key)
    return materialize(windows, "benchmark-windows")


def _split_for_broadcast(
    windows: DataFrame, max_broadcast_bytes: int
) -> list[DataFrame]:
    """Add a `hash` to the windows and split them by it into buckets small enough to broadcast."""
    text_bytes = F.octet_length(F.array_join("window", ""))
    row_bytes = text_bytes + _WORD_BYTES * F.size("window") + _ROW_BYTES
    num_buckets = (
        1 + (windows.agg(F.sum(row_bytes)).first()[0] or 0) // max_broadcast_bytes
    )
    hashed = windows.select("window", "holders", F.xxhash64("window").alias("hash"))
    return [
        hashed.where(F.pmod("hash", num_buckets) == bucket)
        for bucket in range(num_buckets)
    ]


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return `key, start, end, holders` for every occurrence of a window in a document.

    Each document also gets a sentinel row with `start` -1, so the same scan yields all `n_words`.
    """
    length = F.size("window")
    # Prefilter on the first word: most words start no window, and the rest determine which n-gram
    # lengths to hash.
    prefixes = windows.select(
        F.xxhash64(F.get("window", 0)).alias("head"), length.alias("length")
    )
    # The empty sentinel word prepended to each text matches an empty window that has no items.
    empty = F.array().cast("array<string>")
    single_row = docs.sparkSession.range(1)
    prefixes = prefixes.distinct().union(
        single_row.select(F.xxhash64(F.lit("")), F.lit(0))
    )
    windows = windows.union(single_row.select(empty, F.lit(None), F.xxhash64(empty)))
    # Avoid an equality predicate on the words, which Spark would add to the hash join key.
    is_match = F.array_contains(F.array("window"), F.col("gram")) & (
        length == F.col("length")
    )
    words = F.array_prepend(_tokenize(F.coalesce("text", F.lit(""))), "")
    return (
        docs.select(document_key().alias("key"), words.alias("words"))
        # An outer explode avoids the inferred empty-array filter, which would tokenize texts twice.
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .join(F.broadcast(prefixes), F.xxhash64("word") == F.col("head"))
        .where("length > 0 OR place = 0")
        .selectExpr(
            "*",
            "slice(words, place + 1, length) AS gram",
            "size(words) - 1L AS n_words",
        )
        .join(F.broadcast(windows), (F.xxhash64("gram") == F.col("hash")) & is_match)
        .selectExpr(
            "key",
            "n_words",
            "place - 1 AS start",
            "place - 1 + length AS end",
            "holders",
        )
    )


def _scan(docs: DataFrame, windows: DataFrame, max_broadcast_bytes: int) -> DataFrame:
    """Find all `_occurrences`, materializing per bucket so that only one is broadcast at a time."""
    *earlier, last = (
        _occurrences(docs, bucket)
        for bucket in _split_for_broadcast(windows, max_broadcast_bytes)
    )
    return union_all(
        [*(materialize(scan.where("start >= 0"), "hits") for scan in earlier), last]
    )


def _hit_spans() -> Column:
    """Build an aggregate that merges a document's occurrences into contiguous word spans."""
    covered = F.collect_set(F.expr("IF(start >= 0, sequence(start, end - 1), NULL)"))
    positions = F.sort_array(F.array_distinct(F.flatten(covered)))
    spans = F.transform(
        positions, lambda pos: F.struct(pos.alias("start"), (pos + 1).alias("end"))
    )
    return merge_spans(spans, lambda previous, current: previous.end == current.start)


def _resolve_matched_items(
    report: DataFrame, windows: DataFrame, describe_items: ItemsFormatter
) -> DataFrame:
    """Resolve each distinct `combination` of matched item lists to its formatted `items`."""
    item_lists = windows.select("holders", "items").dropDuplicates(["holders"])
    combinations = (
        report.select("combination", "holders")
        .dropDuplicates(["combination"])
        .withColumn("holders", F.explode_outer("holders"))
    )
    joined = join_dimension(
        combinations,
        item_lists,
        "holders",
        "left",
        spread_by="combination",
        may_broadcast=False,
    )
    items = describe_items(F.sort_array(F.collect_set("item"))).alias("items")
    return (
        joined.withColumn("item", F.explode_outer("items"))
        .groupBy("combination")
        .agg(items)
    )


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    max_broadcast_bytes: int,
    describe_items: ItemsFormatter,
) -> DataFrame:
    """Compute the `_REPORT_COLUMNS` and number of `copies` for each distinct `key`.

    Thousands of items can share a window, so item lists are not built per document.
    """
    windows = _materialize_windows(benchmark, width)
    per_document = (
        _scan(docs, windows, max_broadcast_bytes)
        .groupBy("key", "n_words")
        .agg(
            F.expr("count_if(start < 0) AS copies"),
            _hit_spans().alias("hit_spans"),
            F.expr("sort_array(collect_set(holders)) AS holders"),
        )
        .withColumn("combination", content_key(F.to_json("holders")))
    )
    report = materialize(per_document, "contamination")
    items = _resolve_matched_items(report, windows, describe_items)
    return join_dimension(
        report.drop("holders"),
        items,
        "combination",
        spread_by="key",
        may_broadcast=False,
    ).selectExpr(
        "* EXCEPT (combination)",
        "aggregate(hit_spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
        "size(hit_spans) > 0 AS contaminated",
    )


def _join_hits(
    docs: DataFrame, hits: DataFrame, **options: bool
) -> tuple[DataFrame, Column]:
    # Salt by partition id: only duplicate rows share a key, and nothing else distinguishes them.
    return join_lookup(
        docs, document_key(), hits, spread_by=F.spark_partition_id(), **options
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    describe_items: ItemsFormatter = lambda ids: ids,
) -> DataFrame:
    """Return the `doc_id` and benchmark overlap of every row of `docs`.

    The report has `n_words`; `n_hit`, the number of words covered by a matching window; `hit_spans`,
    those words as zero-based `start, end` spans; `items`; and `contaminated`. `items` is the result
    of `describe_items` on the sorted ids of the matched items. It runs once per distinct list,
    before the join to the documents, so pass a count or a digest if many items share a phrase.

    Null and empty texts have no words and are clean, as are all texts if the benchmark is empty.
    Rows with a duplicate or null id are each evaluated on their own text.

    The windows are broadcast as a hash set and each hit is verified word for word, so the texts
    are tokenized once and never shuffled. If the windows exceed `max_broadcast_bytes`, they are
    split into buckets and the documents are scanned once per bucket.

    Texts are never truncated, and empty input returns no rows. Other columns are ignored.
    """
    return (
        _compute_contamination(
            docs, benchmark, width, max_broadcast_bytes, describe_items
        )
        .withColumn("first", F.expr(f"explode(sequence(0, copies - 1, {_BUNDLE}))"))
        .withColumn(
            "copy", F.expr(f"explode(sequence(1, least(copies - first, {_BUNDLE})))")
        )
        .selectExpr("key.id AS doc_id", *_REPORT_COLUMNS)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    describe_items: ItemsFormatter = lambda ids: ids,
) -> DataFrame:
    """Add the `contamination_report` columns to every row of `docs`, using a shuffle join.

    Existing columns are preserved unless a report column has the same name.
    """
    report = _compute_contamination(
        docs, benchmark, width, max_broadcast_bytes, describe_items
    )
    joined, hit = _join_hits(docs, report, may_broadcast=False)
    return joined.withColumns({name: hit[name] for name in _REPORT_COLUMNS}).drop(hit)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that `contamination_report` flags, leaving the rest unchanged."""
    hits = _scan(
        docs, _materialize_windows(benchmark, width), max_broadcast_bytes
    ).where("start >= 0")
    contaminated_keys = materialize(hits.groupBy("key").count(), "contaminated")
    joined, hit = _join_hits(docs, contaminated_keys)
    return joined.where(hit.isNull()).drop(hit)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the words that `contamination_report` flags from `text`, keeping every row of `docs`.

    Each word is removed with its trailing punctuation and whitespace; all other text is unchanged.
    """
    hits = _scan(
        docs, _materialize_windows(benchmark, width), max_broadcast_bytes
    ).where("start >= 0")
    spans = materialize(
        hits.groupBy("key").agg(_hit_spans().alias("spans")), "hit-spans"
    )
    joined, hit = _join_hits(docs, spans)

    def concat_clean_tokens(tokens: Column) -> Column:
        starts = F.array_prepend(hit.spans["end"], 0)
        ends = F.array_append(hit.spans["start"], F.size(tokens))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    prefix = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    clean_text = F.when(
        hit.isNotNull(), F.concat(prefix, bind_once(tokens, concat_clean_tokens))
    )
    return joined.withColumn("text", clean_text.otherwise(F.col("text"))).drop(hit)
