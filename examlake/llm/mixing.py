"""Mix sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the expected number of copies of each of its documents.
The integer part is assigned deterministically. The fractional parts are rounded pairwise: two
documents randomly exchange probability, preserving their expected word count, until one reaches
0 or 1. The other is then paired with the next document. This preserves each document's expected
number of copies and, unlike independent sampling, keeps each source within half a document of
its target.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.documents import document_key, join_lookup, word_count
from examlake.operators.joins import join_dimension
from examlake.operators.ordering import sort_and_number
from examlake.session import materialize

# Weights by source name, or a sequence assigned round-robin to the sources sorted by name.
Weights = Mapping[str | None, float] | Sequence[float]

MAX_REPEATS = 3
FAN_IN = 1024

_PROBABILITY_TOLERANCE = 1e-12
_BATCH_ROWS = 10_000
_IS_UNDECIDED = "chance > 0 AND chance < 1"


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    source_col = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source_col.eqNullSafe(source), float(w))
            for source, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    numbered = sort_and_number(sources, [source_col.asc_nulls_last()], "place")
    idx = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([*map(float, weights)]), idx)
    ).drop("place")


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    """Return `documents, source_size, target` for each `origin`.

    Uses water-filling: each source gets `level` words per unit of weight, up to its cap, and the
    level rises until no further source is capped. There may be many sources, so only aggregates
    are collected to the driver.
    """
    totals = sizes.groupBy("origin").agg(
        F.expr("sum(rows) AS documents"), F.expr("sum(rows * size) AS source_size")
    )
    sources = materialize(_with_weight(totals, weights), "sources")
    cap = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        capped = F.col("weight") * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, cap)),
            F.sum(F.when(~capped, F.col("weight"))),
        ).first()
        next_level = (
            (total_words * budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn("target", F.least(F.col("weight") * level, cap)).drop(
        "weight"
    )


def _pivot_pair(left: dict, right: dict, random_value: float) -> None:
    """Transfer expected words between two documents, in place, until one's `chance` is 0 or 1."""
    gain = min((1 - left["chance"]) * left["size"], right["chance"] * right["size"])
    loss = min(left["chance"] * left["size"], (1 - right["chance"]) * right["size"])
    delta = gain if random_value * (gain + loss) < loss else -loss
    for row, word_delta in ((left, delta), (right, -delta)):
        prob = row["chance"] + word_delta / row["size"]
        row["chance"] = (
            prob
            if _PROBABILITY_TOLERANCE < prob < 1 - _PROBABILITY_TOLERANCE
            else float(round(prob))
        )


def pivotal_sample(rows: Iterable[dict], level: int) -> Iterator[dict]:
    """Round each row's `chance` to 0 or 1, leaving at most one row undecided.

    The RNG is seeded from `level` and the `ticket` of the first undecided row.
    """
    pending = rng = None
    for row in rows:
        if not 0 < row["chance"] < 1:
            yield row
        elif pending is None:
            pending = row
        else:
            rng = rng or random.Random(f"{level}/{pending['ticket']}")
            _pivot_pair(pending, row, rng.random())
            pair, pending = (pending, row), None
            for candidate in pair:
                if 0 < candidate["chance"] < 1:
                    pending = candidate
                else:
                    yield candidate
    if pending is not None:
        yield pending


def _sample_within_nodes(df: DataFrame, level: int) -> DataFrame:
    """Run pivotal sampling within each node of one tree level. Tasks hold one batch at a time."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schemas = []

        def iter_rows() -> Iterator[dict]:
            for batch in batches:
                schemas[:] = [batch.schema]
                yield from batch.to_pylist()

        nodes = groupby(iter_rows(), lambda row: (row["origin"], row["node"]))
        sampled = (
            row for _, node_rows in nodes for row in pivotal_sample(node_rows, level)
        )
        while chunk := list(islice(sampled, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schemas[0])

    sorted_df = (
        df.repartition("origin", "node")
        .sortWithinPartitions("origin", "node", "ticket", "key", "chance")
        .withColumn("rows", F.explode(F.array_repeat(F.lit(1), "rows")))
    )
    return materialize(
        sorted_df.mapInArrow(sample_partition, df.schema), f"pivots-{level}"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the number of copies of each row of `docs`, which must also have a `source` column.

    `budget` times the total word count is allocated to the sources by `weights`. With a mapping,
    unlisted sources get weight 0; a sequence is assigned round-robin to the sources in code point
    order, nulls last. Each source is capped at `max_repeats` times its size, and any excess is
    redistributed to the others.

    Returns `doc_id, source, size, source_size, target, copies, taken` and `key` for each row.
    Rows without words get no copies. Rows with a null source form one source, and rows with a null
    or duplicate id count like any other. The result depends on `seed`, but not on partitioning.

    Documents are hashed into leaves of about `fan_in` rows, regardless of source size. A node's
    remaining undecided document is passed to its parent; the one left at the root is rounded.

    Texts are never truncated, and empty input returns no rows. Other columns are ignored,
    regardless of their names.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or budget < 0 or max_repeats < 1 or fan_in < 2:
        raise ValueError(
            "Need weights and a budget of 0 or more, a repeat, and a fan-in of two."
        )
    word_counts = docs.select(
        document_key().alias("key"),
        F.struct("source").alias("origin"),
        word_count("text").alias("size"),
    )
    sizes = materialize(
        word_counts.groupBy(*word_counts.columns).agg(F.count("*").alias("rows")),
        "sizes",
    )
    targets = _compute_source_targets(sizes, weights, budget, max_repeats)
    num_leaves = F.ceil(F.col("documents") / fan_in)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    chunk_hash = F.xxhash64(F.lit(seed), "key", "first")
    # Duplicate rows are shuffled as counts, split into chunks that are spread across leaves.
    chunks = join_dimension(sizes, targets, "origin", spread_by="key").withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(fan_in)))
    )
    pending = chunks.select(
        F.expr(f"int(least(rows - first, {fan_in:d})) AS rows"),
        "key",
        "origin",
        "size",
        "source_size",
        "target",
        F.floor(rate).alias("whole"),
        (rate - F.floor(rate)).alias("chance"),
        chunk_hash.alias("ticket"),
        F.pmod(chunk_hash, num_leaves).alias("node"),
    )

    level_results = []
    num_nodes = targets.agg(F.max(num_leaves)).first()[0] or 1
    while num_nodes > 1:
        sampled = _sample_within_nodes(pending, len(level_results))
        level_results.append(sampled.where(f"NOT ({_IS_UNDECIDED})"))
        pending = sampled.where(_IS_UNDECIDED).withColumn(
            "node", F.expr(f"node DIV {fan_in}")
        )
        num_nodes = -(-num_nodes // fan_in)
    level_results.append(_sample_within_nodes(pending, len(level_results)))

    copies = F.col("whole") + F.round("chance").cast("long")
    return reduce(DataFrame.unionByName, level_results).select(
        F.col("key.id").alias("doc_id"),
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to a `plan_mix` plan, numbering `copy` from 1.

    Rows with the same id, text and source are deduplicated, and their copy counts are summed.
    """

    def source_scoped_key(doc_key: Column) -> Column:
        return F.struct(doc_key.alias("document"), "source")

    join_key = source_scoped_key(document_key())
    copy_counts = (
        plan.where("copies > 0")
        .groupBy(source_scoped_key(F.col("key")).alias("key"))
        .agg(F.sum("copies").alias("copies"))
    )
    joined, lookup = join_lookup(docs, join_key, copy_counts, "inner", once=True)
    return joined.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), lookup.copies))
    ).drop(lookup)
