"""Streaming aggregations for proficiency by region and the score histogram."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlake.analytics import links
from examlake.analytics.distributions import SCORE_BINS
from examlake.ingest.parsing import parse_numbers
from examlake.operators.sizing import is_small, shuffle_partitions
from examlake.schema import RAW_RESULTS, SCORE
from examlake.session import materialize
from examlake.sources.tables import Tables
from examlake.streaming.feed import Feed


@contextmanager
def score_regions(model: Tables) -> Iterator[DataFrame]:
    """Yield a `co_nota` to `regiao` lookup, built once per stream by joining four static tables.

    If too large to broadcast, the lookup is partitioned and sorted by `co_nota` and cached, so each
    micro-batch shuffles only its own rows.
    """
    student_regions = links.join_dimensions(
        model, "estudante", links.STATE_JOIN_PATH
    ).select("co_nota", "regiao")
    if is_small(student_regions):
        yield materialize(student_regions, "score-regions")
        return
    num_partitions = shuffle_partitions(student_regions)
    regions = (
        student_regions.repartition(num_partitions, "co_nota")
        .sortWithinPartitions("co_nota")
        .persist()
    )
    try:
        regions.count()
        yield regions
    finally:
        regions.unpersist()


def start_proficiency_by_region(
    spark: SparkSession, feed: Feed, output_dir: str, regions: DataFrame
) -> StreamingQuery:
    """Start a query that incrementally updates `proficiency_by_region` from new `notas` rows."""
    scores = (
        feed.read(spark, SCORE.ddl)
        .join(regions, "co_nota")
        .selectExpr(
            "regiao",
            "1L AS total",
            "bigint(proficiencia IS NOT NULL) AS scored",
            "proficiencia AS mean_proficiencia",
        )
    )

    def merge_region_stats(partial_stats: DataFrame) -> DataFrame:
        return partial_stats.groupBy("regiao").agg(
            F.expr("sum(total) AS total"),
            F.expr("sum(scored) AS scored"),
            F.expr(
                "try_divide(sum(scored * mean_proficiencia), sum(scored)) AS mean_proficiencia"
            ),
        )

    return feed.keep_reduced(
        scores, merge_region_stats, output_dir, "proficiency_by_region"
    )


def start_score_histogram(
    spark: SparkSession, feed: Feed, output_dir: str
) -> StreamingQuery:
    """Start a query that updates `score_histogram`, per exam year and bin, from new raw results."""
    binned_scores = (
        parse_numbers(feed.read(spark, RAW_RESULTS.ddl), RAW_RESULTS)
        .withColumn("bin_low", SCORE_BINS.lower_edge(F.col("nt_ger")))
        .selectExpr("nu_ano", "bin_low", "1L AS total")
    )

    def sum_bin_counts(counts: DataFrame) -> DataFrame:
        in_range_counts = counts.where("bin_low IS NOT NULL")
        return in_range_counts.groupBy("nu_ano", "bin_low").agg(
            F.expr("sum(total) AS total")
        )

    return feed.keep_reduced(
        binned_scores, sum_bin_counts, output_dir, "score_histogram"
    )
