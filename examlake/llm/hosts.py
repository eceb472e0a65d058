"""Count on how many of a site's pages each part occurs. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.documents import join_lookup
from examlake.operators.joins import join_dimension
from examlake.operators.sizing import broadcast_limit
from examlake.session import ObservedMetrics, materialize


def _host_key(host: Column) -> Column:
    """A join key under which null is a host like any other."""
    return F.struct(host.alias("host"))


def find_recurring_parts(pages: DataFrame, identity: str | None = None) -> DataFrame:
    """`host, part, pages, host_pages, ratio` for the parts on several pages of a host.

    `pages` has a `host` and the bigint hashes of its `parts`, of which nulls and repeats are
    ignored. Pages that agree in the column `identity`, if one is named, count as one.

    Only hashes are shuffled, already counted per task and keyed by host and part together, so
    neither a large host nor a common part gathers in one task.
    """
    # Every page also counts for the null part, which gives the host's total in the same pass.
    parts = F.array_union("parts", F.array(F.lit(None).cast("long")))
    count = F.count_distinct(identity) if identity else F.count("*")
    counts = materialize(
        pages.withColumn("part", F.explode(parts))
        .groupBy("host", "part")
        .agg(count.alias("pages"))
        .where("pages > 1")
        .select(_host_key(F.col("host")).alias("key"), "part", "pages"),
        "part-counts",
    )
    totals = counts.where("part IS NULL").selectExpr("key", "pages AS host_pages")
    shared = join_dimension(
        counts.where("part IS NOT NULL"), totals, "key", spread_by="part"
    )
    return shared.selectExpr(
        "key.host", "part", "pages", "host_pages", "pages / host_pages AS ratio"
    )


def join_host_parts(
    rows: DataFrame, host: Column, parts: DataFrame, spread_by: Column
) -> tuple[DataFrame, Column]:
    """Give each row its host's sorted `parts`, as `look_up` does, splitting large hosts.

    If only parts above some ratio are listed, a host has fewer of them than its mean number of
    parts per page divided by that ratio. The list therefore doesn't grow with the host.
    """
    lists = parts.groupBy(_host_key(F.col("host")).alias("key")).agg(
        F.sort_array(F.collect_list("part")).alias("parts")
    )
    # Many hosts share their parts, so the files of these lists can hide most of their size.
    gauge = ObservedMetrics(
        "coalesce(sum(8 * size(parts) + length(string(key)) + 64), 0) AS bytes"
    )
    stored = materialize(lists, "host-parts", gauge)
    fits = gauge.read(stored)["bytes"] <= broadcast_limit(stored)
    return join_lookup(
        rows, _host_key(host), stored, spread_by=spread_by, may_broadcast=fits
    )
