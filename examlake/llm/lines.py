"""Remove the lines that a site repeats on many of its pages. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.llm.documents import bind_once, with_fields
from examlake.llm.hosts import join_host_parts, find_recurring_parts

MAX_RATIO = 0.05

# What may surround a line without making it another: spaces, tabs, returns and no-break spaces.
_PADDING = " \t\r\u00a0"


def _line_hash(line: Column) -> Column:
    """Identifies a line, whatever its padding; null for a blank one."""
    return bind_once(
        F.btrim(line, F.lit(_PADDING)),
        lambda bare: F.when(bare != "", F.xxhash64(bare)),
    )


def _sorted_array_contains(value: Column, ascending: Column) -> Column:
    """Binary search, since a long page on a host of long pages would make a scan quadratic."""
    steps = F.sequence(F.floor(F.log2(F.size(ascending))), F.lit(0), F.lit(-1))

    def advance(at: Column, step: Column) -> Column:
        further = at + F.pow(2, step).cast("int")
        return F.when(F.get(ascending, further) <= value, further).otherwise(at)

    nearest = F.get(ascending, F.aggregate(steps, F.lit(0), advance))
    return F.coalesce(nearest == value, F.lit(False))


def boilerplate_lines(
    docs: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO
) -> DataFrame:
    """Per value of the column `host`, the lines that stand on more than `max_ratio` of its pages.

    Returns `host, part, pages, host_pages, ratio`, where `part` is the line's hash. A line on a
    single page isn't repeated, however small its host. A page counts a line once, and rows with the
    same lines are one page, so copies of an article never make it boilerplate. Rows without a host
    form one host.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError(f"max_ratio must be above 0 and at most 1, not {max_ratio}.")
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _line_hash)
    pages = docs.select(
        F.col(host).alias("host"), F.array_compact(lines).alias("parts")
    )
    return find_recurring_parts(pages.distinct()).where(F.col("ratio") > max_ratio)


def remove_boilerplate_lines(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    counts: bool = True,
) -> DataFrame:
    """Every row of `docs`, with its host's `boilerplate_lines` cut from `text`.

    With `counts`, adds `n_lines` and `n_lines_removed`. The other lines, blank ones too, keep their
    order and their white space. A line exactly at the ratio stays. A text of nothing but
    boilerplate becomes empty. A null text stays null and has no lines; an empty one has one.

    Texts of any length are read whole, and an empty table gives no rows. Other columns stay, unless
    an output has their name.
    """
    boilerplate = boilerplate_lines(docs, host, max_ratio)
    rows, found = join_host_parts(
        docs, F.col(host), boilerplate, F.xxhash64("doc_id", "text")
    )

    def is_content(line: Column) -> Column:
        return ~bind_once(
            _line_hash(line), lambda own: _sorted_array_contains(own, found.parts)
        )

    def outcome(lines: Column, kept: Column) -> Column:
        before, after = (
            F.coalesce(F.array_size(x), F.lit(0)).cast("long") for x in (lines, kept)
        )
        return F.struct(
            F.array_join(kept, "\n").alias("text"),
            before.alias("n_lines"),
            (before - after).alias("n_lines_removed"),
        )

    def cleaned(lines: Column) -> Column:
        return bind_once(F.filter(lines, is_content), lambda kept: outcome(lines, kept))

    result = bind_once(F.split("text", "\n"), cleaned)
    rows = with_fields(rows, result) if counts else rows.withColumn("text", result.text)
    return rows.drop(found)
