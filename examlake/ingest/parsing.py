"""Type and number the records of a release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.numbers import raw_integer, raw_real
from examlake.functions.text import blank_to_null
from examlake.operators.ordering import rank_by_position
from examlake.operators.sizing import is_small
from examlake.schema import RAW_ITEMS, RAW_RESULTS, VECTORS, RawTable

DEFAULT_BOOKLET = 1


def numeric_parsers(layout: RawTable) -> dict[str, Column]:
    """For each numeric field of a raw table, the expression that reads it."""
    return {
        **{name: raw_integer(name) for name in layout.integers},
        **{name: raw_real(name) for name in layout.reals},
    }


def parse_numbers(raw: DataFrame, layout: RawTable) -> DataFrame:
    """Replace the numeric text fields by numbers. Fields that nothing uses later cost nothing."""
    return raw.withColumns(numeric_parsers(layout))


def default_booklet(name: str = "co_caderno", default: int = DEFAULT_BOOKLET) -> Column:
    """The parsed booklet code, or `default` where the file gives none or 0."""
    return F.expr(f"coalesce(nullif({name}, 0), {default:d}L)")


def parse_results(results_raw: DataFrame) -> DataFrame:
    """Result records as the model keeps them.

    Vectors are not trimmed, because that would shift every answer to another question.
    """
    return parse_numbers(results_raw, RAW_RESULTS).withColumns(
        {
            "co_caderno": default_booklet(),
            "tp_pr_ger": blank_to_null("tp_pr_ger"),
            **{name: F.expr(f"coalesce({name}, '')") for name in VECTORS},
        }
    )


def add_record_id(raw: DataFrame) -> DataFrame:
    """Add `record_id`, the record's place in its file, unless the reader has already done so."""
    return (
        raw
        if "record_id" in raw.columns
        else rank_by_position(raw, "file_pos", "record_id")
    )


def parse_results_with_ids(results_raw: DataFrame) -> DataFrame:
    """Parsed result records with the `record_id` that a student, score and vector row share."""
    return parse_results(add_record_id(results_raw))


def parse_items_with_ids(items_raw: DataFrame) -> DataFrame:
    """Parsed item records with their place in the file as `co_item`.

    The file has a line per question, so it normally passes the size check and takes a single task.
    """
    if "record_id" not in items_raw.columns and is_small(items_raw):
        place = F.row_number().over(Window.orderBy("file_pos")).cast("bigint")
        numbered = items_raw.withColumn("record_id", place)
    else:
        numbered = add_record_id(items_raw)
    return parse_numbers(numbered, RAW_ITEMS).withColumnRenamed("record_id", "co_item")
