"""Classical test statistics: scoring, item difficulty, discrimination, distractors, reliability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.vectors import to_char_array, is_option, count_occurrences
from examlake.psychometrics.layout import ExamLayout

# Chunk sizes that give about a thousand patterns each: 2**10 for correctness, 5**4 for choices.
_CORRECTNESS_CHUNK = 10
_CHOICE_CHUNK = 4

_SUM_OF_SQUARES_EXPR = "sum(total * total) AS squares"


def aggregate_answers(
    aligned_df: DataFrame, layout: ExamLayout, chunk_size: int, *agg_exprs: str
) -> DataFrame:
    """Compute partial counts (`records`) and additive `agg_exprs` per item, booklet and `symbol`.

    Exploding to one row per student and item would multiply the data a hundredfold. Instead, the
    answers are split into chunks, identical chunks are aggregated, and only the few distinct ones
    are exploded into characters. Each item and symbol can therefore span several rows, which the
    caller must sum.
    """
    offsets_expr = (
        f"explode(sequence(0, greatest(length(answers) - 1, 0), {chunk_size})) AS start"
    )
    chunks_df = (
        aligned_df.selectExpr("*", offsets_expr)
        .groupBy(
            F.expr("first_slot + start AS chunk_slot"),
            F.expr(f"substring(answers, start + 1, {chunk_size}) AS chunk"),
        )
        .agg(*map(F.expr, ("count(*) AS records", *agg_exprs)))
    )
    symbols_df = chunks_df.select(
        "*", F.posexplode(to_char_array("chunk")).alias("place", "symbol")
    )
    return layout.label(symbols_df.withColumn("slot", F.expr("chunk_slot + place")))


def aggregate_scored_responses(
    sheets: DataFrame, layout: ExamLayout, *agg_exprs: str
) -> DataFrame:
    """Run `aggregate_answers` on scored responses; `agg_exprs` may use the raw score, `total`."""
    aligned_df = layout.align(sheets, "ds_vt_ace_obj").withColumn(
        "total", count_occurrences("answers", "1")
    )
    return aggregate_answers(aligned_df, layout, _CORRECTNESS_CHUNK, *agg_exprs).where(
        "symbol IN ('0', '1')"
    )


def _cast_to_decimal(expression: str) -> str:
    """Cast a count to decimal so that differences of products of counts never lose precision."""
    return f"CAST({expression} AS DECIMAL(19, 0))"


def point_biserial() -> str:
    """Build the SQL expression for item-total correlation from the sums in `item_statistics`."""
    score_sum, sum_of_squares, correct_score_sum = map(
        _cast_to_decimal, ("totals", "squares", "totals_of_hits")
    )
    scaled_covariance = f"double(responses * {correct_score_sum} - hits * {score_sum})"
    scaled_variance = (
        f"double(responses * {sum_of_squares} - {score_sum} * {score_sum})"
    )
    return f"try_divide({scaled_covariance}, sqrt(double(hits) * (responses - hits) * {scaled_variance}))"


def score_answers(results_raw: DataFrame) -> DataFrame:
    """Score each record's choices against its own answer key.

    `keyed` counts the positions whose key is a valid option, `hits` those where the choice matches
    it, and `disagreements` those where the published correctness contradicts the computed score.
    """

    def split_vector(vector_col: str) -> Column:
        return F.coalesce(to_char_array(vector_col), F.array())

    def score_choice(key: Column, choice: Column) -> Column:
        return F.when(is_option(key), F.when(key == choice, "1").otherwise("0"))

    def flag_mismatch(computed: Column, published: Column) -> Column:
        return F.when(published.isin("0", "1") & (computed != published), "x")

    def count_symbols(symbols: Column) -> Column:
        return F.octet_length(symbols).cast("bigint")

    scores = F.zip_with(
        split_vector("ds_vt_gab_obj"), split_vector("ds_vt_esc_obj"), score_choice
    )
    mismatches = F.zip_with("scores", split_vector("ds_vt_ace_obj"), flag_mismatch)
    # `concat_ws` skips nulls, leaving one character per position to be counted.
    score_string = F.concat_ws("", "scores")
    return results_raw.withColumn("scores", scores).select(
        "file_pos",
        count_symbols(score_string).alias("keyed"),
        count_occurrences(score_string, "1").alias("hits"),
        count_symbols(F.concat_ws("", mismatches)).alias("disagreements"),
    )


def item_option_counts(sheets: DataFrame, layout: ExamLayout) -> DataFrame:
    """Return the selection frequency and mean student ability for each option of each item.

    Blank, multiple and unreadable answers are grouped as `INVALID`.
    """
    partial_sums_df = aggregate_answers(
        layout.align(sheets, "ds_vt_esc_obj"),
        layout,
        _CHOICE_CHUNK,
        "sum(proficiencia) AS ability_sum",
        "count(proficiencia) AS ability_count",
    )
    symbol = F.col("symbol")
    option = F.when(is_option(symbol), symbol).otherwise("INVALID").alias("alternativa")
    return (
        partial_sums_df.groupBy("co_item", option)
        .agg(
            F.expr("sum(records) AS marks"),
            F.expr(
                "try_divide(sum(ability_sum), sum(ability_count)) AS mean_proficiencia"
            ),
        )
        .selectExpr(
            "co_item",
            "alternativa",
            "marks",
            "marks / sum(marks) OVER (PARTITION BY co_item) AS mark_share",
            "mean_proficiencia",
        )
    )


def item_statistics(sheets: DataFrame, layout: ExamLayout) -> DataFrame:
    """Return each item's proportion correct (overall and by booklet) and item-total correlation."""

    def build_hit_rate_expr(booklet: int) -> str:
        booklet_records = f"IF(co_caderno = {booklet}, records, 0)"
        return f"try_divide(sum(int(symbol) * {booklet_records}), sum({booklet_records})) AS hit_rate_{booklet}"

    partial_sums_df = aggregate_scored_responses(
        sheets, layout, "sum(total) AS totals", _SUM_OF_SQUARES_EXPR
    )
    item_sums_df = partial_sums_df.groupBy("co_item").agg(
        F.expr("sum(records) AS responses"),
        F.expr("sum(int(symbol) * records) AS hits"),
        F.expr("sum(totals) AS totals"),
        F.expr("sum(squares) AS squares"),
        F.expr("sum(int(symbol) * totals) AS totals_of_hits"),
        F.expr(build_hit_rate_expr(1)),
        F.expr(build_hit_rate_expr(2)),
    )
    return item_sums_df.selectExpr(
        "co_item",
        "responses",
        "hits / responses AS hit_rate",
        "hit_rate_1",
        "hit_rate_2",
        f"{point_biserial()} AS point_biserial",
    )


def booklet_reliability(sheets: DataFrame, layout: ExamLayout) -> DataFrame:
    """Compute each booklet's mean raw score and internal consistency (KR-20).

    Only students with a scored response are included; any value other than 1 counts as incorrect.
    """
    students_df = sheets.where(
        "contains(ds_vt_ace_obj, '0') OR contains(ds_vt_ace_obj, '1')"
    )
    # Zero-pad truncated vectors so that every student is counted at every slot of their booklet.
    # Each item then has the booklet's full student count and sum of squared total scores.
    padded_df = layout.align(students_df, "ds_vt_ace_obj", pad="0")
    aligned_df = padded_df.withColumn("total", count_occurrences("answers", "1"))
    item_sums_df = (
        aggregate_answers(aligned_df, layout, _CORRECTNESS_CHUNK, _SUM_OF_SQUARES_EXPR)
        .groupBy("co_caderno", "co_item")
        .agg(
            F.expr("sum(records) AS students"),
            F.expr("sum(IF(symbol = '1', records, 0)) AS hits"),
            F.expr("sum(squares) AS squares"),
        )
    )
    booklet_sums_df = item_sums_df.groupBy("co_caderno", "students", "squares").agg(
        F.expr("count(*) AS item_count"),
        F.expr("sum(hits) AS totals"),
        F.expr("sum(double(hits) * (students - hits)) AS item_variation"),
    )
    scaled_variance = f"double({_cast_to_decimal('students')} * squares - {_cast_to_decimal('totals')} * totals)"
    consistency = f"1 - try_divide(item_variation, {scaled_variance})"
    return booklet_sums_df.selectExpr(
        "co_caderno",
        "students",
        "item_count",
        "totals / students AS mean_hits",
        f"try_divide(item_count, item_count - 1) * ({consistency}) AS kr20",
    )
