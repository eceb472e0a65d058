"""Deterministic deduplication by key.

Potentially skewed keys use aggregations rather than windows. With map-side partial aggregation,
even a key that covers a third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.operators.joins import find_hot_keys


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows where `key` is null."""
    return df.where(F.isnotnull(key))


def _deduplicate_by_key(
    agg_func: str, df: DataFrame, key: str, columns: Sequence[str], order_col: str
) -> DataFrame:
    # `order_col` is unique, so all columns come from one row. Aggregating them separately rather
    # than in a struct lets Spark use hash aggregation for numeric columns instead of sorting.
    agg_exprs = (
        F.expr(f"{agg_func}({name}, {order_col}) AS {name}") for name in columns
    )
    return drop_null_keys(df, key).groupBy(key).agg(*agg_exprs)


def first_per_key(
    df: DataFrame, key: str, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Return `columns` from the row with the lowest `order_col` for each non-null key.

    `order_col` must be unique. Null values in the selected row are preserved.
    """
    return _deduplicate_by_key("min_by", df, key, columns, order_col)


def last_per_key(
    df: DataFrame, key: str, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Return `columns` from the row with the highest `order_col` for each non-null key.

    `order_col` must be unique. Null values in the selected row are preserved.
    """
    return _deduplicate_by_key("max_by", df, key, columns, order_col)


def smallest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the smallest row for each non-null key, comparing column by column with nulls first.

    Use this to deduplicate a table with no ordering column. The added `contenders` column holds
    the number of input rows for the key.
    """
    return (
        drop_null_keys(df, key)
        .groupBy(key)
        .agg(F.min(F.struct("*")).alias("_chosen"), F.count("*").alias("contenders"))
        .select("_chosen.*", "contenders")
    )


def resolve_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return distinct rows with a non-null key, flagging the smallest row per key with `wins`.

    `copies` counts each row's occurrences. One shuffle by key serves both deduplication and
    ranking. Rows with hot keys are instead partially aggregated before their shuffle, then
    broadcast-joined to the smallest row for their key.
    """

    def count_duplicates(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    def deduplicate_and_rank(subset_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(key).orderBy(*df.columns))
        return count_duplicates(subset_df.repartition(key)).withColumn(
            "wins", row_number == 1
        )

    keyed_df = drop_null_keys(df, key)
    hot_keys_df = find_hot_keys(keyed_df, [key])
    if hot_keys_df is None:
        return deduplicate_and_rank(keyed_df)
    is_hot = F.struct(key) == F.col("_hot")
    row_struct = F.struct(*df.columns)
    hot_rows_df = count_duplicates(keyed_df.join(hot_keys_df, is_hot, "left_semi"))
    min_rows_df = hot_rows_df.groupBy(key).agg(F.min(row_struct).alias("_winner"))
    flagged_df = hot_rows_df.join(F.broadcast(min_rows_df), key).select(
        *df.columns, "copies", (row_struct == F.col("_winner")).alias("wins")
    )
    return deduplicate_and_rank(
        keyed_df.join(hot_keys_df, is_hot, "left_anti")
    ).unionByName(flagged_df)
