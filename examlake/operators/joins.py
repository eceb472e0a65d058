"""Joins for large tables and skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlake.functions.text import UNKNOWN, quoted
from examlake.operators.sizing import is_small, shuffle_partitions

# A key is hot if its rows would fill more than this fraction of an average shuffle partition.
_HOT_KEY_LOAD_FACTOR = 0.25
# Use many salts per partition, since a few large salt buckets could hash to the same partition.
_SALTS_PER_PARTITION = 32


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None,
    may_broadcast: bool = True,
    counted_in: str | None = None,
) -> DataFrame:
    """Join a fact table to a dimension table; `how` must be `inner` or `left`.

    A dimension that passes the size check is broadcast, which avoids shuffling the facts. A larger
    one uses a shuffle join with hot keys salted by `spread_by`, a column that distinguishes fact
    rows with the same key. Pass None if the join key is unique in the fact table.

    The size check uses compressed bytes. Disable `may_broadcast` for a dimension with long repeated
    values, which can be far larger in memory than on disk.

    If a dimension column already holds the fact count per key, pass it as `counted_in` to detect
    hot keys without scanning the fact table.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A dimension join is 'inner' or 'left', not {how!r}.")
    keys = [on] if isinstance(on, str) else list(on)
    if may_broadcast and is_small(dim_df):
        return fact_df.join(F.broadcast(dim_df), keys, how)
    hot_keys_df = None
    if spread_by is not None and not is_small(fact_df):
        hot_keys_df = (
            _select_hot_keys(dim_df, keys, counted_in)
            if counted_in
            else find_hot_keys(fact_df, keys)
        )
    salt_cols = [] if hot_keys_df is None else ["_salt"]
    if salt_cols:
        fact_df, dim_df = _salt_hot_keys(
            fact_df, dim_df, F.struct(*keys), hot_keys_df, spread_by
        )
    right_df = dim_df if may_broadcast else dim_df.hint("merge")
    return fact_df.join(right_df, keys + salt_cols, how).drop(*salt_cols)


def join_dimension_chain(
    fact_df: DataFrame,
    dims: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    spread_by: str | None,
) -> DataFrame:
    """Join a chain of dimensions, mapped by join key; later keys come from earlier dimensions.

    Large dimensions are joined to each other first, so the fact table is shuffled at most once.
    Small ones are broadcast individually: pre-joining them would copy long names to every
    referencing row, making the broadcast larger than the size that was checked.
    """
    (first_key, merged_df), *rest = dims.items()
    last_large = max(
        (i for i, (_, dim_df) in enumerate(rest, 1) if not is_small(dim_df)), default=0
    )
    for key, dim_df in rest[:last_large]:
        merged_df = join_dimension(merged_df, dim_df, key, how, spread_by=first_key)
    joined_df = join_dimension(fact_df, merged_df, first_key, how, spread_by=spread_by)
    for key, dim_df in rest[last_large:]:
        joined_df = joined_df.join(F.broadcast(dim_df), key, how)
    non_key_cols = (
        name
        for df in (fact_df, *dims.values())
        for name in df.columns
        if name not in dims
    )
    return joined_df.selectExpr(*reversed(dims), *map(quoted, non_key_cols))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return hot keys as struct `_hot` with their salt count `_salts`, or None if there are none.

    Fewer than four keys per shuffle partition can be hot, which bounds the broadcast size
    regardless of data volume.
    """
    return _select_hot_keys(
        df.groupBy(*keys).agg(F.count("*").alias("_rows")), keys, "_rows"
    )


def _select_hot_keys(
    counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame | None:
    load = (
        F.col(count_col)
        * shuffle_partitions(counts_df)
        / counts_df.agg(F.sum(count_col)).scalar()
    )
    hot_keys = (
        counts_df.select(F.struct(*keys).alias("_hot"), load.alias("_load"))
        .where(f"_load > {_HOT_KEY_LOAD_FACTOR}")
        .selectExpr("_hot", f"ceil(_load * {_SALTS_PER_PARTITION}) AS _salts")
        .toArrow()
    )
    return (
        F.broadcast(counts_df.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def _salt_hot_keys(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: Column,
    hot_keys_df: DataFrame,
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key in proportion to its row count and replicate its dimension row per salt."""
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_fact_df = (
        fact_df.join(hot_keys_df, join_key == F.col("_hot"), "left")
        .withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts))
        .drop("_hot", "_salts")
    )
    replicated_dim_df = (
        dim_df.join(hot_keys_df, join_key == F.col("_hot"), "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_hot", "_salts")
    )
    return salted_fact_df, replicated_dim_df


def join_one_to_one(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two fact tables on a key that is unique in both, and so can't be skewed.

    Spark scales its size estimate by the selected columns and would broadcast millions of rows of a
    narrow projection. If `right` fails the size check, a sort-merge join is used instead.
    """
    return left.join(right if is_small(right) else right.hint("merge"), key, how)


def lookup_with_default(
    df: DataFrame,
    lookup_df: DataFrame | None,
    key: str,
    value_col: str,
    default: str = UNKNOWN,
    *,
    spread_by: str | None,
) -> DataFrame:
    """Add `value_col` from a lookup table, using `default` if there is no match or no table."""
    if lookup_df is None:
        return df.withColumn(value_col, F.lit(default))
    joined_df = join_dimension(
        df, lookup_df.select(key, value_col), key, "left", spread_by=spread_by
    )
    return joined_df.withColumn(value_col, F.coalesce(value_col, F.lit(default)))
