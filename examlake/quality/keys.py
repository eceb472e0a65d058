"""Check that integer keys are unique without shuffling one row per key.

Each task aggregates keys that differ only in their lowest six bits into a 64-bit bitmask and a
count. A block contains a duplicate if and only if its count exceeds the number of set bits. Record
ids are sequential, so checking them shuffles one row per 64 records; sparse keys shuffle at most
one row each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.text import quoted
from examlake.operators.summaries import union_all

_BLOCK_COLUMNS = ("name", "leading", "block")


def _assign_key_blocks(table_name: str, keys_df: DataFrame) -> DataFrame:
    *leading_cols, last_col = (
        F.col(quoted(column)).cast("bigint") for column in keys_df.columns
    )
    return keys_df.select(
        F.lit(table_name).alias("name"),
        F.array(*leading_cols).cast("array<bigint>").alias("leading"),
        F.shiftright(last_col, 6).alias("block"),
        last_col.alias("last"),
    )


def count_keys_per_block(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count `rows` and distinct `keys` by table `name`, `leading` key columns and last-column `block`."""
    blocks = union_all(
        _assign_key_blocks(table_name, df) for table_name, df in keys_by_table.items()
    )
    return blocks.groupBy(*_BLOCK_COLUMNS).agg(
        F.expr("count(*) AS rows"),
        F.expr("coalesce(bit_count(bit_or(shiftleft(1L, int(last & 63)))), 1) AS keys"),
    )


def find_duplicate_key(
    keys_by_table: Mapping[str, DataFrame],
) -> tuple[str, list[int | None]] | None:
    """Return a table name and one of its duplicate keys, or None if all keys are unique.

    `keys_by_table` maps each table name to its integer key columns. Null counts as a value. All
    tables are checked in one job, and only a failing table is rescanned to identify the key.
    """
    duplicate_block = (
        count_keys_per_block(keys_by_table)
        .where("rows > keys")
        .orderBy(*_BLOCK_COLUMNS)
        .first()
        if keys_by_table
        else None
    )
    if duplicate_block is None:
        return None
    key_prefix = F.array(*map(F.lit, duplicate_block.leading)).cast("array<bigint>")
    block_keys = _assign_key_blocks(
        duplicate_block.name, keys_by_table[duplicate_block.name]
    ).where(
        F.col("leading").eqNullSafe(key_prefix)
        & F.col("block").eqNullSafe(duplicate_block.block)
    )
    duplicate_row = (
        block_keys.groupBy("last").count().where("count > 1").orderBy("last").first()
    )
    return duplicate_block.name, [*duplicate_block.leading, duplicate_row.last]
