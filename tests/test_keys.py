"""Tests for the bitmask-based key uniqueness check, verified against naive counts."""

import random

import pytest

from examlake.quality.keys import find_duplicate_key, count_keys_per_block

BOUNDARY_VALUES = [None, -(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]


def test_block_counts_sum_to_row_and_distinct_key_counts(spark, as_if_large):
    rng = random.Random(0)
    values = [*BOUNDARY_VALUES, *range(-200, 200)]
    rows = [(rng.choice([None, 1, 2]), rng.choice(values)) for _ in range(900)]
    blocks_df = count_keys_per_block(
        {"pairs": spark.createDataFrame(rows, "a long, b long")}
    )
    assert blocks_df.selectExpr("sum(rows)", "sum(keys)").first() == (
        len(rows),
        len(set(rows)),
    )


@pytest.mark.parametrize("key", [(None, None), (None, -1), (1, 63), (2**40, -(2**63))])
def test_find_duplicate_key_returns_table_and_key(spark, key):
    rows = [(first, last) for first in (None, 1, 2**40) for last in BOUNDARY_VALUES]
    pairs_df = spark.createDataFrame([*rows, key], "last long, block long")
    assert find_duplicate_key({"ids": spark.range(99), "pairs": pairs_df}) == (
        "pairs",
        list(key),
    )


def test_tables_may_share_keys_or_be_empty(spark):
    boundary_df = spark.createDataFrame(
        [(value,) for value in BOUNDARY_VALUES], "id long"
    )
    assert (
        find_duplicate_key(
            {"a": boundary_df, "b": boundary_df, "empty": spark.range(0)}
        )
        is None
    )
    assert find_duplicate_key({}) is None


def test_sequential_ids_aggregate_into_blocks_of_64(spark):
    ids_df = spark.range(64_000, numPartitions=7)
    assert count_keys_per_block({"ids": ids_df}).count() == 1_000
    assert find_duplicate_key({"ids": ids_df.union(spark.range(777, 778))}) == (
        "ids",
        [777],
    )
