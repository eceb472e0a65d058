"""Global row numbers, running totals and ranks without moving all rows to a single partition.

Each operator splits the sort order into ranges, computes a subtotal per range, and offsets each row
by the sum of the preceding ranges. Only the subtotals are processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.operators.sizing import is_small, shuffle_partitions
from examlake.session import checkpoint, materialize

# A block spans 2**18 positions and a zone 2**18 blocks: 256 KiB and 64 GiB of a file.
_FAN_OUT_BITS = 18
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def sum_before(column: str, order_by: Column | str, by: Sequence[str] = ()) -> Column:
    """Return the running sum of `column` within each `by` group, excluding the current row."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - F.expr(column)


def rank_by_position(df: DataFrame, position_col: str, output_col: str) -> DataFrame:
    """Number rows 1, 2, 3, ... by a unique bigint column, such as a byte offset.

    Because positions are unique, no block or zone has more than 2**18 members, regardless of how
    they are distributed. Nothing is sampled or materialized: the result is lazy and deterministic,
    and the rows are shuffled once.
    """
    blocked_df = df.withColumn("_block", F.shiftright(position_col, _FAN_OUT_BITS))
    block_counts_df = blocked_df.groupBy("_block").agg(F.expr("count(*) AS _rows"))
    if is_small(df):
        offsets_df = block_counts_df.select(
            "_block", sum_before("_rows", "_block").alias("_start")
        )
    else:
        offsets_df = _compute_block_offsets_by_zone(block_counts_df)
    block_row_number = F.expr(
        f"row_number() OVER (PARTITION BY _block ORDER BY {position_col})"
    )
    # Left joins on unique keys let the optimizer prune these steps if the row number is unused.
    return (
        blocked_df.withColumn("_in_block", block_row_number)
        .join(offsets_df, "_block", "left")
        .selectExpr(
            "* EXCEPT (_block, _in_block, _start)",
            f"_start + _in_block AS {output_col}",
        )
    )


def _compute_block_offsets_by_zone(block_counts_df: DataFrame) -> DataFrame:
    zoned_df = block_counts_df.withColumn(
        "_zone", F.shiftright("_block", _FAN_OUT_BITS)
    )
    zone_offsets_df = (
        zoned_df.groupBy("_zone")
        .agg(F.expr("sum(_rows) AS _rows"))
        .select("_zone", sum_before("_rows", "_zone").alias("_zone_start"))
    )
    return (
        zoned_df.withColumn("_in_zone", sum_before("_rows", "_block", by=["_zone"]))
        .join(zone_offsets_df, "_zone", "left")
        .selectExpr("_block", "_zone_start + _in_zone AS _start")
    )


def sort_and_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Return the rows sorted and numbered from 1. `order_by` must define a total order.

    Spark chooses range boundaries from a sample, so the sorted rows are checkpointed: counting and
    numbering must see the same partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    ranged_df = sorted_df.withColumn("_range", F.shiftright("_id", _ROW_BITS))
    # One row per shuffle partition.
    offsets_df = (
        ranged_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.min("_id").alias("_first"))
        .withColumn("_start", sum_before("_rows", "_range"))
        .selectExpr("_range", "_start + 1 - _first AS _shift")
    )
    return ranged_df.join(F.broadcast(offsets_df), "_range").selectExpr(
        f"_id + _shift AS {output_col}", "* EXCEPT (_range, _id, _shift)"
    )


def cumulative_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute the exact cumulative distribution per `by` group, one row per distinct value.

    `frequency` counts the rows with that value, `below` the group's rows with a smaller value, and
    `total` all its non-null rows. Null is kept with frequency 0, so no group is dropped. For
    pre-aggregated input, pass the row count column as `weight`.

    Partial aggregation greatly reduces low-cardinality values, such as rounded scores, before the
    shuffle. A large result is range-partitioned so that a skewed group isn't sent to a single task.
    """
    frequency = F.expr(f"sum(IF({value_col} IS NULL, 0, {weight})) AS frequency")
    aggregated_df = df.groupBy(*by, value_col).agg(frequency)
    counts_df = materialize(aggregated_df, "distribution")
    if not is_small(counts_df):
        return _accumulate_by_range(counts_df, value_col, by)
    total = F.sum("frequency").over(Window.partitionBy(*by))
    return counts_df.withColumns(
        {"below": sum_before("frequency", value_col, by), "total": total}
    )


def _accumulate_by_range(
    counts_df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    ranged_df = counts_df.repartitionByRange(*by, value_col).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df = materialize(ranged_df, "ranges")
    range_keys = ["_range", *by]
    offsets_df = (
        materialized_df.groupBy(*range_keys)
        .agg(F.expr("sum(frequency) AS _rows"))
        .withColumn("_start", sum_before("_rows", "_range", by))
        .withColumn("total", F.sum("_rows").over(Window.partitionBy(*by)))
    )
    # Union the offsets in as extra rows, so that each range stays in a single task.
    combined_df = materialized_df.unionByName(offsets_df, allowMissingColumns=True)
    offset, total = (
        F.max(name).over(Window.partitionBy(*range_keys))
        for name in ("_start", "total")
    )
    return (
        combined_df.repartitionById(shuffle_partitions(counts_df), "_range")
        .withColumns(
            {
                "below": offset + sum_before("frequency", value_col, range_keys),
                "total": total,
            }
        )
        .where("frequency IS NOT NULL")
        .selectExpr(*by, value_col, "frequency", "below", "total")
    )


def descending_ranks(
    df: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank each distinct value as 1 plus the number of rows in its group with a greater value."""
    return cumulative_counts(df, value_col, by).selectExpr(
        *by, value_col, f"total - below - frequency + 1 AS {output_col}"
    )


def percentile_ranks(
    df: DataFrame,
    value_col: str,
    output_col: str,
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Return each distinct value's `frequency` and percentile rank per group; ties count half."""
    counts_df = cumulative_counts(
        df.where(f"{value_col} IS NOT NULL"), value_col, by, weight
    )
    rank_expr = f"100 * (below + frequency / 2) / total AS {output_col}"
    return counts_df.selectExpr(*by, value_col, "frequency", rank_expr)


def preview_rows(df: DataFrame, num_rows: int, *order_by: Column | str) -> DataFrame:
    """Return the first `num_rows` rows in a total order. Each task keeps only its local top N."""
    return df.orderBy(*order_by).limit(num_rows)
