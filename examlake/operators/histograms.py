"""Histograms that include empty bins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """Right-closed bins of equal width that cover `(low, high]`."""

    low: int = 0
    high: int = 100
    width: int = 5

    def __post_init__(self) -> None:
        if (
            self.width <= 0
            or self.high <= self.low
            or (self.high - self.low) % self.width
        ):
            raise ValueError(
                "The width must be positive and divide the range from low to high."
            )

    def cover(self, value: Column) -> Column:
        """Return whether the value falls in any bin."""
        return (value > self.low) & (value <= self.high)

    def lower_edge(self, value: Column) -> Column:
        """Return the lower edge of the value's bin, or null if the value is out of range.

        Edges are integers, so a value falls in the same bin as its ceiling. Using the ceiling
        prevents a value just above an edge from being rounded down to it.
        """
        int_below = F.ceil(value) - 1
        edge = int_below - (int_below - self.low) % self.width
        return F.when(self.cover(value), edge)


def binned_histogram(df: DataFrame, value_col: str, bins: Bins) -> DataFrame:
    """Return `bin_low`, `bin_high`, the `faixa` label and the `total` count, sorted by bin."""
    column = F.col(value_col)
    observed_df = df.where(bins.cover(column)).select(
        bins.lower_edge(column).alias("bin_low")
    )
    all_bins_df = df.sparkSession.range(bins.low, bins.high, bins.width, 1).toDF(
        "bin_low"
    )
    upper_edge = f"bin_low + {bins.width}"
    return _count_with_zero_fill(observed_df, all_bins_df, "bin_low").selectExpr(
        "bin_low",
        f"{upper_edge} AS bin_high",
        f"format_string('(%d, %d]', bin_low, {upper_edge}) AS faixa",
        "total",
    )


def integer_histogram(df: DataFrame, value_col: str) -> DataFrame:
    """Return the `total` count of each integer from the min to the max of `value_col`, in order."""
    low, high = df.agg(F.min(value_col), F.max(value_col)).first()
    # The maximum is already in the data, so the range can exclude its upper bound.
    all_values_df = df.sparkSession.range(low or 0, high or 0).toDF(value_col)
    return _count_with_zero_fill(df.select(value_col), all_values_df, value_col)


def _count_with_zero_fill(
    observed_df: DataFrame, expected_df: DataFrame, value_col: str
) -> DataFrame:
    return (
        observed_df.where(F.isnotnull(value_col))
        .withColumn("total", F.lit(1))
        .unionByName(expected_df.withColumn("total", F.lit(0)))
        .groupBy(value_col)
        .agg(F.sum("total").alias("total"))
        .orderBy(value_col)
    )
