"""Exact quantiles and box plot statistics for groups of any size.

Spark's exact `percentile` holds all distinct values of a group in one task's memory. These
operators compute the same result from a distributed cumulative distribution.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.joins import join_dimension
from examlake.operators.ordering import cumulative_counts
from examlake.operators.sizing import is_small
from examlake.session import materialize

QUARTILES = {"q1": 0.25, "mediana": 0.5, "q3": 0.75}

# Round the Tukey fences so that floating-point error can't make a boundary value an outlier.
_FENCE_DECIMALS = 9


def _interpolate_quantiles(
    distribution_df: DataFrame, group: str, value: str, levels: Mapping[str, float]
) -> DataFrame:
    bound_exprs, quantile_exprs = [], []
    for name, level in levels.items():
        if not 0 <= level <= 1:
            raise ValueError(f"The level of {name} must lie from 0 to 1, not {level}.")
        position = f"({float(level)}D * (total - 1))"
        for bound in ("floor", "ceil"):
            condition = f"frequency > 0 AND below <= {bound}({position})"
            bound_exprs.append(
                F.expr(f"max({value}) FILTER (WHERE {condition}) AS {name}_{bound}")
            )
        offset = f"({name}_ceil - {name}_floor) * ({position} - floor({position}))"
        quantile_exprs.append(f"{name}_floor + {offset} AS {name}")
    return (
        distribution_df.groupBy(group, "total")
        .agg(*bound_exprs)
        .selectExpr(group, "total AS scored", *quantile_exprs)
    )


def exact_quantiles(
    df: DataFrame, group: str, value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null count, `scored`, and a linearly interpolated quantile per level.

    Null values are ignored; a group with only nulls has null quantiles.
    """
    return _interpolate_quantiles(
        cumulative_counts(df, value, [group]), group, value, levels
    )


class BoxPlot:
    """Tukey's box plot of `value` for each non-null group that has values.

    The fences lie `iqr_factor` interquartile ranges beyond the box, and values beyond them are
    outliers. A whisker ends at the farthest value within its fence, but never inside the box.
    """

    def __init__(
        self, df: DataFrame, group: str, value: str, iqr_factor: float = 1.5
    ) -> None:
        self._rows = df
        self._group = group
        self._value = value
        self._distribution = cumulative_counts(df, value, [group]).where(
            "frequency > 0"
        )
        fence_offset = f"{float(iqr_factor)}D * (q3 - q1)"
        bounds_df = _interpolate_quantiles(
            self._distribution, group, value, QUARTILES
        ).selectExpr(
            "*",
            f"round(q1 - {fence_offset}, {_FENCE_DECIMALS}) AS _low",
            f"round(q3 + {fence_offset}, {_FENCE_DECIMALS}) AS _high",
        )
        # Materialize so that the broadcast size check sees this small result, not its large input.
        self._boxes = (
            bounds_df if is_small(bounds_df) else materialize(bounds_df, "boxes")
        )

    def stats(self) -> DataFrame:
        """Return the `scored` count, quartiles, whiskers and `outliers` count for each group."""
        group, value = self._group, self._value
        counts_df = self._distribution.select(group, value, "frequency")
        return (
            join_dimension(counts_df, self._boxes, group, spread_by=value)
            .groupBy(group, "scored", *QUARTILES)
            .agg(
                F.expr(
                    f"least(q1, min({value}) FILTER (WHERE {value} >= _low)) whisker_low"
                ),
                F.expr(
                    f"greatest(q3, max({value}) FILTER (WHERE {value} <= _high)) whisker_high"
                ),
                F.expr(
                    f"sum(IF({value} BETWEEN _low AND _high, 0, frequency)) AS outliers"
                ),
            )
        )

    def outliers(self, spread_by: str) -> DataFrame:
        """Return rows strictly outside their group's fences, with `side` set to low or high."""
        return (
            join_dimension(self._rows, self._boxes, self._group, spread_by=spread_by)
            .where(f"{self._value} NOT BETWEEN _low AND _high")
            .selectExpr(
                *self._rows.columns, f"IF({self._value} < _low, 'low', 'high') AS side"
            )
        )
