"""Deterministic pseudo-random values derived from a row's id.

Spark's `rand` depends on how rows are partitioned. Hashing the id instead gives the same data on
any cluster and after any task retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UniformSampler:
    """Uniform sampler keyed on `id_column`. Samples with different tags are independent."""

    seed: int
    id_column: str = "id"

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Sample a bigint between `low` and `high`, inclusive."""
        id_hash = F.xxhash64(F.lit(f"{self.seed}/{tag}"), self.id_column)
        return F.pmod(id_hash, high - low + 1) + low

    def hundredths(self, tag: str, low: float, high: float) -> Column:
        """Sample a double with two decimal places between `low` and `high`, inclusive."""
        return self.integer(tag, round(low * 100), round(high * 100)) / 100

    def choice(self, tag: str, values: Sequence) -> Column:
        """Sample one element from `values`."""
        return F.get(
            F.lit(list(values)), self.integer(tag, 0, len(values) - 1).cast("int")
        )
