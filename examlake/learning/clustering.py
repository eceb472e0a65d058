"""Cluster students into profiles with weighted k-means.

Points are deduplicated and weighted by count, so runtime scales with the number of distinct points
rather than students. MLlib's k-means ignores weights during initialization and converges far from
the optimum when the weights are skewed. This implementation initializes and iterates several runs
together, with one aggregation over all points per iteration. Only centroids are collected.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.session import materialize

log = logging.getLogger(__name__)

Point = Sequence[float]
# Centroids keyed by run id. Every run has the same number of centroids.
CentroidsByRun = Mapping[int, Sequence[Point]]

RESTARTS = 20
MAX_ITERATIONS = 300
# A run has converged when updating its centroids would reduce its cost by less than this fraction.
TOLERANCE = 1e-3
# Over-relaxation moves centroids past their means, so they track drifting clusters in fewer
# iterations. Any factor below 2 still reduces the cost.
_RELAXATION_FACTOR = 1.6


class _Cluster(NamedTuple):
    centre: Point
    weight: int
    mean: Point
    cost: float

    @property
    def gain(self) -> float:
        """Cost reduction from moving the centroid to the cluster mean."""
        return self.weight * float(np.square(np.subtract(self.mean, self.centre)).sum())

    def moved(self, step_size: float) -> Point:
        """Return the centroid moved towards the mean by `step_size` times the distance to it."""
        return [
            start + step_size * (end - start)
            for start, end in zip(self.centre, self.mean)
        ]


def cluster_profiles(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    num_profiles: int = 4,
    seed: int = 0,
    restarts: int = RESTARTS,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each row's `profile` and its `distance` from that profile's mean.

    Rows with a null in `columns` are dropped. Profiles are numbered from 1 by ascending mean total,
    and none is empty if there are enough distinct points. Selects the best of `restarts` runs and
    logs a warning if any has not converged after `max_steps`. Labelling the rows needs no shuffle.
    """
    complete_rows = df.dropna(subset=list(columns))
    weighted = complete_rows.groupBy(*columns).agg(F.expr("count(*) AS weight"))
    # The points are small but CPU-intensive to process, so write one file per core.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    points = materialize(weighted.repartition(parallelism, *columns), "points")
    initial_centroids = _init_centroids(points, columns, num_profiles, restarts, seed)
    if not initial_centroids[0]:
        return complete_rows.selectExpr(key, "1L AS profile", "0D AS distance")

    fits = _run_lloyd(points, columns, initial_centroids, tolerance, max_steps)
    clusters = min(
        fits, key=lambda fit: sum(cluster.cost - cluster.gain for cluster in fit)
    )
    cluster_order = sorted(range(len(clusters)), key=lambda i: sum(clusters[i].mean))
    label_cases = " ".join(
        f"WHEN {i} THEN named_struct('profile', {profile}L, 'distance', "
        f"sqrt({_squared_distance(columns, [f'({x!r}D)' for x in clusters[i].mean])}))"
        for profile, i in enumerate(cluster_order, start=1)
    )
    assigned = _assign_clusters(
        complete_rows, columns, {0: [cluster.centre for cluster in clusters]}
    )
    return assigned.selectExpr(key, f"CASE _at {label_cases} END AS label").select(
        key, "label.*"
    )


def _squared_distance(columns: Sequence[str], point: Sequence[str]) -> str:
    return " + ".join(
        f"pow({name} - {coord}, 2)" for name, coord in zip(columns, point)
    )


def _assign_clusters(
    df: DataFrame, columns: Sequence[str], runs: CentroidsByRun
) -> DataFrame:
    """Return each row per `_run` with its nearest centroid `_at` and squared distance `_gap`."""
    k = len(next(iter(runs.values())))
    centroid_fields = [
        [f"_centre_{i}_{axis}" for axis in range(len(columns))] for i in range(k)
    ]
    fields = list(chain(*centroid_fields))
    # Passing the centroids as one literal keeps the generated code identical across iterations.
    # Using flat fields instead of nested arrays keeps it short.
    centroids_json = json.dumps(
        [
            dict(zip(fields, chain(*centroids)), _run=run)
            for run, centroids in runs.items()
        ]
    )
    schema = ", ".join(["_run: int", *(f"{field}: double" for field in fields)])
    distance_exprs = [
        _squared_distance(columns, centroid) for centroid in centroid_fields
    ]
    return (
        df.selectExpr(
            "*", f"inline(from_json('{centroids_json}', 'array<struct<{schema}>>'))"
        )
        .selectExpr("*", f"array({', '.join(distance_exprs) or '1D'}) AS _gaps")
        .selectExpr("*", "array_min(_gaps) AS _gap")
        .selectExpr("*", "array_position(_gaps, _gap) - 1 AS _at")
    )


def _init_centroids(
    points: DataFrame, columns: Sequence[str], k: int, restarts: int, seed: int
) -> CentroidsByRun:
    """Initialize each run with k-means++, sampling in proportion to weight times squared distance.

    Each point draws an exponential sampling key with that product as its rate, and the smallest key
    is selected. No centroid is added once every distinct point is already a centroid.
    """
    runs: dict[int, list[Point]] = {run: [] for run in range(restarts)}
    for i in range(k):
        hash_expr = f"xxhash64({seed:d}, {i}, _run, {', '.join(columns)})"
        sample_key = F.expr(
            f"-ln((pmod({hash_expr}, {2**52}) + 0.5D) / {2**52}) / (weight * _gap)"
        )
        candidates = _assign_clusters(points, columns, runs).withColumn(
            "_wait", F.when(F.col("_gap") > 0, sample_key)
        )
        sampled_coords = (
            F.min_by(F.col(name).cast("double"), "_wait") for name in columns
        )
        for run, *centroid in candidates.groupBy("_run").agg(*sampled_coords).collect():
            if None not in centroid:
                runs[run].append(centroid)
    return runs


def _compute_cluster_stats(
    points: DataFrame, columns: Sequence[str], runs: CentroidsByRun
) -> dict[int, list[_Cluster]]:
    """Compute statistics for each run's non-empty clusters in one pass, in centroid order."""
    mean = ", ".join(f"sum(double({name}) * weight) / sum(weight)" for name in columns)
    aggregates = map(F.expr, ("sum(weight)", f"array({mean})", "sum(weight * _gap)"))
    rows = (
        _assign_clusters(points, columns, runs)
        .groupBy("_run", "_at")
        .agg(*aggregates)
        .collect()
    )
    clusters = defaultdict(list)
    for run, i, *stats in sorted(rows):
        clusters[run].append(_Cluster(runs[run][i], *stats))
    return clusters


def _run_lloyd(
    points: DataFrame,
    columns: Sequence[str],
    runs: CentroidsByRun,
    tolerance: float,
    max_steps: int,
) -> list[list[_Cluster]]:
    """Run Lloyd's algorithm for all runs at once, with over-relaxation after the first step.

    An over-relaxed step that empties a cluster is retried as a standard step. A standard step that
    empties a cluster ends its run.
    """
    fits: dict[int, list[_Cluster]] = {}
    step_sizes: dict[int, float] = {}
    for step in range(max_steps):
        prev_step_sizes, step_sizes = step_sizes, {}
        for run, fit in _compute_cluster_stats(points, columns, runs).items():
            if len(fit) == len(runs[run]):
                fits[run] = fit
                if sum(cluster.gain - tolerance * cluster.cost for cluster in fit) > 0:
                    step_sizes[run] = _RELAXATION_FACTOR if step else 1
            elif prev_step_sizes.get(run) == _RELAXATION_FACTOR:
                step_sizes[run] = 1
        runs = {
            run: [cluster.moved(step_sizes[run]) for cluster in fits[run]]
            for run in step_sizes
        }
        if not runs:
            break
    else:
        log.warning(
            "%d k-means runs had not converged after %d steps.", len(runs), max_steps
        )
    return list(fits.values())
