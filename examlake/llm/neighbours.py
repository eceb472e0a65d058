"""Nearest neighbour search by cosine similarity, using one vantage-point tree per shard.

A small routing tree, built on a sample, partitions the vectors into regions by direction, and each
region is hash-partitioned into as many shards as it needs. A query first probes a shard of its own
region. Those results determine which other regions could contain a nearer neighbour, and the query
is routed only to them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from examlake.llm.batches import to_matrix, run_starts
from examlake.llm.vptree import LEAF_POINTS, VantageTree, init_top_k
from examlake.operators.joins import join_dimension
from examlake.operators.sizing import shuffle_partitions
from examlake.session import checkpoint, materialize, shuffles_released

NUM_NEIGHBOURS = 5
RELAX_FACTOR = 1.5
SHARD_VALUES = 1 << 21
SAMPLE_VALUES = 1 << 21
BLOCK_VALUES = 1 << 21

_TREE_COLUMNS = [field.name for field in fields(VantageTree)]
_REGION_KEYS = ["width", "region"]
_SHARD_KEYS = [*_REGION_KEYS, "shard"]
# Region ids are the routing tree's node ids. The routing tree itself is stored as region 0.
_TOP, _ROOT = 0, 1


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id, embedding, width` for rows with an id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    ).select(
        F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("width")
    )


def _as_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), to_matrix(
        rows["embedding"], rows["width"][0].as_py()
    )


def _assign_regions(
    routing_trees: pa.Table, cosine: Column | None = None, relax: float = 1
) -> Column:
    """Return an array of regions per `embedding`: its own, or all that could beat `cosine`."""

    @F.arrow_udf("array<long>")
    def find_regions(vectors: pa.Array, cosines: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        unmatched = np.flatnonzero(~np.isin(dims, routing_trees["width"]))
        pairs = [[unmatched, np.full(len(unmatched), _ROOT)]]
        for i, dim in enumerate(routing_trees["width"].to_pylist()):
            rows = np.flatnonzero(dims == dim)
            thresholds = None if cosines.null_count else cosines.to_numpy()[rows]
            idx, leaves = _tree_from_row(routing_trees, i).leaves(
                to_matrix(vectors.take(rows), dim), thresholds, relax
            )
            pairs.append([rows[idx], leaves])
        rows, leaves = np.hstack(pairs)
        offsets = np.append(0, np.bincount(rows).cumsum())
        return pa.ListArray.from_arrays(
            offsets, leaves[np.argsort(rows, kind="stable")]
        )

    return find_regions("embedding", F.lit(cosine).cast("double"))


def _tree_from_row(rows: pa.Table | pa.RecordBatch, row_idx: int) -> VantageTree:
    return VantageTree(
        *(rows[name][row_idx].values.to_numpy() for name in _TREE_COLUMNS)
    )


def _tree_to_row(tree: VantageTree, dim: int, region: int, shard: int) -> dict:
    arrays = {name: getattr(tree, name) for name in _TREE_COLUMNS}
    return {"width": dim, "region": region, "shard": shard, **arrays}


def _build_routing_trees(sample: pa.Table, leaf_points: int) -> Iterator[dict]:
    for dim in pc.unique(sample["width"]).to_pylist():
        arrays = _as_arrays(sample.filter(pc.equal(sample["width"], dim)))
        yield _tree_to_row(
            VantageTree.grow(*arrays, leaf_points).skeleton(), dim, _TOP, 0
        )


def build_index(
    vectors: DataFrame,
    shard_values: int = SHARD_VALUES,
    leaf_points: int = LEAF_POINTS,
    sample_values: int = SAMPLE_VALUES,
) -> DataFrame:
    """Build an index with one row of `VantageTree` arrays per `width`, `region` and `shard`.

    `vectors` must have `vec_id` and `embedding`; other columns are ignored. A row is dropped if its
    id is null, or its vector is null, empty, zero, or contains null or non-finite values. Rows are
    deduplicated, and empty input produces no shards.

    Only the routing trees are built on a sample, of at most `sample_values` vector components;
    every row is indexed. A shard holds at most about `shard_values` components, even if duplicate
    vectors skew its region. The index is checkpointed to the shared directory and can be reused
    across searches.
    """
    if shard_values < 1 or leaf_points < 1:
        raise ValueError("shard_values and leaf_points must each be at least 1.")
    spark = vectors.sparkSession
    row_hash = F.xxhash64("vec_id", "embedding")
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    vector_type = "array<float>" if is_float32 else "array<double>"
    schema = StructType.fromDDL(
        "width int, region long, shard long, ids array<long>, id_starts array<long>, "
        f"points {vector_type}, vantages array<long>, radii array<double>"
    )
    arrow_schema = to_arrow_schema(schema)
    vectors = _filter_valid_vectors(
        vectors.select("vec_id", F.col("embedding").cast(vector_type))
    )
    num_rows, max_dim = vectors.selectExpr(
        "greatest(count(*), 1)", "coalesce(max(width), 1)"
    ).first()
    sample_size = max(sample_values // max_dim, 1)
    sample = (
        vectors.where(F.pmod(row_hash, num_rows) < sample_size)
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )
    num_regions = max(
        num_rows * max_dim // shard_values + 1, spark.sparkContext.defaultParallelism
    )
    routing_trees = pa.Table.from_pylist(
        list(_build_routing_trees(sample, -(-len(sample) // num_regions))), arrow_schema
    )

    def build_shard_tree(key: tuple, shard: pa.Table) -> pa.Table:
        tree = VantageTree.grow(*_as_arrays(shard), leaf_points)
        return pa.Table.from_pylist(
            [_tree_to_row(tree, *(part.as_py() for part in key))], arrow_schema
        )

    with_region = materialize(
        vectors.distinct().withColumn("region", _assign_regions(routing_trees)[0]),
        "regions",
    )
    num_shards = F.expr(f"ceil(sum(width) / {shard_values:d}) AS shards")
    shard_counts = materialize(
        with_region.groupBy(*_REGION_KEYS).agg(num_shards), "region-sizes"
    )
    with_shard = join_dimension(
        with_region, shard_counts, _REGION_KEYS, spread_by="vec_id"
    ).withColumn("shard", F.pmod(row_hash, "shards"))
    shards = with_shard.groupBy(*_SHARD_KEYS).applyInArrow(build_shard_tree, schema)
    return checkpoint(shards.union(spark.createDataFrame(routing_trees)))


def _search_tree(
    tree: VantageTree, queries: pa.RecordBatch, k: int, relax: float
) -> pa.RecordBatch:
    (ids, vectors), top_k = _as_arrays(queries), init_top_k(len(queries), k)
    num_known = pc.list_value_length(queries["best"]).to_numpy()
    top_k[np.arange(k) >= k - num_known[:, None]] = pc.list_flatten(
        queries["best"]
    ).to_numpy()
    tree.comparisons = 0
    query_ids, hit_ids, scores = tree.search(ids, vectors, k, relax, top_k)
    ids = np.sort(ids)
    hits = pa.StructArray.from_arrays([hit_ids, scores], ["vec_id", "score"])
    results = {
        "query_id": ids,
        "visited": queries["shard"],
        "hits": pa.ListArray.from_arrays(
            np.append(query_ids.searchsorted(ids), len(hits)), hits
        ),
        "compared": np.full(len(ids), tree.comparisons / len(ids)),
    }
    return pa.record_batch(results)


def _probe_shards(
    shards: DataFrame, queries: DataFrame, k: int, relax: float, block_values: int
) -> DataFrame:
    """Search each query's shard. Tasks load one tree at a time and stream its queries."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            is_tree = batch["ids"].is_valid().to_numpy(zero_copy_only=False)
            boundaries = [*run_starts(is_tree).tolist(), len(batch)]
            for start, end in zip(boundaries, boundaries[1:]):
                if is_tree[start]:
                    tree = _tree_from_row(batch, end - 1)
                    continue
                block_rows = max(block_values // (tree.vectors.shape[1] + k), 1)
                for i in range(start, end, block_rows):
                    yield _search_tree(
                        tree, batch[i : min(i + block_rows, end)], k, relax
                    )

    schema = (
        "query_id long, visited long, hits array<struct<vec_id long, score double>>"
    )
    return (
        shards.unionByName(queries, allowMissingColumns=True)
        .repartition(shuffle_partitions(shards), *_SHARD_KEYS)
        .sortWithinPartitions(*_SHARD_KEYS, F.isnull("ids"))
        .mapInArrow(search_partition, f"{schema}, compared double")
    )


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    relax: float = RELAX_FACTOR,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the `hits` and the number of vectors `compared`, per query and probed shard.

    The sum of `compared` measures the cost of a search, which trades off against its `recall`.
    """
    if k < 1 or relax < 1:
        raise ValueError("k and relax must each be at least 1.")
    routing_trees = index.where(f"region = {_TOP}").toArrow()
    shards = index.where(f"region <> {_TOP}")
    shard_lists = shards.groupBy(*_REGION_KEYS).agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    directory = materialize(shard_lists, "shard-lists")
    deduplicated = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    region_columns = {
        "width": F.size("embedding"),
        "region": _assign_regions(routing_trees)[0],
    }
    routed_queries = materialize(deduplicated.withColumns(region_columns), "queries")

    def probe(
        requests: DataFrame, shard_expr: str, condition: str = "true"
    ) -> DataFrame:
        joined = join_dimension(requests, directory, _REGION_KEYS, spread_by="vec_id")
        with_shard = joined.withColumn("shard", F.expr(shard_expr)).where(condition)
        shard_queries = with_shard.select(*_SHARD_KEYS, "vec_id", "embedding", "best")
        return _probe_shards(shards, shard_queries, k, relax, block_values)

    empty_scores = F.array().cast("array<double>")
    with shuffles_released(index.sparkSession):
        shard_by_hash = "shards[pmod(hash(vec_id), size(shards))]"
        initial_probes = materialize(
            probe(routed_queries.withColumn("best", empty_scores), shard_by_hash),
            "first-visits",
        )
    kth_best = F.coalesce(F.try_element_at("best", F.lit(-k)), F.lit(-np.inf))
    followup_queries = (
        routed_queries.join(
            initial_probes.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"
        )
        .withColumnRenamed("region", "home")
        .withColumn("best", F.coalesce(F.sort_array("hits.score"), empty_scores))
        .withColumn(
            "region", F.explode(_assign_regions(routing_trees, kth_best, relax))
        )
    )
    return initial_probes.union(
        probe(followup_queries, "explode(shards)", "region <> home OR shard <> visited")
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    relax: float = RELAX_FACTOR,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id, rank, vec_id, score`.

    Ties are broken by the smaller id. With `relax=1` the search is exact. A larger factor prunes
    more, and any missed neighbour is at most `relax` times nearer than the k-th result. `score` is
    always the cosine similarity of the original vectors, in double precision.

    `queries` is filtered as in `build_index` and deduplicated by id, keeping the smallest vector.
    A query is compared only with vectors of the same dimension, excluding those with its own id.
    It gets fewer rows if there are fewer candidates. With no queries or shards the result is empty.

    Queries are shuffled to the shards. Tasks process them in blocks whose vectors and top `k`
    scores total at most `block_values` values.
    """
    probes = search_shards(index, queries, k, relax, block_values)
    hits = probes.select("query_id", F.inline("hits"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    relax: float = RELAX_FACTOR,
) -> DataFrame:
    """Run `build_index` on `vectors`, then `search_index`. Use when the index won't be reused."""
    return search_index(build_index(vectors), queries, k, relax)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `ground_truth` neighbours in `results`; 1 if `ground_truth` is empty.

    To tune `relax` for your vectors, evaluate a few queries with `relax=1` as the ground truth.
    """
    num_missed = ground_truth.join(results, ["query_id", "vec_id"], "left_anti").count()
    return 1 - num_missed / max(ground_truth.count(), 1)
