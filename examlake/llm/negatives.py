"""Mine hard negatives for contrastive training: rows of another label that score near a positive.

The cells of one inverted multi-index are concatenated and split into equally sized shards, so a
large cell spans several. Each anchor first probes a shard of its best cell to set a floor for each
of its score windows. It then probes only the shards with a cell that could reach a floor. Anchors
are shuffled to the shards, and the result is exact regardless of the codebooks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from examlake.llm.batches import group_sorted_batches, concat_ranges
from examlake.llm.multiindex import Codebooks, Shard, ScoreWindows
from examlake.operators.joins import join_dimension
from examlake.operators.sizing import shuffle_partitions
from examlake.session import materialize, shuffles_released

QUANTISATION_SCALE = 256
NUM_POSITIVES = 5
NUM_NEGATIVES = 3
WINDOW_PERCENT = (50, 95)
SAMPLE_VALUES = 1 << 20
SHARD_VALUES = 1 << 21

_CELL_ROWS = 64
_MAX_CODES = 256
_HIT_TYPE = pa.struct({"window": pa.int32(), "hit_id": pa.int64(), "score": pa.int64()})
_SHARD_RESULT_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "visited": pa.int32(),
        "floors": pa.list_(pa.int64()),
        "hits": pa.list_(_HIT_TYPE),
        "scored": pa.int64(),
    }
)


def _pad_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


@dataclass(frozen=True)
class _CellDirectory:
    """Map cells to shards. Holds at most `_MAX_CODES` squared cells, regardless of row count."""

    codebooks: Codebooks
    radii: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @property
    def shards(self) -> int:
        return int(self.sizes.sum()) // self.shard_rows + 1

    def shard_of(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Pick one shard for each given non-empty cell, distributing rows evenly by hash."""
        return (self.starts[cells] + hashes % self.sizes[cells]) // self.shard_rows

    def cell_bounds(self, anchor: np.ndarray) -> list[np.ndarray]:
        bounds = self.codebooks.bounds(anchor, self.radii)
        return [bound[0, self.codes[0]] + bound[1, self.codes[1]] for bound in bounds]

    def shards_within(self, anchor: np.ndarray, floor: int, ceiling: int) -> np.ndarray:
        """Return the shards with a cell whose score bounds overlap `[floor, ceiling]`."""
        low, high = self.cell_bounds(anchor)
        cells = np.flatnonzero((high >= floor) & (low <= ceiling))
        first = self.shard_of(cells, 0)
        last = self.shard_of(cells, -1)
        return np.unique(concat_ranges(first, last - first + 1))


@dataclass(frozen=True)
class MultiIndex:
    """The indexed `rows` (`vec_id, label, vector, is_anchor, shard`) and their cell `directory`."""

    rows: DataFrame
    directory: _CellDirectory


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Also evaluates to false or null if any component is null or non-finite.
    norm_in_range = (
        F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    )
    row = F.expr("struct(label, transform(scaled, x -> floor(x)) AS vector, is_anchor)")
    return (
        vectors.select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("string"),
            scaled.alias("scaled"),
            is_anchor.alias("is_anchor"),
        )
        .where(F.isnotnull("vec_id") & F.isnotnull("label") & norm_in_range)
        .groupBy("vec_id")
        .agg(F.min(row).alias("row"))
        .select("vec_id", "row.*")
    )


def build_multi_index(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = QUANTISATION_SCALE,
    sample_values: int = SAMPLE_VALUES,
    shard_values: int = SHARD_VALUES,
) -> MultiIndex:
    """Index every valid `vec_id, embedding, label` row, quantising values to `floor(scale * x)`.

    The codebooks are fitted on a sample of at most `sample_values` vector components, and each
    shard holds about `shard_values` components. Neither setting affects search results.

    A row is dropped if its id, label or vector is null, a component is null or non-finite, or its
    scaled norm reaches 2**31, since its scores could overflow a bigint. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the one with the smallest label and vector.
    Other columns are used only to evaluate `is_anchor`.
    """
    df = materialize(_quantise_vectors(vectors, is_anchor, scale), "quantised")
    num_rows, max_dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    dim = max(max_dim or 0, 2)
    id_hash = F.xxhash64("vec_id")
    sample_size = max(sample_values // dim, 1)
    sample_df = (
        df.where(F.pmod(id_hash, max(num_rows, 1)) < sample_size)
        .orderBy(id_hash)
        .limit(sample_size)
    )
    sample = _pad_vectors(sample_df.select("vector").toArrow()["vector"], dim)
    num_centroids = min(math.isqrt(num_rows // _CELL_ROWS) + 1, _MAX_CODES)
    codebooks = Codebooks.fit(
        sample if len(sample) else np.zeros((1, dim)), num_centroids
    )

    @F.arrow_udf("cell long, first double, second double")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        codes, distances = codebooks.encode(_pad_vectors(vectors, dim))
        columns = [codes[0] * num_centroids + codes[1], *distances]
        return pa.StructArray.from_arrays(columns, ["cell", "first", "second"])

    df = materialize(df.withColumn("code", encode_vectors("vector")), "multi-index")
    aggregates = (F.expr("count(*) AS size"), F.max("code.first"), F.max("code.second"))
    cell_stats = df.groupBy("code.cell").agg(*aggregates).toArrow().sort_by("cell")
    cells, sizes, *distances = (column.to_numpy() for column in cell_stats.columns)
    codes = np.array(np.divmod(cells, num_centroids))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    directory = _CellDirectory(
        codebooks,
        codebooks.radii(codes, np.array(distances)),
        codes,
        np.cumsum(sizes) - sizes,
        sizes,
        shard_rows=min(shard_values // dim, num_rows // parallelism) + 1,
    )

    @F.arrow_udf("int")
    def assign_shard(cell_ids: pa.Array, hashes: pa.Array) -> pa.Array:
        shards = directory.shard_of(
            cells.searchsorted(cell_ids.to_numpy()), hashes.to_numpy()
        )
        return pa.array(shards, pa.int32())

    return MultiIndex(
        df.withColumn("shard", assign_shard("code.cell", id_hash)).drop("code"),
        directory,
    )


def _probe_shards(
    index: MultiIndex, requests: DataFrame, same_label: bool
) -> DataFrame:
    """Search each request's `shard`. Tasks load one shard at a time and stream its requests."""
    codebooks = index.directory.codebooks

    def load_shard(rows: pa.Table) -> tuple[Shard, pa.Array]:
        vectors = _pad_vectors(rows["vector"], codebooks.width)
        shard = Shard(codebooks, rows["vec_id"].to_numpy(), vectors)
        return (
            shard,
            rows["label"].take(shard.order).combine_chunks().dictionary_encode(),
        )

    def search_batch(
        shard: Shard, labels: pa.Array, requests: pa.RecordBatch
    ) -> pa.RecordBatch:
        label_codes = labels.indices.to_numpy()
        results = []

        def is_eligible(vec_id: int, code: int, positions: np.ndarray) -> np.ndarray:
            return ((label_codes[positions] == code) == same_label) & (
                shard.ids[positions] != vec_id
            )

        anchor_labels = (
            pc.index_in(requests["label"], labels.dictionary).fill_null(-1).to_pylist()
        )
        anchors = _pad_vectors(requests["vector"], codebooks.width)
        request_rows = requests.drop_columns(["label", "vector"]).to_pylist()
        for request, code, anchor in zip(request_rows, anchor_labels, anchors):
            vec_id, windows = request["vec_id"], ScoreWindows(
                *request["windows"].values()
            )
            num_scored = shard.search(
                anchor, windows, partial(is_eligible, vec_id, code)
            )
            results.append(
                (vec_id, request["shard"], windows.floors, windows.hits(), num_scored)
            )
        return pa.record_batch(list(zip(*results)), schema=_SHARD_RESULT_SCHEMA)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in group_sorted_batches(batches, "shard"):
            index_batches, shard = [], None
            for batch in shard_batches:
                if num_index_rows := batch["windows"].null_count:
                    index_batches.append(batch[:num_index_rows])
                # Rows are assigned to a cell's shards by hash, so a very small shard may be empty.
                if num_index_rows < len(batch) and index_batches:
                    shard = shard or load_shard(pa.Table.from_batches(index_batches))
                    yield search_batch(*shard, batch[num_index_rows:])

    return (
        index.rows.drop("is_anchor")
        .unionByName(requests, allowMissingColumns=True)
        .repartitionById(
            min(index.directory.shards, shuffle_partitions(requests)), "shard"
        )
        .sortWithinPartitions("shard", F.isnotnull("windows"))
        .mapInArrow(search_partition, from_arrow_schema(_SHARD_RESULT_SCHEMA))
    )


def search_windows(
    index: MultiIndex, requests: DataFrame, same_label: bool
) -> DataFrame:
    """Return `vec_id`, `hits` and the number of vectors `scored`, per request and probed shard.

    A request has a row's `vec_id, label, vector` and `windows`, a struct of the score `floors`,
    score `ceilings` and number of rows `wanted` per window. The hits include each window's global
    top rows with the same label if `same_label` is set, or with a different label otherwise.
    """
    directory = index.directory
    dim = index.directory.codebooks.width

    @F.arrow_udf("int")
    def find_best_shard(anchors: pa.Array, hashes: pa.Array) -> pa.Array:
        cells = [
            sum(directory.cell_bounds(vec)).argmax()
            for vec in _pad_vectors(anchors, dim)
        ]
        return pa.array(
            directory.shard_of(np.array(cells), hashes.to_numpy()), pa.int32()
        )

    @F.arrow_udf("array<int>")
    def find_shards(
        anchors: pa.Array, floors: pa.Array, ceilings: pa.Array
    ) -> pa.Array:
        args = (_pad_vectors(anchors, dim), floors.to_pylist(), ceilings.to_pylist())
        return pa.array(list(map(directory.shards_within, *args)), pa.list_(pa.int32()))

    initial_requests = requests.withColumn(
        "shard", find_best_shard("vector", F.xxhash64("vec_id"))
    )
    initial_probes = materialize(
        _probe_shards(index, initial_requests, same_label), "first-visits"
    )
    floors = F.coalesce("floors", "windows.floors")
    shards = find_shards(
        "vector", F.array_min("windows.floors"), F.array_max("windows.ceilings")
    )
    followup_requests = (
        requests.join(
            initial_probes.select("vec_id", "visited", "floors"), "vec_id", "left"
        )
        .withColumn("windows", F.col("windows").withField("floors", floors))
        .withColumn("shard", F.explode(shards))
        .where("NOT shard <=> visited")
        .select(initial_requests.columns)
    )
    return initial_probes.union(_probe_shards(index, followup_requests, same_label))


def _select_top_hits(probes: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("vec_id", "window").orderBy(
        F.desc("score"), "hit_id"
    )
    hits = probes.selectExpr("vec_id", "inline(hits)")
    return hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _build_requests(
    anchors: DataFrame, floors: str, ceilings: str, limit: str
) -> DataFrame:
    windows = f"struct({floors} AS floors, {ceilings} AS ceilings, {limit} AS wanted) AS windows"
    return anchors.selectExpr("vec_id", "label", "vector", windows)


def _with_positives(index: MultiIndex, k: int) -> DataFrame:
    """Join anchors to their top `k` `positives`, excluding scores below 0 (an empty window)."""
    anchors = index.rows.where("is_anchor")
    peers = materialize(
        index.rows.groupBy("label").agg(F.expr("count(*) - 1 AS peers")), "labels"
    )
    # The peer count lets the search stop early when a label has fewer than `k` other rows.
    with_peers = join_dimension(
        anchors, peers.where("peers > 0"), "label", spread_by="vec_id"
    )
    full_range = f"array({-(2**63) + 1}L)", f"array({2**63 - 1}L)"
    probes = search_windows(
        index, _build_requests(with_peers, *full_range, f"least(peers, {k})"), True
    )
    hit_list = F.sort_array(F.collect_list(F.struct("hit_id", "score"))).alias(
        "positives"
    )
    positives = (
        _select_top_hits(probes, k).where("score >= 0").groupBy("vec_id").agg(hit_list)
    )
    return materialize(anchors.drop("shard").join(positives, "vec_id"), "positives")


def mine_hard_negatives(
    index: MultiIndex,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
) -> DataFrame:
    """Return `anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    A score is the integer inner product with the anchor. Rows are ranked by descending score, with
    ties broken by the smaller id. An anchor's positives are the top `num_positives` other rows with
    its label. Each positive is paired with the top `num_negatives` rows of other labels that score
    within `window_percent` of its score, inclusive. Rows above the window are likely to be
    mislabelled positives, and rows below it provide little training signal.

    If there are fewer candidates, all are returned. A positive scoring below 0 has an empty window.
    An index that is empty or has no anchors returns no rows.
    """
    low, high = window_percent
    if min(num_positives, num_negatives) < 1 or not 0 <= low < high <= 100:
        raise ValueError(
            "Counts must be at least 1, and the window within 0 to 100 percent."
        )

    def bounds_sql(percent: int, rounding_offset: int) -> str:
        bound = (
            f"(CAST(p.score AS DECIMAL(20)) * {percent:d} + {rounding_offset}) div 100"
        )
        return f"transform(positives, p -> {bound})"

    with shuffles_released(index.rows.sparkSession):
        anchors = _with_positives(index, num_positives)
        requests = _build_requests(
            anchors, bounds_sql(low, 99), bounds_sql(high, 0), f"{num_negatives:d}"
        )
        hits = _select_top_hits(
            search_windows(index, requests, same_label=False), num_negatives
        )
    return hits.join(anchors.select("vec_id", "positives"), "vec_id").selectExpr(
        "vec_id AS anchor_id",
        "positives[window].hit_id AS positive_id",
        "rank",
        "hit_id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )
