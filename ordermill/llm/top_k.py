"""Exact maximum inner product search over integer vectors.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each task multiplies
one block by one shard, tile by tile, and keeps the top k of each tile. The per-shard results are then merged by
tree aggregation. Nothing is broadcast or collected, so both inputs can be arbitrarily large.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.tasks import to_list_array, to_padded_matrix
from ordermill.scratch import materialize

_LONG_MAX = 2**63 - 1
# Every partial sum is exact in float32 and float64, respectively, while both squared norms are below these limits.
_EXACT_IN_FLOATS = 2.0**24
_EXACT_IN_DOUBLES = 2.0**52
# Number of adjacent scores in a tile that are kept or pruned together, based on their maximum.
_CHUNK_SIZE = 64
# ``cost`` is the negated score, so an ascending sort puts the highest score first and breaks ties by id.
_PARTIAL_TOP_K_SCHEMA = (
    "query_id long, shard long, best array<struct<cost:long,vec_id:long>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Rows per task, rows per matrix multiplication, and merge fan-in. These settings do not affect the result."""

    block_queries: int = 16_384
    shard_vectors: int = 32_768
    tile_queries: int = 256
    tile_vectors: int = 4096
    fan_in: int = 16


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k_inner_products(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    config: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. Self-matches
    are excluded, and ties are broken by the smaller id. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors, including empty
    ones, are zero-padded. Scores are exact but clamped to the range of a long. If either input is empty, no
    rows are returned.
    """
    queries_df = _prepare_vectors(queries_df)
    vectors_df = _prepare_vectors(vectors_df)
    num_blocks = max(math.ceil(queries_df.count() / config.block_queries), 1)
    cores_per_block = math.ceil(
        vectors_df.sparkSession.sparkContext.defaultParallelism / num_blocks
    )
    num_shards = max(
        math.ceil(vectors_df.count() / config.shard_vectors), cores_per_block
    )

    def search_group(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        query_ids, top_hits = _search_shard(block, shard.sort_by("vec_id"), k, config)
        return pa.table(
            {
                "query_id": query_ids,
                "shard": pa.repeat(key[1], len(query_ids)),
                "best": top_hits,
            }
        )

    grouped = _partition_and_replicate(
        queries_df, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    grouped = grouped.cogroup(
        _partition_and_replicate(
            vectors_df, "shard", num_shards, "block", num_blocks
        ).groupBy("block", "shard")
    )
    top_k_df = grouped.applyInArrow(search_group, _PARTIAL_TOP_K_SCHEMA)
    while num_shards > 1:
        num_shards = math.ceil(num_shards / config.fan_in)
        merged_hits = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
            "best"
        )
        top_k_df = top_k_df.groupBy(
            "query_id", (col("shard") % num_shards).alias("shard")
        ).agg(merged_hits)
    hits_df = top_k_df.select("query_id", posexplode("best").alias("place", "hit"))
    rank = (col("place") + 1).alias("rank")
    score = (-col("hit.cost")).alias("score")
    return hits_df.select("query_id", rank, "hit.vec_id", score)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    df = df.where(col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
    return materialize(df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition and replicate it once per partition of the other input."""
    partition_id = pmod(xxhash64("vec_id"), lit(num_partitions)).alias(partition_col)
    return df.select(
        "*",
        partition_id,
        explode(sequence(lit(0).cast("long"), lit(num_replicas - 1))).alias(
            replica_col
        ),
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, config: TilingConfig
) -> tuple[np.ndarray, pa.ListArray]:
    query_ids = block["vec_id"].to_numpy()
    query_starts = range(0, len(block), config.tile_queries)
    query_tiles = [
        _TileOperand(block["vector"].slice(start, config.tile_queries))
        for start in query_starts
    ]
    # Track k + 1 results, since one may be a self-match that is removed below.
    scores, ids = (np.empty((len(block), 0), np.int64) for _ in range(2))
    for tile_start in range(0, len(shard) if len(block) else 0, config.tile_vectors):
        tile = shard.slice(tile_start, config.tile_vectors)
        candidates, candidate_ids = (
            _TileOperand(tile["vector"]),
            tile["vec_id"].to_numpy(),
        )
        tile_results = [
            _select_top_k(
                *_select_top_chunks(
                    _compute_inner_products(query_tile, candidates),
                    candidate_ids,
                    k + 1,
                ),
                k + 1,
            )
            for query_tile in query_tiles
        ]
        tile_scores, tile_ids = map(np.vstack, zip(*tile_results, strict=True))
        scores, ids = _select_top_k(
            np.hstack([scores, tile_scores]), np.hstack([ids, tile_ids]), k + 1
        )
    order = np.argsort(-scores, axis=1, kind="stable")
    scores = np.take_along_axis(scores, order, axis=1)
    ids = np.take_along_axis(ids, order, axis=1)
    is_not_self = ids != query_ids[:, None]
    top_k_mask = is_not_self & (is_not_self.cumsum(axis=1) <= k)
    hits = pa.StructArray.from_arrays(
        [pa.array(-scores[top_k_mask]), pa.array(ids[top_k_mask])], ["cost", "vec_id"]
    )
    return query_ids, to_list_array(hits, top_k_mask.sum(axis=1))


class _TileOperand:
    """A tile's query or candidate matrix, zero-padded and cast to the narrowest float type that keeps products exact."""

    def __init__(self, vectors: pa.ChunkedArray) -> None:
        self.integers = to_padded_matrix(
            vectors, pc.max(pc.list_value_length(vectors)).as_py()
        )
        squared_norms = np.square(self.integers, dtype=np.float64).sum(axis=1)
        self.is_large = squared_norms >= _EXACT_IN_DOUBLES
        self.floats = self.integers.astype(
            np.float32 if squared_norms.max() < _EXACT_IN_FLOATS else np.float64
        )
        self.floats[self.is_large] = 0


def _compute_inner_products(
    queries: _TileOperand, candidates: _TileOperand
) -> np.ndarray:
    """Compute all inner products with BLAS, falling back to Python integers for vectors too large for float64."""
    width = min(queries.floats.shape[1], candidates.floats.shape[1])
    scores = queries.floats[:, :width] @ candidates.floats[:, :width].T
    if queries.is_large.any() or candidates.is_large.any():
        left, right = (
            operand.integers[:, :width].astype(object)
            for operand in (queries, candidates)
        )
        scores = scores.astype(np.int64)
        scores[queries.is_large] = (left[queries.is_large] @ right.T).clip(
            -_LONG_MAX, _LONG_MAX
        )
        scores[:, candidates.is_large] = (left @ right[candidates.is_large].T).clip(
            -_LONG_MAX, _LONG_MAX
        )
    return scores


def _select_top_chunks(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the int64 scores and ids from each row's ``k`` chunks with the highest maxima.

    Those ``k`` maxima outrank every score in the remaining chunks, so a single pass prunes most of the tile.
    """
    width = scores.shape[1]
    if width <= k * _CHUNK_SIZE:
        return scores.astype(np.int64), ids
    chunk_starts = np.arange(0, width, _CHUNK_SIZE)
    _, top_chunk_starts = _select_top_k(
        np.maximum.reduceat(scores, chunk_starts, axis=1), chunk_starts, k
    )
    columns = (top_chunk_starts[:, :, None] + np.arange(_CHUNK_SIZE)).reshape(
        len(scores), -1
    )
    clipped_columns = columns.clip(max=width - 1)
    selected_scores = np.take_along_axis(scores, clipped_columns, axis=1).astype(
        np.int64
    )
    return (
        np.where(columns < width, selected_scores, -_LONG_MAX - 1),
        ids[clipped_columns],
    )


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and their ids, unsorted. Ids are ascending, so ties go to the smaller id."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    top_k_mask = is_above | (
        is_tied
        & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= k - is_above.sum(axis=1, keepdims=True)
        )
    )
    return scores[top_k_mask].reshape(-1, k), np.broadcast_to(ids, scores.shape)[
        top_k_mask
    ].reshape(-1, k)
