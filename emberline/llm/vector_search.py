"""Exact top-k inner product search using tiled matrix multiplication and tree aggregation."""

import math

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
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from emberline.llm import arrays
from emberline.llm.frames import repartition_by_keys

BLOCK_COMPONENTS = 1024**2
FAN_IN = 32
_SCORES_PER_BATCH = 1024**2
_EXCLUDED_SCORE = -(2**63)
_MAX_SCORE = 2**63 - 1


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to `floor(scale * x)`; return null for a null or non-finite vector."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return up to `k` highest-scoring corpus rows per query; both inputs are `(vec_id, vector)`.

    Vectors contain integers, so scores are exact, but are clamped to the 64-bit range. Returns
    `query_id`, `rank` (1-based), `vec_id` and `score`. Ties go to the smaller id, and corpus rows
    with the query's own id are excluded.

    Queries are hash-partitioned into tiles and the corpus into shards of about `block_components`
    values each, so neither side is broadcast. Each tile-shard pair is scored once and yields `k`
    candidates per query. The candidate lists are then merged `fan_in` at a time.

    Rows with a null id, vector or component are dropped, and shorter vectors are treated as
    zero-padded. Rows are deduplicated, and queries with the same id share one result list. Extra
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    queries, num_tiles = _assign_blocks(queries, "tile", block_components)
    corpus, num_shards = _assign_blocks(corpus, "shard", block_components)

    def replicate_and_group(df: DataFrame, block_col: str, num_blocks: int):
        replicated_df = df.withColumn(
            block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        return repartition_by_keys(replicated_df, "tile", "shard").groupBy(
            "tile", "shard"
        )

    def search_shard(tile: pa.Table, shard: pa.Table) -> pa.Table:
        return _top_k_in_shard(tile, shard.sort_by("vec_id"), k)

    candidates = (
        replicate_and_group(queries, "shard", num_shards)
        .cogroup(replicate_and_group(corpus, "tile", num_tiles))
        .applyInArrow(
            search_shard,
            "query_id long, branch int, best array<struct<loss:long, id:long>>",
        )
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        branch = (col("branch") % num_shards).alias("branch")
        candidates = candidates.groupBy("query_id", branch).agg(
            merged_top_k.alias("best")
        )
    return candidates.select(
        "query_id", posexplode("best").alias("place", "found")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        col("found.id").alias("vec_id"),
        (-col("found.loss")).alias("score"),
    )


def _assign_blocks(
    df: DataFrame, block_col: str, block_components: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with a block id in `block_col`, and the number of blocks."""
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    df = df.where(isnotnull("vec_id") & forall("vector", isnotnull))
    total_components = df.agg(F.sum(size("vector") + 1)).first()[0] or 0
    num_blocks = max(math.ceil(total_components / block_components), 1)
    block_id = pmod(xxhash64("vec_id", "vector"), lit(num_blocks)).cast("int")
    return df.distinct().withColumn(block_col, block_id), num_blocks


def _top_k_in_shard(tile: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` rows from a shard sorted by id; `loss` is the negated score."""
    if not len(shard):
        tile = tile[:0]
    dim = min(
        arrays.list_lengths(table["vector"]).max(initial=0) for table in (tile, shard)
    )
    query_matrix, corpus_matrix = _cast_to_exact_dtype(
        _to_matrix(tile["vector"], dim), _to_matrix(shard["vector"], dim)
    )
    query_ids = tile["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()
    k = min(k, len(corpus_ids))
    top_indices, top_scores = np.empty((2, len(tile), k), dtype=np.int64)
    for chunk in arrays.bounded_slices(
        np.full(len(tile), len(corpus_ids)), _SCORES_PER_BATCH
    ):
        scores = query_matrix[chunk] @ corpus_matrix.T
        if scores.dtype == object:
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
        scores = scores.astype(np.int64)
        scores[query_ids[chunk, None] == corpus_ids] = _EXCLUDED_SCORE
        top_indices[chunk] = _top_k_indices(scores, k)
        top_scores[chunk] = np.take_along_axis(scores, top_indices[chunk], axis=1)
    is_valid = top_scores != _EXCLUDED_SCORE
    candidates = pa.StructArray.from_arrays(
        [-top_scores[is_valid], corpus_ids[top_indices[is_valid]]], ["loss", "id"]
    )
    candidate_lists = arrays.to_list_array(
        candidates, arrays.lengths_to_offsets(is_valid.sum(axis=1))
    )
    return pa.table(
        {"query_id": query_ids, "branch": tile["shard"], "best": candidate_lists}
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = arrays.list_lengths(vectors)
    clipped_lengths = np.minimum(lengths, dim)
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), dtype=np.int64)
    matrix[np.arange(dim) < clipped_lengths[:, None]] = values[
        arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return matrix


def _cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to a dtype that keeps their product exact; prefer float64 for BLAS speed."""
    score_bound = left.shape[1] * math.prod(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    dtype = (
        np.float64
        if score_bound < 2**53
        else np.int64 if score_bound <= _MAX_SCORE else object
    )
    return left.astype(dtype), right.astype(dtype)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` scores, by descending score then by index."""
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    rows, columns = (scores >= kth_scores).nonzero()
    sort_order = np.lexsort((~scores[rows, columns], rows))
    row_starts = rows.searchsorted(np.arange(len(scores)))
    return columns[sort_order[row_starts[:, None] + np.arange(k)]]
