"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each task
multiplies one block by one shard, tile by tile, and selects each tile's top k without a full sort.
The partial results for each query are then merged by tree reduction, so a task handles only a few of
them at a time. Nothing is broadcast, and neither side has to fit on one machine.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgermill.llm.batches import to_list_array, to_padded_matrix
from ledgermill.llm.columns import is_finite_vector
from ledgermill.session import get_shuffle_partitions

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_MAX_LONG = 2**63 - 1


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
    block_bytes: int = 32 << 20,
    fan_in: int = 32,
) -> DataFrame:
    """Return ``query_id, rank, candidate_id, score`` for each query's top ``k`` candidates by inner product.

    Ranks start at 1 and ties go to the smaller id. If there are fewer than ``k`` candidates, all are
    returned; if either input is empty, so is the result. Integer vectors produce exact long scores,
    clamped to +/-(2**63 - 1); other vectors produce doubles.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Short or empty
    vectors are zero-padded. Query rows are deduplicated, an id with several vectors gets results for
    each vector, and duplicate candidate rows are ranked separately. Other columns are ignored.

    Each task holds about ``block_bytes`` of each side, and each merge combines ``fan_in`` lists per query.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    input_dfs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in input_dfs
    )
    score_type = "bigint" if is_integral else "double"
    query_df, candidate_df = (
        df.select(
            col(id_column).alias("id"), col(vector_column).alias("vector")
        ).filter(col("id").isNotNull() & is_finite_vector(col("vector")))
        for df in input_dfs
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (query_df, candidate_df)
    )
    dim = max(query_dim or 1, candidate_dim or 1)
    block_rows = max(block_bytes // (8 * max(dim, k)), 1)
    n_blocks = max(ceil(n_queries / block_rows), 1)
    min_shards = min(
        get_shuffle_partitions(candidate_df.sparkSession) // n_blocks,
        n_candidates // _TILE_CANDIDATES,
    )
    n_shards = max(ceil(n_candidates / block_rows), min_shards, 1)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, dim, exclude_own_id)

    query_id_type, candidate_id_type = (
        df.schema["id"].dataType.simpleString() for df in (query_df, candidate_df)
    )
    best_type = f"array<struct<cost: {score_type}, id: {candidate_id_type}>>"
    query_df = _partition_and_replicate(
        query_df.distinct(), "block", n_blocks, "shard", n_shards
    )
    candidate_df = _partition_and_replicate(
        candidate_df.groupBy("id", "vector").count(),
        "shard",
        n_shards,
        "block",
        n_blocks,
    )
    cogrouped = query_df.groupBy("block", "shard").cogroup(
        candidate_df.groupBy("block", "shard")
    )
    partials = cogrouped.applyInArrow(
        search,
        f"query_id {query_id_type}, row_hash bigint, shard bigint, best {best_type}",
    )
    ranked = _merge_top_k(partials, n_shards, k, fan_in).select(
        "query_id", posexplode(sort_array("best"))
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.id AS candidate_id", "-col.cost AS score"
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    n_partitions: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition the rows and replicate each one for every partition of the other side."""
    hashed = df.withColumn("row_hash", xxhash64("id", "vector"))
    replica_ids = sequence(lit(0).cast("long"), lit(n_replicas - 1).cast("long"))
    return hashed.select(
        "*",
        pmod("row_hash", lit(n_partitions)).alias(partition_column),
        explode(replica_ids).alias(replica_column),
    )


def _merge_top_k(partials: DataFrame, n_shards: int, k: int, fan_in: int) -> DataFrame:
    """Tree-reduce the per-shard top-k lists to a single list per query."""
    while n_shards > 1:
        partials = partials.groupBy(
            "query_id", "row_hash", expr(f"shard div {fan_in}").alias("shard")
        ).agg(F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best"))
        n_shards = ceil(n_shards / fan_in)
    return partials


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, dim: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` candidates in one shard, unordered. ``cost`` is the negated score."""
    shard = shard.sort_by("id")
    shard = shard.take(
        np.repeat(np.arange(shard.num_rows), np.minimum(shard["count"].to_numpy(), k))
    )
    queries = to_padded_matrix(block["vector"], dim)
    candidates = to_padded_matrix(shard["vector"], dim)
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    is_integral = queries.dtype.kind == candidates.dtype.kind == "i"
    multiply, sentinel = (
        (_integer_products, -_MAX_LONG - 1)
        if is_integral
        else (_float_products, -np.inf)
    )

    best_scores = np.full((len(queries), k), sentinel)
    best_indices = np.zeros((len(queries), k), np.int64)
    for query_start in range(0, len(queries), _TILE_QUERIES):
        rows = slice(query_start, query_start + _TILE_QUERIES)
        for candidate_start in range(0, len(candidates), _TILE_CANDIDATES):
            columns = slice(candidate_start, candidate_start + _TILE_CANDIDATES)
            tile = multiply(queries[rows], candidates[columns])
            if exclude_own_id:
                tile[query_ids[rows, None] == candidate_ids[columns]] = sentinel
            top_k = _top_k_indices(tile, k)
            # Keep earlier tiles on the left so that ties still resolve to the smallest id.
            scores = np.hstack([best_scores[rows], np.take_along_axis(tile, top_k, 1)])
            indices = np.hstack([best_indices[rows], candidate_start + top_k])
            top_k = _top_k_indices(scores, k)
            best_scores[rows] = np.take_along_axis(scores, top_k, 1)
            best_indices[rows] = np.take_along_axis(indices, top_k, 1)

    is_valid = best_scores != sentinel
    ids = shard["id"].take(best_indices[is_valid]).combine_chunks()
    best = to_list_array(
        pa.StructArray.from_arrays([-best_scores[is_valid], ids], ["cost", "id"]),
        is_valid.sum(1),
    )
    return pa.table(
        {
            "query_id": block["id"],
            "row_hash": block["row_hash"],
            "shard": block["shard"],
            "best": best,
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores in index order. Ties go to the lowest index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    top_k_mask = above | (
        tied & (tied.cumsum(1, dtype=np.int32) <= k - above.sum(1, keepdims=True))
    )
    return np.nonzero(top_k_mask)[1].reshape(-1, k)


def _float_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.nan_to_num(
        queries.astype(np.float64) @ candidates.astype(np.float64).T, copy=False
    )


def _integer_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products using the fastest dtype that can represent every partial sum."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    bound = np.abs(left).sum(1).max() * np.abs(right).max()
    if bound < 2**52:
        return (left @ right.T).astype(np.int64)
    if bound < 2**62:
        return queries.astype(np.int64) @ candidates.astype(np.int64).T
    exact = queries.astype(object) @ candidates.astype(object).T
    return np.clip(exact, -_MAX_LONG, _MAX_LONG).astype(np.int64)
