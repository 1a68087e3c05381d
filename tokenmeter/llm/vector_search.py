"""Exact top-k inner product search using vector approximation files (VA-files).

Follows Weber, Schek and Blott (1998). Each shard of vectors gets a VA-file in which every
component is quantized to a cell index. A query scans the cells to bound each score, then scores
exact vectors in descending order of upper bound until no remaining candidate can enter its top k.

Queries are partitioned into blocks, and each task searches one shard for one block. Neither side
has to fit in memory as a whole, and a task emits only k rows per query.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenmeter.sources.folders import checkpointed

_QUANTIZATION_CELLS = 64
_SCANNED_QUERIES = 128

_SHARD_SCHEMA = (
    "shard long, ids array<long>, edges array<long>, cells binary, vectors array<long>"
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each ``embedding`` value to ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if
    the vector's norm is so large that its scores could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    return valid_embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_vector_index(
    vectors: DataFrame, shard_components: int = 1 << 19
) -> DataFrame:
    """Build a sharded, checkpointed index from the output of ``quantize_embeddings``.

    Each shard is one row covering about ``shard_components`` vector components. It holds the
    ``ids``, the ``edges`` of equal-frequency cells per dimension, one byte of ``cells`` per
    component, and the exact ``vectors``, zero-padded to the same length.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        exact = _to_matrix(rows["vector"])
        edges = np.sort(exact, axis=0)[
            np.linspace(0, len(exact) - 1, _QUANTIZATION_CELLS + 1).astype(int)
        ]
        cells = [
            np.digitize(values, dim_edges[1:-1])
            for values, dim_edges in zip(exact.T, edges.T)
        ]
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "ids": [rows["vec_id"].to_numpy()],
                "edges": [edges.ravel()],
                "cells": [np.stack(cells, axis=1).astype(np.uint8).tobytes()],
                "vectors": [exact.ravel()],
            }
        )

    sharded = vectors.withColumn(
        "shard", _hash_partition_id(_parts(vectors, shard_components))
    )
    return checkpointed(
        sharded.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
    )


def search_top_k(
    queries: DataFrame, index: DataFrame, k: int = 5, block_components: int = 1 << 16
) -> DataFrame:
    """Return up to ``k`` indexed rows with the highest inner product for each query.

    ``queries`` comes from ``quantize_embeddings``. Rows with the query's own id are excluded.
    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller
    id. Duplicate indexed rows are ranked separately, and queries with the same id share a ranking.
    """

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = _search_shard(block, shard, k) if len(block) and len(shard) else []
        columns = np.concatenate([np.empty((3, 0), np.int64), *matches], axis=1)
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    num_blocks = _parts(queries, block_components)
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    replicated_queries = queries.withColumns(
        {
            "block": _hash_partition_id(num_blocks),
            "shard": _explode_partition_ids(max_shard_id + 1),
        }
    )
    replicated_shards = index.withColumn("block", _explode_partition_ids(num_blocks))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicated_queries.groupBy("block", "shard")
        .cogroup(replicated_shards.groupBy("block", "shard"))
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _parts(vectors: DataFrame, components_per_partition: int) -> int:
    row_count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(
        1, min(row_count, ceil(row_count * (width or 1) / components_per_partition))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to a common width.

    Truncation is safe because the dropped components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> list[np.ndarray]:
    """Return each query's top ``k`` in the shard, one (query id, vector id, score) per column."""
    ids, edges, exact = (
        shard[name][0].values.to_numpy() for name in ("ids", "edges", "vectors")
    )
    exact, edges = exact.reshape(len(ids), -1), edges.reshape(
        _QUANTIZATION_CELLS + 1, -1
    ).astype(float)
    cells = np.frombuffer(shard["cells"][0].as_buffer(), np.uint8).reshape(exact.shape)
    low, high = (np.take_along_axis(edges, cells + offset, axis=0) for offset in (0, 1))
    centers = (low + high) / 2
    # Widen the cells by far more than the floating-point summation error so the bounds always hold.
    radii = (high - low) / 2 + 1e-9 * np.maximum(np.abs(low), np.abs(high))
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["vector"], exact.shape[1])
    matches = []
    for start in range(0, len(queries), _SCANNED_QUERIES):
        batch = queries[start : start + _SCANNED_QUERIES]
        estimates = batch @ centers.T
        margins = np.abs(batch) @ radii.T
        for query_id, query, estimate, margin in zip(
            query_ids[start:], batch, estimates, margins
        ):
            estimate[ids == query_id] = -np.inf
            rows, scores = _refine(
                query, estimate - margin, estimate + margin, exact, ids, k
            )
            matches.append(np.stack([np.full(len(rows), query_id), ids[rows], scores]))
    return matches


def _refine(
    query: np.ndarray,
    worst: np.ndarray,
    best: np.ndarray,
    exact: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact scores in descending order of upper bound until the top ``k`` are final.

    ``worst`` and ``best`` are the lower and upper bounds on each row's score.
    """
    threshold = np.partition(worst, -k)[-k] if len(worst) >= k else -np.inf
    candidates = np.flatnonzero((best >= threshold) & (best > -np.inf))
    candidates = candidates[np.argsort(-best[candidates])]
    rows = candidates[:0]
    scores = np.empty(0, np.int64)
    batch_size = k
    while len(candidates) and (len(rows) < k or best[candidates[0]] >= scores[-1]):
        batch = candidates[:batch_size]
        candidates = candidates[batch_size:]
        batch_size = 2 * batch_size
        rows = np.append(rows, batch)
        scores = np.append(scores, exact[batch] @ query)
        top_k = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[top_k], scores[top_k]
    return rows, scores
