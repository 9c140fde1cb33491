"""Exact top-k inner product search with block-max pruning.

The method is from Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024).
Vectors are reordered so that similar ones are adjacent, then grouped into contiguous blocks. Each dimension yields two
terms, one per sign, and each block stores the maximum of every term. The query-weighted sum of these maxima is an upper
bound on the score of any vector in the block. A search visits blocks in descending order of upper bound, scores each
using its forward index, and terminates early once a bound falls below the kth best score. How tightly the vectors
cluster affects how many blocks are pruned, but never the result.

Vectors are split into shards and queries into batches, so that each task holds a bounded amount of both.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    transform,
)

from staymix.operators.ranking import number_rows, top_k
from staymix.session import task_count
from staymix.sources.workspace import materialize

_BLOCKS_PER_STEP = 32
_TILES_PER_TASK = 8
_POWER_ITERATIONS = 3
_NO_SCORE = np.iinfo(np.int64).min


def quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding floor(scale * x) for each component x of ``embedding``.

    Rows are dropped if the id or embedding is null, if any component is null or non-finite, or if the vector's squared
    norm would overflow a 64-bit integer.
    """

    def rescale(component: Column) -> Column:
        return component.cast("double") * scale

    squared_norm_bound = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + (F.abs(rescale(x)) + 1) ** 2
    )
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    vector = transform("embedding", lambda component: floor(rescale(component)))
    return valid_vectors.select(col("vec_id").cast("long"), vector.alias("vector"))


def _to_padded_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert the vectors to a zero-padded matrix with one row per vector."""
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _order_by_similarity(vectors: np.ndarray, block_rows: int) -> np.ndarray:
    """Return a row permutation by recursively bisecting at block boundaries along the first principal component."""
    if len(vectors) <= block_rows:
        return np.arange(len(vectors))
    centred = vectors - vectors.mean(axis=0)
    projections = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_POWER_ITERATIONS):
        projections = centred @ (
            projections / (np.abs(projections).max() or 1) @ centred
        )
    halves = np.split(
        np.argsort(projections),
        [math.ceil(len(vectors) / block_rows) // 2 * block_rows],
    )
    return np.concatenate(
        [half[_order_by_similarity(vectors[half], block_rows)] for half in halves]
    )


class BlockIndex:
    """Block-max index for one shard. ``blocks_scored`` counts the blocks that were not pruned, across all searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        # Pad the last block by repeating its last vector, which leaves the block maxima unchanged.
        positions = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        row_indices = _order_by_similarity(vectors, block_rows)[
            np.minimum(positions, len(ids) - 1)
        ]
        self._ids = ids[row_indices]
        self._forward = vectors[row_indices]
        self._is_real = positions < len(ids)
        self._term_maxima = np.hstack(
            (self._forward.max(axis=1), -self._forward.min(axis=1))
        ).astype(float)
        self._largest = np.abs(self._term_maxima).max(initial=0)
        self.blocks_scored = 0

    def _bounds(self, query: np.ndarray) -> np.ndarray:
        """Compute each block's score upper bound, using floats to avoid overflow and a margin for rounding error."""
        weights = np.maximum(np.concatenate((query, -query)), 0).astype(float)
        return self._term_maxima @ weights + 1e-9 * self._largest * weights.sum()

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors other than ``exclude_id``, breaking ties by smaller id."""
        upper_bounds = self._bounds(query)
        block_order = np.argsort(-upper_bounds)
        ids = scores = np.empty(0, np.int64)
        kth_score = _NO_SCORE
        for start in range(0, len(block_order), _BLOCKS_PER_STEP):
            blocks = block_order[start : start + _BLOCKS_PER_STEP]
            # Keep blocks whose bound equals the kth score, since they may contain a tie with a smaller id.
            blocks = blocks[upper_bounds[blocks] >= kth_score]
            if not len(blocks):
                break
            self.blocks_scored += len(blocks)
            new_scores = self._forward[blocks] @ query
            new_ids = self._ids[blocks]
            is_candidate = (
                (new_scores >= kth_score)
                & self._is_real[blocks]
                & (new_ids != exclude_id)
            )
            if is_candidate.any():
                ids = np.append(ids, new_ids[is_candidate])
                scores = np.append(scores, new_scores[is_candidate])
                top_indices = np.lexsort((ids, -scores))[:k]
                ids = ids[top_indices]
                scores = scores[top_indices]
                kth_score = scores[-1] if len(scores) == k else _NO_SCORE
        return ids, scores


def _search_tile(shard: pa.Table, batch: pa.Table, k: int, block_rows: int) -> pa.Table:
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, batch)
    )
    index = BlockIndex(
        shard["vec_id"].to_numpy(),
        _to_padded_matrix(shard["vector"], n_dims),
        block_rows,
    )
    queries = zip(
        _to_padded_matrix(batch["vector"], n_dims), batch["query_id"].to_numpy()
    )
    ids, scores = zip(
        *(index.search(query, k, query_id) for query, query_id in queries)
    )
    query_keys = batch.select(["query", "query_id"]).take(
        np.repeat(np.arange(len(batch)), list(map(len, ids)))
    )
    return query_keys.append_column("vec_id", [np.concatenate(ids)]).append_column(
        "score", [np.concatenate(scores)]
    )


def _split_into_parts(
    vectors: DataFrame, max_rows: int, min_parts: int = 1
) -> tuple[DataFrame, int]:
    """Return the rows with ``position`` (row number by id) and ``part`` (equal-sized bucket), and the part count."""
    materialized = materialize(
        vectors.select("vec_id", "vector", monotonically_increasing_id().alias("row"))
    )
    n_rows = materialized.count()
    n_parts = min(n_rows, max(min_parts, math.ceil(n_rows / max_rows)))
    numbered = number_rows(materialized, ["vec_id", "row"], "position").drop("row")
    return (
        numbered.withColumn("part", expr(f"position * {n_parts} div {max(n_rows, 1)}")),
        n_parts,
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_rows: int = 16,
    shard_rows: int = 8192,
    batch_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must match the output of :func:`quantise_vectors`. Vectors with the query's own id are excluded, ties
    are broken by smaller id, and a query with fewer than ``k`` candidates returns all of them. Shorter vectors are
    zero-padded. Duplicate rows count as separate candidates or queries. If either input is empty, so is the result.
    """
    vectors, n_shards = _split_into_parts(
        vectors, shard_rows, min_parts=task_count(vectors.sparkSession)
    )
    queries, n_batches = _split_into_parts(queries, batch_rows)

    def explode_range(n_parts: int) -> Column:
        return explode(F.slice(sequence(lit(0).cast("long"), lit(n_parts)), 1, n_parts))

    def group_by_tile(df: DataFrame) -> GroupedData:
        n_partitions = max(
            task_count(df.sparkSession), n_shards * n_batches // _TILES_PER_TASK
        )
        return df.repartition(n_partitions, "shard", "batch").groupBy("shard", "batch")

    def search(shard: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_tile(shard, batch, k, block_rows)

    vectors = vectors.select(
        col("part").alias("shard"),
        explode_range(n_batches).alias("batch"),
        "vec_id",
        "vector",
    )
    queries = queries.withColumnsRenamed(
        {"part": "batch", "position": "query", "vec_id": "query_id"}
    )
    queries = queries.withColumn("shard", explode_range(n_shards))
    tiles = group_by_tile(vectors).cogroup(group_by_tile(queries))
    hits = tiles.applyInArrow(
        search, "query long, query_id long, vec_id long, score long"
    )
    return top_k(hits, ["query"], [desc("score"), "vec_id"], k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )
