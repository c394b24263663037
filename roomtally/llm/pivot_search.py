"""Exact top-k search by integer inner product, with pivot-table pruning.

An extra coordinate maps all rows of a block onto a sphere, where a higher inner product means a
shorter distance. Each row's distances to a set of pivots are precomputed. By the triangle
inequality, the largest difference between a query's and a row's distance to any pivot is a lower
bound on the distance between them. Rows are scored in order of that bound until no remaining row
can enter the top k (Micó, Oncina and Vidal, "A new version of the nearest-neighbour approximating
and eliminating search algorithm", 1994). The pruning rate depends on how clustered the vectors are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from roomtally.sources.workspace import materialize

PIVOTS = 48
# Approximate number of rows and queries per search task.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 8192
# Relax bounds by more than their rounding error so that a true result is never pruned.
_SLACK = 1e-5
_LONG = np.iinfo(np.int64)


class PivotTable:
    """An index of integer vectors, their ids, and their distances to farthest-first pivots."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, pivots: int = PIVOTS
    ) -> None:
        self.ids, self.vectors = ids, vectors
        self.scored = 0
        norms = np.linalg.norm(vectors, axis=1)
        self._radius = max(norms.max(), 1.0)
        extra_coord = np.sqrt(1 - (norms / self._radius) ** 2)
        points = np.column_stack([vectors / self._radius, extra_coord])

        pivot_indices = []
        distances = []
        min_distances = np.full(len(ids), np.inf)
        for _ in range(min(pivots, len(ids))):
            pivot_indices.append(min_distances.argmax())
            distances.append(_cosine_to_distance(points @ points[pivot_indices[-1]]))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = points[pivot_indices, :-1]
        self._table = np.array(distances)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k ids and scores, excluding `query_id`. Ties go to the smaller id."""
        query_norm = max(np.linalg.norm(query), 1.0)
        max_score = query_norm * self._radius
        diffs = (
            self._table
            - _cosine_to_distance(self._pivots @ query / query_norm)[:, None]
        )
        distance_bounds = np.abs(diffs, out=diffs).max(axis=0).astype(float)
        order = np.argsort(distance_bounds)
        order = order[self.ids[order] != query_id]
        score_bounds = max_score * (1 - distance_bounds[order] ** 2 / 2 + _SLACK)

        ids = scores = np.empty(0, np.int64)
        num_scored = 0
        while num_scored < len(order) and (
            len(ids) < k or max(score_bounds[num_scored], _LONG.min) >= scores[-1]
        ):
            rows = order[num_scored : num_scored + max(4 * k, num_scored)]
            batch_scores = self._products(rows, query, max_score)
            is_candidate = batch_scores >= (scores[-1] if len(ids) == k else _LONG.min)
            ids = np.append(ids, self.ids[rows[is_candidate]])
            scores = np.append(scores, batch_scores[is_candidate])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            num_scored = num_scored + len(rows)
        self.scored += num_scored
        return ids, scores

    def _products(
        self, rows: np.ndarray, query: np.ndarray, max_score: float
    ) -> np.ndarray:
        if max_score < _LONG.max / 2:
            return self.vectors[rows] @ query
        exact_products = self.vectors[rows].astype(object) @ query.astype(object)
        return exact_products.clip(_LONG.min, _LONG.max).astype(np.int64)


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0)).astype(np.float32)


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame, rows: DataFrame, k: int = 10, pivots: int = PIVOTS
) -> DataFrame:
    """Find the k top-scoring rows (`vec_id`, `vector`) for each query (`query_id`, `vector`).

    Returns `query_id`, `rank` (one-based), `vec_id` and `score`, the inner product. Ties go to the
    smaller `vec_id`, and rows with the same id as the query are excluded. If there are fewer than
    k rows, all are returned. Each pair of query block and row block is searched in one task.

    Records with a null id, a null vector or a null component are ignored. Shorter vectors are
    zero-padded. Duplicate rows and duplicate queries are treated independently. Scores that
    overflow are clamped to the int64 range.
    """
    rows, num_row_blocks = _assign_blocks(rows, "vec_id", BLOCK_ROWS)
    queries, num_query_blocks = _assign_blocks(queries, "query_id", BLOCK_QUERIES)

    def search_block(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        results = [np.empty((0, 4), np.int64)]
        if len(query_block) and len(row_block):
            vectors = _to_matrix(
                pa.chunked_array(
                    query_block["vector"].chunks + row_block["vector"].chunks
                )
            )
            table = PivotTable(
                row_block["vec_id"].to_numpy(), vectors[len(query_block) :], pivots
            )
            query_keys = zip(
                query_block["number"].to_pylist(),
                query_block["query_id"].to_pylist(),
                strict=True,
            )
            for (surrogate_key, query_id), query in zip(query_keys, vectors):
                hits = np.broadcast_arrays(
                    surrogate_key, query_id, *table.search(query, query_id, k)
                )
                results.append(np.column_stack(hits))
        return pa.table(
            list(np.vstack(results).T), ["number", "query_id", "vec_id", "score"]
        )

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))

    block_keys = ["query_block", "row_block"]
    queries = queries.withColumnRenamed("block", block_keys[0]).withColumn(
        block_keys[1], explode_block_ids(num_row_blocks)
    )
    rows = rows.withColumnRenamed("block", block_keys[1]).withColumn(
        block_keys[0], explode_block_ids(num_query_blocks)
    )
    schema = "number long, query_id long, vec_id long, score long"
    hits = (
        queries.groupBy(*block_keys)
        .cogroup(rows.groupBy(*block_keys))
        .applyInArrow(search_block, schema)
    )
    rank = row_number().over(
        Window.partitionBy("number").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_blocks(
    vectors: DataFrame, id_column: str, block_size: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors with a unique `number` and a `block`, plus the block count."""
    valid_vectors = vectors.select(
        col(id_column).cast("long"), col("vector").cast("array<long>")
    )
    valid_vectors = valid_vectors.filter(
        f"{id_column} IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    keyed_vectors = materialize(
        valid_vectors.withColumn("number", monotonically_increasing_id())
    )
    num_blocks = max(1, math.ceil(keyed_vectors.count() / block_size))
    return (
        keyed_vectors.withColumn("block", pmod(xxhash64("number"), num_blocks)),
        num_blocks,
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
