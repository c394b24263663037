import math

import numpy as np
from pyspark.sql.functions import col

from roomtally.llm import pivot_search
from roomtally.llm.pivot_search import PivotTable, quantize_embedding, top_k
from roomtally.sources.workspace import create_literal_df
from tests.llm.support import documents, sort_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query_id, query, rows, k) -> list[tuple]:
    scores = [
        (sum(map(int.__mul__, query, v)), vec_id)
        for vec_id, v in rows
        if vec_id != query_id
    ]
    clamped = [
        (max(-(2**63), min(score, 2**63 - 1)), vec_id) for score, vec_id in scores
    ]
    top_hits = sorted(clamped, key=lambda hit: (-hit[0], hit[1]))[:k]
    return [
        (query_id, rank, vec_id, score)
        for rank, (score, vec_id) in enumerate(top_hits, start=1)
    ]


def run_top_k(spark, queries, rows, k):
    queries_df = documents(spark, queries, VECTOR_SCHEMA).withColumnRenamed(
        "vec_id", "query_id"
    )
    return sort_rows(
        top_k(queries_df, documents(spark, rows, VECTOR_SCHEMA), k, pivots=6).collect()
    )


def test_pivots_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 300, (30, 32))
    vectors = (
        centroids[np.arange(6_000) % 30] + rng.normal(0, 20, (6_000, 32))
    ).astype(np.int64)
    table = PivotTable(np.arange(6_000), vectors)
    for query_id in range(50):
        scores = vectors @ vectors[query_id]
        expected = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:10]
        assert table.search(vectors[query_id], query_id, 10)[0].tolist() == expected
    assert table.scored < 0.5 * 50 * 6_000


def test_blockwise_search_is_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK_ROWS", 200)
    monkeypatch.setattr(pivot_search, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(0).integers(-4, 5, (600, 3))
    vectors[::3] = [4, 4, 1]
    edge_cases = [
        (-1, [0, 0, 0]),
        (-2, []),
        (-3, [9]),
        (-4, [1, 1, 1, 50]),
        *[(5, [4, 4, 4])] * 2,
    ]
    invalid_rows = [(None, [9, 9, 9]), (-5, None), (-6, [9, None, 9])]
    rows = [*enumerate(vectors.tolist()), *edge_cases]
    queries = rows[:40] + edge_cases
    expected = [hit for query in queries for hit in reference_top_k(*query, rows, 5)]
    assert run_top_k(
        spark, queries + invalid_rows, rows + invalid_rows, 5
    ) == sort_rows(expected)


def test_handles_score_overflow_and_fewer_than_k_rows(spark):
    rows = [(1, [2**62, 1]), (2, [1, 1]), (3, [-(2**63), 0]), (4, [2**31 + 1, 2**31])]
    expected = [hit for query in rows for hit in reference_top_k(*query, rows, 10)]
    assert run_top_k(spark, rows, rows, 10) == sort_rows(expected)


def test_empty_inputs_return_no_rows(spark):
    assert (
        run_top_k(spark, [(1, [1])], [], 3) == run_top_k(spark, [], [(1, [1])], 3) == []
    )


def test_only_finite_vectors_are_quantized(spark):
    rows = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [0.0, -math.inf]]
    df = create_literal_df(spark, zip(rows), "embedding array<float>")
    actual = [
        row[0]
        for row in df.select(quantize_embedding(col("embedding"), 1024)).collect()
    ]
    assert actual == [[512, -1], [], None, None, None, None]
