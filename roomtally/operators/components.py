"""Connected components by randomized contraction.

Each iteration merges every node into the lowest-hash node reachable from it. Considering only
direct neighbours already shrinks the graph by a constant factor in expectation, so the number of
iterations is logarithmic in the graph size and independent of its diameter (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020). This implementation follows all edges
within a partition, which contracts the neighbourhood of a high-degree node in a single iteration.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, struct, xxhash64

from roomtally.operators.joins import lookup_join
from roomtally.sources.workspace import materialize

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to its component's `leader` node."""
    leader_mappings: list[DataFrame] = []
    while True:
        canonical_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct())
        num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
        leaders = _find_local_leaders(edges, num_partitions, seed=len(leader_mappings))
        if num_partitions == 1:
            break
        leader_mappings.append(materialize(leaders))
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "a", leader_mappings[-1]),
            "b",
            leader_mappings[-1],
        )

    for mapping in reversed(leader_mappings):
        leaders = _replace_with_leaders(mapping, "leader", leaders)
    return leaders


def _find_local_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Hash-partition the edges; map each node to the lowest-hash node reached in any partition."""

    def find_partition_leaders(partition: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [*partition["a"].chunks, *partition["b"].chunks]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        rank = np.empty(len(nodes), np.int64)
        rank[codes] = np.concatenate([partition["rank_a"], partition["rank_b"]])
        rank_order = np.argsort(rank)
        a, b = np.split(np.argsort(rank_order)[codes], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        leader = rank_order[root]
        return pa.table(
            {
                "node": nodes.take(rank_order),
                "leader": nodes.take(leader),
                "rank": rank[leader],
            }
        )

    node_type = dict(edges.dtypes)["a"]
    salt = lit(seed)
    return (
        edges.withColumns(
            {f"rank_{endpoint}": xxhash64(salt, endpoint) for endpoint in ("a", "b")}
        )
        .groupBy(pmod(xxhash64(salt, "a", "b"), num_partitions))
        .applyInArrow(
            find_partition_leaders, f"node {node_type}, leader {node_type}, rank bigint"
        )
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("leader"))
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmatched nodes unchanged."""
    keyed_df = df.select(col(node_col).alias("node"), struct("*").alias("row"))
    updated_row = col("row").withField(node_col, coalesce("leader", "node"))
    return (
        lookup_join(keyed_df, leaders, ["node"])
        .select(updated_row.alias("row"))
        .select("row.*")
    )
