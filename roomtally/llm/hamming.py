"""Hamming-distance similarity join on 64-bit fingerprints, using multi-index hashing.

Two fingerprints within distance d differ by at most d // 2 bits in at least one of their halves.
Each half is therefore indexed in a hash table. A fingerprint probes the small Hamming ball around
each of its halves, then verifies the full distance to each candidate (Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing", 2012).

Oversized buckets are not searched directly. Their members share one half, so the same step is
applied recursively to the other half. This bounds the bucket size without missing any pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit

from roomtally.operators.joins import lookup_join, salted_join
from roomtally.sources.workspace import materialize

BUCKET_SIZE = 1024
# Bucket key: the offset of the bits still to be matched, and the value of all other bits.
_BUCKET = ["open_from", "matched"]
_FOREST_NODES = 2**19


def find_neighbours(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return rows of a `fingerprint` and an array `near` of its neighbours.

    Every pair within `max_distance` appears in at least one row.
    """
    # A probe is a fingerprint with some bits flipped. Unflipped probes are also the index entries.
    probes = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS probe", "0 AS open_from"
    )
    near_expr = f"filter(bucket, f -> bit_count(f ^ fingerprint) BETWEEN 1 AND {max_distance}) AS near"
    matches = []
    for half_width in (32, 16, 8, 4, 2, 1):
        probes = _probe_halves(probes, half_width, max_distance)
        if not matches:
            # Matching is symmetric, so probing in one direction is enough.
            probes = probes.filter("probe <= fingerprint")
        entries = probes.filter("probe = fingerprint")
        bucket_sizes = entries.groupBy(*_BUCKET).count()
        oversized = materialize(bucket_sizes.filter(col("count") > max(BUCKET_SIZE, 2)))
        buckets = (
            lookup_join(entries, oversized, _BUCKET, "left_anti")
            .groupBy(*_BUCKET)
            .agg(collect_list("fingerprint").alias("bucket"))
        )
        candidates = salted_join(probes.drop("probe"), buckets, _BUCKET, "inner")
        matches.append(
            candidates.selectExpr("fingerprint", near_expr).filter("size(near) > 0")
        )
        if oversized.isEmpty():
            break
        probes = materialize(lookup_join(probes, oversized, _BUCKET, "left_semi"))
    return reduce(DataFrame.unionByName, matches)


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full neighbour graph.

    Each task runs union-find and keeps only the edges that merge two components, so a dense cluster
    yields about one edge per member per task instead of one per pair.
    """

    def build_spanning_forest(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.get(node, node)) != node:
                parents[node] = node = parents.get(parent, parent)
            return node

        for batch in batches:
            edges = []
            for source, neighbours in zip(
                batch["fingerprint"].to_pylist(), batch["near"], strict=True
            ):
                if len(parents) > _FOREST_NODES:
                    parents.clear()
                for neighbour in neighbours.values.to_numpy().tolist():
                    if (root_a := find_root(source)) != (
                        root_b := find_root(neighbour)
                    ):
                        parents[root_a] = root_b
                        edges.append({"a": source, "b": neighbour})
            yield pa.RecordBatch.from_pylist(
                edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
            )

    return find_neighbours(fingerprints, max_distance).mapInArrow(
        build_spanning_forest, "a long, b long"
    )


def _probe_halves(probes: DataFrame, half_width: int, max_distance: int) -> DataFrame:
    """Expand each probe over both halves of its unmatched bits.

    The search radius in each half is half of the probe's remaining distance budget.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(half_width), radius)
    ]
    remaining_distance = f"{max_distance} - bit_count(probe ^ fingerprint)"
    return (
        probes.withColumn(
            "flips", explode(array(*[lit(mask).cast("long") for mask in flip_masks]))
        )
        .filter(f"2 * bit_count(flips) <= {remaining_distance}")
        .withColumn("side", explode(lit([0, half_width])))
        .selectExpr(
            "fingerprint",
            "probe ^ shiftleft(flips, open_from + side) AS probe",
            f"open_from + {half_width} - side AS open_from",
        )
        .withColumn(
            "matched", expr(f"probe & ~shiftleft({2**half_width - 1}L, open_from)")
        )
    )
