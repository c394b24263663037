import random
from itertools import combinations

import pytest
import xxhash

from roomtally.llm import hamming, simhash
from roomtally.sources.workspace import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def reference_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance) -> set:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 1024), (3, 1024), (3, 20), (4, 1024)]
)
def test_finds_all_pairs_within_hamming_distance(
    spark, monkeypatch, distance, bucket_size
):
    monkeypatch.setattr(hamming, "BUCKET_SIZE", bucket_size)
    rng = random.Random(0)
    unsigned_values = {0, 2**64 - 1, *range(64)}
    for bits in [range(64), range(64), range(40, 64), range(12)]:
        centre = rng.getrandbits(64)
        for _ in range(100):
            flipped_bits = rng.sample(bits, rng.randint(0, 5))
            unsigned_values.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = [(value + 2**63) % 2**64 - 2**63 for value in unsigned_values]
    df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    expected = find_close_pairs(fingerprints, distance)

    rows = hamming.find_neighbours(df, distance).collect()
    assert {
        tuple(sorted([node, other]))
        for node, neighbours in rows
        for other in neighbours
    } == expected
    edges = hamming.find_spanning_edges(df, distance).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected
    )


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (n, f"{generate_text(n % 4, 300)} {generate_text(n, n % 7)}")
        for n in range(100, 160)
    ]
    return [
        *EDGE_CASE_ROWS,
        (10, generate_text(9, 40_000)),
        (None, "ONE"),
        *near_duplicates,
    ]


def group_rows(rows) -> list[list]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 3))
    members = [(*row, fingerprint) for row, fingerprint in zip(rows, fingerprints)]
    return [
        [member for member in members if member[2] in group]
        for group in set(components.values())
    ]


def first(group):
    return min(group, key=lambda member: (member[0] is None, member[0]))


def test_groups_match_brute_force_reference(spark, rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", first(group)[0], len(group))
        for group in group_rows(rows)
        for doc_id, _, fingerprint in group
    ]
    groups_df = simhash.find_near_duplicate_groups(documents(spark, rows))
    assert sort_rows(groups_df.collect()) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, rows, as_if_large):
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [first(group)[:2] for group in group_rows(rows)]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
