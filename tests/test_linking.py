import random
from collections import Counter
from datetime import timedelta

import pytest

from roomtally.functions.fingerprint import EMPTY_FINGERPRINT
from roomtally.operators import components, joins, linking
from roomtally.plans import devices
from roomtally.plans.inputs import CLEANING_SQL
from roomtally.sources.workspace import create_literal_df
from tests.support import assert_same_rows, at, collect_rows, run_duckdb_sql

FRAME_SCHEMA = (
    "src string, datetime timestamp_ntz, room_id bigint, dot11elt string, seq_num bigint, "
    "randomized bigint"
)


def reference_device_groups(addresses, links) -> list[tuple]:
    """Return (address, lowest address in its component, component size) using union-find."""
    parent = {address: address for address in addresses}

    def find_root(address):
        while parent[address] != address:
            address = parent[address]
        return address

    for a, b in links:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    sizes = Counter(map(find_root, parent))
    return [
        (address, find_root(address), sizes[find_root(address)]) for address in parent
    ]


def link_by_brute_force(frames) -> list[tuple]:
    valid_frames = [frame for frame in frames if None not in frame and frame[5] == 1]
    valid_frames.sort(key=lambda frame: frame[1])
    last_by_src = {frame[0]: frame for frame in valid_frames}
    first_by_src = {frame[0]: frame for frame in reversed(valid_frames)}
    links = [
        (a[0], b[0])
        for a in last_by_src.values()
        for b in first_by_src.values()
        if a[2:4] == b[2:4]
        and timedelta(0) < b[1] - a[1] <= timedelta(minutes=15)
        and 1 <= (b[4] - a[4]) % 4096 <= 64
    ]
    return reference_device_groups(last_by_src, links)


@pytest.mark.parametrize("edges_per_task", [20, 10**6])
def test_connected_components_on_chain_star_and_random_edges(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(180)]
    edges_df = create_literal_df(spark, [*edges, *edges[:9], (7, 7)], "a int, b int")
    assignments = collect_rows(components.connected_components(edges_df))
    nodes = {node for edge in edges for node in edge}
    assert len(assignments) == len(nodes)
    expected = reference_device_groups(nodes, edges)
    assert_same_rows(reference_device_groups(nodes, assignments), expected)
    assert len({root for _, root in assignments}) == len(
        {root for _, root, _ in expected}
    )


@pytest.mark.parametrize("start", [at("23:00"), at("23:00").replace(year=1969)])
def test_sequence_linking_at_time_and_sequence_number_boundaries(spark, start):
    rng = random.Random(start.year)
    frames = {}
    for _ in range(900):
        src = rng.choice([None, *[f"address {rng.randrange(1500)}"] * 30])
        time = start + timedelta(
            minutes=5 * rng.randrange(30), microseconds=rng.choice([0, 0, 1])
        )
        seq_num = rng.choice(
            [None, 0, 0, 1, 63, 64, 65, 128, 129, 4032, 4095, 4097, -1, 900]
        )
        dot11elt = rng.choice([None, "", "x", "X", "x ", "y", "z"])
        room_id = rng.randrange(4)
        randomized = rng.choice([0, *[1] * 9])
        frames[src, time] = (src, time, room_id, dot11elt, seq_num, randomized)
    expected = link_by_brute_force(frames.values())
    assert len({size for _, _, size in expected}) > 5
    actual = linking.link_devices_by_sequence(
        create_literal_df(spark, frames.values(), FRAME_SCHEMA)
    )
    assert_same_rows(actual, expected)


def test_edge_count_stays_linear_for_dense_matches(spark, monkeypatch):
    edge_counts = []
    original_fn = linking.connected_components
    monkeypatch.setattr(
        linking,
        "connected_components",
        lambda df: edge_counts.append(df.count()) or original_fn(df),
    )
    frames = [
        (f"{n:04d}", at("10:00") + timedelta(milliseconds=n), 1, "x", 1 + n // 1000, 1)
        for n in range(2000)
    ]
    result = linking.link_devices_by_sequence(
        create_literal_df(spark, frames, FRAME_SCHEMA)
    )
    assert set(collect_rows(result.drop("src"))) == {("0000", 2000)}
    assert edge_counts[0] <= 2000


def test_sequence_linking_above_single_task_and_broadcast_thresholds(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    columns = "src, datetime, room_id, dot11elt, seq_num, randomized"
    frames = collect_rows(
        run_duckdb_sql(small_dir, f"{CLEANING_SQL} SELECT {columns} FROM cleaned")
    )
    actual = devices.link_addresses_by_sequence(spark, small_dir)
    assert_same_rows(actual, link_by_brute_force(frames))


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
def test_fingerprint_linking_matches_all_pairs_self_join(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs_sql = f"""{CLEANING_SQL}
        SELECT a.src AS a, b.src AS b
        FROM records a JOIN records b USING (room_id, window_start, fingerprint)
        WHERE a.src = b.src OR (a.src < b.src AND fingerprint <> '{EMPTY_FINGERPRINT}')"""
    links = collect_rows(run_duckdb_sql(data_dir, pairs_sql))
    expected = reference_device_groups({a for a, _ in links}, links)
    assert_same_rows(devices.link_addresses_by_fingerprint(spark, data_dir), expected)


def test_empty_fingerprints_are_not_linked(spark):
    rows = [(src, at("10:00"), 1, EMPTY_FINGERPRINT) for src in "ab"]
    schema = "src string, datetime timestamp_ntz, room_id bigint, fingerprint string"
    result = linking.link_devices_by_fingerprint(create_literal_df(spark, rows, schema))
    assert_same_rows(result, [("a", "a", 1), ("b", "b", 1)])
