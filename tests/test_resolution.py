"""Test the unsupervised device and people estimates on synthetic data with known ground truth."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import concat, count_distinct, lit, lower, minute

from roomtally.operators import resolution
from roomtally.operators.senders import IS_PERSISTENT_ADDRESS
from roomtally.operators.tracking import find_device_visits
from roomtally.operators.windows import ROOM_WINDOW_KEYS, with_window
from roomtally.plans import devices, windows
from roomtally.plans.inputs import load_clean_records
from roomtally.sources.workspace import create_literal_df
from tests.support import at, collect_pandas, collect_rows

RECORD_SCHEMA = (
    "room_id bigint, datetime timestamp_ntz, src string, randomized bigint, dot11elt string, "
    "rssi double"
)
VISIT_SCHEMA = (
    "room_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, rssi double"
)


def resolve_devices(spark, rows):
    records_df = create_literal_df(spark, rows, RECORD_SCHEMA)
    return collect_pandas(resolution.physical_devices(records_df), "room_id")


def test_each_resolution_criterion_distinguishes_devices(spark):
    base_probes = [("10:01", "a", 1, "x", -50), ("10:03", "a", 1, "x", -51)]
    cases = [
        (1, ("10:05", "b", 1, "x ", -53)),
        (1, ("10:02", "A", 1, "x", -50)),
        (1, ("10:02", None, 1, "x", -50)),
        (2, ("10:02", "b", 1, "x", -50)),
        (2, ("10:05", "b", 1, "x", -60)),
        (2, ("10:05", "b", 1, "y", -50)),
        (2, ("10:05", "b", 0, "x", -50)),
        (2, ("10:05", None, None, None, -80)),
    ]
    rows = [
        (room_id, at(time_str), *fields)
        for room_id, (_, extra_probe) in enumerate(cases)
        for time_str, *fields in [*base_probes, extra_probe]
    ]
    actual = resolve_devices(spark, rows)
    assert list(actual["physical_devices"]) == [count for count, _ in cases]


def test_device_count_is_accurate_with_per_burst_address_rotation(spark):
    rng, rows, true_counts = random.Random(5), [], []
    for room_id in range(60):
        true_counts.append(rng.randrange(1, 16))
        for phone in range(true_counts[-1]):
            model = f"model {rng.randrange(25)}"
            base_rssi = rng.uniform(-80, -40)
            for burst in range(rng.randrange(2, 7)):
                time = at("10:00") + timedelta(seconds=rng.uniform(0, 599))
                rows.append(
                    (
                        room_id,
                        time,
                        f"{phone}:{burst}",
                        1,
                        model,
                        rng.gauss(base_rssi, 2),
                    )
                )
    actual = resolve_devices(spark, rows)
    assert np.abs(actual["physical_devices"] - true_counts).sum() < 0.12 * sum(
        true_counts
    )
    assert actual["addresses"].sum() > 3 * sum(true_counts)


@pytest.mark.parametrize("timetable", [False, True])
def test_estimates_devices_per_person_with_random_or_scheduled_visits(spark, timetable):
    rng = np.random.default_rng(2)
    rows = []
    true_ratios = [1.0, 1.5, 2.5]
    for room_id, mean_devices in enumerate(true_ratios):
        for _ in range(3000):
            start = rng.integers(500) * 120 + rng.uniform(0, 10 if timetable else 120)
            duration = rng.uniform(85, 95) if timetable else rng.uniform(30, 240)
            base_rssi = rng.uniform(-80, -35)
            for _ in range(1 + rng.poisson(mean_devices - 1)):
                offsets = np.array([start, start + duration]) + rng.uniform(0, 3, 2)
                times = [at("08:00") + timedelta(minutes=offset) for offset in offsets]
                rows.append((room_id, *times, base_rssi + rng.uniform(-2, 2)))
    visits_df = create_literal_df(spark, rows, VISIT_SCHEMA)
    actual = collect_pandas(resolution.devices_per_person(visits_df), "room_id")
    assert list(actual["devices_per_person"]) == pytest.approx(true_ratios, rel=0.08)


@pytest.mark.parametrize("seconds_per_address", [600, 1])
def test_estimates_devices_per_person_with_address_rotation(spark, seconds_per_address):
    rng = random.Random(3)
    rows = []
    device_counts_by_room = [[1], [2], [1, 1, 2, 3]]
    for room_id, device_counts in enumerate(device_counts_by_room):
        for person in range(300):
            arrival = rng.uniform(0, 48 * 3600)
            duration = rng.uniform(1800, 5400)
            base_rssi = rng.uniform(-80, -40)
            for device in range(device_counts[person % len(device_counts)]):
                model, is_phone = rng.randrange(8), device != 1
                elapsed = rng.uniform(0, 60 + 8 * model)
                while elapsed < duration:
                    src = f"{person}:{device}:{is_phone and elapsed // seconds_per_address}"
                    time = at("08:00") + timedelta(seconds=arrival + elapsed)
                    rows.append(
                        (
                            room_id,
                            time,
                            src,
                            int(is_phone),
                            str(model),
                            rng.gauss(base_rssi, 2),
                        )
                    )
                    elapsed += (60 + 8 * model) * rng.uniform(0.96, 1.04)
    estimates_df = resolution.estimate_people_from_devices(
        create_literal_df(spark, rows, RECORD_SCHEMA)
    )
    ratios = collect_pandas(
        estimates_df.select("room_id", "devices_per_person").distinct(), "room_id"
    )
    assert list(ratios["devices_per_person"]) == pytest.approx([1, 2, 1.75], rel=0.1)


def test_visits_are_preserved_when_same_model_phones_rotate_addresses_together(spark):
    # Per room and phone, in seconds: (old address last seen, new address first seen).
    rotations_by_room = [
        [(300, 360)] * 2,
        [(300 + n / 50, 360 + n / 50) for n in range(40)],
        [(300, 360 + n // 2) for n in range(10)],
        [(299.9, 300.1), (300.3, 300.6)],
        [(300.5, 900.2), (300.5, 900.8)],
    ]
    rows = [
        (
            room_id,
            at("10:00") + timedelta(seconds=offset),
            f"{phone}:{address}",
            1,
            str(room_id),
            -50.0,
        )
        for room_id, rotations in enumerate(rotations_by_room)
        for phone, (end, start) in enumerate(rotations)
        for address, offset in [(0, end - 200), (0, end), (1, start), (1, start + 200)]
    ]
    visits_df = find_device_visits(create_literal_df(spark, rows, RECORD_SCHEMA))
    actual = [
        (room_id, (end - start).total_seconds())
        for room_id, start, end, _ in collect_rows(visits_df)
    ]
    merged_visits = [
        (room_id, round(start - end + 400, 6))
        for room_id, rotations in enumerate(rotations_by_room)
        for end, start in rotations
    ]
    # Only the last phone exceeds the maximum gap, so its visit is split in two.
    assert sorted(actual) == sorted([*merged_visits[:-1], (4, 200), (4, 200)])


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_window_has_a_people_estimate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates_df = devices.estimate_devices_per_person(spark, data_dir)
    rows = collect_rows(estimates_df.select("physical_devices", "estimated_people"))
    assert len(rows) == windows.room_window_features(spark, data_dir).count()
    assert all(0 < people <= device_count for device_count, people in rows)


def test_recovers_device_counts_after_address_randomization(spark, medium_dir):
    persistent_df = load_clean_records(spark, medium_dir).where(IS_PERSISTENT_ADDRESS)
    address_count = count_distinct(lower("src")).alias("devices")
    expected = collect_pandas(
        with_window(persistent_df).groupBy(*ROOM_WINDOW_KEYS).agg(address_count),
        *ROOM_WINDOW_KEYS,
    )
    # Give each real device a synthetic randomized address that rotates every minute.
    randomized_df = persistent_df.withColumns(
        {"src": concat("src", minute("datetime")), "randomized": lit(1)}
    )
    actual = collect_pandas(
        resolution.physical_devices(randomized_df), *ROOM_WINDOW_KEYS
    )
    relative_error = (
        actual.sub(expected["devices"], axis=0).abs().sum() / expected["devices"].sum()
    )
    assert relative_error["physical_devices"] < 0.1
    assert relative_error["physical_devices"] < relative_error["addresses"] / 3
