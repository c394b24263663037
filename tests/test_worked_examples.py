"""Small synthetic test cases with expected results computed by hand, independently of any SQL."""

from datetime import date

import pyarrow as pa
import pytest

from roomtally.plans import captures, devices, labels, quality
from tests import awkward
from tests.support import assert_same_rows, at, probes


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *rows, **extra_tables):
        extra_tables["blocked_macs"] = [{"mac": "x"}]
        tables = {
            name: pa.Table.from_pylist(table_rows)
            for name, table_rows in extra_tables.items()
        }
        tables["probes"] = probes(spark, *rows).toArrow()
        return query(spark, awkward.write(tmp_path, tables))

    return run_query


def make_probe_rows(src, room_id, *times, day=5):
    return [
        {"src": src, "room_id": room_id, "datetime": at(time, day)} for time in times
    ]


def test_resent_files_treat_earliest_arrival_as_original(run):
    def make_file_rows(file_name, arrival_time, *timestamps):
        return [
            {"file_name": file_name, "arrived_at": at(arrival_time), "datetime": ts}
            for ts in timestamps
        ]

    rows = [
        *make_file_rows("room.csv", "12:00", at("10:00"), at("10:01"), "clock unset"),
        *make_file_rows(
            "room (1).csv", "15:00", at("10:00"), at("10:01"), "clock unset"
        ),
        *make_file_rows(
            "overlap.csv",
            "16:00",
            "2024-03-05T10:01:00",
            at("10:02"),
            at("10:03"),
            at("10:04"),
        ),
    ]
    expected = [
        ("room (1).csv", "room.csv", 2, 1.0),
        ("overlap.csv", "room.csv", 1, 0.25),
    ]
    assert_same_rows(run(quality.resent_files, *rows), expected)


def test_transitions_require_consecutive_visits_within_max_gap(run):
    multi_room_rows = [
        *make_probe_rows("a", 1, "10:00", "10:20"),
        *make_probe_rows("a", 2, "10:30"),
        *make_probe_rows("a", 3, "11:31"),
    ]
    max_gap_rows = [
        *make_probe_rows("b", 1, "10:00"),
        *make_probe_rows("b", 2, "11:00"),
    ]
    overlapping_rows = [
        *make_probe_rows("c", 1, "10:00", "10:20"),
        *make_probe_rows("c", 2, "10:10"),
    ]
    actual = run(
        devices.room_transitions, *multi_room_rows, *max_gap_rows, *overlapping_rows
    )
    assert_same_rows(actual, [(1, 2, 2, 2, (600 + 3600) / 2)])


def test_frame_loss_counts_small_sequence_gaps_within_one_second(run):
    frames = [
        ("00.0", 4094),
        ("00.1", 4094),
        ("00.2", 1),
        ("01.2", 2),
        ("01.3", 19),
        ("03.0", 21),
    ]
    rows = [
        {"datetime": at(f"10:00:{second}"), "seq_num": seq_num}
        for second, seq_num in frames
    ]
    assert_same_rows(
        run(quality.frame_loss_estimate, *rows), [(1, date(2024, 3, 5), 1, 2, 2, 0.5)]
    )


def test_peak_concurrency_includes_adjacent_and_overnight_visits(run):
    adjacent_rows = [
        *make_probe_rows("a", 1, "10:00", "10:20"),
        *make_probe_rows("b", 1, "10:20", "10:40"),
    ]
    overnight_rows = [
        *make_probe_rows("c", 1, "23:50"),
        *make_probe_rows("c", 1, "00:10", day=6),
    ]
    actual = run(
        devices.peak_concurrent_devices,
        *adjacent_rows,
        *overnight_rows,
        *make_probe_rows("x", 1, "10:20"),
    )
    expected = [
        (1, date(2024, 3, 5), 2, at("10:20")),
        (1, date(2024, 3, 6), 1, at("00:00", 6)),
    ]
    assert_same_rows(actual, expected)


def test_headcounts_are_weighted_by_duration(run):
    entries = [("10:02", 4, "12:00"), ("10:08", 99, "12:00"), ("10:08", 8, "13:00")]
    headcounts = [
        dict(
            count_id=count_id,
            room_id=1,
            counted_at=at(count_time),
            people=people,
            entered_at=at(entry_time),
        )
        for count_id, (count_time, people, entry_time) in enumerate(entries)
    ]
    actual = run(
        labels.time_weighted_occupancy, {"occupancy": 3}, headcounts=headcounts
    )
    forward_filled = [
        (1, at(f"10:{minute}0"), 600.0, 8.0, None) for minute in range(1, 6)
    ]
    expected = [
        (1, at("10:00"), 480.0, 5.0, 3.0),
        *forward_filled,
        (1, at("11:00"), 480.0, 8.0, None),
    ]
    assert_same_rows(actual, expected)


def test_types_are_inferred_per_file_and_across_files(run):
    lines_by_file = {
        "a.csv": [
            "n;flag;size;;n;note",
            "1;TRUE;7;x;x",
            "-2;NA;+8;x;x",
            "1;2;3;4;5;6;too many",
        ],
        "b.csv": ["flag;n;wide;padded", '0;"3";9223372036854775808; 1', "1;4;.5e-3;2"],
        "c.csv": ["n"],
    }
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": line_text}
        for file_name, file_lines in lines_by_file.items()
        for line_no, line_text in enumerate(file_lines)
    ]
    assert_same_rows(
        run(captures.infer_capture_types, capture_lines=lines),
        [
            ("a.csv", "n", 2, 0, "integer", "integer"),
            ("a.csv", "flag", 1, 1, "boolean", "text"),
            ("a.csv", "size", 2, 0, "integer", "float"),
            ("a.csv", "note", 0, 2, "empty", "empty"),
            ("b.csv", "flag", 2, 0, "integer", "text"),
            ("b.csv", "n", 2, 0, "integer", "integer"),
            ("b.csv", "wide", 2, 0, "float", "float"),
            ("b.csv", "padded", 2, 0, "text", "text"),
            ("c.csv", "n", 0, 0, "empty", "integer"),
        ],
    )
