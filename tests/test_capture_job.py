import csv
import math
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import strategies as st

from roomtally.cli import main
from roomtally.jobs.capture import run_capture_job
from roomtally.operators.cleaning import CleaningRules
from roomtally.plans.captures import capture_folder_to_export
from roomtally.sources.commits import get_current_version_path, superseded
from roomtally.sources.workspace import create_scratch_folder
from tests.support import assert_same_rows, at

# Two synthetic capture files whose expected results were computed by hand.
FIRST_CSV = """\
idx;datetime;src;src_vendor;oui;randomized;ch_freq;seq_num;FCfield;dot11elt;rssi;n_devices;occupancy
1;2024-03-05 10:00:00;02:01;acme;02:00:00;1;2412;7;;e1;-90;4;2
2;2024-03-05 10:09:59;06:01; acme ;02:00:00;1;2412;7;;e1;0;4;4
3;2024-03-05 10:10:00;02:02;NA;02:00:00;0;2437;8;retry;e2;-60;5;3
4;not-a-date;02:02;acme;02:00:00;0;2437;9;;e2;-50;5;3
5;2024-03-05 10:20:00;02:04;acme;02:00:00;0;2412;10;;e1;-91;5;3
6;2024-03-05 10:20:00;02:04;acme;02:00:00;0;2412;10;;e1;-40;5;3
7;2024-03-05 10:30:00;02:03;acme;02:00:00;0;2412;11;;e1;-20;5;3
8;2024-03-05 12:00:00;;acme;02:00:00;0;2462;12;;e3;-30;;
9;2024-03-05 12:05:00;02:05;acme;02:00:00;0;2462;13;;e3;;6;1
"""
SECOND_CSV = """\
src;datetime;idx;rssi;occupancy;randomized;ch_freq;seq_num
02:01;2024-03-05 10:00:00;10;-10;9;1;2412;7
02:06;2024-03-05 12:06:00;11;1;1;0;2412;14
"""


@pytest.fixture
def captures(tmp_path) -> Path:
    (tmp_path / "a.csv").write_text(FIRST_CSV)
    (tmp_path / "b.csv").write_text(SECOND_CSV)
    return tmp_path


def read_exported_rows(export_dir: str) -> list[dict]:
    rows = []
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file, delimiter=";")
    return rows


def test_job_output_matches_hand_computed_results(spark, captures, capsys):
    results = run_capture_job(
        spark, str(captures), str(captures / "out"), CleaningRules(["02:03"])
    )
    rssi_stddev = math.sqrt(1250)
    assert_same_rows(
        results.export.select("idx", "n_devices", "rssi_norm", "fingerprint"),
        [
            (1, "4", -50 / rssi_stddev, "f77d51353293e64f"),
            (2, "4", 40 / rssi_stddev, "f77d51353293e64f"),
            (3, "5", -20 / rssi_stddev, "106f42f773b24e04"),
            (8, None, 10 / rssi_stddev, "4c22d2c06d1c6ea8"),
        ],
    )
    assert_same_rows(
        results.tables["window_features"],
        [
            (at("10:00"), 1, 2, -45.0, math.sqrt(4050), 3.0),
            (at("10:10"), 1, 1, -60.0, None, 3.0),
        ],
    )
    expected_hourly = [(at("10:00"), 2), (at("11:00"), 0), (at("12:00"), 1)]
    assert_same_rows(results.tables["hourly_activity"], expected_hourly)
    bins_df = (
        results.tables["rssi_histogram"]
        .filter("frequency > 0")
        .select("bin", "frequency")
    )
    assert_same_rows(bins_df, [(1, 1), (17, 1), (34, 1), (50, 1)])
    assert results.tables["rssi_density"].count() == 200
    assert "2024-03-05 10:10:00" in capsys.readouterr().out


def test_rerun_into_input_dir_replaces_export_without_reingesting_it(spark, captures):
    data_dir = str(captures)
    blocklist = captures / "blocked.txt"
    assert (
        main(["capture", data_dir, data_dir, "--rssi-min", "-100", "--rssi-max", "5"])
        == 0
    )
    first_version_path = get_current_version_path(spark, data_dir)
    assert [
        row["idx"] for row in read_exported_rows(f"{data_dir}/export")
    ] == "1 2 3 5 7 8 11".split()

    (captures / "c.csv").write_text(FIRST_CSV)
    blocklist.write_text("02:03\n")
    options = ["--blocklist", str(blocklist), "--interval", "7min"]
    assert main(["capture", data_dir, data_dir, *options]) == 0
    rerun_rows = read_exported_rows(f"{data_dir}/export")
    assert [row["idx"] for row in rerun_rows] == ["1", "2", "3", "8"]
    assert not Path(first_version_path).exists()


def test_booleans_are_preserved_and_invalid_input_leaves_export_unchanged(
    spark, captures, capsys
):
    command = ["capture", str(captures / "a.csv"), str(captures / "out")]
    (captures / "a.csv").write_text(
        "datetime;src;rssi;randomized;position\n"
        "2024-03-05 10:00:00;a;-50;TRUE;door\n2024-03-05 10:01:00;a;-50;1.0;desk\n"
    )
    assert main(command) == 0
    (captures / "a.csv").write_text(FIRST_CSV.replace(";", ","))
    assert main(command) == 1
    assert "datetime, src, rssi" in capsys.readouterr().err
    assert [
        (row["randomized"], row["position"], row["fingerprint"])
        for row in read_exported_rows(f"{captures}/out/export")
    ] == [("True", "door", "3cbc87c7681f34db"), ("1", "desk", "6b86b273ff34fce1")]


def test_headerless_files_do_not_fail_job(spark, captures):
    for i in range(340):
        (captures / f"cut-{i}.csv").write_text(f"{i};time {i};mac {i}\n1;2;3\n")
    results = run_capture_job(spark, str(captures), str(captures / "out"))
    assert len(results.export.columns) > 1_020
    assert_same_rows(results.export.select("idx"), [(1,), (2,), (3,), (7,), (8,)])


def test_missing_csv_input_reports_error_and_writes_nothing(spark, tmp_path, capsys):
    (tmp_path / "notes.txt").write_text("not a capture")
    for input_dir in (tmp_path, tmp_path / "absent"):
        assert main(["capture", str(input_dir), str(tmp_path / "out")]) == 1
        assert "no CSV file" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


_TEXT_STRATEGY = st.text(min_size=1)
