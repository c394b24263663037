import gzip
import re
from pathlib import Path

import pytest
from roomtally.plans import captures as plans
from roomtally.plans.streams import stream_capture_ingest
from roomtally.sources import lines
from roomtally.sources.archive import filter_safe_paths, restore_folder
from roomtally.sources.captures import CsvFiles, Field, malformed, filter_well_formed
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import materialize, create_literal_df
from tests.awkward import CAPTURE_FILES
from tests.plain_csv import read_archived_files, parse_fields
from tests.support import assert_same_rows, collect_rows

REQUIRED_COLUMNS = {"datetime", "src", "rssi"}
FINGERPRINT_INPUT_COLUMNS = {
    "src_vendor",
    "oui",
    "randomized",
    "ch_freq",
    "seq_num",
    "FCfield",
    "dot11elt",
}


@pytest.fixture(scope="module")
def folder(spark, awkward_dir, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("in") / "captures [x] 100%"
    assert (
        restore_folder(read_table(spark, awkward_dir, "capture_lines"), str(path)) == 8
    )
    return path


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_header_check_matches_reference_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for name, file_lines in read_archived_files(data_dir).items():
        if file_lines is None:
            expected.append((name, False, *[None] * 5))
            continue
        columns = set(parse_fields(file_lines[0])) if file_lines else set()
        extra_columns = (
            columns - REQUIRED_COLUMNS - FINGERPRINT_INPUT_COLUMNS - {"occupancy"}
        )
        column_lists = [
            ",".join(sorted(cols))
            for cols in (
                REQUIRED_COLUMNS - columns,
                FINGERPRINT_INPUT_COLUMNS - columns,
                extra_columns,
            )
        ]
        expected.append(
            (
                name,
                True,
                *column_lists[:2],
                "occupancy" in columns,
                column_lists[2],
                len(file_lines[1:]),
            )
        )
    assert_same_rows(plans.capture_header_check(spark, data_dir), expected)


def test_restore_preserves_line_order(folder):
    for name, file_lines in CAPTURE_FILES.items():
        assert (folder / name).read_bytes() == "".join(
            f"{line}\n" for line in file_lines
        ).encode()


def test_restore_rejects_path_traversal(spark, tmp_path):
    schema = "file_name string, line_no bigint, line_text string"
    archive_df = create_literal_df(
        spark, [("../out.csv", 1, "x"), ("..in.csv", 1, "x")], schema
    )
    assert restore_folder(filter_safe_paths(archive_df), str(tmp_path / "in")) == 1
    with pytest.raises(Exception, match="Not a path inside the folder"):
        restore_folder(archive_df, str(tmp_path / "in"))
    assert not (tmp_path / "out.csv").exists()


@pytest.mark.parametrize(("name", "split_bytes"), [("b.csv", "1"), ("", "37")])
def test_lines_are_read_exactly_once_regardless_of_split_size(
    spark, folder, setting, monkeypatch, name, split_bytes
):
    expected = collect_rows(CsvFiles.at(spark, str(folder / name)).scan())
    setting("spark.sql.files.maxPartitionBytes", split_bytes)

    def materialize_and_reset_split_size(df):
        materialized_df = materialize(df)
        setting("spark.sql.files.maxPartitionBytes", "128m")
        return materialized_df

    monkeypatch.setattr(lines, "materialize", materialize_and_reset_split_size)
    assert_same_rows(CsvFiles.at(spark, str(folder / name)).scan(), expected)


def test_reads_special_file_names_without_python_udfs(spark, tmp_path, capsys):
    names = ["_first.csv", "10:30 100%3A.csv", "a+b é {1},?.csv", "plain.csv"]
    (tmp_path / "day=1").mkdir()
    for name in [*names, "day=1/below.csv", ".hidden:1.csv"]:
        (tmp_path / name).write_text("ssid\nwith a \r inside\n")
    records_df = filter_well_formed(
        CsvFiles.at(spark, str(tmp_path)).scan({"ssid": Field("ssid")})
    )
    assert_same_rows(records_df, [(name, 2, "with a \r inside") for name in names])
    lines.read_folder(spark.read, f"file:{tmp_path}", ".csv").explain()
    records_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_reads_gzip_file(spark, tmp_path):
    (tmp_path / "_one.csv.gz").write_bytes(gzip.compress(b"rssi\n-50\n"))
    assert CsvFiles.at(spark, str(tmp_path / "_one.csv.gz")).scan().first().rssi == -50


def test_malformed_lines_are_rejected_with_file_and_line_number(spark, folder):
    rejected_rows = collect_rows(malformed(CsvFiles.at(spark, str(folder)).scan()))
    assert sorted(text[0] for _, _, text in rejected_rows) == ["4", "5", "7"]
    for name, line_no, text in rejected_rows:
        assert CAPTURE_FILES[name][line_no - 1] == text


def test_reads_single_file_regardless_of_extension_or_trailing_newline(spark, tmp_path):
    path = tmp_path / "one.txt"
    # The invalid UTF-8 byte is synthetic test data.
    path.write_bytes(b"rssi;ssid\n-50;caf\xe9\n-51;no line feed")
    records_df = filter_well_formed(CsvFiles.at(spark, str(path)).scan()).select(
        "rssi", "ssid"
    )
    assert_same_rows(records_df, [(-50.0, "caf\ufffd"), (-51.0, "no line feed")])


def test_unknown_columns_are_preserved_with_unique_names(spark, awkward_dir):
    records_df = plans.union_by_name(spark, awkward_dir)
    assert records_df.columns[-4:] == ["unnamed", "RSSI_1", "a.b", "date;time"]
    extra_values_by_file = {row[0]: row[-4:] for row in collect_rows(records_df)}
    assert extra_values_by_file.pop("b.csv") == (None, "1", None, "x")
    assert set(extra_values_by_file.values()) == {(None,) * 4}
