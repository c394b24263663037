"""Test that tables stay consistent after job failures and that runs delete only files they own."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import explode, lit, sequence

from roomtally.cli import main
from roomtally.functions.times import SECOND, time_literal
from roomtally.jobs.clean_store import CleanStore
from roomtally.jobs.purge import IncompletePurgeError, purge_blocked
from roomtally.jobs.window_store import WindowStore
from roomtally.operators.cleaning import CleaningRules, clean
from roomtally.sources import commits, files, spans, stored_table, workspace
from roomtally.sources.spans import Spans, to_micros
from roomtally.sources.stored_table import StoredTable
from tests.support import assert_same_rows, at, probes, collect_rows


def test_publish_replaces_table_atomically(spark, tmp_path):
    table_path = str(tmp_path / "out [1]")
    for num_rows in (5, 3):
        commits.publish_table(spark.range(num_rows), table_path)
    with pytest.raises(Exception, match="broken"):
        commits.publish_table(
            spark.range(9).filter("raise_error('broken') IS NULL"), table_path
        )
    assert commits.read_published(spark, table_path).count() == 3
    assert commits.superseded(spark, table_path) == []


def test_version_from_another_run_is_superseded_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path)
    (tmp_path / "notes.txt").write_text("keep")
    commits.publish_table(spark.range(5), table_path)
    previous_path = commits.get_current_version_path(spark, table_path)
    monkeypatch.setattr(files, "_own_folders", set())
    commits.publish_table(spark.range(3), table_path)
    assert commits.read_published(spark, table_path).count() == 3
    assert commits.superseded(spark, table_path) == [previous_path]
    current_path = commits.get_current_version_path(spark, table_path)
    assert not any(
        files.discard(spark, path)
        for path in (table_path, previous_path, f"{current_path}/..")
    )
    assert (tmp_path / "notes.txt").exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert workspace.get_shared_folder(session) == "hdfs:///shared"


def test_scratch_scope_deletes_its_folders_on_exit(spark):
    with workspace.scratch_scope(spark):
        scratch_path = workspace.create_scratch_folder(spark, "test")
        assert files.require_exists(spark, scratch_path)
    with pytest.raises(FileNotFoundError):
        files.require_exists(spark, scratch_path)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer, second_writer = (
        StoredTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.append("one", spark.range(2))
    with pytest.raises(FileExistsError):
        second_writer.append("other", spark.range(7))
    assert StoredTable(spark, str(tmp_path)).read().count() == 2


def test_merge_deduplicates_late_records_across_batches(spark, tmp_path):
    store = CleanStore(spark, str(tmp_path))

    def merge_and_collect(batch_id, *rows):
        store.merge(batch_id, probes(spark, *rows))
        return sorted(collect_rows(store.records().select("src", "file_name")))

    initial_rows = [{"src": "a"}, {"src": "b"}, {"src": "c", "rssi": -99}]
    late_rows = [
        {"src": "a", "file_name": "early"},
        {"src": "b", "file_name": "early", "rssi": None},
    ]
    assert merge_and_collect("1", *initial_rows) == [("a", "m.csv"), ("b", "m.csv")]
    assert merge_and_collect("2", *late_rows, {"src": "c", "file_name": "z"}) == [
        ("a", "early")
    ]
    assert (
        merge_and_collect("3", *initial_rows)
        == merge_and_collect("3", {"src": "d"})
        == [("a", "early")]
    )
    table = CleanStore(spark, str(tmp_path)).table
    assert [table.has_batch(batch_id) for batch_id in "1234"] == [
        True,
        True,
        True,
        False,
    ]
    assert (table.version, table.latest_batch) == (3, "3")


@pytest.mark.parametrize("failing_table", ["records", "windows"])
def test_interrupted_window_merge_leaves_table_readable(
    spark, tmp_path, stop_at, failing_table
):
    def collect_windows():
        windows_df = WindowStore(spark, str(tmp_path)).windows()
        return sorted(
            collect_rows(windows_df.select("room_id", "total_requests", "outcome"))
        )

    initial_rows = [
        {"src": src, "room_id": room_id} for room_id, src in enumerate("abc", start=1)
    ]
    moved_row = {"src": "a", "room_id": 4, "file_name": "early"}
    late_df = probes(spark, moved_row, {"src": "d", "room_id": 2})
    WindowStore(spark, str(tmp_path)).merge("first", probes(spark, *initial_rows))
    with stop_at(failing_table):
        WindowStore(spark, str(tmp_path)).merge("late", late_df)
    assert collect_windows() == [(room_id, 1, "inserted") for room_id in (1, 2, 3)]

    WindowStore(spark, str(tmp_path)).merge("late", late_df)
    assert collect_windows() == [(2, 2, "updated"), (3, 1, "kept"), (4, 1, "inserted")]
    WindowStore(spark, str(tmp_path)).merge("sent again", late_df)
    assert collect_windows() == [(2, 2, "kept"), (3, 1, "kept"), (4, 1, "kept")]


def test_purge_deletes_blocked_rows_without_rewriting_other_days(spark, tmp_path):
    day_src_pairs = [(1, "x"), (1, "X"), (1, None), (2, "x"), (3, "y")]
    rows = [
        {"src": src, "datetime": at("10:00", day), "rssi": -9 * day}
        for day, src in day_src_pairs
    ]
    raw_df = probes(spark, *rows)
    table = StoredTable(spark, str(tmp_path), clean(raw_df).schema, "datetime")
    table.append("history", clean(raw_df))
    third_day = Spans([(to_micros(at("00:00", 3)), to_micros(at("23:59", 3)))])
    unaffected_files = table.read(third_day).inputFiles()

    report_df = purge_blocked(table, ["x", "x"]).drop("day")
    assert_same_rows(report_df, [(3, 1, 2, 1), (1, 1, 0, 1), (1, 0, 1, 0)])
    assert_same_rows(table.read(), clean(raw_df, CleaningRules(["x"])))
    assert table.read(third_day).inputFiles() == unaffected_files
    on_disk_df = spark.read.parquet(*map(str, Path(tmp_path).rglob("*.parquet")))
    assert on_disk_df.filter("src = 'x'").isEmpty()
    assert set(collect_rows(purge_blocked(table, ["x"]).select("rows_removed"))) == {
        (0,)
    }


def test_cli_merge_and_purge_keep_windows_in_sync(spark, tmp_path, stop_at):
    input_path, store_path, blocklist_path = (
        str(tmp_path / name) for name in ("in", "store", "blocked.txt")
    )
    rows = [{"src": "x"}, {"src": "y"}, {"src": "x", "datetime": at("10:00", 6)}]
    probes(spark, *rows).write.parquet(input_path)
    Path(blocklist_path).write_text("x\n")
    assert main(["merge", "monday", input_path, store_path]) == 0
    with stop_at("windows"):
        main(["purge", store_path, blocklist_path])
    assert main(["purge", store_path, blocklist_path]) == 0
    windows_df = (
        WindowStore(spark, store_path)
        .windows()
        .select("window_start", "total_requests")
    )
    assert collect_rows(windows_df) == [(at("10:00"), 1)]


def test_rejects_batch_or_table_with_mismatched_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="room_id, rssi"):
        CleanStore(spark, str(tmp_path)).merge(
            "1", probes(spark).drop("rssi", "room_id")
        )
    StoredTable(spark, str(tmp_path), "id bigint").append("1", spark.range(1))
    with pytest.raises(ValueError, match="another job"):
        CleanStore(spark, str(tmp_path))


def test_purge_in_later_run_fails_until_stale_files_are_deleted(
    spark, tmp_path, monkeypatch, capsys
):
    store_path = str(tmp_path / "store")
    blocklist_path = tmp_path / "blocked.txt"
    rows = [{"src": "x"}, {"src": "y"}, {"src": "y", "datetime": at("10:00", 6)}]
    WindowStore(spark, store_path).merge("monday", probes(spark, *rows))
    blocklist_path.write_text("x\n")
    monkeypatch.setattr(files, "_own_folders", set())
    assert main(["purge", store_path, str(blocklist_path)]) == 1
    assert (
        "1 blocked rows have left the table but are still on disk"
        in capsys.readouterr().err
    )
    assert collect_rows(
        WindowStore(spark, store_path).windows().select("total_requests")
    ) == [(1,), (1,)]

    with pytest.raises(IncompletePurgeError) as exc_info:
        WindowStore(spark, store_path).purge(["x"])
    (stale_path,) = exc_info.value.rows_by_file
    Path(stale_path).unlink()
    assert main(["purge", store_path, str(blocklist_path)]) == 0


def test_small_batch_scans_and_rewrites_few_files_of_large_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "GRACE", timedelta(0))
    monkeypatch.setattr(stored_table, "ROWS_PER_FILE", 10_000)
    timestamps = sequence(
        time_literal(at("00:00")), time_literal(at("23:59:59")), lit(SECOND)
    )
    day_df = probes(spark, {}).withColumn("datetime", explode(timestamps))
    store = CleanStore(spark, str(tmp_path))
    store.merge("day", day_df)
    initial_files = set(tmp_path.rglob("*.parquet"))
    scanned_files = set()
    original_scan = store.table._scan
    monkeypatch.setattr(
        store.table,
        "_scan",
        lambda data_files: scanned_files.update(data_files)
        or original_scan(data_files),
    )

    new_rows = [{"src": f"new {i}", "datetime": at("12:00")} for i in range(9)]
    store.append("appended", probes(spark, *new_rows, {"datetime": at("12:00")}))
    assert initial_files < set(tmp_path.rglob("*.parquet"))
    store.merge(
        "late",
        probes(spark, *new_rows, {"datetime": at("12:00"), "file_name": "early"}),
    )
    assert (
        len(initial_files),
        len(initial_files - set(tmp_path.rglob("*.parquet"))),
    ) == (9, 1)
    assert sum(file.rows for file in scanned_files) < 15_000
    assert store.records().count() == 86_409


def test_only_small_files_are_compacted_and_commits_stay_small(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_SMALL_FILES", 2)
    monkeypatch.setattr(stored_table, "ROWS_PER_FILE", 100)
    store = CleanStore(spark, str(tmp_path))
    store.append("large", probes(spark, *[{"src": str(i)} for i in range(50)]))
    (large_file,) = store.records().inputFiles()
    for src in "abc":
        store.append(src, probes(spark, {"src": "a"}, {"src": src}))
    assert len(set(store.records().inputFiles()) - {large_file}) == 1
    assert_same_rows(
        store.records().select("src"), [(str(src),) for src in [*range(50), *"abc"]]
    )
    assert collect_rows(store.added_by("c").select("src")) == [("c",)]
    commit_sizes = [
        path.stat().st_size for path in sorted(tmp_path.glob("_commits/*.json"))
    ]
    assert commit_sizes[1] == commit_sizes[3]


def test_reads_latest_commit_for_any_log_length(spark, tmp_path):
    for version in range(1, 20):
        commits.commit(spark, str(tmp_path), version, {"own": version})
        assert commits.read_latest_commit(spark, str(tmp_path)) == (
            version,
            {"own": version},
        )


def test_spans_merge_adjacent_intervals_then_smallest_gaps(monkeypatch):
    intervals = [(50, 60), (0, 9), (10, 12), (3, 4), (20, 29), (8, 7)]
    assert Spans(intervals).stretches == [(0, 12), (20, 29), (50, 60)]
    monkeypatch.setattr(spans, "MAX_STRETCHES", 2)
    assert Spans(intervals).stretches == [(0, 29), (50, 60)]
