"""Test the streaming jobs by micro-batch, with failures and restarts, using hourly partitions."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from roomtally.functions.times import HOUR
from roomtally.sources.workspace import create_literal_df
from roomtally.streaming.headcounts import HeadcountMatch, union_streams
from roomtally.streaming.ingest import CaptureIngest
from roomtally.streaming.probes import ClosedWindows, DeviceVisits, RoomFeatures
from roomtally.streaming.replay import Replay
from tests.support import at, probes, collect_rows

ENTRY_SCHEMA = (
    "count_id bigint, room_id bigint, counted_at timestamp_ntz, people bigint, "
    "entered_at timestamp_ntz"
)


class Inbox:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def deliver(self, df):
        if not df.isEmpty():
            df.write.mode("append").parquet(self.folder)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox", probes(spark).schema)


@pytest.fixture
def run(spark, tmp_path, inbox):
    def write_and_run(job_cls, *rows):
        inbox.deliver(probes(spark, *rows))
        job = job_cls(spark, str(tmp_path / "job"), period=HOUR)
        job.start(inbox.stream).awaitTermination()
        return job

    return write_and_run


@pytest.mark.parametrize("failing_table", ["records", "windows"])
def test_room_features_resume_without_lost_or_duplicate_rows(
    run, stop_at, failing_table
):
    run(RoomFeatures, {"src": "a"}, {"src": "b", "rssi": -99})
    duplicates = [{"src": "a", "file_name": "early", "rssi": -1}, {"src": "b"}]
    with stop_at(failing_table):
        run(RoomFeatures, *duplicates, {"src": "c"})
    job = run(RoomFeatures)
    assert sorted(collect_rows(job.store.records().select("src"))) == [("a",), ("c",)]
    assert collect_rows(job.result()) == [(1, at("10:00"), 1, 2, -50, 0, None)]


def test_window_is_published_exactly_once_on_close(run, stop_at):
    def make_probe(src, event_time, arrived_at):
        return {
            "src": src,
            "datetime": at(event_time),
            "arrived_at": arrived_at,
            "occupancy": 1,
        }

    def collect_windows(job):
        return sorted(collect_rows(job.result().select("datetime", "total_requests")))

    close_time = at("13:10")
    epsilon = timedelta(microseconds=1)
    assert (
        collect_windows(
            run(ClosedWindows, make_probe("a", "10:00", close_time - epsilon))
        )
        == []
    )
    with stop_at("windows"):
        run(
            ClosedWindows,
            make_probe("b", "10:09", close_time),
            make_probe("tardy", "09:59", close_time),
        )
    assert collect_windows(run(ClosedWindows)) == [(at("10:00"), 2)]

    late_rows = [
        make_probe("late", "10:01", close_time + epsilon),
        make_probe("out of order", "10:02", at("11:00")),
    ]
    job = run(ClosedWindows, *late_rows, make_probe("c", "10:10", close_time + epsilon))
    job.finish()
    job.finish()
    assert collect_windows(job) == [(at("10:00"), 2), (at("10:10"), 1)]
    assert {row.src for row in job.late.read().collect()} == {
        "tardy",
        "late",
        "out of order",
    }


def test_late_record_merges_two_visits_across_midnight(run, stop_at):
    def collect_visits(job):
        return sorted(
            collect_rows(job.result().select("visit_start", "visit_end", "requests"))
        )

    first_ts, last_ts = at("23:30"), at("00:30", 6)
    job = run(DeviceVisits, {"datetime": first_ts}, {"datetime": last_ts})
    assert collect_visits(job) == [(first_ts, first_ts, 1), (last_ts, last_ts, 1)]
    with stop_at("visits"):
        run(DeviceVisits, {"datetime": at("00:00", 6)})
    assert collect_visits(run(DeviceVisits)) == [(first_ts, last_ts, 3)]
    assert collect_visits(run(DeviceVisits, {"datetime": "clock unset"})) == [
        (first_ts, last_ts, 3)
    ]


def test_batch_with_outlier_date_scans_only_nearby_visits(spark, tmp_path, monkeypatch):
    job = DeviceVisits(spark, str(tmp_path))
    scanned_files = set()
    job.process(
        "history",
        probes(spark, *[{"datetime": at("10:00", day)} for day in range(1, 21)]),
    )
    original_scan = job.table._scan
    monkeypatch.setattr(
        job.table,
        "_scan",
        lambda data_files: scanned_files.update(data_files)
        or original_scan(data_files),
    )
    late_rows = [{"datetime": "2024-01-01 00:00:00"}, {"datetime": at("10:30", 20)}]
    job.process("late", probes(spark, *late_rows))
    assert len(scanned_files) == 1
    assert sorted(collect_rows(job.result().select("requests"))) == [(1,)] * 20 + [(2,)]


def test_headcounts_join_late_records_and_apply_corrections(
    spark, tmp_path, inbox, stop_at
):
    headcount_source = Inbox(spark, tmp_path / "log", ENTRY_SCHEMA)

    def run_and_collect(records=(), entries=()):
        inbox.deliver(probes(spark, *records))
        headcount_source.deliver(create_literal_df(spark, entries, ENTRY_SCHEMA))
        job = HeadcountMatch(spark, str(tmp_path / "job"), period=HOUR)
        job.start(
            union_streams(inbox.stream, headcount_source.stream)
        ).awaitTermination()
        return collect_rows(job.result().drop("room_id", "counted_at"))

    counted_at = at("00:05", 6)
    assert run_and_collect(entries=[(2, 1, counted_at, 7, at("09:00", 6))]) == [
        (2, 7, 0, 0)
    ]
    with stop_at("pairs"):
        run_and_collect(
            [
                {"datetime": ts}
                for ts in (at("23:55"), at("23:56"), counted_at, at("00:06", 6))
            ]
        )
    assert run_and_collect() == [(2, 7, 1, 2)]
    corrections = [
        (1, 1, counted_at, 8, at("10:00", 6)),
        (3, 1, counted_at, None, at("11:00", 6)),
    ]
    assert run_and_collect(entries=corrections) == [(1, 8, 1, 2)]


def test_each_capture_file_is_ingested_exactly_once(spark, tmp_path, stop_at):
    input_dir = tmp_path / "watched [1]"
    input_dir.mkdir()

    def ingest():
        job = CaptureIngest(spark, str(tmp_path / "job"), str(input_dir))
        job.watch()
        return sorted(collect_rows(job.result().select("src", "rssi"))), collect_rows(
            job.rejects.read()
        )

    (input_dir / "a 10:00.csv").write_text("src;rssi\na;-1\na;-1\n")
    assert ingest() == ([("a", -1), ("a", -1)], [])
    # The unclosed quote is a synthetic test case.
    (input_dir / "b.csv").write_text('rssi;new;src\n-2;;b\n"broken\n')
    with stop_at("records"):
        ingest()
    expected = ([("a", -1), ("a", -1), ("b", -2)], [("b.csv", 3, '"broken')])
    assert ingest() == ingest() == expected


def test_running_ingest_detects_single_underscore_prefixed_file(spark, tmp_path):
    (tmp_path / "watched").mkdir()
    job = CaptureIngest(spark, str(tmp_path / "job"), str(tmp_path / "watched"))

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition() and time.monotonic() < deadline:
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        watch_future = pool.submit(job.watch, "1 second")
        wait_until(lambda: spark.streams.active or watch_future.done())
        (tmp_path / "draft").write_text("src\na\n")
        (tmp_path / "draft").rename(tmp_path / "watched" / "_late.csv")
        wait_until(lambda: job.table.latest_batch or watch_future.done())
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        watch_future.result()
    assert collect_rows(job.result().select("file_name", "src")) == [("_late.csv", "a")]


def test_replay_emits_in_order_and_keeps_ties_in_one_batch(spark):
    replay = Replay(spark.range(100).selectExpr("least(id, 2) AS turn"), "turn")
    row_counts = []
    while not replay.finished:
        replay.release()
        writer = replay.stream.writeStream.foreachBatch(
            lambda batch_df, _: row_counts.append(batch_df.count())
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert row_counts == [1, 2, 100]
