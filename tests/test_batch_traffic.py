"""Tests for the shuffle and write volume of incremental updates to stored tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from roomtally.jobs import window_store
from roomtally.jobs.clean_store import CleanStore
from roomtally.operators import joins, sieve
from roomtally.sources import workspace
from roomtally.sources.stored_table import StoredTable
from roomtally.streaming.probes import ClosedWindows, DeviceVisits, RoomFeatures
from tests.support import assert_same_rows, at, probes, collect_rows
from tests.traffic import NUM_ROWS, traffic


def crowd(spark):
    """Build synthetic probes four seconds apart, each with a unique address and fingerprint."""
    column_exprs = {
        "line_no": "id",
        "datetime": "TIMESTAMP_NTZ '2024-03-05' + make_dt_interval(0, 0, 0, id * 4)",
        "src": "string(id)",
        "seq_num": "id",
    }
    df = spark.range(0, NUM_ROWS, 1, 2).crossJoin(
        broadcast(probes(spark, {"occupancy": 3}))
    )
    return df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("id")


def test_new_devices_skip_stored_visit_lookup(spark, tmp_path):
    job = DeviceVisits(spark, str(tmp_path))
    job.process(
        "before", probes(spark, {"src": "0", "datetime": "2024-03-04 23:30:00"})
    )
    job.store.append("crowd", crowd(spark))
    with traffic(spark) as metrics:
        job.update("crowd", crowd(spark))
    assert metrics["shuffled_rows"] < 3.5
    assert metrics["written_rows"] < 2.5
    assert sorted(collect_rows(job.result().groupBy("requests").count())) == [
        (1, NUM_ROWS - 1),
        (2, 1),
    ]


def test_stream_splits_large_batch_into_bounded_partitions(
    spark, tmp_path, monkeypatch, setting
):
    monkeypatch.setattr(workspace, "TASK_BYTES", 2**16, raising=False)
    setting("spark.sql.files.maxPartitionBytes", "1GB")
    df = crowd(spark)
    input_dir = str(tmp_path / "inbox")
    batch_rdds = []
    df.coalesce(1).write.parquet(input_dir)
    job = DeviceVisits(spark, str(tmp_path / "job"))
    monkeypatch.setattr(
        job,
        "process",
        lambda _, batch_df: batch_rdds.append(workspace.materialize(batch_df).rdd),
    )
    job.start(spark.readStream.schema(df.schema).parquet(input_dir)).awaitTermination()
    assert batch_rdds[0].getNumPartitions() > 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1GB"


def test_updating_many_windows_shuffles_records_once(
    spark, tmp_path, monkeypatch, setting
):
    setting("spark.sql.shuffle.partitions", "200")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    job = RoomFeatures(spark, str(tmp_path))
    job.store.append("crowd", crowd(spark))
    with traffic(spark) as metrics:
        job.update("crowd", crowd(spark))
    assert metrics["shuffled_rows"] < 1.5
    assert collect_rows(job.result().agg(F.sum("unique_devices"))) == [(NUM_ROWS,)]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_only_affected_windows_are_recomputed_regardless_of_size(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(window_store, "MEASURED_RECORDS", 2)
    monkeypatch.setattr(sieve.BloomFilter, "split", lambda _, df: (df, df.limit(0)))
    store = RoomFeatures(spark, str(tmp_path)).store
    device_rooms = enumerate([1, 1, 2, 2, 2, 3])
    store.append(
        "before",
        probes(spark, *[{"src": str(n), "room_id": room} for n, room in device_rooms]),
    )
    store.append(
        "late", probes(spark, {"seq_num": 1, "rssi": -20}, {"src": "b", "room_id": 4})
    )
    assert_same_rows(
        window_store.recompute_affected_windows(store, "late")[0],
        [
            (1, at("10:00"), 2, 3, -40.0, 300**0.5, None),
            (4, at("10:00"), 1, 1, -50.0, None, None),
        ],
    )


def test_closing_windows_shuffles_little_more_than_fingerprints(spark, tmp_path):
    job = ClosedWindows(spark, str(tmp_path))
    job.store.append("crowd", crowd(spark).withColumn("arrived_at", col("datetime")))
    with traffic(spark) as metrics:
        job.finish()
    assert metrics["shuffled_bytes"] < 18
    assert collect_rows(job.result().agg(F.sum("unique_devices"))) == [(NUM_ROWS,)]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_upsert_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # A Bloom filter this small produces false positives, and those rows must be preserved.
    monkeypatch.setattr(sieve, "WORDS", 1)
    df = crowd(spark).select("datetime", "line_no", "rssi")
    table = StoredTable(spark, str(tmp_path), df.schema, "datetime")
    table.append("crowd", df)
    updates_df = df.filter("line_no < 5").withColumn("rssi", lit(-1.0))
    with traffic(spark) as metrics:
        table.upsert("late", updates_df, updates_df.select("datetime", "line_no"))
    assert metrics["shuffled_rows"] < 0.2
    assert_same_rows(table.read(), df.filter("line_no >= 5").unionByName(updates_df))


def test_merged_files_are_sorted_by_room_and_time(spark, tmp_path):
    store = CleanStore(spark, str(tmp_path))
    df = crowd(spark).withColumn("room_id", col("line_no") % 50)
    store.merge("crowd", df)
    store.merge("late", df.filter("line_no < 99").withColumn("file_name", lit("early")))
    assert store.records().count() == NUM_ROWS
    for path in tmp_path.rglob("*.parquet"):
        file_rows = collect_rows(pq.read_table(path, columns=["room_id", "datetime"]))
        assert file_rows == sorted(file_rows)
