"""Plans that run the streaming jobs by replaying recorded tables in arrival order."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.jobs.clean_store import RECORD_COLUMNS
from roomtally.ml.holdout import Holdout
from roomtally.ml.linear import fit_linear
from roomtally.plans import models
from roomtally.plans.inputs import (
    ARRIVAL_CLEANING_SQL,
    MEASURES_SQL,
    VALID_COUNTS_SQL,
    VISITS_SQL,
    save_to_scratch,
    load_cleaning_rules,
    compute_training_moments,
    training_rows,
)
from roomtally.sources.archive import filter_safe_paths, restore_folder
from roomtally.sources.commits import publish_table
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import create_scratch_folder
from roomtally.streaming import probes
from roomtally.streaming.headcounts import HeadcountMatch, union_streams
from roomtally.streaming.ingest import CaptureIngest
from roomtally.streaming.replay import (
    NUM_DELIVERIES,
    Replay,
    assign_delivery_number,
    run_replays,
)
from roomtally.streaming.scoring import ScoreRows

Job = TypeVar("Job", bound=probes.CleanProbes)


def _run_replay_job(
    spark: SparkSession, data_dir: str, job_cls: type[Job], **job_kwargs: str
) -> Job:
    """Create a `job_cls` job, replay the full `probes` table through it, and return the job."""
    rules = load_cleaning_rules(spark, data_dir)
    job = job_cls(
        spark, create_scratch_folder(spark, "stream"), rules=rules, **job_kwargs
    )
    replay = Replay(read_table(spark, data_dir, "probes"), "arrived_at")
    run_replays(lambda: job.start(replay.stream), replay)
    return job


def stream_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived capture files as they land in a watched folder and return their records."""
    archive = filter_safe_paths(read_table(spark, data_dir, "capture_lines"))
    landing_folder = create_scratch_folder(spark, "inbox")
    job = CaptureIngest(spark, create_scratch_folder(spark, "stream"), landing_folder)
    delivery_col = assign_delivery_number(archive, F.hash("file_name"))
    for delivery_number in range(NUM_DELIVERIES):
        restore_folder(archive.filter(delivery_col == delivery_number), landing_folder)
        job.watch()
    return job.result()


def stream_clean_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and fingerprint probes on arrival, writing each record exactly once."""
    return _run_replay_job(spark, data_dir, probes.CleanProbes).result()


STREAM_CLEAN_PROBES_SQL = (
    f"{ARRIVAL_CLEANING_SQL} SELECT {', '.join(RECORD_COLUMNS)} FROM records"
)


def stream_room_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each room's window features as captures stream in."""
    return _run_replay_job(spark, data_dir, probes.RoomFeatures).result()


STREAM_ROOM_FEATURES_SQL = f"{ARRIVAL_CLEANING_SQL} SELECT * FROM room_windows"


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each labelled window once, three hours after it ends."""
    job = _run_replay_job(spark, data_dir, probes.ClosedWindows)
    job.finish()
    return job.result()


STREAM_CLOSED_WINDOWS_SQL = f"""{ARRIVAL_CLEANING_SQL}
SELECT window_start AS datetime, {MEASURES_SQL}
FROM records WHERE arrived_at <= window_start + INTERVAL 190 MINUTE
GROUP BY window_start HAVING count(records.occupancy) > 0
"""


def stream_device_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize records into device visits, extending and merging them as late data arrives."""
    return _run_replay_job(spark, data_dir, probes.DeviceVisits).result()


STREAM_DEVICE_VISITS_SQL = f"{ARRIVAL_CLEANING_SQL}{VISITS_SQL} SELECT * FROM visits"


def stream_live_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate live occupancy per room from a precomputed calibration table."""
    folder = create_scratch_folder(spark, "calibration")
    publish_table(models.per_room_calibration(spark, data_dir), folder)
    return _run_replay_job(
        spark, data_dir, probes.LiveOccupancy, calibration_folder=folder
    ).result()


STREAM_LIVE_OCCUPANCY_SQL = f"""
SELECT room_id, window_start, unique_devices,
    if(slope IS NULL, NULL, greatest(0, intercept + slope * unique_devices)) AS estimate,
    window_start = max(window_start) OVER (PARTITION BY room_id) AS is_latest
FROM ({STREAM_ROOM_FEATURES_SQL}) LEFT JOIN ({models.PER_ROOM_CALIBRATION_SQL}) USING (room_id)
"""


def stream_headcount_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each manual headcount to the devices seen just before it, across two streams."""
    job = HeadcountMatch(
        spark,
        create_scratch_folder(spark, "stream"),
        load_cleaning_rules(spark, data_dir),
    )
    probe_replay = Replay(read_table(spark, data_dir, "probes"), "arrived_at")
    headcount_replay = Replay(read_table(spark, data_dir, "headcounts"), "entered_at")
    run_replays(
        lambda: job.start(union_streams(probe_replay.stream, headcount_replay.stream)),
        probe_replay,
        headcount_replay,
    )
    return job.result()


STREAM_HEADCOUNT_MATCH_SQL = f"""{ARRIVAL_CLEANING_SQL}{VALID_COUNTS_SQL}
SELECT c.room_id, counted_at, count_id, people,
    count(DISTINCT fingerprint) AS unique_devices, count(fingerprint) AS total_requests
FROM counts c LEFT JOIN records r ON r.room_id = c.room_id
    AND datetime > counted_at - INTERVAL 10 MINUTE AND datetime <= counted_at
GROUP BY ALL
"""


def stream_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the `scoring_rows` table as a stream with the saved linear and forest models."""
    model_folders = {
        "linear_estimate": save_to_scratch(
            spark, fit_linear(compute_training_moments(spark, data_dir))
        ),
        "forest_estimate": save_to_scratch(
            spark, Holdout(training_rows(spark, data_dir)).forest
        ),
    }
    job = ScoreRows(spark, create_scratch_folder(spark, "stream"), model_folders)
    replay = Replay(read_table(spark, data_dir, "scoring_rows"), "row_id")
    run_replays(lambda: job.start(replay.stream), replay)
    return job.result(replay.stream).select(
        "row_id", "room_id", "captured_at", *model_folders
    )
