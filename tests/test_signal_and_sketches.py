import math
from datetime import timedelta

import numpy as np
import pytest

from roomtally.ml import patterns
from roomtally.operators import signal, sketches, windows
from roomtally.plans import signal as signal_plans
from roomtally.plans import sketches as sketch_plans
from roomtally.plans.inputs import CLEANING_SQL, PARSED_SQL
from roomtally.plans.windows import room_day_clusters
from roomtally.sources.workspace import create_literal_df
from tests.support import (
    assert_same_rows,
    at,
    collect_pandas,
    collect_rows,
    run_duckdb_sql,
)


def load_reference_records(data_dir: str):
    return run_duckdb_sql(data_dir, f"{CLEANING_SQL} FROM records").to_pandas()


def build_signal_counts(spark, *values):
    return signal.count_by_rssi(
        create_literal_df(spark, [(value,) for value in values], "rssi double")
    )


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_constant_signal_has_histogram_range_but_no_density(spark):
    counts_df = build_signal_counts(spark, -60.0, -60.0)
    bins = sorted(collect_rows(signal.compute_histogram(counts_df)))
    assert (bins[0][1], bins[-1][2], bins[25][3], len(bins)) == (-60.5, -59.5, 2, 50)
    assert signal.density(counts_df).isEmpty()


def test_histogram_bin_edges_are_left_inclusive(spark):
    counts_df = build_signal_counts(spark, -90.0, -9.0, math.nextafter(-9.0, -10), 0.0)
    bins_df = signal.compute_histogram(counts_df).where("frequency > 0").select("bin")
    assert_same_rows(bins_df, [(1,), (45,), (46,), (50,)])


def test_uneven_intervals_align_to_first_midnight_before_epoch(spark):
    timestamps = [at("00:01").replace(year=1969), at("00:01", 6).replace(year=1969)]
    df = create_literal_df(
        spark, [(ts,) for ts in timestamps], "datetime timestamp_ntz"
    )
    expected = [
        (timestamps[0] - timedelta(minutes=1),),
        (timestamps[1] - timedelta(minutes=6),),
    ]
    assert_same_rows(windows.with_window(df, "7min").select("window_start"), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_mixture_matches_row_level_reference_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for room_id, readings in load_reference_records(data_dir).groupby("room_id")[
        "rssi"
    ]:
        x = readings.to_numpy()[:, None]
        weight, mean, variance = np.array([[0.5, 0.5], [-85, -55], [25, 25]])
        for _ in range(50):
            posteriors = (
                weight * np.exp(-((x - mean) ** 2) / (2 * variance)) / np.sqrt(variance)
            )
            posteriors /= posteriors.sum(axis=1, keepdims=True)
            weight = posteriors.mean(axis=0)
            mean = (posteriors * x).sum(axis=0) / posteriors.sum(axis=0)
            variance = np.maximum(
                1, (posteriors * (x - mean) ** 2).sum(axis=0) / posteriors.sum(axis=0)
            )
        params = np.array([weight, mean, np.sqrt(variance)]).T.tolist()
        expected += [(room_id, "far", *params[0]), (room_id, "near", *params[1])]
    assert_same_rows(signal_plans.rssi_near_far_mixture(spark, data_dir), expected)


def test_mixture_distinguishes_nearly_equal_readings(spark, monkeypatch):
    monkeypatch.setattr(signal, "MIXTURE_MIN_VARIANCE", 0)
    monkeypatch.setattr(signal, "MIXTURE_ROOMS", 1)
    readings = [
        (room_id, rssi) for room_id in (1, 2, 3) for rssi in (-55.00002, -55.00004)
    ]
    records_df = create_literal_df(spark, readings, "room_id bigint, rssi double")
    near_df = signal.fit_near_far_mixture(records_df, iterations=1).where(
        "component = 'near'"
    )
    assert [row.std_rssi for row in near_df.collect()] == pytest.approx(
        [1e-5] * 3, rel=1e-3
    )


def test_room_days_are_assigned_to_nearest_centroid(spark, awkward_dir):
    records = load_reference_records(awkward_dir)
    dt = records["datetime"].dt
    hourly_counts = (
        records.groupby(["room_id", dt.date, dt.hour]).size().unstack(fill_value=0)
    )
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0).to_numpy()
    actual = collect_pandas(room_day_clusters(spark, awkward_dir), "room_id", "day")
    labels = actual["cluster_no"].to_numpy()
    assert set(labels) == {1, 2, 3, 4}
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) + 1 == labels).all()
    assert list(actual["distance"]) == pytest.approx(distances.min(axis=1))
    rerun = collect_pandas(room_day_clusters(spark, awkward_dir), "room_id", "day")
    assert list(rerun["cluster_no"]) == list(labels)


@pytest.mark.parametrize("shapes", [0, 1, 2])
def test_fewer_distinct_profiles_than_clusters_get_one_cluster_each(spark, shapes):
    rows = [(room_id, at(f"1{room_id % shapes}:00")) for room_id in range(3 * shapes)]
    records_df = create_literal_df(
        spark, rows, "room_id bigint, datetime timestamp_ntz"
    )
    actual = patterns.cluster_days(patterns.compute_daily_profiles(records_df)).select(
        "cluster_no", "distance"
    )
    assert_same_rows(actual, [(i + 1, 0.0) for i in range(shapes)] * 3)


def test_hourly_estimates_are_within_tolerance(spark, awkward_dir):
    records = load_reference_records(awkward_dir)
    records_by_hour = records.groupby(records["datetime"].dt.floor("h"))
    actual = collect_rows(sketch_plans.approx_hourly_devices(spark, awkward_dir))
    assert len(actual) == records_by_hour.ngroups
    for hour, requests, devices, addresses in actual:
        rows = records_by_hour.get_group(hour)
        assert requests == len(rows)
        assert is_close(devices, rows["fingerprint"].nunique())
        assert is_close(addresses, rows["src"].nunique())


def test_weekly_reach_is_within_tolerance(spark, awkward_dir):
    records = load_reference_records(awkward_dir)
    records["day"] = records["datetime"].dt.date
    actual = collect_rows(sketch_plans.approx_weekly_reach(spark, awkward_dir))
    assert len(actual) == records.groupby(["room_id", "day"]).ngroups
    for room_id, day, active_days, devices in actual:
        room_records = records[records["room_id"] == room_id]
        week_records = room_records[
            room_records["day"].between(day - timedelta(6), day)
        ]
        assert active_days == week_records["day"].nunique()
        assert is_close(devices, week_records["fingerprint"].nunique())


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    records_df = spark.range(600_000).selectExpr(
        "1 AS room_id",
        "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(INT(id DIV 200000)) AS datetime",
        "STRING(id % 250000) AS fingerprint",
    )
    sketches_df = sketches.build_daily_sketches(records_df)
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 17_000
    actual = collect_pandas(sketches.estimate_rolling_reach(sketches_df), "day")[
        "approx_devices"
    ]
    assert list(actual) == pytest.approx([200_000, 250_000, 250_000], rel=0.03)


def test_lag_quantiles_have_correct_rank(spark, awkward_dir):
    parsed = run_duckdb_sql(awkward_dir, f"{PARSED_SQL} FROM timed").to_pandas()
    lags_by_room = (
        (parsed["arrived_at"] - parsed["datetime"])
        .dt.total_seconds()
        .groupby(parsed["room_id"])
    )
    actual = collect_rows(sketch_plans.approx_arrival_lag(spark, awkward_dir))
    assert len(actual) == lags_by_room.ngroups
    for room_id, row_count, *estimates, max_lag in actual:
        lags = lags_by_room.get_group(room_id)
        assert (row_count, max_lag) == (len(lags), lags.max())
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (lags < estimate).mean() <= probability <= (lags <= estimate).mean()


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_heavy_hitters_are_listed_and_flagged_if_blocked(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = run_duckdb_sql(data_dir, "FROM probes").to_pandas()["src"].value_counts()
    blocked_macs = run_duckdb_sql(data_dir, "FROM blocked_macs")["mac"]
    frequencies = counts / counts.sum()
    actual = collect_pandas(sketch_plans.approx_heavy_senders(spark, data_dir), "src")
    assert set(frequencies.index[frequencies >= 0.002]) <= set(actual.index)
    assert (frequencies[actual.index] >= 0.001).all()
    assert (actual["approx_requests"] - counts).abs().max() <= 0.001 * counts.sum()
    assert list(actual["is_blocked"]) == list(
        actual.index.isin(blocked_macs.to_pylist())
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    src_expr = "CASE WHEN id % 500 = 0 THEN 'just' WHEN id % 1001 = 1 THEN 'not' ELSE STRING(id) END"
    probes_df = spark.range(1_000_000).selectExpr(f"{src_expr} AS src")
    assert collect_rows(sketches.find_heavy_hitters(probes_df)) == [
        ("just", pytest.approx(2000, abs=400))
    ]
