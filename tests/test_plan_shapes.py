"""Check the physical plan properties that queries need to scale to large, skewed inputs."""

import re

import pytest

from roomtally.plans import devices, labels, models, quality, signal, windows


def get_query_plan(df, capsys, mode="simple") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        windows.hourly_activity,
        windows.sliding_device_counts,
        windows.device_count_rollup,
        signal.rssi_density,
        signal.channel_signal_profile,
        quality.frame_loss_estimate,
        devices.peak_concurrent_devices,
        devices.resolve_physical_devices,
        labels.label_probes_from_headcounts,
        models.holdout_split,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, small_dir, capsys, query
):
    plan = get_query_plan(query(spark, small_dir), capsys)
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_window_features_scan_once_and_prune_duplicates_and_columns_before_shuffle(
    spark, small_dir, capsys
):
    features_df = windows.room_window_features(spark, small_dir)
    plan = get_query_plan(features_df, capsys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 3)
    assert re.search(
        r"Exchange hashpartitioning\(datetime.*\n.*WindowGroupLimit .*Partial", plan
    )

    formatted_plan = get_query_plan(features_df, capsys, "formatted")
    assert "ssid" not in re.search("ReadSchema.*", formatted_plan)[0]
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", formatted_plan)
    assert len(exchange_inputs) == 3
    assert not any("dot11elt" in columns for columns in exchange_inputs)
