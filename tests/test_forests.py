import posixpath
from datetime import date
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from roomtally.cli import main
from roomtally.jobs.training import read_numeric_csv
from roomtally.ml import room_forests, window_models
from roomtally.ml.features import FEATURES, OCCUPANCY_TASK, PredictionTask
from roomtally.ml.forest import ForestSettings, get_feature_importances
from roomtally.ml.holdout import Holdout
from roomtally.ml.room_forests import RoomForests
from roomtally.plans import labels, models, streams
from roomtally.plans.inputs import load_clean_records, room_windows
from roomtally.sources.commits import read_published
from tests.support import (
    assert_same_rows,
    errors,
    load_filled_table,
    least_squares,
    collect_pandas,
    rmse,
    collect_rows,
)

TINY_FOREST_SETTINGS = ForestSettings(trees=8, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark, awkward_dir):
    return models.training_rows(spark, awkward_dir)


@pytest.fixture(scope="module")
def holdout(rows):
    return Holdout(rows)


def error_ratio_to_baseline(
    scored: pd.DataFrame, label_col: str, prediction_col: str
) -> float:
    """Return the test RMSE divided by that of a baseline that predicts the training mean."""
    train, test = (scored[scored["split"] == split] for split in ("train", "test"))
    y_true = test[label_col].astype(float)
    return rmse(y_true, test[prediction_col]) / rmse(
        y_true, train[label_col].astype(float).mean()
    )


def test_training_job_metrics_match_holdout_predictions(spark, awkward_dir):
    table = load_filled_table(awkward_dir)
    scored = collect_pandas(models.holdout_predictions(spark, awkward_dir), "row_id")
    splits = collect_pandas(models.holdout_split(spark, awkward_dir), "row_id")["split"]
    assert splits.equals(scored["split"])
    train = table[splits == "train"]
    assert list(scored["linear_estimate"]) == pytest.approx(
        list(least_squares(train, table))
    )
    assert (
        scored["forest_estimate"].between(*train["occupancy"].agg(["min", "max"])).all()
    )
    expected = [
        (
            model,
            split,
            len(group),
            *errors(group["occupancy"], group[f"{model}_estimate"]),
        )
        for model in ("linear", "forest")
        for split, group in scored.groupby("split")
    ]
    assert_same_rows(models.train_occupancy(spark, awkward_dir), expected)


def test_linear_and_forest_models_beat_mean_baseline_on_holdout(spark, medium_dir):
    scored = collect_pandas(models.holdout_predictions(spark, medium_dir))
    assert error_ratio_to_baseline(scored, "occupancy", "linear_estimate") <= 0.6
    assert error_ratio_to_baseline(scored, "occupancy", "forest_estimate") <= 0.6


def test_forest_is_independent_of_partitioning_and_test_labels(holdout):
    corrupted_df = holdout.rows.withColumn(
        "occupancy", expr("IF(split = 'test', 999, occupancy)")
    )
    retrained = Holdout(corrupted_df.repartition(5))
    assert_same_rows(
        retrained.forest.predict(holdout.rows), holdout.forest.predict(holdout.rows)
    )


def test_saved_models_reproduce_batch_and_streaming_predictions(
    spark, awkward_dir, holdout
):
    scoring_df = spark.read.parquet(f"{awkward_dir}/scoring_rows.parquet")
    expected = holdout.forest.predict(scoring_df).drop(*FEATURES)
    assert_same_rows(models.score_saved_forest(spark, awkward_dir), expected)
    streamed_df = streams.stream_score_rows(spark, awkward_dir)
    assert_same_rows(streamed_df.drop("linear_estimate"), expected)
    expected_linear = least_squares(
        load_filled_table(awkward_dir), load_filled_table(awkward_dir, "scoring_rows")
    )
    assert_same_rows(
        streamed_df.select("row_id", "linear_estimate"), list(expected_linear.items())
    )
    with pytest.raises(ValueError, match="rssi, idx"):
        holdout.forest.predict(scoring_df.drop("idx", "rssi"))


def test_feature_effects_match_exact_shapley_values(spark, awkward_dir, holdout):
    actual = collect_pandas(
        models.explain_saved_estimates(spark, awkward_dir), "row_id"
    )
    effects = actual[[f"{name}_effect" for name in FEATURES]]
    assert np.allclose(
        effects.sum(axis=1), actual["estimate"] - actual["base_estimate"]
    )

    baseline = load_filled_table(awkward_dir)[list(FEATURES)].mean()
    row = load_filled_table(awkward_dir, "scoring_rows")[list(FEATURES)].iloc[0]
    feature_ranks = np.array(list(permutations(range(5))))
    coalitions = np.where(
        feature_ranks[:, None] < np.arange(6)[:, None], row, baseline
    ).reshape(-1, 5)
    df = spark.createDataFrame(pd.DataFrame(coalitions, columns=FEATURES).reset_index())
    estimates = collect_pandas(holdout.forest.predict(df), "index")[
        "estimate"
    ].to_numpy()
    contributions = np.take_along_axis(
        np.diff(estimates.reshape(-1, 6)), feature_ranks, axis=1
    )
    assert list(effects.iloc[0]) == pytest.approx(contributions.mean(axis=0))
    assert tuple(actual.iloc[0, :2]) == pytest.approx((estimates[-1], estimates[0]))


def test_importances_rank_device_count_first_and_ignore_constant_feature(spark, rows):
    holdout = Holdout(rows.withColumn("idx", lit(3)))
    importances = collect_pandas(
        get_feature_importances(spark, holdout.forest), "feature"
    )["importance"]
    assert (importances.idxmax(), importances["idx"], importances.sum()) == (
        "n_devices",
        0,
        pytest.approx(1),
    )
    permuted = collect_pandas(holdout.shuffled_importances(), "feature")
    assert (permuted["increase"].idxmax(), permuted["increase"]["idx"]) == (
        "n_devices",
        0,
    )
    report = collect_pandas(holdout.report(), "model", "split").loc["forest", "test"]
    assert list(permuted["base_rmse"]) == pytest.approx([report["rmse"]] * 5)
    assert set(permuted["test_rows"]) == {report["n_rows"]}


def test_importances_are_zero_for_constant_label(spark, rows):
    forest = Holdout(
        rows.withColumn("occupancy", lit(4)), settings=TINY_FOREST_SETTINGS
    ).forest
    assert collect_rows(get_feature_importances(spark, forest)) == [
        (f, n, 0) for n, f in enumerate(FEATURES, 1)
    ]


def test_cli_trains_and_scores(spark, tmp_path, capsys):
    input_path, model_path, output_path = (
        str(tmp_path / name) for name in ("rows.csv", "model", "estimates")
    )
    lines = [f"{n % 10};{2 * (n % 10)};NA" for n in range(200)]
    (tmp_path / "rows.csv").write_text(
        "\n".join(["seen.count;head count;spare", *lines])
    )

    assert (
        main(["train", input_path, model_path, "--features", "a", "seen.count", "b"])
        == 1
    )
    assert "a, b, occupancy" in capsys.readouterr().err
    assert main(["score", input_path, model_path, output_path]) == 1
    for feature in ("spare", "seen.count"):
        options = ["--features", feature, "--target", "head count", "--trees", "5"]
        assert main(["train", input_path, model_path, *options]) == 0
    assert main(["score", input_path, model_path, output_path]) == 0
    scored = collect_pandas(read_published(spark, output_path))
    assert list(scored["estimate"]) == pytest.approx(list(2 * scored["seen.count"]))
    assert len(scored) == 200


def test_cli_trains_on_wide_csv(spark, tmp_path):
    rows = [[f"c{n}" for n in range(1_001)], *[[str(n)] * 1_001 for n in range(20)]]
    (tmp_path / "wide.csv").write_text("\n".join(map(";".join, rows)))
    options = ["--features", "c1000", "--target", "c0", "--trees", "2"]
    assert (
        main(["train", str(tmp_path / "wide.csv"), str(tmp_path / "model"), *options])
        == 0
    )


def test_models_trained_from_captures_beat_mean_baseline_on_later_days(
    spark, medium_dir
):
    report = collect_pandas(models.train_from_captures(spark, medium_dir), "split")
    labelled_df = load_clean_records(spark, medium_dir).where("occupancy IS NOT NULL")
    assert report["n_rows"].sum() == labelled_df.count()
    metrics = report.loc["test"]
    assert (
        max(metrics["linear_rmse"], metrics["forest_rmse"])
        <= 0.8 * metrics["baseline_rmse"]
    )


def test_training_job_reads_csv_built_from_captures(spark, small_dir):
    training_df = labels.build_training_rows(spark, small_dir)
    csv_dir = posixpath.dirname(training_df.inputFiles()[0])
    loaded_df = read_numeric_csv(spark, csv_dir, OCCUPANCY_TASK.columns).select(
        *OCCUPANCY_TASK.columns
    )
    assert_same_rows(
        loaded_df,
        training_df.select(
            *[training_df[name].cast("double") for name in loaded_df.columns]
        ),
    )


@pytest.mark.parametrize(
    ("query", "label", "estimate", "limit"),
    [
        (models.estimate_window_occupancy, "occupancy", "estimate", 0.8),
        (models.occupied_room_classifier, "occupied", "probability", 0.8**0.5),
        (models.occupancy_forecast, "occupancy", "forecast", 0.95),
    ],
)
def test_window_models_beat_mean_baseline_on_later_days(
    spark, medium_dir, query, label, estimate, limit
):
    scored = collect_pandas(query(spark, medium_dir))
    assert error_ratio_to_baseline(scored, label, estimate) <= limit
    assert scored[estimate].between(0, scored[label].astype(float).max()).all()
    assert (scored[label].isna() == (scored["split"] == "unlabelled")).all()
    window_starts = scored.groupby("split")["window_start"]
    assert window_starts.max()["train"].date() < window_starts.min()["test"].date()


def test_forecast_has_no_leakage_from_test_labels_or_future_windows(spark, awkward_dir):
    windows_df = window_models.split_windows(room_windows(spark, awkward_dir))
    is_future = "window_start > TIMESTAMP_NTZ '2024-03-31 02:00'"
    corrupted_df = windows_df.withColumns(
        {
            "occupancy": expr("IF(split = 'test', 99, occupancy)"),
            **{
                name: expr(f"IF({is_future}, 500, {name})")
                for name in window_models.WINDOW_FEATURES
            },
        }
    )
    within_horizon = "window_start <= TIMESTAMP_NTZ '2024-03-31 02:30'"
    expected, actual = (
        window_models.forecast_occupancy(df, settings=TINY_FOREST_SETTINGS)
        .where(within_horizon)
        .drop("occupancy")
        for df in (windows_df, corrupted_df)
    )
    assert not expected.where("split = 'test'").isEmpty()
    assert_same_rows(actual, expected)


def test_probability_is_null_when_all_windows_are_unlabelled(spark, awkward_dir):
    unlabelled_df = room_windows(spark, awkward_dir).withColumn(
        "occupancy", lit(None).cast("double")
    )
    scored = window_models.with_occupancy_probability(
        window_models.split_windows(unlabelled_df)
    )
    assert set(collect_rows(scored.select("split", "probability"))) == {
        ("unlabelled", None)
    }


def test_room_forests_beat_per_room_mean_baseline(spark, medium_dir):
    scored = collect_pandas(models.train_room_forests(spark, medium_dir))
    train, test = (scored[scored["split"] == split] for split in ("train", "test"))
    room_labels = train.groupby("room_id")["occupancy"]
    baseline_rmse = rmse(test["occupancy"], test["room_id"].map(room_labels.mean()))
    assert rmse(test["occupancy"], test["estimate"]) <= 0.6 * baseline_rmse
    room_ids = scored["room_id"]
    assert (
        scored["estimate"]
        .between(room_ids.map(room_labels.min()), room_ids.map(room_labels.max()))
        .all()
    )


def test_room_forest_is_independent_of_block_size_and_other_rooms(rows, monkeypatch):
    expected = collect_pandas(
        RoomForests.fit(rows, settings=TINY_FOREST_SETTINGS).predict(rows), "row_id"
    )
    monkeypatch.setattr(room_forests, "BLOCK_ROWS", 60)
    monkeypatch.setattr(room_forests, "FAN_IN", 2)
    subset_df = rows.where("room_id = 1 OR (room_id = 2 AND idx < 50)").repartition(3)
    actual = collect_pandas(
        RoomForests.fit(subset_df, settings=TINY_FOREST_SETTINGS).predict(rows),
        "row_id",
    )
    assert actual[actual["room_id"] == 1].equals(expected[expected["room_id"] == 1])
    assert (actual["estimate"].isna() == (actual["room_id"] == 3)).all()


def test_room_forests_fit_per_room_targets_and_load_by_room_id(spark, tmp_path):
    task = PredictionTask(("a", "b"), "y", ("id",))
    df = spark.range(2001).selectExpr(
        "id",
        "id DIV 1000 AS room_id",
        "id % 7 AS a",
        "id % 5 AS b",
        "IF(id < 1000, IF(id % 7 > 2, 10, 0) + IF(id % 5 > 3, 1, 0), 50 - id % 5) AS y",
    )
    RoomForests.fit(df, task).save(str(tmp_path))
    scored = collect_pandas(RoomForests.load(spark, str(tmp_path)).predict(df, task))
    assert np.allclose(scored["estimate"], scored["y"])
    single_room_forest = RoomForests.load(spark, str(tmp_path), room_id=1)
    assert collect_rows(single_room_forest.models.select("room_id")) == [(1,)]


def test_room_forest_fits_rare_feature_values_in_large_room(spark):
    task = PredictionTask(("a",), "y", ("id",))
    rare_expr = "IF(id < 18, id DIV 6 + 1, 0)"
    df = spark.range(90_000).selectExpr(
        "id", "1 AS room_id", f"{rare_expr} AS a", f"10 * {rare_expr} AS y"
    )
    forests = RoomForests.fit(df, task, ForestSettings(trees=20, max_depth=3))
    scored = collect_pandas(forests.predict(df.where("id < 20"), task))
    assert np.allclose(scored["estimate"], scored["y"], atol=1)
