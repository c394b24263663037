import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from roomtally.ml.features import FEATURES, PredictionTask, standardize
from roomtally.ml.holdout import evaluate_predictions
from roomtally.ml.linear import coefficient_table, fit_huber
from roomtally.ml.moments import compute_moments
from roomtally.ml.split import random_split
from roomtally.plans import models
from roomtally.sources.workspace import create_literal_df
from tests.support import (
    assert_same_rows,
    load_filled_table,
    least_squares,
    collect_pandas,
    collect_rows,
    run_duckdb_sql,
)


@pytest.fixture(scope="module")
def table(awkward_dir):
    return load_filled_table(awkward_dir)


@pytest.fixture(scope="module")
def by_date(table):
    """Return a chronological (train, test) split that holds out the last 20% of days."""
    days = sorted(table["day"].dropna().unique())
    first_test_day = days[-math.ceil(len(days) / 5)]
    return table[table["day"] < first_test_day], table[table["day"] >= first_test_day]


def test_standardize_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = spark.range(1, 4).selectExpr(
        "id AS row_id", "id AS x", "0.1D AS flat", "NULL AS y"
    )
    expected = [(n, (n - 2) * math.sqrt(1.5), 0.0, 0.0) for n in (1, 2, 3)]
    assert_same_rows(standardize(df, PredictionTask(("x", "flat"), "y")), expected)


def test_standardize_reports_missing_columns_and_infinite_values(spark, awkward_dir):
    df = models.training_rows(spark, awkward_dir)
    with pytest.raises(ValueError, match="n_devices, idx, occupancy"):
        standardize(df.drop("idx", "occupancy", "n_devices"))
    with pytest.raises(ValueError, match="infinite values: rssi"):
        standardize(df.withColumn("rssi", expr("IF(idx < 9, DOUBLE('-inf'), rssi)")))


def test_training_rows_round_trip_through_file(spark, awkward_dir):
    expected = run_duckdb_sql(awkward_dir, models.SELECT_FEATURES_SQL)
    assert_same_rows(models.scan_training_file(spark, awkward_dir), expected)


def test_stratified_split_holds_out_exact_fraction_per_group(spark):
    sizes = {room: size for room, size in enumerate([1, 5, 11, 15, 90_001])}
    groups_df = create_literal_df(spark, sizes.items(), "room int, size int")
    df = groups_df.selectExpr("room", "explode(sequence(1, size)) AS id")
    test_df = random_split(df, ["id"], by=["room"]).where("split = 'test'")
    counts = dict(collect_rows(test_df.groupBy("room").count()))
    assert counts == {room: -(-size // 5) for room, size in sizes.items()}


def test_subdividing_oversized_hash_ranges_preserves_split_boundary(spark, monkeypatch):
    monkeypatch.setattr("roomtally.ml.split.RANGE_BITS", 3)
    monkeypatch.setattr("roomtally.ml.split.SORTED_ROWS", 20)
    df = spark.range(3_003).selectExpr("id", "IF(id < 3, 1, NULL) AS room")
    rows = (
        random_split(df, ["id"], by=["room"]).orderBy(xxhash64(lit(42), "id")).collect()
    )
    assert [row.split for row in rows if row.room] == ["test", "train", "train"]
    assert [row.split for row in rows if not row.room] == ["test"] * 600 + [
        "train"
    ] * 2_400


def test_split_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    df = models.training_rows(spark, awkward_dir).select("row_id", "room_id")
    actual = collect_pandas(models.holdout_split(spark, awkward_dir), "row_id")
    repartitioned_df = df.repartition(7).sortWithinPartitions(desc("row_id"))
    assert actual.equals(
        collect_pandas(random_split(repartitioned_df, ["row_id"]), "row_id")
    )
    assert not actual.equals(
        collect_pandas(random_split(df, ["row_id"], seed=1), "row_id")
    )
    is_test = actual["split"] == "test"
    assert is_test.sum() == 120
    room_masks = [mask for _, mask in is_test.groupby(actual["room_id"])]
    for mask in [*room_masks, *np.array_split(is_test.to_numpy(), 10)]:
        assert abs(mask.sum() - len(mask) / 5) <= 2 * math.sqrt(len(mask)) + 1


@pytest.mark.parametrize(
    ("labels", "estimates", "expected"),
    [
        ([1, 2, 3, 4], [1, 2, 3, 6], (4, 0.5, 1.0, 0.2)),
        ([0.1] * 3, [0.1] * 3, (3, 0.0, 0.0, 1.0)),
        ([2, 2], [3, 1], (2, 1.0, 1.0, 0.0)),
        ([2], [2], (1, 0.0, 0.0, None)),
    ],
)
def test_regression_metrics(spark, labels, estimates, expected):
    pairs = zip(labels, estimates, strict=True)
    scored_df = create_literal_df(spark, pairs, "occupancy double, estimate double")
    assert_same_rows(evaluate_predictions(scored_df, PredictionTask()), [expected])


def test_raw_and_standardized_coefficients_match_least_squares(
    spark, awkward_dir, table
):
    coefficients = collect_pandas(models.linear_regression(spark, awkward_dir), "term")
    x = table[list(FEATURES)]
    expected = least_squares(table, table)
    for column, inputs in [
        ("raw_coefficient", x),
        ("coefficient", (x - x.mean()) / x.std(ddof=0)),
    ]:
        estimates = inputs.assign(intercept=1) @ coefficients[column]
        assert list(estimates) == pytest.approx(list(expected), abs=1e-9)


def test_collinear_features_share_weight_and_constant_feature_has_zero_weight(spark):
    columns = ["id + 0D AS x", "id * 3D AS x3", "0.7D AS c", "2D * id + 1 AS y"]
    df = spark.range(-1, 2).selectExpr(*columns)
    shared_weight = math.sqrt(2 / 3)
    expected = [
        ("intercept", 1.0, 1.0),
        ("x", shared_weight, 1.0),
        ("x3", shared_weight, 1 / 3),
        ("c", 0.0, 0.0),
    ]
    assert_same_rows(
        coefficient_table(spark, compute_moments(df, df.columns)), expected
    )


@pytest.mark.parametrize("stretch", [0, 1, 300])
def test_huber_fit_converges_to_minimum_loss(spark, awkward_dir, table, stretch):
    df = models.training_rows(spark, awkward_dir).withColumns(
        {"occupancy": col("occupancy") * stretch, "seq_num": lit(7)}
    )
    x = table[list(FEATURES[:-1])]
    y = table["occupancy"].to_numpy() * stretch
    design = np.column_stack([np.ones(len(x)), (x - x.mean()) / x.std(ddof=0)])

    def huber_loss(coefs):
        abs_residuals = np.abs(y - design @ coefs)
        return np.where(
            abs_residuals <= 2, abs_residuals**2 / 2, 2 * (abs_residuals - 1)
        ).mean()

    reference_coefs = np.zeros(design.shape[1])
    for _ in range(3000):
        sqrt_weights = np.sqrt(2 / np.maximum(2, np.abs(y - design @ reference_coefs)))
        reference_coefs = np.linalg.lstsq(
            design * sqrt_weights[:, None], y * sqrt_weights
        )[0]
    model, mean_loss = fit_huber(df)
    assert model.coefficients[-1] == 0
    assert mean_loss == pytest.approx(huber_loss(model.coefficients[:-1]), rel=1e-9)
    assert mean_loss == pytest.approx(huber_loss(reference_coefs), rel=1e-6)
