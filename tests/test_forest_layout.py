"""Test the task count for random forest training, which sets how many histogram sets are built."""

from pyspark.ml.regression import RandomForestRegressor

from roomtally.ml.features import PredictionTask
from roomtally.ml.forest import DEFAULT_FOREST_SETTINGS, ForestSettings, fit_forest


def test_task_count_plateaus_until_partitions_reach_max_size():
    row_counts = [1, 64_000, 800_000, 6_000_000, 6_000_001, 120_000_000]
    assert list(map(DEFAULT_FOREST_SETTINGS.tasks, row_counts)) == [
        1,
        4,
        12,
        12,
        24,
        240,
    ]


def test_forest_trains_on_all_rows_with_capped_partition_count(spark, monkeypatch):
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(self, dataset):
        fit_calls.append((dataset.count(), dataset.rdd.getNumPartitions()))
        return original_fit(self, dataset)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    df = spark.range(400).selectExpr("id", "double(id % 7) AS a", "double(id % 7) AS y")
    fit_forest(
        df, PredictionTask(("a",), "y", ("id",)), ForestSettings(2, 2, rows_per_task=10)
    )
    assert fit_calls == [(400, 12)]
