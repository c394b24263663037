from roomtally.operators import tuning
from tests.support import assert_same_rows


def test_compare_recipes_is_independent_of_window_size_threshold(spark, monkeypatch):
    records_df = spark.range(300).selectExpr(
        "IF(id < 200, 0, id % 5) AS room_id",
        "TIMESTAMP_NTZ '2024-03-05' AS datetime",
        "string(nullif(id % 31, 0)) AS src",
        "id % 41 AS seq_num",
        "double(id % 7) AS occupancy",
    )
    expected = tuning.compare_recipes(records_df)
    monkeypatch.setattr(tuning, "COMPARED_RECORDS", 100)
    assert_same_rows(tuning.compare_recipes(records_df), expected)
