import pytest

from roomtally.operators import visits
from roomtally.operators.windows import INTERVAL
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("rows_per_task", [60, visits.STRETCH_ROWS])
def test_trailing_counts_match_brute_force_under_skew(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(visits, "STRETCH_ROWS", rows_per_task)
    df = spark.range(400).selectExpr(
        "id",
        "IF(id % 4 = 0, NULL, 1) AS room_id",
        "TIMESTAMP_NTZ '2024-03-31' + make_dt_interval(0, 0, 5 * pmod(hash(id), 55)) AS datetime",
        "string(nullif(id % 7, 0)) AS fingerprint",
        "int(id % 7 > 0) AS requests",
        "id % 3 > 0 AS asks",
    )
    rows, expected = collect_rows(df), []
    for row_id, room_id, ts, _, _, is_query_row in rows:
        fingerprints = [
            r[3]
            for r in rows
            if r[1] == room_id and ts - INTERVAL < r[2] <= ts and r[3]
        ]
        expected += [
            (row_id, room_id, len(set(fingerprints)), len(fingerprints))
        ] * is_query_row
    actual = visits.with_trailing_counts(df)
    assert_same_rows(
        actual.select("id", "room_id", "unique_devices", "total_requests"), expected
    )
