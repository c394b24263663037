import hashlib
import sys
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roomtally.functions.fingerprint import EMPTY_FINGERPRINT, with_fingerprint
from roomtally.functions.text import WHITESPACE
from roomtally.functions.times import parse_duration, parse_time
from roomtally.operators import blocklist, cleaning, quality
from roomtally.operators.cleaning import CleaningRules
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import create_literal_df
from tests.awkward import INVALID_TIMESTAMPS, BLOCKED
from tests.support import assert_same_rows, at, probes, collect_rows


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def parse_timestamps(spark, texts, pattern=None):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return [
        time for (time,) in collect_rows(df.select(parse_time(col("text"), pattern)))
    ]


def test_parses_only_valid_iso_timestamps(spark):
    valid = [
        "2024-03-31 02:30:00",
        "2024-02-29T23:59:59.5",
        "1969-12-31 23:59:59.999999",
    ]
    assert parse_timestamps(spark, valid) == [
        datetime.fromisoformat(text) for text in valid
    ]
    assert parse_timestamps(spark, INVALID_TIMESTAMPS) == [None] * len(
        INVALID_TIMESTAMPS
    )


def test_parses_custom_pattern_without_timezone(spark):
    texts = ["31/03/2024 02:30", "31/02/2024 02:30", "2024-03-31 02:30:00", None]
    assert parse_timestamps(spark, texts, "dd/MM/yyyy HH:mm") == [
        at("02:30", 31),
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("text", "minutes"), [("10min", 10), ("1H", 60), ("7 minutes", 7), ("h", 60)]
)
def test_parses_duration_strings(text, minutes):
    assert parse_duration(text) == timedelta(minutes=minutes)


@pytest.mark.parametrize("text", ["0min", "1 month", "10", "-5min"])
def test_rejects_invalid_durations(text):
    with pytest.raises(ValueError):
        parse_duration(text)


def test_deduplicates_before_filtering_by_rssi(spark):
    raw_df = probes(
        spark, {"file_name": "b", "rssi": -40}, {"file_name": "a", "rssi": -91}
    )
    assert cleaning.clean(raw_df).isEmpty()
    assert collect_rows(
        cleaning.clean(raw_df, CleaningRules(rssi_min=-95)).select("rssi")
    ) == [(-91,)]


def test_blocklist_applies_after_z_score_and_keeps_null_senders(spark):
    rows = [
        {"src": src, "rssi": rssi}
        for src, rssi in [("x", -10), ("X", -20), (None, -30)]
    ]
    result = cleaning.clean(probes(spark, *rows), CleaningRules(blocklist=["x"]))
    assert_same_rows(result.select("src", "rssi_norm"), [("X", 0.0), (None, -1.0)])


def test_z_score_is_null_for_constant_rssi(spark):
    raw_df = probes(spark, *[{"src": str(i), "rssi": -60.1} for i in range(49)])
    assert set(
        collect_rows(cleaning.clean(raw_df.repartition(7)).select("rssi_norm"))
    ) == {(None,)}


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match="src, rssi"):
        cleaning.clean(probes(spark).drop("src", "rssi"))


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="No signal"):
        CleaningRules(rssi_min=0, rssi_max=-90)
    with pytest.raises(TypeError):
        blocklist.drop_blocked(probes(spark), "one address")


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = cleaning.clean(read_table(spark, awkward_dir, "probes").repartition(5))
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)


def test_every_probe_is_either_clean_or_rejected(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "probes")
    rules = CleaningRules(BLOCKED, -80, -40)
    outputs = [
        step(raw_df, rules).select("line_no")
        for step in (cleaning.clean, quality.rejected)
    ]
    assert_same_rows(outputs[0].union(outputs[1]), raw_df.select("line_no"))


def test_whitespace_list_is_complete():
    assert set(WHITESPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


_CHARACTER_STRATEGY = st.sampled_from(WHITESPACE + "_~!\u200b") | st.characters(
    codec="utf-8"
)
_FIELD_STRATEGY = st.none() | st.text(_CHARACTER_STRATEGY)


@given(
    st.lists(
        st.tuples(_FIELD_STRATEGY, st.none() | st.integers(-9, 2**62), _FIELD_STRATEGY),
        min_size=40,
    )
)
def test_fingerprint_matches_sha256_of_stripped_fields(spark, rows):
    df = create_literal_df(
        spark, rows, "src_vendor string, seq_num bigint, FCfield string"
    )
    for *fields, fingerprint in collect_rows(with_fingerprint(df)):
        assert fingerprint == digest(
            "_".join(str(f).strip() for f in fields if f is not None)
        )


def test_fingerprint_formats_fields_by_data_type(spark):
    rows = [(True, 2412.0), (None, float("nan"))]
    df = with_fingerprint(
        create_literal_df(spark, rows, "randomized boolean, ch_freq double")
    )
    assert collect_rows(df.select("fingerprint")) == [
        (digest("True_2412.0"),),
        (EMPTY_FINGERPRINT,),
    ]
    assert with_fingerprint(spark.range(1)).first().fingerprint == "e3b0c44298fc1c14"
