"""Small edge-case datasets. All addresses, names and readings are synthetic.

Timestamps fall on a coarse grid, so records often lie exactly on a window boundary or exactly one
threshold apart. They cover midnight, the hour skipped by daylight saving, and an outlier date.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
START = datetime(2024, 3, 30, 22)
BLOCKED = ["0a:00:00:00:00:01", "0a:00:00:00:00:01", "0A:00:00:00:00:02"]

_TEXT = pa.string()
_WHOLE = pa.int64()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
PROBE_ARROW_SCHEMA = pa.schema(
    {
        **{
            "file_name": _TEXT,
            "line_no": _WHOLE,
            "room_id": _WHOLE,
            "arrived_at": _TIME,
        },
        **{
            "idx": _WHOLE,
            "datetime": _TEXT,
            "src": _TEXT,
            "src_vendor": _TEXT,
            "oui": _TEXT,
        },
        **{
            "randomized": _WHOLE,
            "ch_freq": _WHOLE,
            "seq_num": _WHOLE,
            "fcfield": _TEXT,
        },
        **{"dot11elt": _TEXT, "rssi": _REAL, "occupancy": _REAL, "ssid": _TEXT},
    }
)
TRAINING_ARROW_SCHEMA = pa.schema(
    {
        **{
            "row_id": _WHOLE,
            "room_id": _WHOLE,
            "captured_at": _TIME,
            "n_devices": _WHOLE,
        },
        **{
            "rssi": _REAL,
            "ch_freq": _WHOLE,
            "idx": _WHOLE,
            "seq_num": _WHOLE,
            "occupancy": _REAL,
        },
    }
)
INVALID_TIMESTAMPS = [
    *(None, "", "clock unset", "2024-03-30", "30/03/2024 10:00", "2024-02-30 10:00:00"),
    *("2024-03-30 24:00:00", "2024-03-30 10:00:60", "2024-03-30 10:00:00.1234567"),
    *(" 2024-03-30 10:00:00", "2024-03-30 10:00:00\n", "2024-03-30 10:00:00Z"),
    *("2024-3-30 10:00:00", "2024-03-30 10:00:00.", "0000-01-01 00:00:00"),
]

_HEADER = "idx;datetime;src;src_vendor;randomized;ch_freq;FCfield;rssi;occupancy;ssid"
# Synthetic, deliberately corrupted capture files.
CAPTURE_FILES = {
    "a [1] +50%.csv": [
        f"\ufeff{_HEADER}\r",
        '1;2024-03-31 02:30:00;02:01;"Acme; ""Air""";1;2412.0;retry;-60.5;3;"NA"\r',
        "\r",
        "2;2024-03-31 02:31:00;02:02; padded ;0;2412.5;;-60 dBm;NaN;back\\slash\r",
        "3;2024-03-31 02:32:00;02:03",
        "4;2024-03-31 02:33:00;02:04;x;1;2412;;-50;1;y;one too many",
        '5;2024-03-31 02:34:00;02:05;"never closed;1;2412;;-50;1;y',
        '6;2024-03-31 02:35:00;02:06;5" screen;1;1d;"";-5e1;1f;"a"b',
        '7;2024-03-31 02:36:00;02:07;x;1;2412;;-50;1;"ends in a doubled quote""',
        _HEADER,
        " ",
        "99999999999999999999;2024-03-31 02:37:00;;通信;+1;-0;null;.5;2.;"
        + '"'
        + "é;" * 3000
        + '"',
    ],
    "_leading: underscore.csv": [
        "",
        "rssi;src;rssi;datetime",
        "-40;02:08;-41;2024-03-31T02:40:00",
    ],
    "b.csv": [
        "\ufeff",
        'src;"date;time";RSSI;datetime;rssi;;a.b',
        "02:01;x;1;2024-03-31 02:30:00;-9",
    ],
    "header only.csv": ["datetime;src"],
    "blank.csv": ["", "\r"],
    ".hidden.csv": [_HEADER, "8;2024-03-31 03:00:00;02:09;;;;;-50"],
    "old/c.csv": [_HEADER, "9;2024-03-31 03:00:00;02:10;;;;;-50"],
    "d.CSV": [_HEADER, "10;2024-03-31 03:00:00;02:11;;;;;-50"],
}


def tables(seed: int = 1) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    lines = [
        {"file_name": file_name, "line_no": 3 * i + 5, "line_text": text}
        for file_name, file_lines in CAPTURE_FILES.items()
        for i, text in enumerate(file_lines)
    ]
    return {
        "probes": pa.Table.from_pylist(_generate_probes(rng), PROBE_ARROW_SCHEMA),
        "capture_lines": pa.Table.from_pylist(rng.sample(lines, len(lines))),
        "training_rows": _generate_training_table(rng, 600, rooms=[1, 1, 2, 3]),
        "scoring_rows": _generate_training_table(rng, 90, rooms=[1, 4]).drop_columns(
            "occupancy"
        ),
        "headcounts": pa.Table.from_pylist(_generate_headcounts(rng)),
        "blocked_macs": pa.table({"mac": BLOCKED}),
    }


def write(output_dir: Path, tables_by_name: dict[str, pa.Table]) -> str:
    for name, table in tables_by_name.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _time(rng: random.Random) -> datetime:
    days = rng.choice([0, 0, 0, 0, -1, -7, -15])
    minutes = 5 * rng.randrange(80)
    micros = rng.choice([0, 0, 0, -1, 1, 500_000, -500_000, 1_000_000, 61_000_000])
    return START + timedelta(days=days, minutes=minutes, microseconds=micros)


def _generate_probes(rng: random.Random) -> list[dict]:
    macs = [f"02:00:00:00:00:{i:02x}" for i in range(40)]
    macs += [macs[0]] * 20 + [None, "", macs[10].upper(), "0a:00:00:00:00:02", *BLOCKED]
    rows, keys = [], []
    for line_no in range(2400):
        event_time, src = _time(rng), rng.choice(macs)
        if keys and rng.random() < 0.5:
            event_time, src = rng.choice([keys[0], rng.choice(keys), rng.choice(keys)])
            event_time += rng.choice([0, 0, 0.5, 1]) * timedelta(seconds=1)
        keys.append((event_time, src))
        lag = timedelta(
            hours=rng.choice([-1, 1, 2, 3, 4, 30, 400]), minutes=rng.choice([0, 10])
        )
        rows.append(
            {
                "file_name": rng.choice(
                    ["a.csv", "B.csv", "é.csv", "～.csv", "\U0001f4c4.csv"]
                ),
                "line_no": line_no,
                "room_id": rng.choice([1, 1, 1, 2, 3]),
                "arrived_at": event_time.replace(minute=0, second=0, microsecond=0)
                + lag,
                "idx": rng.choice([None, line_no % 50, 2**62]),
                "datetime": event_time.isoformat(rng.choice("  T")),
                "src": src,
                "src_vendor": rng.choice(
                    [None, "", " ", "Äcme", "\täcme ", "ÄCME\x1c"]
                ),
                "oui": rng.choice([None, "02:00:00"]),
                "randomized": rng.choice([None, 0, 0, 1]),
                "ch_freq": rng.choice([None, 2412, 2412]),
                "seq_num": rng.choice([None, 0, 1, 17, 4095, -1]),
                "fcfield": None,
                "dot11elt": rng.choice([None, 'a;"b"\\']),
                "rssi": rng.choice(
                    [None, NAN, -90.5, -90, -0.0, 1, *range(-85, -30, 5), -63.25]
                ),
                "occupancy": rng.choice([None, None, None, NAN, 0, 0, 2, 7.5]),
                "ssid": rng.choice(
                    [None, "", "NA", " x ", "two\nlines", "\r", '"', "#", "の家"]
                ),
            }
        )
    outlier_fields = {"room_id": 9, "src": "02:ff", "rssi": -50.0, "occupancy": 1.0}
    for outlier_line_no, timestamp in enumerate(
        [*INVALID_TIMESTAMPS, "2024-01-01 00:03:00"], start=len(rows)
    ):
        rows.append(
            rows[1]
            | outlier_fields
            | {"line_no": outlier_line_no, "datetime": timestamp}
        )
    return rng.sample(rows, len(rows))


def _generate_training_table(
    rng: random.Random, num_rows: int, rooms: list[int]
) -> pa.Table:
    rows = []
    for i in range(num_rows):
        room_id = rng.choice(rooms)
        people = rng.randrange(25)
        row = {
            "captured_at": START + timedelta(hours=rng.randrange(24 * 7)),
            "n_devices": round(people * (1 + room_id / 8) + rng.random() * 3),
            "rssi": rng.choice([NAN, 5.0, *range(-90, -40)]),
            "ch_freq": rng.choice([2412, 2437, 5180]),
            "idx": rng.randrange(300),
            "seq_num": rng.randrange(4096),
            "occupancy": rng.choice([NAN, people + 0.5, *[people] * 40]),
        }
        null_fields = {name: None for name in row if rng.random() < 0.02}
        values = rows[-1] if i % 50 == 1 else row | null_fields
        rows.append(values | {"row_id": 2**60 + 3 * i, "room_id": room_id})
    return pa.Table.from_pylist(rows, TRAINING_ARROW_SCHEMA)


def _generate_headcounts(rng: random.Random) -> list[dict]:
    entries = []
    for count_id in range(90):
        counted_at = _time(rng).replace(second=0, microsecond=0)
        entry = {
            "room_id": rng.choice([1, 2, 5]),
            "counted_at": rng.choice([None, *[counted_at] * 15]),
        }
        if entries and rng.random() < 0.3:
            original_entry = rng.choice(entries)
            entry = {name: original_entry[name] for name in entry}
        entered_at = START + timedelta(days=rng.randrange(-20, 20, 8))
        people = rng.choice([None, *range(12)])
        entries.append(
            {"count_id": count_id, **entry, "people": people, "entered_at": entered_at}
        )
    return entries + entries[::9]
