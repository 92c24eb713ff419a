"""The CSV channel on files the test writes: headers, fields and quarantine reasons."""

from __future__ import annotations

import os

from anemo.sources import csv_files

# Made-up delivery files for the test: varied headers, a byte-order mark, CRLF endings,
# quoted and padded fields, odd tokens and broken lines.
FILE_A = [
    "\ufefftimestamp,turbine_id,wind_speed,wind_direction,power_output",
    "2025-01-01 00:00:00,100001,5.5,180.0,100.25",
    "2025-01-01T01:00:00Z,100001, 6.0 ,\"181.5\",1.2e3",
    "",
    "# a comment line",
    "2025-01-01 02:00:00.250,100001,NaN,-,ERR",
    "01/01/2025 03:00,100001,1,2,3",
    "2025-01-01 04:00:00,T-100001,1,2,3",
    "2025-01-01 05:00:00,100001,1,2",
    "2025-01-01 06:00:00,100001.0,1,2,3",
    "2025-01-01 00:00:00,100001,5.5,180.0,100.25",
]
FILE_B = [
    "Power_Output, Turbine_ID ,TIMESTAMP,wind_direction,wind_speed,firmware",
    "7.5,100002,2025-01-02 00:00:00,90,3.25,v1",
    "\"8\",100002,2025-01-02 01:00:00,,NA,v1",
    ",100002,,1,2,v1",
]


def _write(root, name, lines, ending="\n"):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(ending.join(lines) + ending)


def test_directory_read_and_quarantine(spark, tmp_path):
    root = str(tmp_path / "inbox")
    _write(root, "2025-01-01/a.csv", FILE_A, "\r\n")
    _write(root, "2025-01-02/b.csv", FILE_B)
    parsed = csv_files.parse_lines(csv_files.read_lines(spark, root)).cache()
    good = {(r["source_file"], r["line_no"]): r for r in csv_files.readings(parsed).collect()}
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in csv_files.quarantine(parsed).collect()}

    a = "2025-01-01/a.csv"
    assert good[(a, 2)]["power_output"] == 100.25 and good[(a, 2)]["turbine_id"] == 100001
    assert good[(a, 3)]["wind_speed"] == 6.0 and good[(a, 3)]["wind_direction"] == 181.5
    assert good[(a, 3)]["power_output"] == 1200.0
    r6 = good[(a, 6)]
    assert (r6["wind_speed"], r6["wind_direction"], r6["power_output"]) == (None, None, None)
    assert r6["timestamp"].microsecond == 250000
    assert (a, 11) in good
    assert bad[(a, 7)] == "bad_timestamp"
    assert bad[(a, 8)] == "bad_turbine_id"
    assert bad[(a, 9)] == "field_count"
    assert bad[(a, 10)] == "bad_turbine_id"
    assert (a, 4) not in good and (a, 4) not in bad and (a, 5) not in bad and (a, 1) not in bad

    b = "2025-01-02/b.csv"
    assert good[(b, 2)]["power_output"] == 7.5 and good[(b, 2)]["wind_speed"] == 3.25
    assert good[(b, 2)]["wind_direction"] == 90.0
    assert good[(b, 3)]["power_output"] == 8.0 and good[(b, 3)]["wind_speed"] is None
    assert bad[(b, 4)] == "bad_timestamp"
    assert len(good) == 6 and len(bad) == 5


def test_line_numbers_count_every_line(spark, tmp_path):
    root = str(tmp_path / "lines")
    lines = ["h"] + [f"line {i}" for i in range(2, 2001)]
    _write(root, "x.csv", lines)
    got = csv_files.read_lines(spark, root).collect()
    assert sorted((r["line_no"], r["line"]) for r in got) == [(i + 1, v) for i, v in enumerate(lines)]
