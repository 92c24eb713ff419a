"""Frozen sensors, means per clock hour, distances from the fleet and errors of filled gaps."""

import datetime as dt

import pytest
from anemo.operators.fill_error import gap_fill_error
from anemo.operators.frozen import frozen_spells
from anemo.operators.hourly import hourly_means
from anemo.spec import TURBINES
from tests.helpers import series_frame, ts

HOUR = dt.timedelta(hours=1)
OPEN = {m: (None, None) for m in TURBINES.measures}


def utc(t):
    return t.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("chunk", [1, 5, 24 * 28])
def test_frozen_spells(spark, chunk):
    start = ts(30, 0)
    rows = [(1, start + h * HOUR, 7.0) for h in range(30) if h not in (3, 4)]  # missing hours do not interrupt
    rows += [(1, start + 3 * HOUR, None), (1, start + 5 * HOUR, 7.0)]  # nor do nulls and repeats
    rows += [(1, start + 20 * HOUR, 8.0)]  # two values at one time do
    rows += [(2, start + h * HOUR / 10, 5.0) for h in range(50)]  # many readings, but five hours
    rows += [(3, start + h * HOUR, 0.0) for h in range(40)]  # standstill
    rows += [(4, start + h * HOUR, 1.0 + (h == 6)) for h in range(13)]  # the same value before and after another
    got = frozen_spells(series_frame(spark, rows), spec=TURBINES.with_(chunk_hours=chunk)).collect()
    want = [(1, 0, 19, 7.0, 18), (1, 21, 29, 7.0, 9), (4, 0, 5, 1.0, 6), (4, 7, 12, 1.0, 6)]
    assert sorted((r["turbine_id"], utc(r["first_timestamp"]), utc(r["last_timestamp"]), r["value"], r["hours"]) for r in got) == [
        (k, start + a * HOUR, start + b * HOUR, v, n) for k, a, b, v, n in want
    ]


def test_frozen_spells_follow_all_measures_in_one_pass(spark, tmp_path):
    series_frame(spark, [(1, ts(1, h), 7.0) for h in range(8)]).write.parquet(str(tmp_path / "rows"))
    found = frozen_spells(spark.read.parquet(str(tmp_path / "rows")))
    assert [(r["measure"], r["hours"]) for r in found.collect()] == [("power_output", 8)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_hourly_means(spark):
    at = ts(1, 10)
    rows = [
        (at, 1, 2.0, 350.0, 10.0), (at, 1, 2.0, 350.0, 10.0), (at + HOUR * 0.5, 1, 4.0, 10.0, None),
        (ts(1, 11, 59, 59, 900_000), 1, 99.0, 90.0, 5.0), (at + HOUR, 1, 3.0, 270.0, 7.0),
        (at, 2, None, None, None),
    ]
    df = spark.createDataFrame(rows, series_frame(spark, []).schema)
    got = {(r["turbine_id"], utc(r["timestamp"])): tuple(r)[2:] for r in hourly_means(df, OPEN | {"wind_speed": (0.0, 50.0)}).collect()}
    assert got == {
        (1, at): (2, 3.0, 0.0, 10.0),
        (1, at + HOUR): (2, 3.0, None, 6.0),  # opposite directions have no mean
        (2, at): (1, None, None, None),
    }


@pytest.mark.parametrize("chunk", [2, 24 * 28])
def test_gap_fill_error(spark, chunk):
    series = {1: [0.0, 5.0, 2.0, 3.0, None, 8.0, 1.0, 6.0], 2: [4.0, 4.0]}
    rows = [(k, ts(30, 20) + h * HOUR, v) for k, values in series.items() for h, v in enumerate(values)]
    errors = {n: [] for n in (1, 2, 5)}
    for values in series.values():
        for n, found in errors.items():
            for a in range(len(values) - n - 1):
                part = values[a : a + n + 2]
                if None not in part:
                    fill = [part[0] + (part[-1] - part[0]) * i / (n + 1) for i in range(1, n + 1)]
                    found.append([(abs(x - f), abs(x - part[0])) for x, f in zip(part[1:-1], fill)])
    got = gap_fill_error(series_frame(spark, rows), (1, 2, 5), TURBINES.with_(chunk_hours=chunk)).collect()
    assert len(got) == 9 and {r["trials"] for r in got if r["measure"] != "power_output"} == {0}
    for r in got:
        if r["measure"] == "power_output":
            found = [e for trial in errors[r["gap_rows"]] for e in trial]
            means = [sum(e) / len(e) for e in zip(*found)] or [None, None]
            assert r["trials"] == len(errors[r["gap_rows"]])
            assert [r["mean_error"], r["hold_error"]] == (pytest.approx(means) if found else means)
