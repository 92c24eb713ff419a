"""Small fixed inputs with known results, including the edge cases of each operator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.operators import grid, impute, incremental, outliers, stats
from anemo.operators.readings import series_rows
from anemo.plans import cleaning
from anemo.spec import TURBINES

from tests.helpers import close, raw_frame, series_frame, ts


def hourly(spark, values, key=1, start=None):
    start = start or ts(1, 0)
    return series_frame(spark, [(key, start + dt.timedelta(hours=i), v) for i, v in enumerate(values)])


def filled_power(df):
    return [r["power_output"] for r in df.orderBy("turbine_id", "timestamp").collect()]


def test_interpolation_runs_slopes_and_edges(spark):
    g = hourly(spark, [10, None, None, 40, 40, None, 20, None], key=1).unionByName(
        hourly(spark, [None, 50, None, 70, None], key=2)
    )
    out = filled_power(impute.interpolate(g, measures=["power_output"]))
    assert out == [10, 20, 30, 40, 40, 30, 20, 20, 50, 50, 60, 70, 70]


def test_interpolation_across_chunk_boundaries(spark):
    values = [None, 1.0, None, None, None, 5.0, None, 7.0, None, None]
    g = hourly(spark, values)
    expected = filled_power(impute.interpolate(g, measures=["power_output"]))
    for hours in (1, 2, 3, 7):
        spec = TURBINES.with_(chunk_hours=hours)
        assert filled_power(impute.interpolate(g, spec, measures=["power_output"])) == expected
    assert expected == [1, 1, 2, 3, 4, 5, 6, 7, 7, 7]


def test_position_not_time(spark):
    g = series_frame(spark, [(1, ts(1, 1), 0.0), (1, ts(1, 2), None), (1, ts(1, 10), 10.0)])
    assert filled_power(impute.interpolate(g, measures=["power_output"])) == [0, 5, 10]


def test_all_null_series_stays_null(spark):
    g = hourly(spark, [None, None, None])
    assert filled_power(impute.interpolate(g, measures=["power_output"])) == [None, None, None]


def test_outliers_pooled_fences(spark):
    values = [100, 200, 300, 400, 500, 600, 700, 800, 9000, 10000]
    rows = series_frame(spark, [(i, ts(1, 0), float(v)) for i, v in enumerate(values)])
    q = {r["measure"]: (r["q1"], r["q3"]) for r in outliers.quartiles_exact(rows).collect()}
    assert q["power_output"] == (300.0, 800.0)
    f = outliers.iqr_bounds(outliers.quartiles_exact(rows))
    out = outliers.mask_outliers(rows, f).orderBy("turbine_id").collect()
    assert [r["power_output"] for r in out] == values[:8] + [None, None]


def test_value_on_the_fence_is_kept(spark):
    values = [100, 200, 300, 400, 500, 600, 700, 800, 1550, 10000]
    rows = series_frame(spark, [(i, ts(1, 0), float(v)) for i, v in enumerate(values)])
    out = outliers.mask_outliers(rows, outliers.iqr_bounds(outliers.quartiles_exact(rows)))
    assert [r["power_output"] for r in out.orderBy("turbine_id").collect()][8] == 1550


def test_daily_summary_sample_sd_and_duplicates(spark):
    rows = series_frame(
        spark,
        [
            (1, ts(1, 0, year=2022), 100.0),
            (1, ts(1, 1, year=2022), 150.0),
            (1, ts(2, 0, year=2022), 200.0),
            (2, ts(1, 0, year=2022), 120.0),
            (2, ts(1, 1, year=2022), 160.0),
            (2, ts(1, 0, year=2022), 200.0),
        ],
    )
    got = {(r["turbine_id"], str(r["date"])): r for r in stats.daily_summary(rows).collect()}
    a = got[(1, "2022-01-01")]
    assert (a["min_power_output"], a["max_power_output"], a["avg_power_output"]) == (100, 150, 125)
    assert close(a["stddev_power_output"], 35.35533905932738)
    assert got[(1, "2022-01-02")]["stddev_power_output"] is None
    b = got[(2, "2022-01-01")]
    assert (b["min_power_output"], b["max_power_output"], b["avg_power_output"]) == (120, 200, 160)
    assert close(b["stddev_power_output"], 40.0)


def test_flags_against_supplied_statistics(spark):
    base = series_frame(
        spark,
        [(1, ts(1, 0, year=2022), 100.0), (1, ts(1, 1, year=2022), 150.0), (1, ts(2, 0, year=2022), 200.0),
         (2, ts(1, 0, year=2022), 120.0), (2, ts(1, 1, year=2022), 160.0), (2, ts(1, 0, year=2022), 200.0)],
    )
    s = stats.daily_summary(base)
    rows = series_frame(
        spark,
        [(1, ts(1, 0, year=2022), 100.0), (1, ts(1, 1, year=2022), 900.0), (1, ts(2, 0, year=2022), 200.0),
         (2, ts(1, 0, year=2022), 450.0), (2, ts(1, 1, year=2022), 160.0), (2, ts(1, 2, year=2022), 200.0)],
    )
    for side in ("both", "upper"):
        out = stats.flag_anomalies(rows, s, side=side).orderBy("turbine_id", "timestamp").collect()
        assert [r["is_anomaly"] for r in out] == [False, True, False, True, False, False]


def test_low_side_threshold_and_missing_statistics(spark):
    schema = "turbine_id bigint, date date, avg_power_output double, stddev_power_output double"
    s = spark.createDataFrame([(1, dt.date(2025, 1, 1), 160.0, 40.0)], schema)
    rows = series_frame(spark, [(1, ts(1, 0), 70.0), (1, ts(1, 1), 240.0), (1, ts(2, 0), 10000.0)])
    both = [r["is_anomaly"] for r in stats.flag_anomalies(rows, s).orderBy("timestamp").collect()]
    upper = [r["is_anomaly"] for r in stats.flag_anomalies(rows, s, side="upper").orderBy("timestamp").collect()]
    assert both == [True, False, False]
    assert upper == [False, False, False]


def test_constant_day_never_flags(spark):
    rows = hourly(spark, [0.1] * 24)
    assert not any(r["is_anomaly"] for r in stats.flag_anomalies(rows).collect())


def test_marks_are_the_maximum(spark):
    stored = spark.createDataFrame(
        [("1", ts(1, 0, year=2021)), ("1", ts(1, 0, month=3, year=2021)), ("2", ts(1, 1, year=2021)), ("2", ts(1, 1, month=4, year=2021))],
        "turbine_id string, timestamp timestamp",
    )
    got = {r["turbine_id"]: r["latest_timestamp"] for r in incremental.latest_timestamps(stored).collect()}
    assert got["1"].replace(tzinfo=None) == dt.datetime(2021, 3, 1)
    assert got["2"].replace(tzinfo=None) == dt.datetime(2021, 4, 1, 1)


def test_incremental_keeps_newer_and_unmarked(spark):
    marks = spark.createDataFrame([(1, ts(4, 0, month=3, year=2022))], "turbine_id bigint, latest_timestamp timestamp")
    raw = raw_frame(
        spark,
        [(ts(3, 23, month=3, year=2022), 1, 1.0, 1.0, 1.0), (ts(4, 0, month=3, year=2022), 1, 1.0, 1.0, 1.0),
         (ts(4, 1, month=3, year=2022), 1, 1.0, 1.0, 1.0), (ts(3, 23, month=3, year=2022), 2, 1.0, 1.0, 1.0),
         (None, 1, 1.0, 1.0, 1.0), (None, 2, 1.0, 1.0, 1.0), (ts(1, 0, year=2022), None, 1.0, 1.0, 1.0)],
    )
    out = incremental.newer_than(raw, marks).collect()
    assert len(out) == 4
    assert sum(1 for r in out if r["turbine_id"] == 2) == 2
    assert sum(1 for r in out if r["turbine_id"] is None) == 1
    mark = ts(4, 0, month=3, year=2022).replace(tzinfo=None)
    assert not any(r["turbine_id"] == 1 and r["timestamp"] is not None and r["timestamp"] <= mark for r in out)


def test_grid_missing_hours_and_off_grid(spark):
    rows = series_frame(spark, [(1, ts(1, 0), 1.0), (1, ts(1, 3), 4.0)])
    assert grid.fill_time_gaps(rows).count() == 4
    rows = series_frame(spark, [(1, ts(1, 0), 1.0), (1, ts(1, 0, 30), 9.0), (1, ts(1, 2), 3.0)])
    out = grid.fill_time_gaps(rows).orderBy("timestamp").collect()
    assert [r["power_output"] for r in out] == [1.0, None, 3.0]
    assert grid.dropped_off_grid(rows).first()["dropped"] == 1


def test_grid_keeps_fractional_anchor(spark):
    rows = series_frame(spark, [(1, ts(1, 0, 0, 5, 250000), 1.0), (1, ts(1, 2, 0, 5, 250000), 3.0), (1, ts(1, 2, 30), 7.0)])
    g = grid.hourly_grid(rows).orderBy("timestamp").collect()
    assert [r["timestamp"] for r in g] == [ts(1, h, 0, 5, 250000).replace(tzinfo=None) for h in range(3)]


def test_mask_then_fill(spark):
    values = [10.0, 11.0, 12.0, 1000.0, 14.0, 15.0, 16.0, 17.0]
    rows = hourly(spark, values)
    masked = filled_power(cleaning.clean_series(rows, mask="exact"))
    unmasked = filled_power(cleaning.clean_series(rows, mask="none"))
    assert masked[3] == 13.0
    assert unmasked[3] == 1000.0


def test_nan_reads_as_null_and_is_filled(spark):
    raw = raw_frame(spark, [(ts(1, 0), 1, 1.0, 1.0, 1.0), (ts(1, 1), 1, 1.0, 1.0, float("nan")), (ts(1, 2), 1, 1.0, 1.0, 3.0)])
    out = filled_power(impute.interpolate(grid.gridded_chunks(series_rows(raw)), measures=["power_output"]))
    assert out == [1.0, 2.0, 3.0]


def test_null_runs_annotation(spark):
    g = hourly(spark, [None, 10.0, None, None, 40.0])
    got = impute.null_runs(g).orderBy("timestamp").collect()
    assert [r["run_id"] for r in got] == [1, 2, 3, 3, 4]
    assert [r["run_pos"] for r in got] == [1, 0, 1, 2, 0]
    assert [r["run_length"] for r in got] == [1, 0, 2, 2, 0]
    assert [r["prev_value"] for r in got] == [10.0, 10.0, 10.0, 10.0, 40.0]
    assert [r["next_value"] for r in got] == [10.0, 10.0, 40.0, 40.0, 40.0]
    assert got[2]["step"] == 10.0 and got[1]["step"] is None
    spec = TURBINES.with_(chunk_hours=1)
    again = impute.null_runs(g, spec).orderBy("timestamp").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in got]


def test_storage_cast_rounds_and_fails_on_overflow(spark):
    from anemo.functions.columns import to_cents

    df = spark.createDataFrame([(1.005,), (-2.675,), (float("nan"),), (None,)], "x double")
    out = [r[0] for r in df.select(to_cents("x")).collect()]
    assert [str(v) if v is not None else None for v in out] == ["1.01", "-2.68", None, None]
    big = spark.createDataFrame([(123456789.0,)], "x double")
    try:
        big.select(to_cents("x")).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_decimal_target_statistics(spark):
    rows = series_frame(spark, [(1, ts(1, 0), 1.5), (1, ts(1, 1), 2.5)], T.DoubleType()).withColumn(
        "power_output", F.col("power_output").cast("decimal(10,2)")
    )
    r = stats.daily_summary_exact(rows).first()
    assert r["avg_power_output"] == 2.0 and close(r["stddev_power_output"], 0.7071067811865476)


def test_ordered_outputs(spark):
    rows = series_frame(spark, [(2, ts(2, 0), 5.0), (1, ts(2, 0), 4.0), (1, ts(1, 3), 3.0), (2, ts(1, 0), 1.0)])
    s = stats.daily_summary(rows, ordered=True).collect()
    assert [(r["turbine_id"], r["date"].day) for r in s] == [(1, 1), (1, 2), (2, 1), (2, 2)]
    f = stats.flag_anomalies(rows, ordered=True).collect()
    assert [(r["turbine_id"], r["timestamp"].day) for r in f] == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_cross_batch_fill_uses_the_stored_anchor(spark, tmp_path):
    import datetime as _dt
    import os

    from anemo import jobs
    from anemo.sources.tables import STORED_READINGS_SCHEMA, STORED_SUMMARIES_SCHEMA
    from decimal import Decimal
    from tests.helpers import raw_frame

    folder = str(tmp_path)
    stored = spark.createDataFrame([(1, _dt.datetime(2025, 1, 1, 0), None, None, Decimal("10.00"), False)], STORED_READINGS_SCHEMA)
    stored.write.parquet(os.path.join(folder, "stored_readings.parquet"))
    spark.createDataFrame([], STORED_SUMMARIES_SCHEMA).write.parquet(os.path.join(folder, "stored_summaries.parquet"))
    raw_frame(spark, [(ts(1, 1), 1, 1.0, 1.0, None), (ts(1, 2), 1, 1.0, 1.0, 30.0)]).write.parquet(
        os.path.join(folder, "raw_readings.parquet")
    )
    got = {r["timestamp"].hour: r for r in jobs.cross_batch_fill(spark, folder).collect()}
    assert (got[1]["observed"], got[1]["batch_fill"], got[1]["history_fill"]) == (None, 30.0, 20.0)
    assert (got[2]["batch_fill"], got[2]["history_fill"]) == (30.0, 30.0)
    assert 0 not in got
