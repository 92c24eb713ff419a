"""File streams on small deliveries the test writes, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from anemo.operators import stats
from anemo.operators.quality import null_counts
from anemo.operators.readings import series_rows
from anemo.streaming import file_streams

from tests.helpers import close, raw_frame, ts


def _day(day, values, key=1, name="f"):
    return [(ts(day, h), key, 1.0, 1.0, v, f"readings/2025-01-{day:02d}/{name}.csv") for h, v in enumerate(values)]


def test_flags_follow_late_rows_into_closed_days(spark, tmp_path):
    src = str(tmp_path / "files")
    # Made-up deliveries: day 1, then day 9 (which closes day 1), then a late day-1
    # spike that must re-flag day 1, then more of day 9.
    waves = [
        _day(1, [10.0] * 10 + [11.0, 9.0]),
        _day(9, [5.0, 6.0, 7.0, 5.5, 6.5, 6.0, 5.0]),
        [(ts(1, 20), 1, 1.0, 1.0, 500.0, "readings/2025-01-09/late.csv")],
        _day(9, [6.0, 40.0], name="g"),
    ]
    for i, rows in enumerate(waves):
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(src, f"wave={i}"))
        time.sleep(1.1)
    out = file_streams.anomaly_flags_stream(spark, src, str(tmp_path / "out"), lateness_days=5, files_per_batch=1)
    everything = raw_frame(spark, [r for w in waves for r in w])
    want = stats.flag_anomalies(series_rows(everything))
    key = lambda r: (r["turbine_id"], r["timestamp"], r["power_output"], r["is_anomaly"])
    got = sorted(map(key, out.collect()))
    assert got == sorted(map(key, want.collect()))
    assert any(r[3] for r in got)
    batches = {r[0] for r in spark.read.parquet(str(tmp_path / "out" / "flagged")).select("batch_id").collect()}
    assert len(batches) >= 2


def test_incremental_stream_restart_resumes(spark, tmp_path):
    src = str(tmp_path / "files")
    marks = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 5))], "turbine_id bigint, latest_timestamp timestamp")
    first = _day(1, [1.0] * 8)
    second = _day(2, [2.0] * 3, key=2)
    raw_frame(spark, first).coalesce(1).write.parquet(os.path.join(src, "wave=0"))
    out = str(tmp_path / "out")
    assert file_streams.incremental_ingest_stream(spark, src, marks, out).count() == 2
    raw_frame(spark, second).coalesce(1).write.parquet(os.path.join(src, "wave=1"))
    assert file_streams.incremental_ingest_stream(spark, src, marks, out).count() == 5


def test_flags_after_a_restart_and_a_stopped_batch(spark, tmp_path):
    src, out = str(tmp_path / "files"), str(tmp_path / "out")
    # Made-up deliveries: day 1, then more of day 1.
    waves = [_day(1, [10.0, 11.0, 9.0, 10.0, 10.5, 9.5]), [(ts(1, 10 + h), 1, 1.0, 1.0, v, "late.csv") for h, v in enumerate([10.0, 90.0, 9.0])]]
    raw_frame(spark, waves[0]).coalesce(1).write.parquet(os.path.join(src, "wave=0"))
    assert file_streams.anomaly_flags_stream(spark, src, out).count() == 6
    raw_frame(spark, waves[1]).coalesce(1).write.parquet(os.path.join(src, "wave=1"))
    # What an attempt at the second batch leaves that stopped half way.
    left = series_rows(raw_frame(spark, waves[1][:1])).withColumn("date", F.to_date("timestamp"))
    left.write.partitionBy("date").parquet(os.path.join(out, "landing", "batch_id=1", "attempt=1"))
    want = stats.flag_anomalies(series_rows(raw_frame(spark, waves[0] + waves[1])))
    key = lambda r: (r["timestamp"], r["power_output"], r["is_anomaly"])
    assert sorted(map(key, file_streams.anomaly_flags_stream(spark, src, out).collect())) == sorted(map(key, want.collect()))


def test_summary_stream_replays_a_batch_whose_commit_is_missing(spark, tmp_path):
    src, out = str(tmp_path / "files"), str(tmp_path / "out")
    raw_frame(spark, _day(1, [1.0, 2.0, 3.0])).coalesce(1).write.parquet(os.path.join(src, "wave=0"))
    first = file_streams.daily_summary_stream(spark, src, out).collect()
    for name in ("0", ".0.crc"):
        commit = os.path.join(out, "checkpoint", "commits", name)
        if os.path.exists(commit):
            os.remove(commit)
    assert file_streams.daily_summary_stream(spark, src, out).collect() == first


def test_re_sends_are_found_batches_later_without_state(spark, tmp_path):
    src, out = str(tmp_path / "files"), str(tmp_path / "out")
    # Made-up deliveries, one file for each batch; the last re-sends readings of the first.
    waves = [_day(d, [1.0, 2.0], name=f"f{d}") for d in (1, 2, 3, 4)] + [_day(1, [1.0], name="again") * 2]
    for i, rows in enumerate(waves):
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(src, f"wave={i}"))
    got = file_streams.key_repeats_stream(spark, src, out, files_per_batch=1).collect()
    assert [(r["turbine_id"], r["rows"], r["files"]) for r in got] == [(1, 3, 2)]
    assert not os.path.exists(os.path.join(out, "checkpoint", "state"))


def test_streams_without_any_delivery(spark, tmp_path):
    src = str(tmp_path / "files")
    os.makedirs(src)
    assert file_streams.daily_summary_stream(spark, src, str(tmp_path / "a")).isEmpty()
    assert file_streams.key_repeats_stream(spark, src, str(tmp_path / "b")).isEmpty()
    assert [set(r) for r in file_streams.null_counts_stream(spark, src, str(tmp_path / "c")).collect()] == [{0}]


def test_a_large_backlog_is_read_in_few_batches(spark, tmp_path):
    src, out = str(tmp_path / "files"), str(tmp_path / "out")
    # Made-up deliveries: one row in each of 40 files.
    rows = [r for d in range(1, 21) for r in _day(d, [1.0, 2.0])]
    raw_frame(spark, rows).repartition(40).write.option("maxRecordsPerFile", 1).parquet(src)
    marks = spark.createDataFrame([], "turbine_id bigint, latest_timestamp timestamp")
    assert file_streams.incremental_ingest_stream(spark, src, marks, out, files_per_batch=1).count() == 40
    batches = [f for f in os.listdir(os.path.join(out, "checkpoint", "commits")) if f.isdigit()]
    assert 1 < len(batches) <= file_streams.MOST_BATCHES


def _one_file_per_batch(spark, src):
    """Made-up deliveries: day 1 spread over four files, with a null, a NaN and a single reading."""
    waves = [_day(1, [1000.1, None, 1000.1]), _day(1, [7.5, float("nan")]), _day(2, [3.0]), _day(1, [None]), _day(1, [-2.0, 1e5], key=2)]
    for i, rows in enumerate(waves):
        raw_frame(spark, rows).coalesce(1).write.parquet(os.path.join(src, f"wave={i}"))
    return raw_frame(spark, [r for w in waves for r in w])


def test_daily_summary_over_batches_equals_the_whole_without_state(spark, tmp_path):
    src, out = str(tmp_path / "files"), str(tmp_path / "out")
    want = stats.daily_summary(series_rows(_one_file_per_batch(spark, src)))
    got = file_streams.daily_summary_stream(spark, src, out, files_per_batch=1).select(*want.columns)
    in_order = lambda df: df.orderBy("turbine_id", "date").collect()
    for a, b in zip(in_order(got), in_order(want), strict=True):
        assert all(close(x, y) if isinstance(y, float) else x == y for x, y in zip(a, b, strict=True))
    assert not os.path.exists(os.path.join(out, "checkpoint", "state"))


def test_latest_marks_over_batches_without_state(spark, tmp_path):
    src, out = str(tmp_path / "files"), str(tmp_path / "out")
    _one_file_per_batch(spark, src)
    stored = spark.createDataFrame([(1, ts(1, 5)), (3, ts(1, 1))], "turbine_id bigint, timestamp timestamp")
    got = file_streams.latest_marks_stream(spark, src, stored, out, files_per_batch=1)
    want = spark.createDataFrame([(1, ts(2, 0)), (2, ts(1, 1)), (3, ts(1, 1))], "turbine_id bigint, latest_timestamp timestamp")
    assert sorted(got.collect()) == sorted(want.collect())
    assert not os.path.exists(os.path.join(out, "checkpoint", "state"))


def test_null_counts_add_up_over_batches_without_state(spark, tmp_path):
    src, out = str(tmp_path / "files"), str(tmp_path / "out")
    want = null_counts(_one_file_per_batch(spark, src)).collect()
    assert file_streams.null_counts_stream(spark, src, out, files_per_batch=1).collect() == want
    assert not os.path.exists(os.path.join(out, "checkpoint", "state"))
