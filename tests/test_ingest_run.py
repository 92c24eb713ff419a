"""The whole ingest run on small stores the test builds."""

from __future__ import annotations

import datetime as dt

import pytest

from anemo.plans.ingest_run import AS_CODED, QUARANTINING, STRICT, IngestRun, RunRefused, Stores, read_store
from anemo.sources.tables import STORED_READINGS_SCHEMA, STORED_SUMMARIES_SCHEMA

from tests.helpers import raw_frame, ts


def _stores(tmp_path):
    return Stores(str(tmp_path / "readings"), str(tmp_path / "summaries"), str(tmp_path / "quarantine"))


def _delivery(spark, extra=()):
    # Made-up readings for the test: two turbines over two days, a gap, an off-grid
    # reading, an exact re-send and a row without a timestamp.
    rows = []
    for h in range(48):
        t = ts(1, 0) + dt.timedelta(hours=h)
        if h in (5, 6):
            continue
        rows.append((t, 1, 5.0, 90.0, 100.0 + h))
        rows.append((t, 2, 6.0, 91.0, 200.0 + (h % 3)))
    rows.append((ts(1, 0) + dt.timedelta(hours=3, minutes=30), 1, 5.0, 90.0, 1.0))
    rows.append((ts(1, 4), 2, 6.0, 91.0, 200.0 + (4 % 3)))
    rows.append((None, 1, 1.0, 1.0, 1.0))
    return raw_frame(spark, rows + list(extra))


def test_run_appends_summaries_then_readings(spark, tmp_path):
    stores = _stores(tmp_path)
    out = IngestRun(spark, _delivery(spark), stores, QUARANTINING).run()
    got = out.collect()
    assert len(got) == 96
    assert all(r["power_output"] is not None for r in got)
    filled = {r["timestamp"].hour: r["power_output"] for r in got if r["turbine_id"] == 1 and r["timestamp"].day == 1}
    assert float(filled[5]) == 105.0 and float(filled[6]) == 106.0
    assert read_store(spark, stores.readings, STORED_READINGS_SCHEMA).count() == 96
    assert read_store(spark, stores.summaries, STORED_SUMMARIES_SCHEMA).count() == 4


def test_rerun_adds_nothing(spark, tmp_path):
    stores = _stores(tmp_path)
    raw = _delivery(spark)
    IngestRun(spark, raw, stores, QUARANTINING).run()
    second = IngestRun(spark, raw, stores, QUARANTINING).run()
    assert second.count() == 0
    assert read_store(spark, stores.readings, STORED_READINGS_SCHEMA).count() == 96
    assert read_store(spark, stores.summaries, STORED_SUMMARIES_SCHEMA).count() == 4


def test_resume_after_stop_between_appends(spark, tmp_path):
    stores = _stores(tmp_path)
    raw = _delivery(spark)
    first = IngestRun(spark, raw, stores, QUARANTINING)
    first.prepare()
    first.append_summaries()
    IngestRun(spark, raw, stores, QUARANTINING).run()
    assert read_store(spark, stores.readings, STORED_READINGS_SCHEMA).count() == 96
    summaries = read_store(spark, stores.summaries, STORED_SUMMARIES_SCHEMA)
    assert summaries.count() == summaries.select("turbine_id", "date").distinct().count() == 4


def test_quarantine_sets_conflicting_keys_aside(spark, tmp_path):
    stores = _stores(tmp_path)
    raw = _delivery(spark, [(ts(1, 10), 1, 5.0, 90.0, 999.0)])
    run = IngestRun(spark, raw, stores, QUARANTINING)
    out = run.run()
    held = run.quarantined.collect()
    assert len(held) == 2 and {r["power_output"] for r in held} == {110.0, 999.0}
    value = [r["power_output"] for r in out.collect() if r["turbine_id"] == 1 and r["timestamp"] == ts(1, 10).replace(tzinfo=None)]
    assert float(value[0]) == 110.0
    assert spark.read.parquet(stores.quarantine).count() == 2


def test_strict_run_refuses_repeated_keys(spark, tmp_path):
    stores = _stores(tmp_path)
    raw = _delivery(spark, [(ts(1, 10), 1, 5.0, 90.0, 999.0)])
    with pytest.raises(RunRefused):
        IngestRun(spark, raw, stores, STRICT).run()
    assert read_store(spark, stores.readings, STORED_READINGS_SCHEMA).count() == 0


def test_as_coded_stores_no_flag(spark, tmp_path):
    stores = _stores(tmp_path)
    out = IngestRun(spark, _delivery(spark), stores, AS_CODED).run()
    assert out.filter("is_anomaly IS NOT NULL").count() == 0


def test_empty_batch_writes_nothing(spark, tmp_path):
    stores = _stores(tmp_path)
    raw = _delivery(spark)
    IngestRun(spark, raw, stores, QUARANTINING).run()
    old = raw.filter("timestamp < '2025-01-01 12:00:00'")
    assert IngestRun(spark, old, stores, QUARANTINING).run().count() == 0


def test_audit_counts_repeated_rows(spark, tmp_path):
    # One key in conflict, delivered three times in all; one off-grid reading delivered twice.
    half = ts(1, 0) + dt.timedelta(hours=3, minutes=30)
    raw = _delivery(spark, [(ts(1, 10), 1, 5.0, 90.0, 999.0)] * 2 + [(half, 1, 5.0, 90.0, 1.0)])
    run = IngestRun(spark, raw, _stores(tmp_path), QUARANTINING)
    steps = {r["step"]: r["rows"] for r in run.audit(run.run()).collect()}
    assert steps["read"] == raw.count() and steps["null_key"] == 1 and steps["batch"] == raw.count() - 1
    assert (steps["quarantined"], steps["off_grid"], steps["appended"]) == (3, 2, 96)


def test_retried_run_quarantines_once(spark, tmp_path):
    stores = _stores(tmp_path)
    raw = _delivery(spark, [(ts(1, 10), 1, 5.0, 90.0, 999.0)])
    IngestRun(spark, raw, stores, QUARANTINING).prepare()
    IngestRun(spark, raw, stores, QUARANTINING).run()
    assert spark.read.parquet(stores.quarantine).count() == 2
