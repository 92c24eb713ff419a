"""Physical plans of the main jobs: Spark-native, partitioned, linear-time windows."""

from __future__ import annotations

import os

import pytest

from anemo import jobs
from anemo.operators.grid import grid_from_spans, gridded_chunks, series_span
from anemo.operators.impute import interpolate
from anemo.operators.readings import series_rows
from anemo.operators.stats import flag_anomalies
from anemo.plans.ingest_run import QUARANTINING, flagged_readings
from anemo.sources import tables

JOBS = [
    "cleaned_readings",
    "measures_interpolated",
    "power_null_runs",
    "gridded_readings",
    "flagged_readings",
    "cleaned_anomaly_counts",
    "reading_key_violations",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_native_and_partitioned(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    # A frame from the current row to the end of the partition is evaluated per row.
    assert "currentrow$(), unboundedfollowing" not in plan.lower()


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.daily_power_summary(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("source_file" not in line and "wind_speed" not in line for line in scan)


def test_daily_counts_fill_the_series_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    once = _grid_steps(jobs.cleaned_readings(spark, folder))
    assert _grid_steps(jobs.cleaned_anomaly_counts(spark, folder)) == _grid_steps(jobs.fleet_anomaly_rate(spark, folder)) == once


def _grid_steps(df) -> int:
    """How many times a plan builds the grid."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Generate explode")


def test_flags_of_a_filled_grid_need_no_shuffle(spark, data_dir):
    rows = series_rows(tables.raw_readings(spark, os.path.join(data_dir, "sf0.001")))
    grid = gridded_chunks(rows)
    flagged, filled = flagged_readings(grid, QUARANTINING), interpolate(grid)
    assert _plan(flagged).count("Exchange") == _plan(filled).count("Exchange")
    key = ["turbine_id", "timestamp", "is_anomaly"]
    assert sorted(map(str, flagged.select(key).collect())) == sorted(map(str, flag_anomalies(filled).select(key).collect()))


def test_steps_of_few_series_are_spread_over_tasks(spark):
    # Made-up readings: two long series, whose spans fit in one task.
    rows = spark.createDataFrame([(k, h * 3600) for k in (1, 2) for h in (0, 20000)], "turbine_id bigint, s bigint")
    steps = grid_from_spans(series_span(rows.selectExpr("turbine_id", "timestamp_seconds(s) AS timestamp")).coalesce(1))
    assert steps.count() == 2 * 20001
    assert steps.selectExpr("spark_partition_id() AS p").distinct().count() > 1
