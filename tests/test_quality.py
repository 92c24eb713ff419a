"""Key checks and null counts on rows with NaN, nulls and repeats."""

from __future__ import annotations

import os

from anemo.operators import quality
from anemo.sources import csv_files
from anemo.sources.tables import STORED_READINGS_SCHEMA

from tests.helpers import raw_frame, ts


def test_key_violations_treat_nan_and_null_as_equal(spark):
    nan = float("nan")
    raw = raw_frame(
        spark,
        [
            (ts(1, 0), 1, 1.0, 2.0, nan, "a"),
            (ts(1, 0), 1, 1.0, 2.0, nan, "b"),
            (ts(1, 1), 1, 1.0, None, 3.0, "a"),
            (ts(1, 1), 1, 1.0, None, 4.0, "a"),
            (ts(1, 2), 1, 1.0, 1.0, 1.0, "a"),
            (None, 1, 1.0, 1.0, 1.0, "a"),
            (None, 1, 1.0, 1.0, 1.0, "b"),
            (ts(1, 3), None, 1.0, 1.0, 1.0, "a"),
        ],
    )
    stored = spark.createDataFrame([(1, ts(1, 2), None, None, None, None)], STORED_READINGS_SCHEMA)
    got = {(r["turbine_id"], r["timestamp"].hour if r["timestamp"] else None): r for r in quality.key_violations(raw, stored).collect()}
    assert (got[(1, 0)]["rows"], got[(1, 0)]["distinct_rows"], got[(1, 0)]["in_store"]) == (2, 1, False)
    assert (got[(1, 1)]["rows"], got[(1, 1)]["distinct_rows"]) == (2, 2)
    assert (got[(1, 2)]["rows"], got[(1, 2)]["in_store"]) == (1, True)
    assert (got[(1, None)]["rows"], got[(1, None)]["distinct_rows"]) == (2, 1)
    assert got[(None, 3)]["rows"] == 1 and not got[(None, 3)]["in_store"]
    assert len(got) == 5


def test_null_counts_do_not_count_nan(spark):
    raw = raw_frame(spark, [(ts(1, 0), 1, float("nan"), None, 1.0, "a"), (None, None, 1.0, None, None, "a")])
    counts = quality.null_counts(raw).first().asDict()
    assert counts == {"timestamp": 1, "turbine_id": 1, "wind_speed": 0, "wind_direction": 2, "power_output": 1, "source_file": 0}
    assert quality.null_total(raw).first()["null_cells"] == 5


def test_schema_inference_reports_each_column(spark, tmp_path):
    root = str(tmp_path / "csv")
    os.makedirs(root)
    # Made-up delivery file for the test; one bad token makes its column a string.
    with open(os.path.join(root, "a.csv"), "w") as fh:
        fh.write("timestamp,turbine_id,power_output\n2025-01-01 00:00:00,1,1.5\n2025-01-01 01:00:00,2,ERR\n")
    got = [(r["column"], r["type"]) for r in csv_files.inferred_schema(spark, root).orderBy("position").collect()]
    assert got == [("timestamp", "timestamp"), ("turbine_id", "int"), ("power_output", "string")]
