"""Power expected at a wind speed, learned from a turbine's history."""

import os

from pyspark.sql import functions as F

from anemo import jobs
from anemo.operators.power_curve import with_expected_power
from anemo.sources import tables

SCHEMA = "turbine_id long, wind_speed double, power_output double"


def test_estimates_on_a_line(spark):
    history = spark.createDataFrame([(1, float(w), 10.0 * w) for w in (2, 4, 9, 70)] + [(1, None, 5.0), (1, 99.0, None), (2, None, 1.0)], SCHEMA)
    asked = [(1, 2.0), (1, 3.0), (1, 6.5), (1, 70.0), (1, 1.9), (1, 71.0), (1, None), (1, float("nan")), (2, 3.0), (3, 3.0)]
    rows = spark.createDataFrame([(k, w, -1.0) for k, w in asked], SCHEMA).coalesce(1)
    got = with_expected_power(rows, history)
    assert got.columns == [*rows.columns, "expected_power"]
    want = {(1, 2.0): 20.0, (1, 3.0): 30.0, (1, 6.5): 65.0, (1, 70.0): 700.0}
    found = got.collect()
    assert len(found) == len(asked)
    assert {(r["turbine_id"], r["wind_speed"]): r["expected_power"] for r in found if r["expected_power"] is not None} == want
    assert with_expected_power(rows, history.limit(0)).filter("expected_power IS NOT NULL").isEmpty()


def test_most_new_readings_lie_near_their_estimate(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    most = tables.stored_readings(spark, folder).filter("wind_speed IS NOT NULL").groupBy("turbine_id").agg(F.max("power_output").alias("most"))
    judged = jobs.new_readings_with_expected_power(spark, folder).filter("expected_power IS NOT NULL AND power_output IS NOT NULL AND NOT isnan(power_output)")
    near = (F.abs(F.col("power_output") - F.col("expected_power")) <= 0.05 * F.col("most")).cast("int")
    assert judged.join(most, "turbine_id").agg(F.avg(near)).first()[0] > 0.9
