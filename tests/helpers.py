"""Small builders and comparisons shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import types as T

from anemo.sources.tables import RAW_READINGS_SCHEMA

UTC = dt.timezone.utc


def ts(day: int, hour: int, minute: int = 0, second: int = 0, micro: int = 0, month: int = 1, year: int = 2025):
    return dt.datetime(year, month, day, hour, minute, second, micro, tzinfo=UTC)


def raw_frame(spark, rows):
    """rows: (timestamp, turbine_id, wind_speed, wind_direction, power_output[, source_file])."""
    full = [tuple(r) + ("readings/2025-01-01/feed-0.csv",) * (6 - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW_READINGS_SCHEMA)


def series_frame(spark, rows, value_type=T.DoubleType()):
    """rows: (turbine_id, timestamp, power_output) with the other measures null."""
    schema = T.StructType(
        [
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("turbine_id", T.LongType()),
            T.StructField("wind_speed", T.DoubleType()),
            T.StructField("wind_direction", T.DoubleType()),
            T.StructField("power_output", value_type),
        ]
    )
    return spark.createDataFrame([(t, k, None, None, None if v is None else float(v)) for k, t, v in rows], schema)


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
