"""Readers of the Parquet tables the jobs work on.

Every reader returns a lazy DataFrame; Catalyst prunes columns and pushes filters into
the Parquet scan, so callers select only what they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("turbine_id", T.LongType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.DoubleType()),
        T.StructField("power_output", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

STORED_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("wind_speed", T.DecimalType(10, 2)),
        T.StructField("wind_direction", T.DecimalType(10, 2)),
        T.StructField("power_output", T.DecimalType(10, 2)),
        T.StructField("is_anomaly", T.BooleanType()),
    ]
)

STORED_SUMMARIES_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("min_power_output", T.DecimalType(10, 2)),
        T.StructField("max_power_output", T.DecimalType(10, 2)),
        T.StructField("avg_power_output", T.DecimalType(10, 2)),
        T.StructField("stddev_power_output", T.DecimalType(10, 2)),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "raw_readings": RAW_READINGS_SCHEMA,
    "stored_readings": STORED_READINGS_SCHEMA,
    "stored_summaries": STORED_SUMMARIES_SCHEMA,
    "raw_csv_lines": CSV_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of a named table in a folder of tables: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema (when it has one)."""
    return read_parquet(spark, table_path(folder, name), SCHEMAS.get(name))


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_readings")


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_readings")


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_summaries")


def raw_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_csv_lines")
