"""Maintenance of the readings store as a folder table split by UTC date.

Layout: one folder per date (``date=YYYY-MM-DD``) holding one sub-folder per written
version (``version=N``). Writes only add versions, never delete files; readers take,
for each date, its newest version. So rewriting a date replaces its rows for every
reader instead of adding to them, and an update touches only the dates it changes.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.functions.columns import utc_date
from anemo.operators.stats import DATE
from anemo.plans.store_audit import flag_backfill_updates
from anemo.sources.tables import STORED_READINGS_SCHEMA
from anemo.spec import TURBINES, SeriesSpec

VERSION = "version"
DATED_READINGS_SCHEMA = T.StructType(STORED_READINGS_SCHEMA.fields + [T.StructField(DATE, T.DateType())])
_VERSIONED_SCHEMA = T.StructType(DATED_READINGS_SCHEMA.fields + [T.StructField(VERSION, T.LongType())])


def _new_version() -> int:
    return time.time_ns() // 1000


def write_by_date(rows: DataFrame, path: str, spec: SeriesSpec = TURBINES) -> None:
    """Write stored readings to ``path`` as a new version of each date they cover.

    Rows are range-partitioned by (date, keys) so that tasks are balanced even when
    one date or one series is large, and each date gets few, clustered files.
    """
    dated = rows.withColumn(DATE, utc_date(spec.ts)).withColumn(VERSION, F.lit(_new_version()))
    (
        dated.repartitionByRange(DATE, *spec.keys)
        .sortWithinPartitions(DATE, *spec.keys, spec.ts)
        .write.mode("append")
        .partitionBy(DATE, VERSION)
        .parquet(path)
    )


def read_by_date(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a store written by :func:`write_by_date`, with their date.

    The newest version per date is found from the partition values alone (one row
    per date and version); joining on the partition columns lets dynamic partition
    pruning skip the files of older versions.
    """
    everything = spark.read.schema(_VERSIONED_SCHEMA).parquet(path)
    latest = everything.select(DATE, VERSION).distinct().groupBy(DATE).agg(F.max(VERSION).alias(VERSION))
    return everything.join(latest, [DATE, VERSION], "left_semi").select(*DATED_READINGS_SCHEMA.fieldNames())


def backfill_flags(spark: SparkSession, path: str, spec: SeriesSpec = TURBINES, k: float = 2.0) -> DataFrame:
    """Fill null anomaly flags of a date-split store; returns the updated rows
    (keys, ts, new flag).

    Flags come from each stored series-day's own statistics. Only the dates holding a
    null flag get a new version; their rows are checkpointed first, so the write never
    depends on the version it supersedes. Rows with a flag keep it, so a rerun changes
    nothing.
    """
    store = read_by_date(spark, path)
    updates = flag_backfill_updates(store.drop(DATE), spec, k).checkpoint()
    dates = updates.select(utc_date(spec.ts).alias(DATE)).distinct()
    touched = store.join(dates, DATE, "left_semi")
    new = updates.select(*spec.keys, spec.ts, F.col("is_anomaly").alias("__new"))
    rewritten = (
        touched.join(new, [*spec.keys, spec.ts], "left")
        .withColumn("is_anomaly", F.coalesce(F.col("is_anomaly"), F.col("__new")))
        .select(*STORED_READINGS_SCHEMA.fieldNames())
        .checkpoint()
    )
    if not rewritten.isEmpty():
        write_by_date(rewritten, path, spec)
    return updates
