"""Structured Streaming over a folder of delivered reading files.

Every job reads the folder as a file stream, keeps its progress in a checkpoint folder and
runs with the ``availableNow`` trigger: it processes what has arrived and stops, and a
restart with the same checkpoint resumes after the last finished batch, neither losing nor
repeating a file. A micro-batch takes ``files_per_batch`` files, or more where a folder holds
so many that it would take over ``MOST_BATCHES`` batches: each batch has a fixed cost, which
would otherwise outgrow the work on the rows.

Results are kept in one of two exactly-once forms:

* a file sink (appends are committed through its metadata log), or
* per-batch folders written from ``foreachBatch``, one for each attempt: a replayed
  batch id carries the same files and is written again beside what a stopped attempt
  left; readers take the latest attempt of each batch.

Aggregates are kept as one partial result per batch and merged on reading. So streams need no
state store, which would write files for every shuffle partition in every batch, and rows count
however late they arrive (such as readings stamped by a reset clock years in the past).
"""

from __future__ import annotations

import math
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.functions.columns import micros, utc_date
from anemo.operators.incremental import MARK, is_newer, latest_timestamps
from anemo.operators.quality import null_counts
from anemo.operators.readings import has_series_key, series_rows
from anemo.operators.stats import DATE, flag_anomalies, stat_names
from anemo.plans.ingest_run import QUARANTINING, IngestRun, RunOptions, Stores
from anemo.session import file_count, path_exists
from anemo.sources.tables import RAW_READINGS_SCHEMA
from anemo.spec import TURBINES, SeriesSpec

BATCH, ATTEMPT = "batch_id", "attempt"
_LANDED_SCHEMA = T.StructType(RAW_READINGS_SCHEMA.fields + [T.StructField(DATE, T.DateType())])
_FLAGGED_SCHEMA = T.StructType(RAW_READINGS_SCHEMA.fields + [T.StructField("is_anomaly", T.BooleanType())])
_DAY_MICROS = 86_400_000_000
#: Micro-batches that a folder of files is read in at most.
MOST_BATCHES = 8


def reading_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 8, schema=RAW_READINGS_SCHEMA) -> DataFrame:
    """The delivered reading files under ``source_dir`` as a stream of at most ``MOST_BATCHES``
    micro-batches, with ``files_per_batch`` files each if that is enough."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max(files_per_batch, math.ceil(file_count(spark, source_dir) / MOST_BATCHES)))
        .option("recursiveFileLookup", "false")
        .parquet(source_dir)
        .select(*schema.fieldNames())
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _attempt_folder(path: str, batch_id: int) -> str:
    """A new folder for one attempt at a batch; later attempts have larger numbers."""
    return os.path.join(path, f"{BATCH}={batch_id}", f"{ATTEMPT}={time.time_ns()}")


def _last_attempts(rows: DataFrame) -> DataFrame:
    """The rows that the latest attempt at each batch wrote."""
    last = rows.groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return rows.join(last, [BATCH, ATTEMPT], "left_semi")


def _batch_results(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], out_dir: str) -> DataFrame:
    """Run a stream, write ``partial`` of every micro-batch and return what all batches gave;
    an empty frame where no batch has been written yet."""
    spark, path = stream.sparkSession, os.path.join(out_dir, "partials")

    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.parquet(_attempt_folder(path, batch_id))

    _run(stream.writeStream.foreachBatch(write), os.path.join(out_dir, "checkpoint"))
    schema = partial(spark.createDataFrame([], stream.schema)).schema
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _last_attempts(spark.read.parquet(path)).select(*schema.fieldNames())


# --- incremental ingestion --------------------------------------------------------


def incremental_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    marks: DataFrame,
    out_dir: str,
    spec: SeriesSpec = TURBINES,
    files_per_batch: int = 8,
) -> DataFrame:
    """Stream the rows newer than their series' mark into a file sink; returns the sink.

    The marks are written once, when the stream first starts, and reused on restart,
    so they do not move while the stream runs.
    """
    marks_path = os.path.join(out_dir, "marks")
    if not path_exists(spark, marks_path):
        marks.select(*spec.keys, MARK).write.parquet(marks_path)
    fixed = spark.read.parquet(marks_path).withColumnRenamed(MARK, "__mark")
    stream = reading_stream(spark, source_dir, files_per_batch)
    kept = stream.join(fixed, list(spec.keys), "left").filter(is_newer(spec.ts, "__mark")).drop("__mark")
    sink = os.path.join(out_dir, "rows")
    _run(kept.writeStream.format("parquet").option("path", sink), os.path.join(out_dir, "checkpoint"))
    return spark.read.schema(RAW_READINGS_SCHEMA).parquet(sink)


def latest_marks_stream(
    spark: SparkSession, source_dir: str, stored: DataFrame, out_dir: str, spec: SeriesSpec = TURBINES, files_per_batch: int = 8
) -> DataFrame:
    """Marks kept up to date: stored marks merged with the maxima of every micro-batch."""
    stream = reading_stream(spark, source_dir, files_per_batch)
    streamed = _batch_results(stream, lambda batch: latest_timestamps(batch.filter(has_series_key(spec)), spec), out_dir)
    both = latest_timestamps(stored, spec).unionByName(streamed)
    return both.groupBy(*spec.keys).agg(F.max(MARK).alias(MARK))


# --- aggregates -------------------------------------------------------------------


def daily_summary_stream(
    spark: SparkSession, source_dir: str, out_dir: str, spec: SeriesSpec = TURBINES, files_per_batch: int = 8
) -> DataFrame:
    """Daily statistics per series maintained over the stream, late rows included."""
    n, v, day = stat_names(spec.target), F.col(spec.target), [*spec.keys, DATE]

    def moments(batch: DataFrame) -> DataFrame:
        rows = series_rows(batch, spec).groupBy(*spec.keys, utc_date(spec.ts).alias(DATE))
        return rows.agg(F.min(v).alias("low"), F.max(v).alias("high"), F.count(v).alias("n"), F.sum(v).alias("sum"), F.var_pop(v).alias("var"))

    parts = _batch_results(reading_stream(spark, source_dir, files_per_batch), moments, out_dir)
    whole = Window.partitionBy(*day)
    parts = parts.withColumn("mean", F.sum("sum").over(whole) / F.nullif(F.sum("n").over(whole), F.lit(0)))
    # Squared distances from the day's mean: those from the batch's own mean, moved.
    squares = F.sum(F.when(F.col("n") > 0, F.col("n") * (F.col("var") + F.pow(F.col("sum") / F.col("n") - F.col("mean"), F.lit(2)))))
    return parts.groupBy(*day).agg(
        F.min("low").alias(n["min"]),
        F.max("high").alias(n["max"]),
        F.first("mean").alias(n["avg"]),
        F.when(F.sum("n") > 1, F.sqrt(squares / F.nullif(F.sum("n") - 1, F.lit(0)))).alias(n["stddev"]),
    )


def key_repeats_stream(
    spark: SparkSession, source_dir: str, out_dir: str, spec: SeriesSpec = TURBINES, source_col: str = "source_file", files_per_batch: int = 8
) -> DataFrame:
    """Keys occurring in more than one streamed row: rows and distinct source files.

    Every batch writes its own counts, which are added up on reading. So the stream keeps no
    state, and a re-send is found however much later it comes."""
    key = [*spec.keys, spec.ts]

    def per_file_counts(batch: DataFrame) -> DataFrame:
        return batch.filter(has_series_key(spec)).groupBy(*key, source_col).agg(F.count(F.lit(1)).alias("__n"))

    counts = _batch_results(reading_stream(spark, source_dir, files_per_batch), per_file_counts, out_dir)
    # Dealt out by key once, which serves both aggregates.
    per_file = counts.repartition(*key).groupBy(*key, source_col).agg(F.sum("__n").alias("__n"))
    out = per_file.groupBy(*key).agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("files"))
    return out.filter(F.col("rows") > 1)


def null_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 8) -> DataFrame:
    """Running null counts per column of the streamed files (NaN is a value)."""
    counts = _batch_results(reading_stream(spark, source_dir, files_per_batch), null_counts, out_dir)
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts.columns])


# --- flags and whole runs ---------------------------------------------------------


def anomaly_flags_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    spec: SeriesSpec = TURBINES,
    k: float = 2.0,
    lateness_days: int = 5,
    files_per_batch: int = 8,
) -> DataFrame:
    """Streamed rows flagged against their series-day statistics once each day is complete.

    Rows land in a date-split table. A day is complete once the event-time watermark
    (latest timestamp seen minus ``lateness_days``) has passed it; each micro-batch
    flags the days that became complete and re-flags complete days that received rows
    anyway (late beyond the allowance, or stamped by a reset clock). When the available
    files are read, the remaining open days are flagged. The result keeps, per series
    and day, the latest flagging, which covers all of that day's rows.
    """
    landing = os.path.join(out_dir, "landing")
    flagged = os.path.join(out_dir, "flagged")
    marks = os.path.join(out_dir, "watermarks")
    allowance = int(lateness_days) * _DAY_MICROS

    def day_of(watermark: int):
        """First day that is not complete under a watermark (epoch microseconds)."""
        return F.date_from_unix_date(F.lit(watermark // _DAY_MICROS).cast("int"))

    def previous_watermark(batch_id: int):
        if not path_exists(spark, marks):
            return None
        return spark.read.parquet(marks).filter(F.col(BATCH) < batch_id).agg(F.max("watermark")).first()[0]

    def landed_rows() -> DataFrame:
        return _last_attempts(spark.read.schema(_LANDED_SCHEMA).parquet(landing)).select(*_LANDED_SCHEMA.fieldNames())

    def flag_days(days: DataFrame, batch_id: int) -> None:
        dates = [r[0] for r in days.select(DATE).distinct().collect()]
        if not dates:
            return
        rows = landed_rows().filter(F.col(DATE).isin(dates)).join(days, [*spec.keys, DATE], "left_semi").drop(DATE)
        out = flag_anomalies(rows, None, spec, k, "both").withColumn(DATE, utc_date(spec.ts))
        out.write.parquet(_attempt_folder(flagged, batch_id))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        rows = series_rows(batch, spec).withColumn(DATE, utc_date(spec.ts)).persist()
        rows.write.partitionBy(DATE).parquet(_attempt_folder(landing, batch_id))
        prev = previous_watermark(batch_id)
        top = rows.agg(F.max(micros(spec.ts))).first()[0]
        watermark = max(w for w in (prev, None if top is None else top - allowance) if w is not None) if (prev or top) else None
        spark.createDataFrame([(batch_id, watermark)], f"{BATCH} bigint, watermark bigint").write.mode("append").parquet(marks)
        if watermark is not None:
            closed = F.col(DATE) < day_of(watermark)
            touched = rows.filter(closed).select(*spec.keys, DATE).distinct()
            newly = landed_rows().filter(closed)
            if prev is not None:
                newly = newly.filter(F.col(DATE) >= day_of(prev))
            flag_days(touched.unionByName(newly.select(*spec.keys, DATE)).distinct(), batch_id)
        rows.unpersist()

    stream = reading_stream(spark, source_dir, files_per_batch)
    _run(stream.writeStream.foreachBatch(run_batch), os.path.join(out_dir, "checkpoint"))

    if path_exists(spark, landing):
        last = spark.read.parquet(marks).agg(F.max(BATCH), F.max("watermark")).first()
        landed = landed_rows()
        still_open = landed if last[1] is None else landed.filter(F.col(DATE) >= day_of(int(last[1])))
        flag_days(still_open.select(*spec.keys, DATE).distinct(), int(last[0]))
    if not path_exists(spark, flagged):
        return spark.createDataFrame([], _FLAGGED_SCHEMA)
    out = spark.read.parquet(flagged)
    latest = out.groupBy(*spec.keys, DATE).agg(F.max(F.struct(BATCH, ATTEMPT)).alias("__last"))
    latest = latest.select(*spec.keys, DATE, f"__last.{BATCH}", f"__last.{ATTEMPT}")
    return out.join(latest, [*spec.keys, DATE, BATCH, ATTEMPT], "left_semi").select(*RAW_READINGS_SCHEMA.fieldNames(), "is_anomaly")


def ingest_stream(
    spark: SparkSession,
    source_dir: str,
    stores: Stores,
    out_dir: str,
    options: RunOptions = QUARANTINING,
    spec: SeriesSpec = TURBINES,
    files_per_batch: int = 8,
) -> None:
    """Run the whole ingest on every micro-batch of newly arrived files.

    A replayed batch is harmless: its rows are at or before the marks its first
    attempt moved, and stored summary keys are skipped.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        IngestRun(spark, batch, stores, options, spec).run()

    stream = reading_stream(spark, source_dir, files_per_batch)
    _run(stream.writeStream.foreachBatch(run_batch), os.path.join(out_dir, "checkpoint"))
