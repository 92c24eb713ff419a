"""The incremental ingest run: from a delivery of readings to the two stores.

One run:

1. reads the marks (latest stored timestamp per series) from the readings store and
   fixes them in a written table, so the run's own append cannot move them;
2. keeps the delivered rows newer than their mark (the batch); an empty batch ends
   the run without writing;
3. optionally quarantines repeated keys (identical rows count once; a key that still
   occurs more than once is set aside with its source file);
4. grids, masks pooled outliers and fills every measure (:mod:`anemo.plans.cleaning`);
5. flags readings against their series-day statistics of the filled target;
6. appends daily summaries, then readings, each rounded to cents.

The cleaned batch is written once, so the summaries, the readings and the
returned frame all come from one computation. Stores are Parquet folders; appends
add files, and the summary append skips keys already stored when asked to, so a run
stopped between its two appends converges when retried.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anemo.functions.columns import to_cents, utc_date
from anemo.operators.grid import CHUNK, gridded_chunks, on_grid, on_grid_readings, series_span
from anemo.operators.impute import interpolate
from anemo.operators.incremental import MARK, latest_timestamps, newer_than
from anemo.operators.outliers import fence_values, mask_outliers, masked_cells
from anemo.operators.readings import has_series_key, series_rows
from anemo.operators.stats import DATE, daily_summary, flag_anomalies, stat_names
from anemo.plans.cleaning import fences
from anemo.session import checkpoint_dir, path_exists, saved
from anemo.sources import jdbc
from anemo.sources.jdbc import JdbcTable
from anemo.sources.tables import STORED_READINGS_SCHEMA, STORED_SUMMARIES_SCHEMA
from anemo.spec import TURBINES, SeriesSpec

FLAG = "is_anomaly"


class RunRefused(RuntimeError):
    """The batch would violate the store's keys; nothing was written."""


@dataclass(frozen=True)
class Stores:
    """The readings store, the summary store and the quarantine folder. Stores are
    Parquet folder paths or :class:`~anemo.sources.jdbc.JdbcTable` database tables."""

    readings: "str | JdbcTable"
    summaries: "str | JdbcTable"
    quarantine: str | None = None


@dataclass(frozen=True)
class RunOptions:
    """How a run treats masking, flags and key conflicts.

    mask          -- "exact", "approx" or "none" (outliers left in place)
    side          -- flag "both" sides of the mean or only the "upper" one
    store_flag    -- store the flag; when False the stored flag is null
    quarantine    -- set repeated keys aside instead of refusing the batch, and skip
                     summaries whose key is already stored
    k             -- flag threshold in standard deviations
    """

    mask: str = "exact"
    side: str = "both"
    store_flag: bool = True
    quarantine: bool = True
    k: float = 2.0


STRICT = RunOptions(quarantine=False)
QUARANTINING = RunOptions()
AS_CODED = RunOptions(mask="none", side="upper", store_flag=False)


def read_store(spark: SparkSession, store: "str | JdbcTable", schema) -> DataFrame:
    """A store: a Parquet folder (one that does not exist yet reads as empty) or a
    database table."""
    if isinstance(store, JdbcTable):
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        return jdbc.read_table(spark, store, types, store.partition_column, store.lower_bound, store.upper_bound, store.num_partitions)
    if not path_exists(spark, store):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store)


def append_store(df: DataFrame, store: "str | JdbcTable", spec: SeriesSpec = TURBINES) -> None:
    """Append rows to a Parquet folder or, one transaction per partition of whole
    series, to a database table."""
    if isinstance(store, JdbcTable):
        jdbc.append(df, store, spec)
    else:
        df.write.mode("append").parquet(store)


def tag_repeats(rows: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Identical readings once, with ``__copies`` (how often each was delivered) and
    ``__repeated``, true on every row of a key that still occurs more than once and null on
    the others. One shuffle by key serves both."""
    key = [*spec.keys, spec.ts]
    reading = [*key, *spec.measures]  # in this order, one sort serves both
    other = [c for c in rows.columns if c not in reading]
    copies = F.count(F.lit(1)).alias("__copies")
    distinct = rows.repartition(*key).groupBy(*reading).agg(*[F.min(c).alias(c) for c in other], copies)
    versions = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return distinct.select(*rows.columns, "__copies", F.when(versions > 1, F.lit(True)).alias("__repeated"))


def quarantine(rows: DataFrame, path: str | None) -> None:
    """Add rows to a quarantine folder, without those that a stopped run left there."""
    if path:
        spark = rows.sparkSession
        new = rows.subtract(spark.read.schema(rows.schema).parquet(path)) if path_exists(spark, path) else rows
        new.write.mode("append").parquet(path)


def flagged_readings(grid: DataFrame, options: RunOptions, spec: SeriesSpec = TURBINES) -> DataFrame:
    """A masked grid filled and flagged, in the tasks that hold its time chunks."""
    return flag_anomalies(interpolate(grid, spec, keep_chunk=True), None, spec, options.k, options.side, FLAG).drop(CHUNK)


def readings_to_store(cleaned: DataFrame, options: RunOptions, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Cleaned readings as the readings store keeps them: flagged, measures in cents."""
    flagged = cleaned if FLAG in cleaned.columns else flag_anomalies(cleaned, None, spec, options.k, options.side, FLAG)
    flag = F.col(FLAG) if options.store_flag else F.lit(None).cast("boolean")
    return flagged.select(*spec.keys, spec.ts, *[to_cents(m, m) for m in spec.measures], flag.alias(FLAG))


def summaries_to_store(cleaned: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Daily summaries of cleaned readings as the summary store keeps them."""
    names = stat_names(spec.target)
    return daily_summary(cleaned, spec).select(*spec.keys, DATE, *[to_cents(names[x], names[x]) for x in ("min", "max", "avg", "stddev")])


class IngestRun:
    """One run over a delivery ``raw`` (columns of the raw readings) into ``stores``.

    Build it, then call :meth:`run`, or the steps :meth:`prepare`,
    :meth:`append_summaries` and :meth:`append_readings` in that order.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: DataFrame,
        stores: Stores,
        options: RunOptions = QUARANTINING,
        spec: SeriesSpec = TURBINES,
    ):
        self.spark, self.raw, self.stores, self.options, self.spec = spark, raw, stores, options, spec
        self.prepared = False
        self.empty = False
        checkpoint_dir(spark)

    # -- inputs ------------------------------------------------------------------

    def stored_readings(self) -> DataFrame:
        return read_store(self.spark, self.stores.readings, STORED_READINGS_SCHEMA)

    def stored_summaries(self) -> DataFrame:
        return read_store(self.spark, self.stores.summaries, STORED_SUMMARIES_SCHEMA)

    # -- steps -------------------------------------------------------------------

    def prepare(self) -> "IngestRun":
        """Fix the marks, build and check the batch, clean and flag it (written to the work folder)."""
        spec, opts = self.spec, self.options
        if isinstance(self.stores.readings, JdbcTable):
            marks = jdbc.read_marks(self.spark, self.stores.readings, spec)
        else:
            marks = latest_timestamps(self.stored_readings(), spec)
        self.marks = saved(marks, "run-marks")
        self.batch = series_rows(newer_than(self.raw, self.marks, spec), spec)

        if opts.quarantine:
            tagged = saved(tag_repeats(self.batch, spec), "run-batch")
            if tagged.isEmpty():
                return self._end_empty()
            self.series = tagged.filter(F.col("__repeated").isNull()).drop("__repeated")
            self.quarantined = tagged.filter(F.col("__repeated")).drop("__repeated")
            quarantine(self.quarantined.drop("__copies"), self.stores.quarantine)
        else:
            self.series = saved(self.batch.withColumn("__copies", F.lit(1).cast("bigint")), "run-batch")
            if self.series.isEmpty():
                return self._end_empty()
        readings_cols = [spec.ts, *spec.keys, *spec.measures]

        series = self.series.select(*readings_cols)
        self.spans = saved(series_span(series, spec), "run-spans")
        self.fences = None
        if opts.mask != "none":
            self.fences = fence_values(fences(on_grid_readings(series, spec, self.spans), spec, opts.mask))
        grid = gridded_chunks(series, spec, spans=self.spans)
        if self.fences is not None:
            grid = mask_outliers(grid, self.fences, spec=spec)
        self.cleaned = saved(flagged_readings(grid, opts, spec), "run-cleaned")
        # Derived from the written cleaned batch, so every evaluation gives the
        # same rows; they need not be written again.
        self.readings_out = readings_to_store(self.cleaned, opts, spec)
        summaries = summaries_to_store(self.cleaned, spec)
        if opts.quarantine:
            stored_keys = self.stored_summaries().select(*spec.keys, DATE)
            summaries = summaries.join(stored_keys, [*spec.keys, DATE], "left_anti")
        self.summaries_out = saved(summaries, "run-summaries")
        if not opts.quarantine:
            self._refuse_conflicts()
        self.prepared = True
        return self

    def _end_empty(self) -> "IngestRun":
        self.empty = True
        self.prepared = True
        return self

    def _refuse_conflicts(self) -> None:
        spec = self.spec
        key = [*spec.keys, spec.ts]
        repeated = self.readings_out.groupBy(*key).count().filter("count > 1").limit(1).count()
        if repeated:
            raise RunRefused("the batch repeats a (series, timestamp) key; nothing was written")
        days = self.readings_out.select(*spec.keys, utc_date(spec.ts).alias(DATE)).distinct()
        stored_days = self.stored_readings().select(*spec.keys, utc_date(spec.ts).alias(DATE)).distinct()
        if days.join(stored_days, [*spec.keys, DATE], "left_semi").limit(1).count():
            raise RunRefused("the batch continues a series-day that is already stored; nothing was written")

    def append_summaries(self) -> DataFrame:
        """Append the batch's daily summaries (when quarantining, without the keys that
        were already stored when the run was prepared)."""
        if not self.prepared:
            self.prepare()
        if self.empty:
            return self.spark.createDataFrame([], STORED_SUMMARIES_SCHEMA)
        append_store(self.summaries_out, self.stores.summaries, self.spec)
        return self.summaries_out

    def append_readings(self) -> DataFrame:
        """Append the batch's readings; returns exactly the rows appended."""
        if not self.prepared:
            self.prepare()
        if self.empty:
            return self.spark.createDataFrame([], STORED_READINGS_SCHEMA)
        append_store(self.readings_out, self.stores.readings, self.spec)
        return self.readings_out

    def run(self) -> DataFrame:
        """Prepare, append summaries, append readings; returns the appended readings."""
        self.prepare()
        if self.empty:
            return self.spark.createDataFrame([], STORED_READINGS_SCHEMA)
        self.append_summaries()
        return self.append_readings()

    # -- monitoring ----------------------------------------------------------------

    def audit(self, appended: DataFrame) -> DataFrame:
        """Row counts of each step of the run, as (step, rows). Delivered rows count as often
        as they were delivered."""
        spec = self.spec
        tmp = "__m"
        marked = self.raw.join(self.marks.select(*spec.keys, F.col(MARK).alias(tmp)), list(spec.keys), "left")
        keyed = has_series_key(spec)
        head = marked.agg(
            F.count(F.lit(1)).alias("read"),
            F.count_if(~keyed).alias("null_key"),
            F.count_if(keyed & (F.col(spec.ts) <= F.col(tmp))).alias("not_newer"),
            F.count_if(keyed & (F.col(tmp).isNull() | (F.col(spec.ts) > F.col(tmp)))).alias("batch"),
        ).first()
        counts = {k: head[k] for k in ("read", "null_key", "not_newer", "batch")}
        if self.empty:
            counts.update(quarantined=0, off_grid=0, gridded=0, masked=0, appended=0)
        else:
            delivered = lambda rows: rows.agg(F.coalesce(F.sum("__copies"), F.lit(0))).first()[0]
            counts["quarantined"] = delivered(self.quarantined) if self.options.quarantine else 0
            spans = self.spans.select(*spec.keys, "first_timestamp")
            counts["off_grid"] = delivered(self.series.join(spans, list(spec.keys)).filter(~on_grid(spec)))
            counts["gridded"] = self.cleaned.count()
            if self.fences is not None:
                grid = gridded_chunks(self.series.select(spec.ts, *spec.keys, *spec.measures), spec, spans=self.spans)
                counts["masked"] = masked_cells(grid, self.fences, spec=spec).first()["masked"]
            else:
                counts["masked"] = 0
            counts["appended"] = appended.count()
        order = ["read", "null_key", "not_newer", "batch", "quarantined", "off_grid", "gridded", "masked", "appended"]
        return self.spark.createDataFrame([(s, int(counts[s])) for s in order], "step string, rows bigint")


def ingest(
    spark: SparkSession,
    raw: DataFrame,
    stores: Stores,
    options: RunOptions = QUARANTINING,
    spec: SeriesSpec = TURBINES,
) -> DataFrame:
    """Run one ingest and return the readings it appended (empty when none)."""
    return IngestRun(spark, raw, stores, options, spec).run()

