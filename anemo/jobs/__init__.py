"""Ready-made jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables (``raw_readings``,
``stored_readings``, ``stored_summaries``, ``raw_csv_lines`` as ``<name>.parquet``)
and returns a DataFrame. All are lazy except the quartile-based ones, which run a few
small bounded jobs to fix the fences, and the date-split export, which writes to a new
folder under the session's checkpoint folder and reads it back. The whole ingest runs
write to stores and take explicit store locations (:mod:`anemo.plans.ingest_run`).

Next to each job whose result a SQL statement can state, ``<job name>.sql`` holds
that statement for DuckDB over the same tables (registered as views under their
names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.columns import to_cents
from anemo.operators import grid, impute, incremental, outliers, quality, stats
from anemo.operators.episodes import episodes
from anemo.operators.fill_error import gap_fill_error
from anemo.operators.frozen import frozen_spells
from anemo.operators.hourly import hourly_means
from anemo.operators.power_curve import power_curve_drift, with_expected_power
from anemo.operators.readings import invalid_key_rows, select_columns, series_rows
from anemo.plans import cleaning
from anemo.plans.store_maintenance import read_by_date, write_by_date
from anemo.session import work_dir
from anemo.sources import tables
from anemo.spec import MEASURES, TIMESTAMP, TURBINE_ID


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return series_rows(tables.raw_readings(spark, folder))


# --- quartiles, fences and masking -------------------------------------------------


def pooled_quartiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact discrete first and third quartiles of each measure over all turbines."""
    return outliers.quartiles_exact(_series(spark, folder))


def pooled_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each measure at relative rank error 0.05."""
    return outliers.quartiles_approx(_series(spark, folder), relative_error=0.05)


def pooled_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey fences of each measure from exact pooled quartiles."""
    return outliers.iqr_bounds(outliers.quartiles_exact(_series(spark, folder)))


def masked_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with values outside their measure's exact pooled fences nulled."""
    rows = _series(spark, folder)
    return outliers.mask_outliers(rows, cleaning.fences(rows, mode="exact"))


def masked_readings_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Readings masked with fences from approximate quartiles (rank error 0.05)."""
    rows = _series(spark, folder)
    return outliers.mask_outliers(rows, cleaning.fences(rows, mode="approx", relative_error=0.05))


def outlier_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that lose at least one value to the exact pooled fences."""
    rows = _series(spark, folder)
    return outliers.masked_values(rows, cleaning.fences(rows, mode="exact"))


# --- grid --------------------------------------------------------------------------


def reading_spans(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading time of every turbine."""
    return grid.series_span(_series(spark, folder))


def expected_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly grid of every turbine, anchored at its first reading."""
    return grid.hourly_grid(_series(spark, folder))


def gridded_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings on their turbine's hourly grid, missing hours as null rows."""
    return grid.fill_time_gaps(_series(spark, folder))


def off_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine, readings dropped for not lying on the grid."""
    return grid.dropped_off_grid(_series(spark, folder))


def grid_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine and day: grid hours, hours with observed power, hours imputed."""
    return grid.hourly_completeness(grid.fill_time_gaps(_series(spark, folder)))


# --- filling -----------------------------------------------------------------------


def _gridded(spark: SparkSession, folder: str) -> DataFrame:
    return grid.gridded_chunks(_series(spark, folder))


def power_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Last non-null power at or before every gridded row."""
    return impute.forward_fill(_gridded(spark, folder))


def power_backward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """First non-null power at or after every gridded row."""
    return impute.backward_fill(_gridded(spark, folder))


def power_null_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Null-run annotation of the gridded power series."""
    return impute.null_runs(_gridded(spark, folder))


def power_interpolated(spark: SparkSession, folder: str) -> DataFrame:
    """Gridded readings with power filled by positional interpolation."""
    return impute.interpolate(_gridded(spark, folder), measures=["power_output"])


def measures_interpolated(spark: SparkSession, folder: str) -> DataFrame:
    """Gridded readings with every measure filled by its own nulls."""
    return impute.interpolate(_gridded(spark, folder))


# --- cleaning ----------------------------------------------------------------------


def cleaned_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Grid, mask with exact pooled fences, fill every measure."""
    return cleaning.clean_series(_series(spark, folder), mask="exact")


def cleaned_readings_unmasked(spark: SparkSession, folder: str) -> DataFrame:
    """Grid and fill, outliers left in place."""
    return cleaning.clean_series(_series(spark, folder), mask="none")


def cleaned_readings_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Grid, mask with approximate fences (rank error 0.05), fill."""
    return cleaning.clean_series(_series(spark, folder), mask="approx", relative_error=0.05)


def cleaning_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null cells at the input, gridded, masked and filled stages."""
    return cleaning.null_audit(_series(spark, folder))


def cleaned_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily power statistics of the cleaned series."""
    return stats.daily_summary(cleaning.clean_series(_series(spark, folder)))


def cleaned_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine and day of the cleaned series: rows, high and low anomalies."""
    return stats.anomaly_counts(cleaning.clean_series(_series(spark, folder), keep_chunk=True))


def fleet_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet-wide share of cleaned hourly readings flagged anomalous, per day."""
    return stats.anomaly_rate_by_date(cleaned_anomaly_counts(spark, folder))


# --- statistics and flags ----------------------------------------------------------


def daily_power_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily min, max, mean and sample standard deviation of power per turbine."""
    return stats.daily_summary(_series(spark, folder))


def flagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings flagged when power is beyond two sd of the turbine-day mean."""
    return stats.flag_anomalies(_series(spark, folder), side="both")


def flagged_readings_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Readings flagged only above mean + two sd."""
    return stats.flag_anomalies(_series(spark, folder), side="upper")


def flagged_against_store(spark: SparkSession, folder: str) -> DataFrame:
    """Readings flagged against the statistics of the summary store."""
    return stats.flag_anomalies(_series(spark, folder), tables.stored_summaries(spark, folder), side="both")


# --- incremental ingestion ---------------------------------------------------------


def stored_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stored reading time per turbine."""
    return incremental.latest_timestamps(tables.stored_readings(spark, folder))


def new_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings newer than their turbine's stored mark."""
    marks = incremental.latest_timestamps(tables.stored_readings(spark, folder))
    return incremental.newer_than(tables.raw_readings(spark, folder), marks)


def new_reading_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw readings incremental ingestion keeps."""
    return incremental.new_row_count(new_readings(spark, folder))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine: mark, new rows, skipped rows and rows filed late."""
    marks = incremental.latest_timestamps(tables.stored_readings(spark, folder))
    return incremental.late_rows_by_series(tables.raw_readings(spark, folder), marks)


def split_days(spark: SparkSession, folder: str) -> DataFrame:
    """Turbine-days a new batch would continue although partly stored."""
    return incremental.split_day_conflicts(new_readings(spark, folder), tables.stored_readings(spark, folder))


# --- quality -----------------------------------------------------------------------


def keyless_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings without turbine id or timestamp, with the reason."""
    return invalid_key_rows(tables.raw_readings(spark, folder))


def reading_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reading keys the store's primary key would reject."""
    return quality.key_violations(tables.raw_readings(spark, folder), tables.stored_readings(spark, folder))


def raw_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null cells per column of the raw readings."""
    return quality.null_counts(tables.raw_readings(spark, folder))


def raw_null_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total null cells of the raw readings."""
    return quality.null_total(tables.raw_readings(spark, folder))


def readings_as_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings coerced to the store's types (measures to cents)."""
    raw = tables.raw_readings(spark, folder)
    return raw.select(TURBINE_ID, TIMESTAMP, *[to_cents(m, m) for m in MEASURES])


# --- stores ------------------------------------------------------------------------



def export_readings_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings store as a folder table split by UTC date and read it back."""
    path = work_dir(spark, "readings-by-date") + "/readings"
    stored = tables.stored_readings(spark, folder)
    write_by_date(stored, path)
    return read_by_date(spark, path)


def stored_gap_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine, the hours missing from the readings store between its first and
    last stored reading (holes that earlier runs left); turbines without holes are
    left out."""
    stored = tables.stored_readings(spark, folder).select(TIMESTAMP, TURBINE_ID)
    expected = grid.hourly_grid(stored)
    missing = expected.join(stored, [TURBINE_ID, TIMESTAMP], "left_anti")
    return missing.groupBy(TURBINE_ID).agg(
        F.count(F.lit(1)).alias("missing_hours"),
        F.min(TIMESTAMP).alias("first_missing"),
        F.max(TIMESTAMP).alias("last_missing"),
    )


def cross_batch_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The incremental batch's gridded power filled two ways: from the batch alone (a
    leading gap copies the next value) and with each turbine's last stored reading as
    the left anchor. Shows how much batch boundaries change filled values."""
    stored = tables.stored_readings(spark, folder)
    marks = incremental.latest_timestamps(stored)
    batch = series_rows(incremental.newer_than(tables.raw_readings(spark, folder), marks))
    last = stored.join(
        marks.withColumnRenamed("latest_timestamp", TIMESTAMP), [TURBINE_ID, TIMESTAMP], "left_semi"
    ).join(batch.select(TURBINE_ID).distinct(), TURBINE_ID, "left_semi")
    power = F.col("power_output")
    gridded = grid.fill_time_gaps(batch).select("*", power.alias("batch_fill"), power.alias("history_fill"), F.lit(False).alias("__anchor"))
    # An anchor comes before its whole series, so it moves all rows by one place and leaves
    # the fill from the batch alone as it is. One pass does both fills.
    anchors = last.select(
        TIMESTAMP, TURBINE_ID, *[F.col(m).cast("double").alias(m) for m in MEASURES],
        F.lit(None).cast("double").alias("batch_fill"), power.cast("double").alias("history_fill"), F.lit(True).alias("__anchor"),
    )
    filled = impute.interpolate(gridded.unionByName(anchors), measures=["batch_fill", "history_fill"], keep_chunk=True)
    # Repeated readings at one grid hour give one row. An hour that any of them observed is
    # not filled. Grouping by the time chunk too leaves the rows where they are.
    per_hour = filled.filter(~F.col("__anchor")).groupBy(TURBINE_ID, TIMESTAMP, grid.CHUNK).agg(
        *[F.min(c).alias(c) for c in ("power_output", "batch_fill", "history_fill")]
    )
    return per_hour.select(
        TURBINE_ID, TIMESTAMP, power.alias("observed"), *[F.coalesce(power, F.col(c)).alias(c) for c in ("batch_fill", "history_fill")]
    )


def turbine_power_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Median power of each turbine at each wind speed, in new readings and in its stored
    history, to spot turbines that lose output."""
    new = new_readings(spark, folder).filter("turbine_id IS NOT NULL AND timestamp IS NOT NULL")
    return power_curve_drift(new, tables.stored_readings(spark, folder))


def new_readings_with_expected_power(spark: SparkSession, folder: str) -> DataFrame:
    """New readings next to the power that their turbine's stored history gives at the same
    wind speed, to replace missing or wrong values."""
    new = new_readings(spark, folder).filter("turbine_id IS NOT NULL AND timestamp IS NOT NULL")
    return with_expected_power(new.select(TIMESTAMP, TURBINE_ID, "wind_speed", "power_output"), tables.stored_readings(spark, folder))


def frozen_sensor_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Spells in which a sensor repeated one value over six or more clock hours: faults that
    neither the fences nor the anomaly flags find."""
    return frozen_spells(_series(spark, folder), min_hours=6)


def clock_hour_means(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of any rate condensed to one row per turbine and clock hour, outliers left
    out, so that turbines with a high rate or an odd start keep what the grid drops."""
    rows = _series(spark, folder)
    means = hourly_means(rows, cleaning.fences(rows, mode="exact"))
    return means.select(TURBINE_ID, TIMESTAMP, "readings", *MEASURES)


def fill_error_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How far filled values miss the true ones for gaps of 1 to 24 hours, to tell up to which
    length filled hours can be trusted."""
    return gap_fill_error(cleaning.masked_grid(_series(spark, folder)))


def reading_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The raw readings with only the five reading columns, in file order (what the
    readings store receives before its own columns are added)."""
    return select_columns(tables.raw_readings(spark, folder))
