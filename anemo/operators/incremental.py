"""High-water marks and incremental ingestion.

A store holds each series up to its latest timestamp (its mark). A new delivery is
ingested incrementally: only rows strictly newer than their series' mark are kept, and
series without a mark pass whole.

The marks table has one row per series. It is joined to the delivery with a plain
left join: adaptive execution broadcasts it while it is small and falls back to a
sort-merge join (with skew splitting) when it is not, so no size is assumed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.functions.columns import utc_date
from anemo.spec import TURBINES, SeriesSpec

MARK = "latest_timestamp"


def latest_timestamps(stored: DataFrame, spec: SeriesSpec = TURBINES, name: str = MARK) -> DataFrame:
    """Latest stored timestamp of every series that has stored rows."""
    return (
        stored.filter(F.col(spec.ts).isNotNull())
        .groupBy(*spec.keys)
        .agg(F.max(spec.ts).alias(name))
    )


def _with_mark(df: DataFrame, marks: DataFrame, spec: SeriesSpec, name: str) -> DataFrame:
    marks = marks.select(*spec.keys, F.col(MARK).alias(name))
    return df.join(marks, list(spec.keys), "left").select(*df.columns, name)


def is_newer(ts: str, mark: str):
    """Kept: no mark, or a timestamp strictly later than the mark."""
    return F.col(mark).isNull() | (F.col(ts) > F.col(mark))


def newer_than(df: DataFrame, marks: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Rows of ``df`` newer than their series' mark; all columns unchanged, repeats kept.

    A row with a null key never has a mark and is kept; a row with a null timestamp is
    kept only when its series has no mark.
    """
    tmp = "__mark"
    return _with_mark(df, marks, spec, tmp).filter(is_newer(spec.ts, tmp)).drop(tmp)


def new_row_count(batch: DataFrame) -> DataFrame:
    """One row with the number of rows of a batch (``new_rows``)."""
    return batch.agg(F.count(F.lit(1)).alias("new_rows"))


def late_rows_by_series(
    df: DataFrame,
    marks: DataFrame,
    spec: SeriesSpec = TURBINES,
    source_col: str = "source_file",
    folder_pattern: str = r"readings/(\d{4}-\d{2}-\d{2})/",
) -> DataFrame:
    """Per series of a delivery: its mark, rows new, rows skipped and rows filed late.

    new_rows     -- rows kept by incremental ingestion (timestamp set)
    skipped_rows -- rows at or before the mark
    late_filed   -- rows whose delivery folder day is later than their UTC date
    Rows with a null timestamp count in none of them.
    """
    tmp = "mark"
    rows = _with_mark(df.filter(_keys_set(spec)), marks, spec, tmp)
    has_ts = F.col(spec.ts).isNotNull()
    folder_day = F.try_to_date(F.regexp_extract(F.col(source_col), folder_pattern, 1), "yyyy-MM-dd")
    return rows.groupBy(*spec.keys).agg(
        F.max(tmp).alias("mark"),
        F.count_if(has_ts & is_newer(spec.ts, tmp)).alias("new_rows"),
        F.count_if(F.col(spec.ts) <= F.col(tmp)).alias("skipped_rows"),
        F.count_if(has_ts & (folder_day > utc_date(spec.ts))).alias("late_filed"),
    )


def _keys_set(spec: SeriesSpec):
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def split_day_conflicts(batch: DataFrame, stored: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Series-days that a batch continues although the store already holds part of them.

    stored_hours -- stored rows of that day; new_rows -- batch rows of that day.
    """
    b = (
        batch.filter(F.col(spec.ts).isNotNull() & _keys_set(spec))
        .groupBy(*spec.keys, utc_date(spec.ts).alias("date"))
        .agg(F.count(F.lit(1)).alias("new_rows"))
    )
    s = stored.groupBy(*spec.keys, utc_date(spec.ts).alias("date")).agg(
        F.count(F.lit(1)).alias("stored_hours")
    )
    return b.join(s, [*spec.keys, "date"], "inner").select(*spec.keys, "date", "stored_hours", "new_rows")
