"""Row-level preparation of readings before any series work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.functions.columns import nan_to_null
from anemo.spec import READING_COLUMNS, TURBINES, SeriesSpec


def has_series_key(spec: SeriesSpec = TURBINES):
    """True for rows that a series can hold: every key column and the time are set."""
    cond = F.col(spec.ts).isNotNull()
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def series_rows(df: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Rows with a complete series key, measures as doubles with NaN read as null.

    Other columns pass unchanged and in place.
    """
    cols = [
        nan_to_null(F.col(c).cast("double")).alias(c) if c in spec.measures else F.col(c)
        for c in df.columns
    ]
    return df.filter(has_series_key(spec)).select(*cols)


def invalid_key_rows(df: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Rows that no series can hold, each with the first missing part as ``reason``.

    reason is ``no_<key>`` for the first null key column, else ``no_<ts>``.
    """
    reason = None
    for k in spec.keys:
        branch = (F.col(k).isNull(), F.lit(f"no_{k}"))
        reason = F.when(*branch) if reason is None else reason.when(*branch)
    reason = reason.when(F.col(spec.ts).isNull(), F.lit(f"no_{spec.ts}"))
    return df.filter(~has_series_key(spec)).withColumn("reason", reason)


def select_columns(df: DataFrame, columns: tuple[str, ...] | list[str] = READING_COLUMNS) -> DataFrame:
    """Keep the named columns in the given order (default: the five reading columns)."""
    return df.select(*columns)
