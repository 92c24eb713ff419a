"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and are evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# Storage type of every stored measure and statistic.
STORED_DECIMAL = "decimal(10,2)"
# Largest magnitude that decimal(10,2) holds: 10^8 - 0.01.
STORED_DECIMAL_LIMIT = 10**8


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; every other value passes unchanged."""
    c = col_or(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def reading_measure(c: str) -> Column:
    """A measure as the cleaning steps read it: double, with NaN as null."""
    return nan_to_null(F.col(c).cast("double")).alias(c)


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(col_or(c).cast("timestamp"))


def utc_date(c: str | Column) -> Column:
    """Calendar day of a timestamp.

    Sessions run in UTC (see :func:`anemo.session.configure`), so this is the UTC
    day; it is computed from epoch microseconds so that it does not depend on the
    session time zone at all.
    """
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(86_400_000_000)).cast("int"))


def to_cents(c: str | Column, name: str | None = None) -> Column:
    """Round half away from zero to two decimals and store as decimal(10,2).

    NaN and null become null. A finite value that does not fit decimal(10,2) makes the
    job fail instead of turning into a wrong or null value, whatever the session's ANSI
    setting is.
    """
    value = nan_to_null(col_or(c).cast("double"))
    rounded = value.cast("decimal(38,2)")
    checked = F.when(
        (F.abs(value) >= F.lit(STORED_DECIMAL_LIMIT)) | (F.abs(rounded) >= F.lit(STORED_DECIMAL_LIMIT)),
        F.raise_error(F.concat(F.lit("value does not fit decimal(10,2): "), value.cast("string"))),
    ).otherwise(rounded)
    out = checked.cast(STORED_DECIMAL)
    return out.alias(name) if name else out


def exceeds(value: Column, mean: Column, sd: Column, k: float, side: str) -> Column:
    """True when value lies strictly more than k standard deviations from the mean.

    side is "both" (either direction), "upper" or "lower". Null operands give null;
    callers decide what that means.
    """
    if side == "both":
        return F.abs(value - mean) > F.lit(k) * sd
    if side == "upper":
        return value > mean + F.lit(k) * sd
    if side == "lower":
        return value < mean - F.lit(k) * sd
    raise ValueError(f"side must be 'both', 'upper' or 'lower', not {side!r}")
