"""Daily statistics per series and anomaly flags against them.

Statistics are grouped aggregates (partial on the map side, so one hot series costs a
single partial row per task). Flags join the statistics back to the rows on
(keys, date); adaptive execution broadcasts the statistics while they are small and
otherwise splits skewed join partitions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.functions.columns import exceeds, utc_date
from anemo.operators.grid import CHUNK
from anemo.spec import TURBINES, SeriesSpec

DATE = "date"


def stat_names(target: str) -> dict[str, str]:
    return {s: f"{s}_{target}" for s in ("min", "max", "avg", "stddev")}


def daily_summary(rows: DataFrame, spec: SeriesSpec = TURBINES, ordered: bool = False) -> DataFrame:
    """Min, max, mean and sample standard deviation of the target per series and UTC day.

    Nulls are ignored and repeated rows each count; stddev is null with fewer than two
    values and all four are null on a day without values. ``ordered`` sorts the result
    by (keys, date) for reports; leave it off when the result feeds further work.
    """
    n = stat_names(spec.target)
    v = F.col(spec.target).cast("double")
    out = rows.groupBy(*spec.keys, utc_date(spec.ts).alias(DATE)).agg(
        F.min(v).alias(n["min"]),
        F.max(v).alias(n["max"]),
        F.avg(v).alias(n["avg"]),
        F.stddev_samp(v).alias(n["stddev"]),
    )
    return out.orderBy(*spec.keys, DATE) if ordered else out


def daily_sums_exact(rows: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Per series and day of a decimal target: exact min, max, count, sum and sum of
    squares (``__min``, ``__max``, ``__n``, ``__s``, ``__ss``)."""
    v = F.col(spec.target)
    return rows.groupBy(*spec.keys, utc_date(spec.ts).alias(DATE)).agg(
        F.min(v).alias("__min"),
        F.max(v).alias("__max"),
        F.count(v).alias("__n"),
        F.sum(v).alias("__s"),
        F.sum(v * v).alias("__ss"),
    )


def exact_mean(scale: int = 2):
    """Mean from :func:`daily_sums_exact`, divided in decimals and rounded half away
    from zero to ``scale`` places (no binary rounding in between)."""
    return F.round(F.col("__s").cast("decimal(38,16)") / F.col("__n").cast("decimal(20,0)"), scale)


def exact_stddev():
    """Sample standard deviation from :func:`daily_sums_exact` (null below two values)."""
    cnt = F.col("__n").cast("decimal(20,0)")
    # n * sum(x^2) - sum(x)^2, exactly; sample variance is that over n (n - 1).
    spread = cnt * F.col("__ss") - F.col("__s") * F.col("__s")
    var = F.when(F.col("__n") >= 2, spread.cast("double") / (F.col("__n") * (F.col("__n") - 1)).cast("double"))
    return F.sqrt(F.greatest(var, F.lit(0.0)))


def daily_summary_exact(rows: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Daily statistics of a decimal target, computed from exact decimal sums.

    Count, sum and sum of squares are exact decimals, so the result does not depend on
    partitioning or row order; mean and sample variance are formed from them and only
    then turned into doubles.
    """
    n = stat_names(spec.target)
    return daily_sums_exact(rows, spec).select(
        *spec.keys,
        DATE,
        F.col("__min").cast("double").alias(n["min"]),
        F.col("__max").cast("double").alias(n["max"]),
        F.when(F.col("__n") > 0, F.col("__s").cast("double") / F.col("__n").cast("double")).alias(n["avg"]),
        exact_stddev().alias(n["stddev"]),
    )


def anomaly_flag(
    value: Column,
    avg: Column,
    sd: Column,
    lo: Column | None,
    hi: Column | None,
    k: float = 2.0,
    side: str = "both",
) -> Column:
    """Never-null flag: value strictly beyond k standard deviations (see ``exceeds``).

    False when the value or the deviation is null, or when the day is constant
    (min equals max; floating means can miss a constant value by one rounding step).
    """
    flag = exceeds(value, avg, sd, k, side)
    if lo is not None and hi is not None:
        flag = flag & ~F.coalesce(lo == hi, F.lit(False))
    return F.coalesce(flag, F.lit(False))


def _join_stats(rows: DataFrame, stats: DataFrame, spec: SeriesSpec) -> tuple[DataFrame, dict]:
    """Rows with their day's statistics as hidden columns; returns the frame and a
    mapping of statistic name to hidden column (min and max only when supplied)."""
    n = stat_names(spec.target)
    have_range = n["min"] in stats.columns and n["max"] in stats.columns
    wanted = ["avg", "stddev"] + (["min", "max"] if have_range else [])
    s = stats.select(
        *spec.keys,
        F.col(DATE).alias("__date"),
        *[F.col(n[w]).alias(f"__{w}") for w in wanted],
    )
    joined = rows.withColumn("__date", utc_date(spec.ts)).join(s, [*spec.keys, "__date"], "left")
    return joined, {w: F.col(f"__{w}") for w in wanted}


def _with_own_stats(rows: DataFrame, spec: SeriesSpec) -> tuple[DataFrame, dict, list[str]]:
    """Like :func:`_join_stats`, with the rows' own statistics as a window over each day, so the
    rows are computed only once. Also returns the columns that, with the date, tell days apart:
    they include the time chunk of the rows' grid, if there, whose partitioning is kept."""
    value, within = F.col(spec.target).cast("double"), list(spec.keys)
    if CHUNK in rows.columns and spec.chunk_hours % 24 == 0:
        within.append(CHUNK)  # whole days lie in one chunk
    day = Window.partitionBy(*within, "__date")
    st = {"avg": F.avg(value), "stddev": F.stddev_samp(value), "min": F.min(value), "max": F.max(value)}
    joined = rows.withColumn("__date", utc_date(spec.ts)).select("*", *[c.over(day).alias(f"__{n}") for n, c in st.items()])
    return joined, {n: F.col(f"__{n}") for n in st}, within


def flag_anomalies(
    rows: DataFrame,
    stats: DataFrame | None = None,
    spec: SeriesSpec = TURBINES,
    k: float = 2.0,
    side: str = "both",
    flag_col: str = "is_anomaly",
    ordered: bool = False,
) -> DataFrame:
    """Every row of ``rows`` plus a never-null anomaly flag.

    ``stats`` are daily statistics with the columns of :func:`daily_summary` (min and
    max optional); by default they are the rows' own. A row without a statistics row
    is not an anomaly. Statistics stored as decimals are compared as decimals, so a value
    exactly on the threshold is not flagged. ``ordered`` sorts by (keys, ts) for reports.
    Rows that still have the time chunk of their grid are flagged where they are.
    """
    if stats is None and CHUNK in rows.columns:
        joined, st, _ = _with_own_stats(rows, spec)
    else:
        stats = daily_summary(rows, spec) if stats is None else stats
        joined, st = _join_stats(rows, stats, spec)
    value = F.col(spec.target).cast("double")
    flag = anomaly_flag(value, st["avg"], st["stddev"], st.get("min"), st.get("max"), k, side)
    n = stat_names(spec.target)
    if stats is not None and all(isinstance(stats.schema[n[w]].dataType, T.DecimalType) for w in ("avg", "stddev")):
        # Values too large for the decimal keep the floating comparison.
        flag = F.coalesce(flag & exceeds(value.try_cast("decimal(24,6)"), st["avg"], st["stddev"], Decimal(str(k)), side), flag)
    out = joined.select(*rows.columns, flag.alias(flag_col))
    return out.orderBy(*spec.keys, spec.ts) if ordered else out


def anomaly_counts(
    rows: DataFrame, stats: DataFrame | None = None, spec: SeriesSpec = TURBINES, k: float = 2.0
) -> DataFrame:
    """Per series and day: rows, rows strictly above mean + k sd, rows strictly below.

    Both counts are 0 on days whose deviation is null or whose min equals max. Without
    ``stats``, the rows' own statistics are a window over each day, so the rows are computed
    only once. Rows that still have the time chunk of their grid keep its partitioning.
    """
    value, within = F.col(spec.target).cast("double"), list(spec.keys)
    if stats is None:
        joined, st, within = _with_own_stats(rows, spec)
    else:
        joined, st = _join_stats(rows, stats, spec)
    args = (st["avg"], st["stddev"], st.get("min"), st.get("max"), k)
    counts = joined.groupBy(*within, F.col("__date").alias(DATE)).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(anomaly_flag(value, *args, side="upper")).alias("high"),
        F.count_if(anomaly_flag(value, *args, side="lower")).alias("low"),
    )
    return counts.drop(CHUNK)


def anomaly_rate_by_date(counts: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Fleet-wide share of flagged rows per day, from :func:`anomaly_counts`.

    ``counts`` has one row per series and day, so counting rows counts series."""
    out = counts.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("turbines"),
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum(F.col("high") + F.col("low")).cast("bigint").alias("flagged"),
    )
    return out.withColumn("rate", F.col("flagged") / F.col("readings"))
