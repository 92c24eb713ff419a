"""Pooled quartiles, Tukey fences and outlier masking.

Fences are pooled over all series: one (lower, upper) pair per measure,
``Q1 - 1.5 IQR`` and ``Q3 + 1.5 IQR``. A value strictly outside its fences is masked
to null; the row stays.

Exact quartiles. The first quartile is the smallest value v with at least n/4 values
<= v (a value that occurs in the data); the third likewise for 3n/4. Equal values are counted
first. As long as few different ones are left, these counts are ranked on the driver, which
saves a small batch most of its jobs; more are ranked by :mod:`anemo.operators.quantiles`,
spread over all tasks. The fences come back as literals, so masking is a plain projection.

Approximate quartiles use Spark's mergeable quantile sketch (``percentile_approx``)
at a given relative rank error.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anemo.operators.quantiles import quantiles_by, quantiles_of_counts, value_counts
from anemo.spec import TURBINES, SeriesSpec

QUARTILES = {"q1": 0.25, "q3": 0.75}
#: Different values of all measures together that are ranked on the driver.
FEW_VALUES = 16_384

QUARTILE_SCHEMA = T.StructType(
    [T.StructField("measure", T.StringType()), T.StructField("q1", T.DoubleType()), T.StructField("q3", T.DoubleType())]
)


def long_values(rows: DataFrame, measures: list[str], keep: list[str] | None = None) -> DataFrame:
    """(measure, value) for every non-null measure value, repeats kept, after the
    columns named in ``keep``."""
    keep = list(keep or [])
    pairs = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    )
    return rows.select(*keep, pairs.alias("p")).select(*keep, "p.measure", "p.value").filter(F.col("value").isNotNull())


def quartiles_exact(rows: DataFrame, spec: SeriesSpec = TURBINES, measures: list[str] | None = None) -> DataFrame:
    """Exact discrete Q1 and Q3 of each measure, pooled over all rows (NaN must be null).

    One row per measure (measure, q1, q3); both null when the measure has no value.
    Runs a few bounded Spark jobs and returns the result as a small literal frame.
    """
    measures = list(measures or spec.measures)
    counts = value_counts(long_values(rows, measures), ["measure"], "value").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        few = counts.limit(FEW_VALUES + 1).collect()
        if len(few) <= FEW_VALUES:
            found = {m: _quartiles_of_few([(r["value"], r["n_equal"]) for r in few if r["measure"] == m]) for m in measures}
        else:
            ranked = quantiles_of_counts(counts, ["measure"], "value", QUARTILES).collect()
            found = {r["measure"]: [r[q] for q in QUARTILES] for r in ranked}
    finally:
        counts.unpersist()
    return rows.sparkSession.createDataFrame([(m, *found.get(m, [None, None])) for m in measures], QUARTILE_SCHEMA)


def _quartiles_of_few(counts: list[tuple[float, int]]) -> list[float | None]:
    """Quartiles of values given with how often each occurs."""
    n, out = sum(c for _, c in counts), []
    for q in QUARTILES.values():
        below = 0
        out.append(None)
        for value, count in sorted(counts):
            below += count
            if below >= math.ceil(q * n):
                out[-1] = value
                break
    return out


def quartiles_exact_by(
    rows: DataFrame, group: str, spec: SeriesSpec = TURBINES, measures: list[str] | None = None
) -> DataFrame:
    """Exact Q1 and Q3 of each measure within each value of ``group``, for any number of
    groups: one row per (group, measure) that has values. Rows without a group are left out."""
    values = long_values(rows.filter(F.col(group).isNotNull()), list(measures or spec.measures), keep=[group])
    return quantiles_by(values, [group, "measure"], "value", QUARTILES).drop("n")


def quartiles_approx(
    rows: DataFrame,
    spec: SeriesSpec = TURBINES,
    measures: list[str] | None = None,
    relative_error: float = 0.05,
) -> DataFrame:
    """Approximate Q1 and Q3 of each measure at the given relative rank error.

    One aggregate computes a quantile sketch per measure; the sketches merge across
    partitions, so memory does not grow with the data.
    """
    measures = list(measures or spec.measures)
    accuracy = max(1, math.ceil(1.0 / relative_error))
    one = rows.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), list(QUARTILES.values()), accuracy).alias(m)
            for m in measures
        ]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("__ord"), F.lit(m).alias("measure"), F.col(m)[0].alias("q1"), F.col(m)[1].alias("q3"))
                for i, m in enumerate(measures)
            ]
        )
    )
    return one.select(stacked.alias("s")).select("s.*").orderBy("__ord").select("measure", "q1", "q3")


def iqr_bounds(quartiles: DataFrame, factor: float = 1.5) -> DataFrame:
    """Tukey fences (measure, lower, upper) from (measure, q1, q3)."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "measure",
        (F.col("q1") - F.lit(factor) * iqr).alias("lower"),
        (F.col("q3") + F.lit(factor) * iqr).alias("upper"),
    )


def iqr_bounds_by(quartiles: DataFrame, group: str, factor: float = 1.5) -> DataFrame:
    """Tukey fences (group, measure, lower, upper) from grouped quartiles."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        group,
        "measure",
        (F.col("q1") - F.lit(factor) * iqr).alias("lower"),
        (F.col("q3") + F.lit(factor) * iqr).alias("upper"),
    )


#: Fences by measure, as (lower, upper).
FenceValues = dict[str, tuple[float | None, float | None]]


def fence_values(fences: DataFrame | FenceValues) -> FenceValues:
    """The fences as {measure: (lower, upper)}; one row per measure, so bounded."""
    if isinstance(fences, dict):
        return fences
    return {r["measure"]: (r["lower"], r["upper"]) for r in fences.select("measure", "lower", "upper").collect()}


def _outside(m: str, bounds: dict):
    lo, hi = bounds.get(m, (None, None))
    if lo is None or hi is None:
        return F.lit(False)
    v = F.col(m)
    return v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi)))


def mask_outliers(rows: DataFrame, fences: DataFrame | FenceValues, measures: list[str] | None = None, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Null every measure value strictly outside its fences; rows and other columns stay.

    The fences become literals, so masking is a projection that keeps the rows'
    partitioning and order. A measure without fences passes unchanged.
    """
    measures = list(measures or spec.measures)
    bounds = fence_values(fences)
    cols = [
        F.when(_outside(c, bounds), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) if c in measures else F.col(c)
        for c in rows.columns
    ]
    return rows.select(*cols)


def masked_values(rows: DataFrame, fences: DataFrame, measures: list[str] | None = None, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Rows with at least one value outside its fences, original values kept, and a
    ``<measure>_masked`` flag per measure."""
    measures = list(measures or spec.measures)
    bounds = fence_values(fences)
    flags = [F.coalesce(_outside(m, bounds), F.lit(False)).alias(f"{m}_masked") for m in measures]
    out = rows.select(*rows.columns, *flags)
    any_masked = F.lit(False)
    for m in measures:
        any_masked = any_masked | F.col(f"{m}_masked")
    return out.filter(any_masked)


def masked_cells(rows: DataFrame, fences: DataFrame | FenceValues, measures: list[str] | None = None, spec: SeriesSpec = TURBINES) -> DataFrame:
    """One row: the number of measure values the fences would mask (``masked``)."""
    measures = list(measures or spec.measures)
    bounds = fence_values(fences)
    total = sum((_outside(m, bounds).cast("bigint") for m in measures), F.lit(0).cast("bigint"))
    return rows.agg(F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("masked"))
