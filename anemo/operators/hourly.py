"""Readings of any rate, condensed to clock hours.

The hourly grid keeps only readings that lie a whole number of hours after a series' first
one. Means per clock hour use all of them, so series with a high rate or an odd start lose
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.functions.columns import MICROS_PER_HOUR, micros
from anemo.operators.outliers import FenceValues, mask_outliers
from anemo.spec import TURBINES, SeriesSpec

#: A sum of unit vectors shorter than this has no direction.
SHORTEST = 1e-6


def clock_hour(c: str | Column) -> Column:
    """Start of the UTC clock hour that a timestamp belongs to."""
    return F.timestamp_micros(micros(c) - F.pmod(micros(c), F.lit(MICROS_PER_HOUR)))


def mean_direction(c: str) -> Column:
    """Direction of the summed unit vectors of angles in degrees, from 0 to below 360, to six
    decimals: 350 and 10 give 0. Null without values, and where they cancel each other out."""
    east, north = F.sum(F.sin(F.radians(c))), F.sum(F.cos(F.radians(c)))
    degrees = F.pmod(F.round(F.degrees(F.atan2(east, north)), 6), F.lit(360.0))
    return F.when(F.hypot(east, north) >= SHORTEST, degrees)


def hourly_means(
    rows: DataFrame, fences: DataFrame | FenceValues, spec: SeriesSpec = TURBINES, angles: tuple[str, ...] = ("wind_direction",)
) -> DataFrame:
    """One row for each series and clock hour with rows: ``readings`` (how many) and the mean
    of each measure's values within its fences, for ``angles`` around the circle.

    Rows alike in keys, time and all measures, before masking, count once; others all count.
    A mean is null where no value is left. ``rows`` need complete keys and no NaN."""
    different = rows.select(*spec.keys, spec.ts, *spec.measures).distinct()
    hours = mask_outliers(different, fences, list(spec.measures), spec).withColumn(spec.ts, clock_hour(spec.ts))
    means = [(mean_direction(m) if m in angles else F.avg(m)).alias(m) for m in spec.measures]
    return hours.groupBy(*spec.keys, spec.ts).agg(F.count(F.lit(1)).alias("readings"), *means)
