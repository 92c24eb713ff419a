"""How far filled values miss the true ones, by the length of the gap.

Every stretch of known values with a known neighbour on each side is a trial: its values are
hidden, filled from the two neighbours as :func:`anemo.operators.impute.interpolate` does, and
compared. A trial may cross time chunks, so the rows that begin a chunk are also given to the
chunk before; no window spans a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.functions.columns import micros
from anemo.operators.grid import CHUNK, chunk_of, series_order
from anemo.spec import TURBINES, SeriesSpec


def gap_fill_error(gridded: DataFrame, lengths: Sequence[int] = (1, 3, 6, 12, 24), spec: SeriesSpec = TURBINES) -> DataFrame:
    """One row for each measure and gap length: ``measure``, ``gap_rows``, ``trials``,
    ``mean_error`` and ``hold_error``.

    ``mean_error`` is the mean absolute difference of filled from hidden values over all
    trials, which may overlap; ``hold_error`` is the same if each hidden value took the last
    one before the gap instead. Both are null without trials. ``gridded`` has a row for every
    step of each series, NaN read as null. Angles count as plain numbers."""
    ahead = max(lengths) + 1
    # A series has a row at every step, so the next ``ahead`` rows lie within as many steps.
    earliest = F.floor((micros(spec.ts) - ahead * spec.step_micros) / F.lit(spec.chunk_micros)).cast("bigint")
    own = chunk_of(spec.ts, spec)
    rows = gridded.select(*spec.keys, spec.ts, *spec.measures, own.alias("__own"), F.explode(F.sequence(earliest, own)).alias(CHUNK))
    following = Window.partitionBy(*spec.keys, CHUNK).orderBy(*series_order(spec)).rowsBetween(0, ahead)
    # NaN stands for null, which a list would leave out.
    nan = F.lit(float("nan"))
    values = rows.select("__own", CHUNK, *[F.collect_list(F.coalesce(F.col(m).cast("double"), nan)).over(following).alias(m) for m in spec.measures])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in spec.measures]))
    stretches = values.filter(F.col("__own") == F.col(CHUNK)).select(each.alias("s")).select("s.*")
    unknown = F.array_position("v", nan)
    stretches = stretches.withColumn("known", F.when(unknown > 0, unknown - 1).otherwise(F.size("v"))).filter(F.col("known") >= min(lengths) + 2)

    sums = []
    for n in lengths:
        trial = F.col("known") >= n + 2
        before, after = F.get("v", F.lit(0)), F.get("v", F.lit(n + 1))
        filled = _missed(n, lambda i: before + (after - before) * (i / (n + 1)))
        sums += [F.count_if(trial).alias(f"trials_{n}"), F.sum(F.when(trial, filled)).alias(f"filled_{n}"), F.sum(F.when(trial, _missed(n, lambda i: before))).alias(f"held_{n}")]
    found = stretches.groupBy("measure").agg(*sums)
    measures = gridded.sparkSession.createDataFrame([(m,) for m in spec.measures], "measure string")
    by_length = F.explode(F.array(*[
        F.struct(
            F.lit(n).alias("gap_rows"),
            F.coalesce(f"trials_{n}", F.lit(0)).cast("bigint").alias("trials"),
            F.try_divide(f"filled_{n}", F.col(f"trials_{n}") * n).alias("mean_error"),
            F.try_divide(f"held_{n}", F.col(f"trials_{n}") * n).alias("hold_error"),
        )
        for n in lengths
    ]))
    return measures.join(found, "measure", "left").select("measure", by_length.alias("g")).select("measure", "g.*")


def _missed(n: int, estimate) -> Column:
    """Summed absolute differences of the ``n`` hidden values from their estimates."""
    return reduce(lambda a, b: a + b, [F.abs(F.get("v", F.lit(i)) - estimate(i)) for i in range(1, n + 1)])
