"""Episodes: unbroken chains of flagged readings.

A chain goes on as long as the next flagged reading comes exactly one step later. Chains are
found within time chunks, so a long series is spread over many tasks. Only a chunk's first
and last chain can go on in a neighbouring chunk; those few are then joined across the
borders in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.functions.columns import micros
from anemo.operators.grid import chunk_of
from anemo.spec import TURBINES, SeriesSpec

FIRST, LAST = "first_timestamp", "last_timestamp"


def episodes(flagged: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """One row for each longest chain of the given readings: series, first and last timestamp,
    ``hours`` (number of readings), and smallest and largest target.

    ``flagged`` holds only the readings that belong to episodes, each time at most once per
    series. Readings between the steps of others make chains of their own. Extremes are null
    where no reading of the chain has a value."""
    low, high = f"min_{spec.target}", f"max_{spec.target}"
    phase = F.pmod(micros(spec.ts), F.lit(spec.step_micros)).alias("__phase")
    single = flagged.select(
        *spec.keys, phase, chunk_of(spec.ts, spec).alias("__chunk"), F.col(spec.ts).alias(FIRST), F.col(spec.ts).alias(LAST),
        F.lit(1).cast("bigint").alias("hours"), F.col(spec.target).alias(low), F.col(spec.target).alias(high),
    )
    series = [*spec.keys, "__phase"]
    chains = _joined(single, [*series, "__chunk"], spec, low, high)
    chunk = Window.partitionBy(*series, "__chunk")
    at_border = (F.col(FIRST) == F.min(FIRST).over(chunk)) | (F.col(LAST) == F.max(LAST).over(chunk))
    chains = chains.withColumn("__border", at_border)
    across = _joined(chains.filter("__border").drop("__border"), series, spec, low, high)
    columns = [*spec.keys, FIRST, LAST, "hours", low, high]
    return chains.filter("NOT __border").select(*columns).unionByName(across.select(*columns))


def _joined(chains: DataFrame, within: list[str], spec: SeriesSpec, low: str, high: str) -> DataFrame:
    """Chains of the same group that follow one another, joined into one."""
    in_order = Window.partitionBy(*within).orderBy(FIRST)
    follows = micros(FIRST) - F.lag(micros(LAST)).over(in_order) == spec.step_micros
    number = F.sum(F.when(follows, 0).otherwise(1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return chains.withColumn("__chain", number).groupBy(*within, "__chain").agg(
        F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST), F.sum("hours").alias("hours"), F.min(low).alias(low), F.max(high).alias(high)
    )
