"""Frozen sensors: spells in which a measure repeats one value for hours.

Such faults lie within the outlier fences and close to the day's mean, so neither masking
nor anomaly flags find them. Spells are found within time chunks of a few days, so that a
series with many readings is spread over many tasks. All measures are followed in one pass
over the rows. What it leaves are long spells and those at a chunk's ends, which may go on
in a neighbouring chunk; these few are then joined across the borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.operators.grid import CHUNK, chunk_of
from anemo.operators.hourly import clock_hour
from anemo.spec import TURBINES, SeriesSpec

FIRST, LAST = "first_timestamp", "last_timestamp"
#: Longest time chunk: short, as raw readings can come at any rate.
MOST_CHUNK_HOURS = 24 * 4


def frozen_spells(
    rows: DataFrame, min_hours: int = 6, may_rest: tuple[str, ...] = ("wind_speed", "power_output"), spec: SeriesSpec = TURBINES
) -> DataFrame:
    """One row for each longest run of successive values of a series and measure that are all
    the same and touch at least ``min_hours`` different clock hours: keys, ``measure``, first
    and last timestamp, ``value`` and ``hours``.

    Nulls and missing hours neither count nor interrupt. A timestamp with two different values
    ends a spell and belongs to none; repeated rows change nothing. Measures in ``may_rest``
    stay at 0 in normal operation, so their spells of 0 are left out. ``rows`` need complete
    keys and no NaN."""
    series, part = [*spec.keys, "measure"], [*spec.keys, CHUNK]
    chunk = chunk_of(spec.ts, spec.with_(chunk_hours=min(spec.chunk_hours, MOST_CHUNK_HOURS))).alias(CHUNK)
    chunked = rows.select(*spec.keys, spec.ts, *spec.measures, chunk).repartition(*part)
    ends = [f(F.col(m).cast("double")).alias(f"__{name}_{m}") for m in spec.measures for name, f in (("low", F.min), ("high", F.max))]
    each = chunked.groupBy(*part, spec.ts).agg(*ends).withColumn("__hour", clock_hour(spec.ts))

    in_order = Window.partitionBy(*part).orderBy(spec.ts)
    # What each timestamp shows of a measure: nothing, or its value, which is null if there are two.
    shown = [_shown(m).alias(m) for m in spec.measures]
    each = each.select(*part, spec.ts, "__hour", *shown)
    near = [F.expr(f"{f}({m}) IGNORE NULLS").over(in_order).alias(f"__{f}_{m}") for m in spec.measures for f in ("lag", "lead")]
    each = each.select("*", *near)
    begins = lambda m: F.col(m).isNotNull() & ~_same(m, f"__lag_{m}")
    numbers = [F.sum(begins(m).cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"__spell_{m}") for m in spec.measures]
    states = [_state(m, min_hours) for m in spec.measures]
    states = each.select("*", *numbers).select(*part, spec.ts, F.explode(F.filter(F.array(*states), lambda s: s["kept"])).alias("s"))

    spells = states.select(*part, spec.ts, "s.*").groupBy(*series, CHUNK, "spell").agg(
        F.min(spec.ts).alias(FIRST), F.max(spec.ts).alias(LAST), F.max("value").alias("value"), F.sum("new_hour").alias("hours"), F.max("border").alias("border")
    )
    spells = spells.filter(F.col("border") | (F.col("hours") >= min_hours)).drop("spell", "border")

    # Chunks begin on the hour, so the parts of a spell have no hour in common. The spells at
    # both sides of a border are always there, so none joins one that is not next to it.
    over_chunks = Window.partitionBy(*series).orderBy(FIRST)
    before = lambda c: F.lag(c).over(over_chunks)
    goes_on = F.coalesce((F.col("value") == before("value")) & (F.col(CHUNK) != before(CHUNK)), F.lit(False))
    number = F.sum(F.when(goes_on, 0).otherwise(1)).over(over_chunks.rowsBetween(Window.unboundedPreceding, 0))
    found = spells.withColumn("__spell", number).groupBy(*series, "__spell").agg(
        F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST), F.max("value").alias("value"), F.sum("hours").alias("hours")
    )
    at_rest = F.col("measure").isin(*may_rest) & (F.col("value") == 0)
    return found.filter(F.col("value").isNotNull() & (F.col("hours") >= min_hours) & ~at_rest).drop("__spell")


def _shown(m: str) -> Column:
    low, high = F.col(f"__low_{m}"), F.col(f"__high_{m}")
    return F.when(high.isNotNull(), F.struct(F.when(low == high, high).alias("value"), F.col("__hour").alias("hour")))


def _same(m: str, other: str) -> Column:
    """Whether a measure has the value of a neighbouring timestamp; null equals nothing."""
    return F.coalesce(F.col(f"{m}.value") == F.col(f"{other}.value"), F.lit(False))


def _state(m: str, min_hours: int) -> Column:
    """A timestamp's part in a spell of a measure. Kept are those that share their value with a
    neighbour and those at a chunk's ends; any other is a whole spell of one hour."""
    same, border = _same(m, f"__lag_{m}"), F.col(f"__lag_{m}").isNull() | F.col(f"__lead_{m}").isNull()
    kept = border | same | _same(m, f"__lead_{m}") | F.lit(min_hours <= 1)
    return F.struct(
        F.lit(m).alias("measure"),
        F.col(f"__spell_{m}").alias("spell"),
        F.col(f"{m}.value").alias("value"),
        (~(same & (F.col(f"{m}.hour") == F.col(f"__lag_{m}.hour")))).cast("int").alias("new_hour"),
        border.alias("border"),
        (F.col(m).isNotNull() & kept).alias("kept"),
    )
