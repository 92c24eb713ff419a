"""Power curves: how much power a turbine gives at each wind speed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.functions.columns import nan_to_null
from anemo.operators.quantiles import quantiles_by
from anemo.spec import TURBINES, SeriesSpec

BIN = "wind_bin"


def power_curve(rows: DataFrame, spec: SeriesSpec = TURBINES, speed: str = "wind_speed", width: float = 0.5) -> DataFrame:
    """Median target per series and bin of wind speed: keys, ``wind_bin`` (the bin's lower
    edge), ``n`` and ``median``. Rows without either measure do not count."""
    wind, power = nan_to_null(F.col(speed).cast("double")), nan_to_null(F.col(spec.target).cast("double"))
    values = rows.select(*spec.keys, (F.floor(wind / width) * width).alias(BIN), power.alias("__power")).filter(F.col(BIN).isNotNull())
    return quantiles_by(values, [*spec.keys, BIN], "__power", {"median": 0.5})


def power_curve_drift(new: DataFrame, history: DataFrame, spec: SeriesSpec = TURBINES) -> DataFrame:
    """Each series' curve in new readings next to its curve in the history, for the bins that
    both have. ``change`` is below zero where the series lost output."""
    side = lambda rows, name: power_curve(rows, spec).withColumnsRenamed({"n": f"{name}_count", "median": f"{name}_power"})
    both = side(history, "stored").join(side(new, "new"), [*spec.keys, BIN])
    counts = [F.col(f"{name}_count").cast("bigint").alias(f"{name}_count") for name in ("stored", "new")]
    return both.select(*spec.keys, BIN, *counts, "stored_power", "new_power", (F.col("new_power") - F.col("stored_power")).alias("change"))


def with_expected_power(
    rows: DataFrame, history: DataFrame, spec: SeriesSpec = TURBINES, speed: str = "wind_speed", width: float = 0.5, top: float = 60.0
) -> DataFrame:
    """``rows`` with ``expected_power``: what the series' history gives at the row's wind speed.

    The history is condensed to one point for each bin of wind speed, its median speed and
    median target; the estimate lies on the line between the two nearest points. Speeds
    above ``top`` share a bin, which bounds the points of a series. The estimate is null
    without a history, without a wind speed, and outside the speeds that the history covers. A
    row's own target has no influence on it."""
    wind, power = (nan_to_null(F.col(c).cast("double")) for c in (speed, spec.target))
    known = history.select(*[F.col(k).alias(f"__{k}") for k in spec.keys], wind.alias("__x"), power.alias("__y")).dropna(subset=["__x", "__y"])
    series = [f"__{k}" for k in spec.keys]
    bins = known.groupBy(*series, F.floor(F.least(F.greatest("__x", F.lit(0.0)), F.lit(top)) / width).alias("__bin")).agg(
        *[F.percentile_approx(c, 0.5, 1000).alias(name) for c, name in (("__x", "x"), ("__y", "y"))],
        F.min("__x").alias("__low"), F.max("__x").alias("__high"),
    )
    curves = bins.groupBy(*series).agg(
        F.sort_array(F.collect_list(F.struct("x", "y"))).alias("__points"), F.min("__low").alias("__low"), F.max("__high").alias("__high")
    )
    same = [F.col(k) == F.col(f"__{k}") for k in spec.keys]
    placed = rows.join(curves, same, "left").withColumn("__at", wind)
    below = F.filter("__points", lambda p: p["x"] <= F.col("__at"))
    placed = placed.withColumn("__a", F.try_element_at(below, F.lit(-1))).withColumn("__b", F.get("__points", F.size(below)))
    share = (F.col("__at") - F.col("__a.x")) / (F.col("__b.x") - F.col("__a.x"))
    between = F.col("__a.y") * (1 - share) + F.col("__b.y") * share
    within = F.least(F.greatest(between, F.least("__a.y", "__b.y")), F.greatest("__a.y", "__b.y"))
    estimate = F.when(F.col("__at").between(F.col("__low"), F.col("__high")), F.coalesce(F.when(between.isNotNull(), within), "__a.y", "__b.y"))
    return placed.select(*[F.col(c) for c in rows.columns], estimate.alias("expected_power"))
