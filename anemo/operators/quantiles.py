"""Exact quantiles within any number of groups.

The quantile q of n values is the smallest value that at least q * n of them do not exceed,
so it is one of the values. Spark's exact percentile aggregates keep all distinct values of
a group in one buffer. Here equal values are counted first and the counts are sorted by
group and value over all tasks, so a large group is spread over several of them. Running
sums of the counts then tell each value's rank. Beyond its own stretch of values, a task
needs only the sum of the stretches before, which is one row for each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.session import saved


def value_counts(rows: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """How often each non-null value occurs in each group, as ``n_equal``."""
    return rows.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n_equal"))


def quantiles_by(rows: DataFrame, groups: Sequence[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """One row for each group that has values: the groups, ``n`` (how many values) and one
    column for each entry of ``fractions``, named by its key.

    Null values do not count, and NaN must be null. Null is a group like any other."""
    return quantiles_of_counts(value_counts(rows, groups, value), groups, value, fractions)


def quantiles_of_counts(counts: DataFrame, groups: Sequence[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """:func:`quantiles_by` from what :func:`value_counts` returns."""
    return quantiles_of_ranks(value_ranks(counts, groups, value), groups, value, fractions)


def quantiles_of_ranks(ranks: DataFrame, groups: Sequence[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """:func:`quantiles_by` from what :func:`value_ranks` returns."""
    reached = [F.min(F.when(F.col("rank") >= F.ceil(F.col("n") * q), F.col(value))).alias(name) for name, q in fractions.items()]
    return ranks.groupBy(*groups, "n").agg(*reached)


def value_ranks(counts: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """What :func:`value_counts` returns, with ``rank``, how many values of the group do not
    exceed this one, and ``n``, how many the group has."""
    groups = list(groups)
    # A written table fixes which task holds which stretch.
    spread = saved(counts.orderBy(*groups, value).withColumn("__part", F.spark_partition_id()), "ranked-values")
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy("__part").agg(F.sum("n_equal").alias("__sum")).select("__part", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
    so_far = Window.partitionBy("__part").orderBy(*groups, value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = spread.withColumn("__rank", F.sum("n_equal").over(so_far)).join(F.broadcast(starts), "__part")
    ranked = ranked.withColumn("__rank", F.col("__rank") + F.col("__start"))

    sizes = ranked.groupBy(*[F.col(g).alias(f"__{g}") for g in groups]).agg(F.sum("n_equal").alias("n"), F.min(F.col("__rank") - F.col("n_equal")).alias("__below"))
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"__{g}"))
    return ranked.join(sizes, same).select(*groups, value, "n_equal", (F.col("__rank") - F.col("__below")).alias("rank"), "n")
